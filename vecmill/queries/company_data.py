"""Schemas, embedding configuration and check constraints for the company-profile tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vecmill.functions.vectors import VECTOR
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.rules import CheckConstraint
from vecmill.operators.search import select_usable_vectors
from vecmill.plans.merge import ChangeLog
from vecmill.plans.target import Target
from vecmill.session import new_temp_path
from vecmill.sources.error_log import ErrorLog, timestamped_job_name
from vecmill.sources.table import Table

# col1 is the company's name and col2 its description.
EMBEDDING = EmbeddingConfig(("col1", "col2"))
VECTORS = [field.name for field in EMBEDDING.vector_fields()]
CHECKS = (CheckConstraint("employees_not_negative", "employees >= 0"),)
CHANGE_LOG = ChangeLog(
    key="id", sequence="change_id", is_delete="change_kind = 'delete'"
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

KEY = StructField("id", _LONG)
SHORT_PROFILE = _build_schema(id=_LONG, col1=_TEXT, col2=_TEXT, employees=IntegerType())
PROFILE = _build_schema(
    id=_LONG,
    tenant_id=_LONG,
    col1=_TEXT,
    col2=_TEXT,
    category=_TEXT,
    employees=IntegerType(),
    revenue=DecimalType(14, 2),
    verified=BooleanType(),
    founded=DateType(),
    tags=ArrayType(_TEXT),
    address=_build_schema(city=_TEXT, postcode=_TEXT),
    attrs=_TEXT,
    updated_at=_TIME,
)
SCHEMAS = {
    "source_rows": PROFILE,
    "staged_rows": PROFILE,
    "target_rows": StructType([*PROFILE, *EMBEDDING.vector_fields()]),
    "source_changes": StructType(
        [*_build_schema(change_id=_LONG, change_kind=_TEXT, changed_at=_TIME), *PROFILE]
    ),
    "model_outputs": StructType(
        [
            StructField("delivery_id", _LONG),
            *SHORT_PROFILE,
            *_build_schema(
                col1_embedding=VECTOR, col2_embedding=VECTOR, embedded_at=_TIME
            ),
        ]
    ),
    "export_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "row_lists": _build_schema(
        element_id=_LONG, single_record=SHORT_PROFILE, records=ArrayType(SHORT_PROFILE)
    ),
    "vector_texts": _build_schema(
        text_id=_LONG, id=_LONG, source_column=_TEXT, vector_text=_TEXT
    ),
    "error_files": _build_schema(file_path=_TEXT, file_text=_TEXT),
    "model_weights": _build_schema(token=_TEXT, weights=VECTOR),
    "search_probes": _build_schema(
        probe_id=_LONG, tenant_id=_LONG, probe_text=_TEXT, probe_vector=VECTOR
    ),
    "documents": _build_schema(
        doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_description_vectors(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the ``id`` and usable description ``vector`` of the target rows, including duplicates."""
    return select_usable_vectors(
        load(spark, data_dir, "target_rows"),
        "id",
        "col2_embedding_vector",
        *extra_columns,
    )


class Workspace:
    """A new temporary directory for all the output of a single run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_temp_path(spark, label)
        self.job_name = timestamped_job_name(label)

    def table(self, name: str = "target") -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def errors(self) -> ErrorLog:
        return ErrorLog(self.spark, f"{self.path}/errors", self.job_name)

    def target(self, checks: tuple[CheckConstraint, ...] = CHECKS) -> Target:
        """Return a target whose table does not exist yet."""
        return Target(self.table(), self.errors(), checks)

    def target_holding(self, data_dir: str, name: str) -> Target:
        """Return a target seeded with the rows of the named table, without modifying that table's files."""
        target = self.target()
        target.table.adopt(table_path(data_dir, name), SCHEMAS[name])
        return target

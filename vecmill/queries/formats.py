"""Queries that serialize and parse scalars, vectors and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vecmill.operators.json_columns import normalize_json_column
from vecmill.operators.rows import repartition_for_parallelism, stringify
from vecmill.operators.rules import REJECTION_COLUMN, refused
from vecmill.operators.vector_text import export_vectors, import_vectors
from vecmill.queries.company_data import EMBEDDING, Workspace, load
from vecmill.session import materialize

STRINGIFIED_VALUES_SQL = """
SELECT id, coalesce(col1, 'None') AS col1, coalesce(employees::VARCHAR, 'None') AS employees,
       coalesce(revenue::VARCHAR, 'None') AS revenue,
       CASE verified WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END AS verified,
       coalesce(founded::VARCHAR, 'None') AS founded,
       coalesce(replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') AS updated_at
FROM source_rows
"""


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one column of each scalar type as it would be written to a text column."""
    columns = ["col1", "employees", "revenue", "verified", "founded", "updated_at"]
    return stringify(
        load(spark, data_dir, "source_rows").select("id", *columns), columns
    )


def export_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each model output vector to the bracketed text format that database vector columns accept."""
    return export_vectors(
        load(spark, data_dir, "model_outputs"),
        EMBEDDING.columns,
        keep=["delivery_id", "id"],
    ).select("delivery_id", "source_column", "id", "vector_text", "element_count")


def import_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vectors from text, with a ``status`` of ok, absent or rejected. Rejected rows also go to error files."""
    validated_df = materialize(
        import_vectors(
            load(spark, data_dir, "vector_texts"), "vector_text", "embedding"
        )
    )
    Workspace(spark, "import-vectors").errors().write(
        refused(validated_df).drop("embedding")
    )
    status = (
        when(col(REJECTION_COLUMN).isNotNull(), "rejected")
        .when(col("embedding").isNull(), "absent")
        .otherwise("ok")
    )
    return validated_df.select(
        "text_id",
        "id",
        "source_column",
        status.alias("status"),
        "embedding",
        col(REJECTION_COLUMN).alias("error_message"),
    )


def normalize_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate and normalize the JSON in each row's ``attrs``. With ``strict``, invalid JSON fails the job."""
    df = repartition_for_parallelism(
        load(spark, data_dir, "source_rows").select("id", "attrs")
    )
    return normalize_json_column(df, "attrs", strict).drop("attrs")

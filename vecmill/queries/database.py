"""Queries that read from and write to a relational database.

Each query loads its input table, unchanged, into the database at ``url``. The default is a new SQLite file in
the shared directory, which needs no server but must be on a file system mounted on every node.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, lit
from pyspark.sql.types import StructType

from vecmill.functions.vectors import VECTOR
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.plans.database_refresh import DatabaseTarget, Query, refresh_database_table
from vecmill.queries.company_data import (
    CHECKS,
    EMBEDDING,
    SHORT_PROFILE,
    Workspace,
    load,
)
from vecmill.queries.sql_parts import PASSES_CHECK, embedded
from vecmill.sources.database import (
    Database,
    DatabaseLoad,
    copy_to_database,
    insert_in_batches,
    read_query,
    read_table,
)
from vecmill.sources.database.chunks import CHUNK_ROWS
from vecmill.sources.files import Folder
from vecmill.sources.table import BATCH_SIZE

_SCALAR_COLUMNS = [
    "id",
    "tenant_id",
    "col1",
    "col2",
    "employees",
    "revenue",
    "verified",
    "founded",
    "updated_at",
]

STAGED_SCALARS_SQL = f"SELECT {', '.join(_SCALAR_COLUMNS)} FROM staged_rows"


def database_table_scan(
    spark: SparkSession,
    data_dir: str,
    chunk_rows: int = CHUNK_ROWS,
    url: str | None = None,
) -> DataFrame:
    """Read a database table with no primary key in independent chunks, without dropping or duplicating rows."""
    database = _open_database(Workspace(spark, "table-scan"), url)
    copy_to_database(
        load(spark, data_dir, "staged_rows").select(_SCALAR_COLUMNS),
        database,
        "staged_rows",
    )
    return read_table(spark, database, "staged_rows", chunk_rows).rows


RECENTLY_VERIFIED_SQL = """
SELECT id, tenant_id, col1, updated_at, COALESCE(employees, 0) AS head_count
FROM source_rows
WHERE verified AND updated_at >= '2024-01-01 00:00:00'
"""


def database_query_scan(
    spark: SparkSession,
    data_dir: str,
    chunk_rows: int = CHUNK_ROWS,
    url: str | None = None,
) -> DataFrame:
    """Read recently verified profiles in independent chunks, pushing the query down to the database."""
    database = _open_database(Workspace(spark, "query-scan"), url)
    df = load(spark, data_dir, "source_rows").select(
        "id", "tenant_id", "col1", "employees", "verified", "updated_at"
    )
    copy_to_database(df, database, "source_rows", key="id")
    schema = StructType.fromDDL(
        "id long, tenant_id long, col1 string, updated_at timestamp_ntz, head_count int"
    )
    return read_query(
        spark, database, RECENTLY_VERIFIED_SQL, schema, "id", chunk_rows
    ).rows


EMBEDDED_SHORT_PROFILES_SQL = "SELECT * FROM " + embedded(
    f"SELECT id, col1, col2, employees FROM source_rows WHERE {PASSES_CHECK}"
)


def embed_database_table(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Run a full refresh between two database tables. The target's check constraint rejects invalid rows."""
    workspace = Workspace(spark, "embed-database")
    database = _open_database(workspace, url)
    df = load(spark, data_dir, "source_rows").select(SHORT_PROFILE.names)
    copy_to_database(df, database, "source_rows", key="id")
    target = DatabaseTarget(database, "enriched", workspace.errors(), CHECKS)
    refresh_database_table(spark, "source_rows", target, EMBEDDING)
    return read_table(spark, database, target.table).rows


_PROFILES = "SELECT id, employees, col1 || ' ' || col2 AS profile FROM source_rows"

EMBEDDED_PROFILES_SQL = f"""
SELECT id, if({PASSES_CHECK}, 'written', 'rejected') AS outcome, employees, profile, profile_embedding_vector
FROM {embedded(_PROFILES, ("profile",))}
"""


def embed_database_query(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    url: str | None = None,
) -> DataFrame:
    """Embed each name and description, concatenated by the database, in a run that is stopped halfway and resumed.

    Return the rows found in the target and the error files afterwards.
    """
    workspace = Workspace(spark, "embed-query")
    database = _open_database(workspace, url)
    source_df = load(spark, data_dir, "source_rows").select(SHORT_PROFILE.names)
    copy_to_database(source_df, database, "source_rows", key="id")
    query = Query(
        _PROFILES,
        StructType.fromDDL("id long, employees int, profile string"),
        split_column="id",
    )
    target = DatabaseTarget(
        database, "enriched", workspace.errors(), CHECKS, batch_size
    )
    for max_waves in (1, None):
        refresh_database_table(
            spark,
            query,
            target,
            EmbeddingConfig(["profile"]),
            waves=2,
            max_waves=max_waves,
        )

    def with_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select("id", lit(outcome).alias("outcome"), *df.columns[1:])

    errors_df = target.errors.read(
        StructType([*query.schema]).add("profile_embedding", VECTOR)
    )
    written_df = with_outcome(read_table(spark, database, target.table).rows, "written")
    return written_df.union(
        with_outcome(errors_df.select(inline("records")), "rejected")
    )


_COMPANIES = (
    """CREATE TABLE companies (
        id BIGINT PRIMARY KEY,
        tenant_id BIGINT NOT NULL,
        col1 TEXT,
        employees INT CONSTRAINT employees_not_negative CHECK (employees >= 0),
        category TEXT DEFAULT 'unsorted')""",
    "CREATE UNIQUE INDEX one_name_per_tenant ON companies (tenant_id, col1)",
    "CREATE INDEX by_size ON companies (employees)",
)

CLONE_OUTCOMES_SQL = f"""
SELECT tenant_id, written AS rows_written, written AS rows_defaulted, given - written AS rows_rejected
FROM (SELECT tenant_id, count(*) AS given,
             count(DISTINCT col1) FILTER (passes) + count(*) FILTER (passes AND col1 IS NULL) AS written
      FROM (SELECT *, tenant_id IS NOT NULL AND {PASSES_CHECK} AS passes FROM source_rows) GROUP BY tenant_id)
"""


def database_clone_load(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load a cloned table and count the written, defaulted and rejected rows per tenant.

    The original table has a primary key, constraints, a column default and indexes.
    """
    workspace = Workspace(spark, "clone-load")
    database = _open_database(workspace, url)
    error_log = workspace.errors()
    database.execute(*_COMPANIES)
    database.clone_table("companies", "companies_test")
    source_df = load(spark, data_dir, "source_rows").select(
        "id", "tenant_id", "col1", "employees"
    )
    error_log.write(insert_in_batches(source_df, database, "companies_test"))

    written_df = read_table(spark, database, "companies_test").rows.withColumn(
        "stored", lit(True)
    )
    rejected_df = error_log.read(source_df.schema).select(
        inline("records"), lit(False).alias("stored")
    )
    return (
        written_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("tenant_id")
        .agg(
            count_if("stored").alias("rows_written"),
            count_if(col("category") == "unsorted").alias("rows_defaulted"),
            count_if(~col("stored")).alias("rows_rejected"),
        )
    )


STAGED_ROWS_SQL = "SELECT * FROM staged_rows"


def database_keyless_append(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    url: str | None = None,
) -> DataFrame:
    """Return a keyless database table after loading it, retrying the committed batches and resubmitting the load."""
    database = _open_database(Workspace(spark, "keyless-append"), url)
    df = load(spark, data_dir, "staged_rows")
    database.create_table("staged_rows", df.schema)
    initial_load = DatabaseLoad(spark, database, "staged_rows", "staged")
    initial_load.stage(df, batch_size)
    for _attempt in range(2):
        initial_load.insert(initial_load.rows())
    insert_in_batches(df, database, "staged_rows", batch_size, initial_load.name)
    return read_table(spark, database, "staged_rows", schema=df.schema).rows


def _open_database(workspace: Workspace, url: str | None) -> Database:
    if url is None:
        folder = Folder(workspace.spark, workspace.path)
        if urlsplit(folder.path).scheme != "file":
            raise ValueError(
                f"SQLite cannot open a file in {folder.path}; pass the url of a database"
            )
        folder.create()
        url = f"sqlite:{folder.path.removeprefix('file:')}/profiles.db"
    return Database.from_url(url)

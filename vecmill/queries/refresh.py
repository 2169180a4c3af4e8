"""Queries that build a target table from scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from vecmill import cli
from vecmill.models import TextModel, WordWeightsModel
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.json_columns import extract_json_text
from vecmill.plans.imports import attach_vectors, embed_exports
from vecmill.plans.refresh import refresh_table
from vecmill.plans.resumable import refresh_in_steps
from vecmill.plans.text_store import store_new_texts
from vecmill.queries.company_data import (
    CHECKS,
    EMBEDDING,
    KEY,
    SHORT_PROFILE,
    VECTORS,
    Workspace,
    load,
    table_path,
)
from vecmill.queries.sql_parts import (
    PARSED_VECTOR_TEXTS,
    PASSES_CHECK,
    embedded,
    has_text,
    is_valid,
    text_vectors,
)
from vecmill.sources.export_files import read_export_files

EMBEDDED_TABLE_SQL = "SELECT * FROM " + embedded(
    f"SELECT * FROM source_rows WHERE {PASSES_CHECK}"
)


def embed_table(
    spark: SparkSession, data_dir: str, model: TextModel = EMBEDDING.model
) -> DataFrame:
    """Run a full refresh, embedding the name and description of every source row that passes the check constraint."""
    target = Workspace(spark, "embed").target()
    refresh_table(
        load(spark, data_dir, "source_rows"),
        target,
        EmbeddingConfig(EMBEDDING.columns, model),
    )
    return target.table.read()


WORD_WEIGHT_VECTORS_SQL = rf"""
WITH given AS (SELECT id, col1, col2 FROM source_rows WHERE {PASSES_CHECK}),
texts AS MATERIALIZED (
    SELECT text, row_number() OVER () AS number
    FROM (SELECT DISTINCT unnest([col1, col2]) AS text FROM given) WHERE {has_text("text")}),
elements AS (
    SELECT token, unnest(range(768)) AS pos, unnest(weights)::DOUBLE AS weight
    FROM model_weights WHERE {is_valid("weights")}),
means AS (
    SELECT number, list(mean ORDER BY pos) AS mean
    FROM (SELECT number, pos, avg(weight) AS mean
          FROM (SELECT number, unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS token FROM texts)
          JOIN elements USING (token) GROUP BY ALL)
    GROUP BY ALL),
vectors AS (SELECT text, coalesce(mean, repeat([0], 768))::FLOAT[] AS vector FROM texts LEFT JOIN means USING (number))
SELECT id, v1.vector AS col1_embedding_vector, v2.vector AS col2_embedding_vector
FROM given LEFT JOIN vectors v1 ON v1.text = col1 LEFT JOIN vectors v2 ON v2.text = col2
"""


def embed_table_local_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with a user-supplied model, here one built from the word weights table."""
    model = WordWeightsModel(load(spark, data_dir, "model_weights"))
    return embed_table(spark, data_dir, model).select("id", *VECTORS)


def embed_table_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh through the CLI and return its report."""
    target_dir = Workspace(spark, "command").path
    arguments = [
        f"--read_from_table={table_path(data_dir, 'source_rows')}",
        "--write_to_table_prefix=enriched",
        f"--target_folder={target_dir}",
        f"--error_path={target_dir}/errors",
        "--read_batch_size=1000",
        "--write_batch_size=10000",
        *(f"--check={check.name}={check.condition}" for check in CHECKS),
    ]
    return cli.run(spark, cli.parse_arguments(arguments))


REFRESH_OUTCOMES_SQL = f"""
SELECT id, 'written' AS outcome, col1_embedding_vector, col2_embedding_vector FROM ({EMBEDDED_TABLE_SQL})
UNION ALL
SELECT id, 'rejected', NULL, NULL FROM source_rows WHERE employees < 0
"""


def embed_table_restart(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Stop a full refresh after its first step, resume it, and return the outcome for each id."""
    source_df = load(spark, data_dir, "source_rows")
    target = Workspace(spark, "resume").target()
    refresh_in_steps(source_df, target, EMBEDDING, steps, max_steps=1)
    refresh_in_steps(source_df, target, EMBEDDING, steps)

    written_df = target.table.read().select(
        "id", lit("written").alias("outcome"), *VECTORS
    )
    rejected_df = target.errors.read(StructType([KEY])).select(
        inline("records"), lit("rejected").alias("outcome")
    )
    return written_df.unionByName(rejected_df, allowMissingColumns=True)


EMBEDDED_STAGED_ROWS_SQL = "SELECT * FROM " + embedded(
    f"SELECT id, col1, col2, employees FROM staged_rows WHERE {PASSES_CHECK}"
)


def embed_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the staging table, which has no primary key, preserving all duplicate rows."""
    target = Workspace(spark, "embed-keyless").target()
    refresh_table(load(spark, data_dir, "staged_rows"), target, EMBEDDING)
    return target.table.read().select(*SHORT_PROFILE.names, *VECTORS)


EMBEDDED_DOCUMENTS_SQL = "SELECT * FROM " + embedded(
    "SELECT * FROM documents", ("text", "source")
)


def embed_documents(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("text", "source")
) -> DataFrame:
    """Run a full refresh of a table with a different schema, embedding its long texts without chunking."""
    target = Workspace(spark, "embed-documents").target(checks=())
    refresh_table(load(spark, data_dir, "documents"), target, EmbeddingConfig(columns))
    return target.table.read()


EMBEDDED_SUMMARIES_SQL = "SELECT * FROM " + embedded(
    """
    WITH wellformed AS (SELECT id, attrs FROM source_rows WHERE attrs IS NULL OR json_valid(attrs))
    SELECT wellformed.id, (SELECT if(member.type = 'VARCHAR', member.value ->> '$', NULL)
                           FROM json_each(attrs) member WHERE member.key = 'summary'
                           ORDER BY member.id DESC LIMIT 1) AS summary
    FROM wellformed
    """,
    ("summary",),
)


def embed_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary inside each row's ``attrs``, with its vector. Rows with malformed JSON go to error files."""
    target = Workspace(spark, "embed-json").target(checks=())
    df = extract_json_text(load(spark, data_dir, "source_rows"), "attrs", "summary")
    refresh_table(df, target, EmbeddingConfig(["summary"]))
    return target.table.read().select("id", "summary", "summary_embedding_vector")


def embed_export_files(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Parse raw JSON Lines exports against a schema and embed the records. Malformed lines go to error files.

    Lines are read from the files at ``export_path`` if given, otherwise from the ``export_lines`` table.
    Lines read from files have no ``line_id``.
    """
    lines_df = (
        read_export_files(spark, export_path)
        if export_path
        else load(spark, data_dir, "export_lines")
    )
    target = Workspace(spark, "embed-exports").target(checks=())
    embed_exports(lines_df, SHORT_PROFILE, target, EMBEDDING)
    return target.table.read().drop("file_name")


ATTACHED_VECTORS_SQL = f"""
WITH latest AS (
    SELECT * FROM {PARSED_VECTOR_TEXTS} WHERE embedding IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, source_column ORDER BY text_id DESC) = 1)
SELECT s.id, col1, col2, v1.text_id AS col1_text_id, v2.text_id AS col2_text_id,
       v1.embedding AS col1_embedding_vector, v2.embedding AS col2_embedding_vector
FROM source_rows s
LEFT JOIN latest v1 ON v1.id = s.id AND v1.source_column = 'col1' AND {has_text("col1")}
LEFT JOIN latest v2 ON v2.id = s.id AND v2.source_column = 'col2' AND {has_text("col2")}
"""


def attach_imported_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a target without a model by joining each source row to its latest valid vectors imported from text."""
    target = Workspace(spark, "attach").target(checks=())
    attach_vectors(
        load(spark, data_dir, "source_rows"),
        load(spark, data_dir, "vector_texts"),
        target,
        EMBEDDING,
        "id",
    )
    return target.table.read().select(
        "id", "col1", "col2", "col1_text_id", "col2_text_id", *VECTORS
    )


TEXT_STORE_SQL = f"""
WITH uses AS (SELECT unnest([col1, col2]) AS text_value FROM source_rows)
SELECT text_value, uses, embedding
FROM (SELECT text_value, count(*) AS uses FROM uses GROUP BY ALL)
JOIN {text_vectors("SELECT text_value FROM uses")} USING (text_value)
"""


def embed_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text store with one vector and an occurrence count for each distinct source text."""
    text_store = Workspace(spark, "text-store").table("texts")
    store_new_texts(load(spark, data_dir, "source_rows"), text_store, EMBEDDING)
    return text_store.read().select("text_value", "uses", "embedding")

"""An embedding cache keyed by text, so each distinct text is embedded only once across all rows and columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode
from pyspark.sql.types import StructType

from vecmill.functions.text import text_key
from vecmill.functions.vectors import vector_field
from vecmill.operators.embedding import EmbeddingConfig, require_text_columns
from vecmill.operators.keys import filter_by_batch_keys
from vecmill.sources.table import BATCH_SIZE, Table


def text_store_schema(embedding: EmbeddingConfig) -> StructType:
    """Return the store's schema: text, compact lookup key, occurrence count in the load that added it, and vector."""
    schema = (
        StructType()
        .add("text_value", "string")
        .add("text_key", "binary")
        .add("uses", "long")
    )
    return schema.add(vector_field("embedding", embedding.dim))


def store_new_texts(df: DataFrame, store: Table, embedding: EmbeddingConfig) -> None:
    """Embed and append each distinct text that is not yet in the store, creating the store if needed.

    Texts are partially aggregated before the shuffle, so frequent ones cause no skew, and only the store's key
    column is read. The call is idempotent.
    """
    require_text_columns(df.schema, embedding.columns)
    version = store.current().with_columns(text_store_schema(embedding))
    texts = df.select(
        explode(array(*map(embedding.text, embedding.columns))).alias("text_value")
    )
    key = text_key(col("text_value"))
    new_texts = (
        texts.dropna()
        .groupBy("text_value")
        .agg(count("*").alias("uses"))
        .withColumn("text_key", key)
    )
    if version.paths:
        stored_keys = store.read(version).select("text_key")
        batch_keys = texts.select(key.alias("text_key"))
        matched_keys = filter_by_batch_keys(
            stored_keys, batch_keys, "text_key", df.count() * len(embedding.columns)
        )
        new_texts = new_texts.join(matched_keys, "text_key", "left_anti")
    embedded_df = embedding.model.embed(new_texts, {"embedding": col("text_value")})
    store.publish(version.with_rows(store.write(embedded_df, BATCH_SIZE)))

"""Export a table as numbered pages, for consumers that read fixed-size batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from vecmill.functions.names import named
from vecmill.operators.paging import Paginator
from vecmill.sources.files import write_parquet


def export_in_pages(
    df: DataFrame, key: str, text_columns: Sequence[str], page_size: int, path: str
) -> DataFrame:
    """Write all rows with their ``page_index``, ordered by ``key``, to ``<path>/pages``. Return the manifest.

    The manifest is computed from the written pages and saved last, to ``<path>/manifest``, so it also serves as a
    completion marker. Raises if an export already exists at the same path.
    """
    spark = df.sparkSession
    pages = Paginator(df, [key], page_size).all()
    write_parquet(pages, f"{path}/pages")

    char_count = sum(
        coalesce(length(named(name)), lit(0)).cast("long") for name in text_columns
    )
    manifest = (
        spark.read.schema(pages.schema)
        .parquet(f"{path}/pages")
        .groupBy("page_index")
        .agg(
            count("*").alias("row_count"),
            F.min(named(key)).alias(f"first_{key}"),
            F.max(named(key)).alias(f"last_{key}"),
            F.sum(lit(char_count)).alias("text_chars"),
        )
    )
    write_parquet(manifest, f"{path}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")

"""Streaming ingestion from Parquet landing directories."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vecmill.sources.files import Folder, write_parquet


def read_inbox_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive anywhere under ``path``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(str(path), recursiveFileLookup=True)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deliver_in_parts(df: DataFrame, path: str, parts: int) -> Iterator[int]:
    """Feed ``df`` into a stream's landing directory, one partition per iteration, for example to run a backfill.

    The rows are written once to a staging directory that the stream ignores, then moved in one partition at a time.
    """
    landing_dir = Folder(df.sparkSession, path)
    partitioned_df = df.withColumn(
        "_part", pmod(monotonically_increasing_id(), lit(parts))
    )
    write_parquet(partitioned_df, f"{landing_dir.path}/_waiting", split_by="_part")
    for part in range(parts):
        if landing_dir.exists(f"_waiting/_part={part}"):
            landing_dir.rename(f"_waiting/_part={part}", f"delivery-{part}")
        yield part

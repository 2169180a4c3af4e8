"""Spark session setup, default configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Optional tuning: job results do not depend on these settings, and no job modifies the session configuration.
DEFAULT_SPARK_CONF = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rows with vectors are copied element by element. This is about a third faster when batches fit in the CPU cache
    # and generated methods are small enough for early JIT compilation. Smaller stages still use whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "1000",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Concurrent writers for accepted and rejected rows let Spark skip the sort before a partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # After a backfill, a table references individual files. Cap parallelism to avoid one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the default configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName("vecmill")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vecmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that can be read without launching any tasks."""
    return spark.createDataFrame([], schema).limit(0)

"""Error files: one JSON document ``{"error_message": text, "records": [row]}`` per rejected row.

A job's documents are stored under ``<error_path>/<job_name>/``. Each write creates a directory of JSON Lines files
named ``errors-of-<step>-at-<time>.json``, because one file per row would overload the file system. The readers
also accept single-document files stored directly in a job's directory.
"""

import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.types import StructType

from vecmill.functions.json_text import LOSSLESS_JSON_OPTIONS
from vecmill.operators.error_documents import document_schema, to_error_documents
from vecmill.session import empty_dataframe
from vecmill.sources.files import Folder

_PART_FILE_PATTERN = "/part-[^/]*$"


def timestamped_job_name(prefix: str) -> str:
    """Return a unique run name ending in the start time (UTC), formatted as YYYY-MM-DD-HH-MM-SS."""
    return f"{prefix}-{uuid.uuid4().hex[:6]}-{datetime.now(UTC):%Y-%m-%d-%H-%M-%S}"


class ErrorLog:
    """Reads and writes the error files of one job. A resumed job must reuse its original name."""

    def __init__(self, spark: SparkSession, error_path: str, job_name: str):
        self.spark = spark
        self.job_name = job_name
        self.folder = Folder(spark, f"{error_path}/{job_name}")

    def write(self, rejected_df: DataFrame, step: str | None = None) -> None:
        """Write rejected rows atomically. Repeated writes for the same named ``step`` are skipped."""
        if step and self.folder.last_match(f"errors-of-{step}-at-*.json"):
            return
        attempt_id = uuid.uuid4().hex
        temp_dir = f"_drafts/{attempt_id}"
        step = step or attempt_id
        to_error_documents(rejected_df).write.options(**LOSSLESS_JSON_OPTIONS).json(
            f"{self.folder.path}/{temp_dir}"
        )
        self.folder.rename(
            temp_dir,
            f"errors-of-{step}-at-{datetime.now(UTC):%Y-%m-%d_%H-%M-%S-%f}.json",
        )

    def read(self, record_schema: StructType) -> DataFrame:
        """Read this job's error documents, with the fields of ``record_schema`` in their stored representation."""
        schema = document_schema(record_schema)
        if not self.folder.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.options(**LOSSLESS_JSON_OPTIONS).json(
            self.folder.path, schema, mode="FAILFAST", recursiveFileLookup=True
        )


def read_error_folder(
    spark: SparkSession, error_path: str, streaming: bool = False
) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for every document of every job under ``error_path``.

    Documents from JSON Lines files use their directory's path, which identifies the job and write time. With
    ``streaming``, the result is a stream of documents as they arrive. A zero-byte single-document file yields an
    empty string in batch mode only, because Spark skips such files when streaming.
    """
    is_part_file = col("_metadata.file_name").startswith("part-")

    def read_files(wholetext: bool) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        return reader.text(
            str(error_path), wholetext=wholetext, recursiveFileLookup=True
        )

    all_files_df = read_files(wholetext=True)
    single_docs_df = all_files_df.filter(~is_part_file).select(
        "_metadata.file_path", "value"
    )
    docs_df = single_docs_df.union(
        read_files(wholetext=False)
        .filter(is_part_file)
        .select("_metadata.file_path", "value")
    )
    if not streaming:
        docs_df = docs_df.union(_list_empty_files(all_files_df, str(error_path)))
    path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    return docs_df.select(
        regexp_replace(path, _PART_FILE_PATTERN, "").alias("file_path"),
        col("value").alias("file_text"),
    )


def _list_empty_files(scan_df: DataFrame, path: str) -> DataFrame:
    """Return the zero-byte single-document files that a scan lists but skips, with empty text. No file is opened."""
    spark = scan_df.sparkSession
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    paths_df = uris_df.filter(~col("uri").rlike(_PART_FILE_PATTERN)).select(
        regexp_replace("uri", r"\A(\w+):///", "$1:/")
    )
    non_empty_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return paths_df.subtract(non_empty_df).withColumn("value", lit(""))

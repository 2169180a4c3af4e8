"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from vecmill.arguments import require_positive


def from_uri(uri: str) -> str:
    """Convert a percent-encoded file URI, as reported by Spark, to the path format of ``Folder.path``."""
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' + parts.netloc if parts.netloc else ''}{unquote(parts.path)}"


def input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of the files that a DataFrame reads."""
    return sorted(map(from_uri, df.inputFiles()))


def write_parquet(
    df: DataFrame, path: str, batch_size: int | None = None, split_by: str | None = None
) -> None:
    """Write Parquet to a new directory, partitioned by ``split_by``, with at most ``batch_size`` rows per file."""
    if batch_size is not None:
        require_positive(batch_size=batch_size)
    # Dictionary encoding of vector elements saves little space after compression, and slows down writes and reads.
    vector_columns = [
        name for name, type_name in df.dtypes if type_name == "array<float>"
    ]
    encoding_options = {
        f"parquet.enable.dictionary#{name}.list.element": False
        for name in vector_columns
    }
    writer = df.write.options(maxRecordsPerFile=batch_size or 0, **encoding_options)
    writer.parquet(path, partitionBy=split_by, compression="zstd")


class Folder:
    """A directory on a Hadoop-compatible file system, which need not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, path: str) -> bool:
        """Return whether a fully qualified path is this directory or is under it."""
        return f"{path}/".startswith(f"{self.path}/")

    def create(self) -> None:
        self._system.mkdirs(self._entry(""))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._entry(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting. Raise FileExistsError if the destination already exists."""
        destination = self._entry(new_name)
        self._system.mkdirs(destination.getParent())
        if not self._system.exists(destination) and self._system.rename(
            self._entry(name), destination
        ):
            return
        if self._system.exists(destination):
            raise FileExistsError(f"{self.path}/{new_name}")
        raise OSError(f"could not rename {name} to {new_name} in {self.path}")

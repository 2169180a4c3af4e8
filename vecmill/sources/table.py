"""A versioned table: plain Parquet directories plus a small manifest that lists the current ones.

Overwriting Parquet in place loses the table if a job fails, and appending to it duplicates rows if a job is
retried. Jobs therefore write to new directories, invisible to readers, and commit them by creating one version file::

    <table>/data/<random>/...parquet
    <table>/versions/0000000007.json

Files are never modified or deleted. Readers keep the snapshot they started with, and the output of a failed job
is never visible. Updates are merge-on-read: they write only their new rows and their delete keys, which mask the
earlier rows until the table is compacted.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from vecmill.functions.names import named, quoted
from vecmill.operators.keys import broadcast_if_small
from vecmill.operators.rows import conform_to_schema, estimated_bytes
from vecmill.session import empty_dataframe
from vecmill.sources.catalog import replace_view
from vecmill.sources.files import Folder, from_uri, input_files, write_parquet
from vecmill.sources.versions import Layer, LoadId, Version

BATCH_SIZE = 10_000
# Update layers are merged into one when more than this many accumulate since the last compaction.
MAX_UPDATES = 16

_FILE_BYTES = 128 << 20


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version after this job read the table."""


class CompactionResult(NamedTuple):
    """The number of data files that a table referenced before and after compaction."""

    files_before: int
    files_after: int


class Table:
    """A table stored in one directory. Supports a single writer; a concurrent writer fails on commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest version; its number is 0 if the table does not exist yet."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        step = 1
        while step:
            if self.folder.exists(_version_file(self._newest_seen + step)):
                self._newest_seen, step = self._newest_seen + step, step * 2
            else:
                step //= 2
        if not self._newest_seen:
            return Version()
        return Version.from_json(
            self.folder.read_text(_version_file(self._newest_seen))
        )

    def existing(self) -> Version:
        """Return the latest version. Raise FileNotFoundError if the table does not exist."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at the given version, by default the latest."""
        version = version or self.existing()
        *earlier_dfs, last_df = [
            self.read_paths(layer.paths, version.schema) for layer in version.layers
        ]
        if not earlier_dfs:
            return last_df
        key_dfs = [
            self.read_paths(layer.hiding, version.key_schema)
            for layer in version.layers
        ]
        delete_keys_df = (
            _union_layers(key_dfs)
            .groupBy(named(version.key).alias("_key"))
            .agg(F.max("_layer").alias("_replaced_in"))
        )
        is_superseded = named(version.key).eqNullSafe(col("_key")) & (
            col("_layer") < col("_replaced_in")
        )
        live_df = _union_layers(earlier_dfs).join(
            broadcast_if_small(delete_keys_df, version.hiding_keys),
            is_superseded,
            "left_anti",
        )
        return live_df.drop("_layer").union(last_df)

    def read_tombstones(self, version: Version | None = None) -> DataFrame:
        """Return the key and sequence number of each delete in a merged table that no later change has superseded."""
        version = version or self.existing()
        key = version.key
        sequence_column = version.sequence
        deletes_df = self.read_paths(version.tombstones, version.schema)
        latest_deletes_df = deletes_df.groupBy(quoted(key)).agg(
            F.max(named(sequence_column)).alias(sequence_column)
        )
        live_df = self.read(version).filter(named(sequence_column).isNotNull())
        return latest_deletes_df.join(live_df.select(quoted(key)), key, "left_anti")

    def read_paths(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the output of individual writes, which may contain metadata columns that are not in the table schema."""
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def write(self, df: DataFrame, batch_size: int | None = None) -> list[str]:
        """Write uncommitted data files of at most ``batch_size`` rows each, and return the output paths."""
        path = f"{self.path}/data/{uuid.uuid4().hex}"
        write_parquet(df, path, batch_size)
        return [path]

    def write_split(
        self, df: DataFrame, condition: Column, batch_size: int | None = None
    ) -> tuple[list[str], list[str]]:
        """Like ``write``, but return (non-matching, matching) paths for ``condition``. ``df`` is evaluated once."""
        data_dir = f"data/{uuid.uuid4().hex}"
        write_parquet(
            df.withColumn("_apart", condition.eqNullSafe(True)),
            f"{self.path}/{data_dir}",
            batch_size,
            "_apart",
        )
        subdirs = (f"{data_dir}/_apart=false", f"{data_dir}/_apart=true")
        unmatched_paths, matched_paths = (
            [f"{self.path}/{subdir}"] if self.folder.exists(subdir) else []
            for subdir in subdirs
        )
        return unmatched_paths, matched_paths

    def take_out(
        self, version: Version, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> tuple[Version, DataFrame | None]:
        """Prepare a keyless copy-on-write update of the files that contain rows selected by ``filter_affected``.

        ``filter_affected`` receives the rows with a ``_file`` column. Return the version without the affected files,
        along with all live rows in those files, or None if no row is affected.
        """
        if not version.paths:
            return version, None
        df = self.read_paths(version.paths, version.schema).withColumn(
            "_file", col("_metadata.file_path")
        )
        affected_files = {
            from_uri(uri)
            for (uri,) in filter_affected(df).select("_file").distinct().collect()
        }
        if not affected_files:
            return version, None
        retained_layers, affected_layers = [], []
        for layer in version.layers:
            files = set(input_files(self.read_paths(layer.paths, version.schema)))
            retained_layers.append(
                layer._replace(paths=tuple(sorted(files - affected_files)))
                if files & affected_files
                else layer
            )
            affected_layers.append(
                layer._replace(paths=tuple(sorted(files & affected_files)))
            )
        return replace(version, layers=tuple(retained_layers)), self.read(
            replace(version, layers=tuple(affected_layers))
        )

    def hide_keys(
        self, version: Version, key: str, paths: Sequence[str], key_count: int
    ) -> Version:
        """Return a version that masks the rows whose ``key`` is among the at most ``key_count`` keys at ``paths``.

        Rows added afterwards are not masked. The files from the last compaction are neither read nor rewritten.
        """
        if version.key not in (None, key):
            raise ValueError(f"{self.path} is updated by {version.key}, not by {key}")
        if len(version.layers) > MAX_UPDATES:
            version = self._with_one_update(version)
        layers = (*version.layers, Layer(hiding=tuple(paths)))
        return replace(
            version, key=key, layers=layers, hiding_keys=version.hiding_keys + key_count
        )

    def publish(self, version: Version) -> None:
        """Commit ``version`` atomically. Raise ConcurrentWriteError if the table has changed since it was read."""
        version = replace(version, number=version.number + 1)
        try:
            self.folder.create_text(_version_file(version.number), version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job"
            ) from error
        if version.view:
            replace_view(self.spark, version)

    def share(self, view_name: str) -> None:
        """Register the table as the catalog view ``view_name``, which is refreshed after every commit.

        The view is plain SQL over Parquet, so its readers do not need this library. If a job fails between the
        commit and the refresh, the view shows the previous version until this method is called again.
        """
        version = self.existing()
        replace_view(self.spark, replace(version, view=view_name))
        if version.view != view_name:
            self.publish(replace(version, view=view_name))

    def adopt(self, path: str, schema: StructType | None = None) -> None:
        """Replace the table with existing, unpartitioned Parquet data, which is never copied or modified."""
        schema = (
            schema or self.spark.read.parquet(path, recursiveFileLookup=True).schema
        )
        self.publish(
            self.current().emptied(schema).with_rows([Folder(self.spark, path).path])
        )

    def recreate(self, schema: StructType) -> None:
        """Replace the table with an empty one."""
        self.publish(self.current().emptied(schema))

    def replace(self, df: DataFrame) -> None:
        """Replace the table with ``df``."""
        self.publish(self.current().emptied(df.schema).with_rows(self.write(df)))

    def compact(self) -> CompactionResult:
        """Rewrite the data and tombstones into a few large files, dropping rows superseded by updates.

        The history of applied loads is preserved, and readers see the previous version until the final atomic commit.
        """
        version = self.existing()
        compacted = self._with_tombstones_rewritten(version).rewritten(
            self._write_large_files(version)
        )
        self.publish(compacted)
        return CompactionResult(
            len(self._needed_files(version)), len(self._needed_files(compacted))
        )

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add any missing columns to the schema as nullable, without rewriting data files."""
        version = self.existing()
        evolved = version.with_columns(columns)
        if evolved != version:
            self.publish(evolved)

    def append(
        self, df: DataFrame, load_id: LoadId, batch_size: int = BATCH_SIZE
    ) -> None:
        """Append rows idempotently: each ``load_id`` is applied once, regardless of retries.

        Each batch becomes one file, and all batches of the load become visible atomically.
        """
        version = self.existing()
        if not version.has(load_id):
            self.publish(
                version.with_rows(
                    self.write(conform_to_schema(df, version.schema), batch_size),
                    load_id,
                )
            )

    def unused_files(self) -> list[str]:
        """List the data files that the latest version does not reference.

        They are safe to delete only while no job is using the table or waiting to be resumed.
        """
        version = self.existing()
        data_dirs = [f"{self.path}/data"] if self.folder.exists("data") else []
        live_files = self._needed_files(version)
        return [
            path
            for path in input_files(self.read_paths(data_dirs, version.schema))
            if path not in live_files
        ]

    def _needed_files(self, version: Version) -> set[str]:
        paths = {*version.paths, *version.hiding, *version.tombstones}
        return set(input_files(self.read_paths(sorted(paths), version.schema)))

    def _write_large_files(self, version: Version) -> list[str]:
        """Write a version's rows without a shuffle, producing about one file per 128 MiB of input.

        Spark coalesces partitions by count, not by size, so each large layer is coalesced separately and only
        small layers are grouped together.
        """
        sizes = [
            estimated_bytes(self.read_paths(layer.paths, version.schema))
            for layer in version.layers
        ]
        dfs, layer_group = [], []
        pending = sorted(
            (index for index, layer in enumerate(version.layers) if layer.paths),
            key=sizes.__getitem__,
        )
        while pending:
            layer_group.append(pending.pop())
            group_bytes = sum(sizes[index] for index in layer_group)
            if group_bytes >= _FILE_BYTES or not pending:
                dfs.append(
                    self.read(version.only_rows_of(layer_group)).coalesce(
                        group_bytes // _FILE_BYTES + 1
                    )
                )
                layer_group = []
        return self.write(
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, version.schema)
        )

    def _with_tombstones_rewritten(self, version: Version) -> Version:
        if not version.tombstones:
            return version
        return replace(
            version,
            tombstones=tuple(
                self.write(self.read_tombstones(version).hint("rebalance"))
            ),
        )

    def _with_one_update(self, version: Version) -> Version:
        """Merge the update layers into one, to bound the size of the version file and of the query plan for reads."""
        base_layer, *update_layers = version.layers
        key_paths = self.write(
            self.read_paths(version.hiding, version.key_schema).distinct()
        )
        data_paths = self._write_large_files(
            replace(version, layers=tuple(update_layers))
        )
        return replace(
            self._with_tombstones_rewritten(version),
            layers=(base_layer, Layer(tuple(data_paths), tuple(key_paths))),
            hiding_keys=self.read_paths(key_paths, version.key_schema).count(),
        )


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


def _union_layers(layer_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.withColumn("_layer", lit(index)) for index, df in enumerate(layer_dfs)],
    )

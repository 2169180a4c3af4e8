"""Batched database inserts that are safe to retry, resume or resubmit."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from vecmill.arguments import require_positive
from vecmill.operators.rules import REJECTION_COLUMN, screen
from vecmill.session import new_temp_path, materialize
from vecmill.sources.database.batches import BatchWriter, ledger_name, load_id
from vecmill.sources.database.connection import Database, from_wire, to_wire
from vecmill.sources.database.dialects import to_sql_literal
from vecmill.sources.files import write_parquet
from vecmill.sources.table import BATCH_SIZE

LOADS_TABLE = "vecmill_loads"

# The lower 33 bits of a monotonically increasing ID hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class DatabaseLoad:
    """A named load into one table. The name cannot be reused for a new load, even if the table is dropped.

    Rows are first staged as Parquet in the shared directory with ``_row`` and ``_batch`` IDs, and the staging path is
    recorded in the database. Every later attempt, in this process or another, therefore sees identical batches.
    """

    spark: SparkSession
    database: Database
    table: str
    name: str

    def __post_init__(self):
        self._writer(0).create_ledger()
        self.database.execute(
            f"CREATE TABLE IF NOT EXISTS {self._notes} (load_id VARCHAR(32) PRIMARY KEY, note TEXT)"
        )

    def note(self, key: str, value: object) -> None:
        """Store load metadata in the database as JSON. Each key can be written only once."""
        self.database.execute(
            f"INSERT INTO {self._notes} VALUES ({self._id(key)}, {to_sql_literal(json.dumps(value))})"
        )

    def noted(self, key: str) -> object | None:
        """Return the load metadata stored under ``key``, or None."""
        rows = self.database.fetch(
            f"SELECT note FROM {self._notes} WHERE load_id = {self._id(key)}"
        )
        return json.loads(rows[0][0]) if rows else None

    def stage(self, df: DataFrame, batch_size: int, waves: int = 1) -> None:
        """Stage rows round-robin across ``waves`` partitions, each split into batches. No-op if already staged."""
        require_positive(batch_size=batch_size, waves=waves)
        if self.noted("staged"):
            return
        offset = f"(_row & {_PARTITION_OFFSET_MASK})"
        batched_df = df.withColumn("_row", monotonically_increasing_id()).selectExpr(
            "*",
            f"_row - {offset} + {offset} div {waves * batch_size} AS _batch",
            f"int(_row % {waves}) AS _wave",
        )
        path = new_temp_path(self.spark, "load")
        write_parquet(batched_df, path, split_by="_wave")
        self.note("staged", {"path": path, "schema": batched_df.schema.jsonValue()})

    def rows(self, wave: int = 0) -> DataFrame:
        """Return the staged rows of a wave."""
        metadata = self.noted("staged")
        staged_df = self.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(metadata["path"])
        return staged_df.filter(col("_wave") == wave).drop("_wave")

    def unstored_rows(self, wave: int) -> DataFrame:
        """Return a wave's rows that are missing from the table: those in uncommitted batches and those rejected."""
        staged_df = self.rows(wave)
        committed = self._writer(wave).committed()
        if not committed:
            return staged_df
        ledger_df = self.spark.createDataFrame(
            list(committed.items()), "_batch long, _refused array<long>"
        )
        is_missing = col("_refused").isNull() | array_contains("_refused", col("_row"))
        return (
            staged_df.join(ledger_df, "_batch", "left")
            .filter(is_missing)
            .drop("_refused")
        )

    def insert(self, df: DataFrame, wave: int = 0) -> DataFrame:
        """Eagerly insert a wave's rows, including columns added since staging, and return the rejected rows.

        Upstream transformations run on all cores. A single shuffle then moves the rows to at most ``max_connections``
        writer tasks, and only there are vectors serialized to text. Already committed batches are not inserted again.
        """
        validated_df = screen(df, [])
        num_writers = min(
            self.database.max_connections, self.spark.sparkContext.defaultParallelism
        )
        schema = validated_df.drop("_row", "_batch").schema.toNullable()
        partition_id = expr(
            f"int(pmod(shiftright(_batch, 33) + (_batch & {_PARTITION_OFFSET_MASK}), {num_writers}))"
        )
        partitioned_df = validated_df.repartitionById(
            num_writers, partition_id
        ).sortWithinPartitions("_batch", "_row")
        wire_df = partitioned_df.select(*map(to_wire, schema), "_row", "_batch")
        rejected_df = wire_df.mapInArrow(
            self._writer(wave).write, wire_df.schema.toNullable()
        )
        return materialize(rejected_df).select(*map(from_wire, schema))

    @property
    def _notes(self) -> str:
        return ledger_name(self.database, self.table, LOADS_TABLE)

    def _id(self, key: str) -> str:
        return load_id(self.database, self.table, f"{self.name}/{key}")

    def _writer(self, wave: int) -> BatchWriter:
        return BatchWriter(self.database, self.table, f"{self.name}/{wave}")


def insert_in_batches(
    df: DataFrame,
    database: Database,
    table: str,
    batch_size: int = BATCH_SIZE,
    load_name: str | None = None,
) -> DataFrame:
    """Eagerly insert rows, one transaction per batch, and return the rejected rows with the database's error message.

    Rows already marked as rejected are returned without being sent. Vectors are sent as ``[x, y, ...]``. The table
    needs no key. Resubmitting a ``load_name`` resumes loading its original rows without creating duplicates.
    """
    load = DatabaseLoad(df.sparkSession, database, table, load_name or uuid.uuid4().hex)
    load.stage(df, batch_size)
    return load.insert(load.rows())


def copy_to_database(
    df: DataFrame, database: Database, table: str, key: str | None = None
) -> None:
    """Create a database table and load ``df`` into it. Raise ValueError if the database rejects any row."""
    database.create_table(table, df.schema, key)
    error_message = (
        insert_in_batches(df, database, table)
        .select(F.min(REJECTION_COLUMN))
        .first()[0]
    )
    if error_message:
        raise ValueError(
            f"{table} lacks rows that the database refused: {error_message}"
        )

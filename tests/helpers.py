"""Test utilities, reference implementations, and a model test double for recording inputs and injecting failures."""

import hashlib
import json
import re
import tracemalloc
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecmill.models import BatchModel, Encoder, HashingModel
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.sources.error_log import ErrorLog

DIM = 8
NAME_EMBEDDING = EmbeddingConfig(["name"], HashingModel(DIM))
ITEM_SCHEMA = "id long, name string, size int"
STORED_ITEM_SCHEMA = f"{ITEM_SCHEMA}, name_embedding_vector array<float>"


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings for actions run inside the block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_error_documents(error_log: ErrorLog) -> list[dict]:
    """Read a job's published error documents without using Spark."""
    files = Path(error_log.folder.path.removeprefix("file:")).glob(
        "errors-of-*/part-*.json"
    )
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def tokens(text: str) -> list[str]:
    return re.findall(r"[^ \t\r\n]+", text)


def hashed(text: str | None, dim: int = DIM) -> tuple[float, ...] | None:
    """Compute the expected ``HashingModel`` embedding for ``text``."""
    if text in (None, "", "None"):
        return None
    counts = np.zeros(dim)
    for token in tokens(text) or [""]:
        counts[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % dim] += 1
    return tuple((counts / np.linalg.norm(counts)).astype(np.float32).tolist())


def is_valid(vector: list | None, dim: int = 768) -> bool:
    return (
        vector is not None
        and len(vector) == dim
        and None not in vector
        and bool(np.isfinite(vector).all())
    )


def get_usable_vectors(
    rows: list[dict], key: str, column: str
) -> dict[int, np.ndarray]:
    """Return the valid, non-zero vectors indexed by key, in ascending key order."""
    rows = sorted(rows, key=lambda row: row[key])
    return {
        row[key]: np.array(row[column])
        for row in rows
        if is_valid(row[column]) and any(row[column])
    }


def cosine(left: np.ndarray, right: np.ndarray) -> float:
    return float(left @ right / np.linalg.norm(left) / np.linalg.norm(right))


@dataclass(frozen=True)
class RecordingModel(BatchModel):
    """A ``HashingModel`` wrapper that records inputs in ``folder`` and raises on batches containing ``fails_on``."""

    folder: Path
    fails_on: str | None = None
    fails_once: bool = False
    dim: int = DIM

    def load(self) -> Encoder:
        encode = HashingModel(self.dim).load()

        def record_and_encode(texts: pa.Array) -> np.ndarray:
            failure_marker = self.folder / "failed"
            if self.fails_on in texts.to_pylist() and not (
                self.fails_once and failure_marker.exists()
            ):
                failure_marker.touch()
                raise RuntimeError("the model is down")
            (self.folder / f"{uuid.uuid4().hex}.sent").write_text(
                json.dumps(texts.to_pylist())
            )
            return encode(texts)

        return record_and_encode

    def sent(self) -> list[str]:
        return sorted(
            text
            for file in self.folder.glob("*.sent")
            for text in json.loads(file.read_text())
        )

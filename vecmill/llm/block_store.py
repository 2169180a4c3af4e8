"""Join the tokens of a corpus with corpus-wide aggregates, shuffling only a few bytes per token.

One row per n-gram or min-hash would make the shuffle ten times as large as the text. Instead, documents are
checkpointed in blocks, and each block sends one lookup request per distinct key. Requests and responses are integer
records, and each shuffled row holds a compressed packet of them. A hot key that occurs in every document therefore
costs its task only one record per block.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, from_json, get, lit

from vecmill.llm.arrays import lengths_to_offsets, find_run_offsets
from vecmill.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    checkpoint_and_clean_shuffles,
    make_table_builder,
    text_slices,
)

_PACKET_DDL = "block long, packet binary, total long"
_PACKET_SCHEMA = pa.schema(
    {"block": pa.int64(), "packet": pa.binary(), "total": pa.int64()}
)
_MAX_REQUESTS_PER_BLOCK = 1 << 32
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning settings for a corpus. Neither setting affects results.

    A block holds ``block_bytes`` of text and sends to at most ``fan_out`` other blocks. If the corpus has more blocks
    than that, records are routed through multiple shuffles so that each row still holds enough of them to compress.
    """

    block_bytes: int = BLOCK_BYTES
    fan_out: int = 512

    def __post_init__(self):
        if self.block_bytes < 1 or self.fan_out < 2:
            raise ValueError("block_bytes must be at least 1, and fan_out at least 2")


class BlockStore:
    """Rows with ``doc_id`` and ``text``, checkpointed in numbered blocks that are each sorted by ``doc_id``.

    Records are stored as int64 matrices with one row per field. The first field is a non-negative key.
    """

    def __init__(self, rows: DataFrame, layout: BlockLayout):
        blocks_df = checkpoint_and_clean_shuffles(
            rows.mapInArrow(
                partial(_pack_blocks, block_bytes=layout.block_bytes),
                "task long, place long, rows binary",
            )
        )
        counts = dict(blocks_df.groupBy("task").count().collect())
        offsets = lengths_to_offsets(
            [counts.get(task, 0) for task in range(max(counts, default=0) + 1)]
        ).tolist()
        task_offset = get(
            from_json(lit(json.dumps(offsets)), "array<long>"), col("task").cast("int")
        )
        self._blocks = blocks_df.select(
            (task_offset + col("place")).alias("block"), "rows"
        )
        self._count = max(2, offsets[-1])
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(num_cores, self._count), math.ceil(self._count / _BLOCKS_PER_TASK)
        )
        num_hops = math.ceil(math.log(self._count, layout.fan_out))
        self._fan_out = next(
            size for size in range(2, self._count + 1) if size**num_hops >= self._count
        )
        self._spans = [self._fan_out**hop for hop in reversed(range(num_hops))]

    def look_up(
        self,
        request_fn: Callable[[pa.RecordBatch], np.ndarray],
        response_fn: Callable[
            [np.ndarray, np.ndarray], tuple[np.ndarray | slice, np.ndarray]
        ],
    ) -> DataFrame:
        """Run a distributed lookup and return response packets keyed by the requesting ``block``.

        ``request_fn`` builds a block's requests, whose keys should be uniformly distributed. ``response_fn`` receives
        all requests in a key range and their source block ids, and returns a selector for the requests it answers
        along with the responses. A packet's ``total`` is the sum of the last field of its responses. Decode the
        packets with ``unpack_responses``.
        """
        key_route = _Route(2**63 // self._count + 1, self._fan_out, self._spans)
        block_route = _Route(_MAX_REQUESTS_PER_BLOCK, self._fan_out, self._spans)

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    requests = request_fn(_unpack_block(rows))
                    request_ids = block * _MAX_REQUESTS_PER_BLOCK + np.arange(
                        requests.shape[1]
                    )
                    yield from key_route.send(
                        np.vstack((requests[0], request_ids, requests[1:])), block
                    ).to_batches()

        def send_responses(packets: pa.Table) -> pa.Table:
            records = unpack_records(packets)
            selector, responses = response_fn(
                np.delete(records, 1, axis=0), records[1] // _MAX_REQUESTS_PER_BLOCK
            )
            return block_route.send(
                np.vstack((records[1][selector], responses)),
                packets["block"][0].as_py(),
            )

        requests_df = self._deliver(
            self._blocks.mapInArrow(send_requests, _PACKET_DDL), key_route
        )
        return self._deliver(
            self._by_block(requests_df).applyInArrow(send_responses, _PACKET_DDL),
            block_route,
        )

    def combine(
        self,
        rows: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup on ``block`` and call ``func`` with each block's id, its documents and the matching ``rows``."""
        build_table = make_table_builder(schema)

        def process_block(block: pa.Table, matched_rows: pa.Table) -> pa.Table:
            return build_table(
                func(
                    block["block"][0].as_py(),
                    _unpack_block(block["rows"][0]),
                    matched_rows,
                )
            )

        return (
            self._by_block(self._blocks)
            .cogroup(self._by_block(rows))
            .applyInArrow(process_block, schema)
        )

    def _deliver(self, packets: DataFrame, route: "_Route") -> DataFrame:
        for hop in range(1, len(route.spans)):
            packets = self._by_block(packets).applyInArrow(
                route.relay(hop), _PACKET_DDL
            )
        return packets

    def _by_block(self, rows: DataFrame) -> GroupedData:
        """Group by block, partitioning round-robin so each task gets a small, even share at any corpus size."""
        keyed_df = rows.withColumn("block", col("block").cast("int"))
        return keyed_df.repartitionById(self._tasks, "block").groupBy("block")


def unpack_responses(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's packets into request indices and their responses. ``packets`` must not be empty."""
    records = unpack_records(packets)
    return records[0] % _MAX_REQUESTS_PER_BLOCK, records[1:]


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to non-negative record keys."""
    return (hashes >> 1).view(np.int64)


@dataclass(frozen=True)
class _Route:
    """Routes each record to group ``key // width``. Each hop narrows its location to ``spans[hop]`` groups."""

    width: int
    fan_out: int
    spans: list[int]

    def send(self, records: np.ndarray, sender: int, hop: int = 0) -> pa.Table:
        span = self.spans[hop]
        compressor = zstandard.ZstdCompressor(level=1)
        records = records.take(np.argsort(records[0], kind="stable"), axis=1)
        groups = records[0] // self.width // span * span + sender // self.fan_out % span
        runs = find_run_offsets(groups)
        packets = [
            pack_records(records[:, start:end], compressor)
            for start, end in zip(runs, runs[1:])
        ]
        return pa.table(
            [groups[runs[:-1]], packets, np.add.reduceat(records[-1], runs[:-1])],
            schema=_PACKET_SCHEMA,
        )

    def relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward_packets(packets: pa.Table) -> pa.Table:
            return self.send(unpack_records(packets), packets["block"][0].as_py(), hop)

        return forward_packets


def pack_records(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records after delta-encoding the ascending fields and splitting all values into byte planes."""
    deltas = np.diff(records, prepend=0)
    is_ascending = deltas.min(axis=1) >= 0
    deltas[~is_ascending] = records[~is_ascending]
    planes = (
        np.ascontiguousarray(deltas)
        .view(np.uint8)
        .reshape(len(records), -1, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(records), *is_ascending.tolist()]) + compressor.compress(
        np.ascontiguousarray(planes)
    )


def unpack_records(packets: pa.Table) -> np.ndarray:
    """Decode and concatenate the records in the ``packet`` column. ``packets`` must not be empty."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    for packet in packets["packet"].to_pylist():
        is_ascending = np.frombuffer(packet, bool, count=packet[0], offset=1)
        planes = np.frombuffer(
            decompressor.decompress(packet[1 + packet[0] :]), np.uint8
        ).reshape(packet[0], 8, -1)
        records = np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[
            :, :, 0
        ]
        records[is_ascending] = records[is_ascending].cumsum(axis=1)
        chunks.append(records)
    return np.hstack(chunks)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    blocks = (
        batch[block_slice]
        for batch in batches
        for block_slice in text_slices(batch["text"], block_bytes)
    )
    for index, block in enumerate(blocks):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block.sort_by("doc_id"))
        yield pa.record_batch(
            {
                "task": [partition_id],
                "place": [index],
                "rows": [sink.getvalue().to_pybytes()],
            }
        )


def _unpack_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()

"""An embedding model backed by a table of word vectors."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from vecmill.functions.matrices import from_matrix, to_matrix
from vecmill.functions.names import named
from vecmill.functions.vectors import DIM, VECTOR, is_valid
from vecmill.models.base import BatchModel, Encoder, TextModel
from vecmill.models.tokens import split_tokens, token_list
from vecmill.operators.vector_sums import mean_vectors
from vecmill.session import materialize

MAX_BROADCAST_BYTES = 256 << 20
SHARD_BYTES = 128 << 20
BLOCK_ROWS = 4096


class WordWeightsModel(TextModel):
    """Embeds a text as the mean vector of its in-vocabulary tokens, or as a zero vector if it has none.

    ``weights`` has one row per ``token`` with its ``weights``. Invalid entries are ignored, but a model
    whose entries all differ from ``dim`` in length is rejected. A model of up to ``max_broadcast_bytes``
    is broadcast to the executors to avoid a shuffle.

    A larger model is sharded, and the rows are grouped into blocks. Each block receives the weights it needs from each
    shard once and aggregates them locally, so a frequent token's vector is shuffled only once per block.
    """

    def __init__(
        self,
        weights: DataFrame,
        dim: int = DIM,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        stats = weights.agg(
            count("weights").alias("entries"),
            count_if(size("weights") == dim).alias("fitting"),
            F.sum(octet_length("token") + 4 * dim).alias("bytes"),
            bit_xor(xxhash64("token", "weights")).alias("checksum"),
        ).first()
        if stats.entries and not stats.fitting:
            raise ValueError(
                f"the target needs vectors of {dim} elements, and the model has none of that length"
            )
        self.dim = dim
        self._checksum = stats.checksum
        self._shards = (stats.bytes or 0) // SHARD_BYTES + 1
        self._weights = weights.filter(
            col("token").isNotNull() & is_valid(col("weights"), dim)
        )
        self._in_memory = None
        if (stats.bytes or 0) <= max_broadcast_bytes:
            table = self._weights.select("token", col("weights").cast(VECTOR)).toArrow()
            self._in_memory = _InMemoryWeights(
                weights.sparkSession.sparkContext.broadcast(table), dim
            )

    @property
    def identity(self) -> str:
        return f"{super().identity} {self._checksum}"

    def embed(
        self, rows: DataFrame, texts: Mapping[str, Column], max_rows: int | None = None
    ) -> DataFrame:
        if self._in_memory is not None:
            return self._in_memory.embed(rows, texts, max_rows)
        return self._embed_in_shards(rows, texts)

    def _embed_in_shards(
        self, rows: DataFrame, texts: Mapping[str, Column]
    ) -> DataFrame:
        indexed = materialize(
            rows.withColumns({**texts, "_row": monotonically_increasing_id()})
        )
        tokens = (
            indexed.select(
                "_row", posexplode(array(*map(named, texts))).alias("slot", "text")
            )
            .select("_row", "slot", explode(token_list(col("text"))).alias("token"))
            .withColumn("block", expr(f"_row div {BLOCK_ROWS}"))
            .withColumn("shard", pmod(xxhash64("token"), lit(self._shards)))
        )
        block_weights = (
            tokens.select("block", "shard", "token")
            .distinct()
            .join(self._weights.hint("merge"), "token")
        )
        entries = block_weights.selectExpr(
            "block AS wanted_by", "shard AS held_in", "token AS word", "weights"
        )
        partial_means = (
            tokens.groupBy("block", "shard")
            .cogroup(entries.groupBy("wanted_by", "held_in"))
            .applyInArrow(
                _average_shard, "_row long, slot int, known long, weights array<double>"
            )
        )
        means = (
            mean_vectors(partial_means, ["_row", "slot"], "weights", size=col("known"))
            .groupBy("_row")
            .agg(
                map_from_entries(
                    collect_list(struct("slot", col("mean").cast(VECTOR)))
                ).alias("_means")
            )
        )
        zeros = array_repeat(lit(0).cast("float"), self.dim)
        vectors = {
            name: when(named(name).isNotNull(), coalesce(col("_means")[slot], zeros))
            for slot, name in enumerate(texts)
        }
        return (
            indexed.join(means.hint("merge"), "_row", "left")
            .withColumns(vectors)
            .drop("_row", "_means")
        )


@dataclass(frozen=True)
class _InMemoryWeights(BatchModel):
    table: Broadcast
    dim: int = DIM

    def load(self) -> Encoder:
        vocabulary = self.table.value["token"].combine_chunks()
        weights = to_matrix(self.table.value["weights"])

        def encode(texts: pa.Array) -> np.ndarray:
            return _average_weights(
                *split_tokens(texts), len(texts), vocabulary, weights
            )[1]

        return encode


def _average_shard(tokens: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the count and mean vector of the tokens found in a shard, for each text in a block that has any."""
    tokens = tokens.sort_by([("_row", "ascending"), ("slot", "ascending")])
    is_first = (np.diff(tokens["_row"], prepend=-1) != 0) | (
        np.diff(tokens["slot"], prepend=-1) != 0
    )
    ids = tokens.select(["_row", "slot"]).filter(is_first)
    weights = to_matrix(entries["weights"])
    counts, means = _average_weights(
        is_first.cumsum() - 1, tokens["token"], len(ids), entries["word"], weights
    )
    return pa.table(
        [*ids.columns, counts, from_matrix(means)], ["_row", "slot", "known", "weights"]
    ).filter(counts > 0)


def _average_weights(
    text_ids: np.ndarray,
    tokens: pa.Array,
    num_texts: int,
    vocabulary: pa.Array,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and mean vector of each text's in-vocabulary tokens, or zeros if it has none."""
    token_ids = pc.index_in(tokens, value_set=vocabulary).fill_null(-1).to_numpy()
    in_vocab = token_ids >= 0
    in_vocab_counts = np.bincount(text_ids[in_vocab], minlength=num_texts)
    pairs, counts = np.unique(
        text_ids[in_vocab] * len(vocabulary) + token_ids[in_vocab], return_counts=True
    )
    text_ids, token_ids = np.divmod(pairs, len(vocabulary))
    offsets = np.searchsorted(text_ids, np.arange(num_texts + 1))

    sums = np.zeros((num_texts, weights.shape[1]))
    for row in np.flatnonzero(in_vocab_counts):
        row_slice = slice(offsets[row], offsets[row + 1])
        sums[row] = counts[row_slice] @ weights[token_ids[row_slice]]
    return in_vocab_counts, sums / np.maximum(in_vocab_counts, 1)[:, None]

"""Exact search by cosine similarity.

*Queries* have a ``query_id``, a ``vector`` and the integer ``groups`` they may search. *Candidates* have a ``vector``
and a ``group``; their other columns are labels, which identify a candidate, break ties in column order and are
returned with each hit. Without ``groups`` and ``group``, every query searches all candidates.

The cross join is never materialized. Tasks multiply blocks of vectors and emit only each query's top hits.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from vecmill.functions.matrices import iter_tile_slices, to_list_array, to_matrix
from vecmill.functions.names import named, quoted, vector_column
from vecmill.functions.similarity import MAX_HITS_PER_BATCH, QueryBatch
from vecmill.functions.text import null_if_missing
from vecmill.functions.vectors import DIM, is_usable
from vecmill.models import BatchModel, Encoder
from vecmill.operators.embedding import EmbeddingConfig
from vecmill.operators.keys import broadcast_if_small, deduplicate_by_key
from vecmill.operators.rows import unpivot_columns, repartition_for_parallelism
from vecmill.session import materialize

MAX_BROADCAST_QUERIES = 16_384
MAX_BROADCAST_CANDIDATES = 4_096
MAX_BROADCAST_TEXT_BYTES = 64 << 20
BLOCK_ROWS = 16_384


def _load_vector_encoder() -> Encoder:
    return to_matrix


def select_usable_vectors(
    df: DataFrame, key: str, column: str, *extra_columns: str, dim: int = DIM
) -> DataFrame:
    """Return the rows whose vector can be compared, with the key as ``id`` and the vector as ``vector``."""
    vectors = df.select(
        named(key).alias("id"),
        named(column).alias("vector"),
        *map(quoted, extra_columns),
    )
    return vectors.where(is_usable(col("vector"), dim))


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    load_encoder: Callable[[], Encoder] = _load_vector_encoder,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``query_id``, ``hit_rank``, the labels and ``cosine``.

    Duplicate candidates count once. Small query sets are broadcast; larger ones use a sharded block join.
    If ``load_encoder`` is a model's ``load``, the ``vector`` columns hold text, which is embedded in the
    same task that scores it.
    """
    if "group" not in candidates.columns:
        queries = queries.withColumn("groups", lit([0]))
        candidates = candidates.withColumn("group", lit(0))
    queries = queries.select("query_id", "vector", "groups")
    if _can_broadcast_queries(queries, max_broadcast_queries):
        return match_broadcast(queries.toArrow(), candidates, k, load_encoder)
    return match_sharded(
        queries,
        deduplicate_by_key(candidates, "group", *_label_columns(candidates)),
        k,
        load_encoder,
        block_rows,
    )


def top_matches_in_group(
    queries: DataFrame,
    corpus: DataFrame,
    embedding: EmbeddingConfig,
    key: str,
    group: str,
    k: int,
) -> DataFrame:
    """Search only the rows in each query's integer ``group``, scoring each row by its closest vector.

    ``source_column`` names that vector's text column, with ties broken by column order. A null group matches nothing.
    """
    columns = list(embedding.columns)
    vectors = unpivot_columns(
        corpus,
        columns,
        lambda name: {"vector": named(vector_column(name))},
        keep=[key, group],
    )
    candidates = select_usable_vectors(
        vectors, key, "vector", "source_column", group, dim=embedding.dim
    )
    scoped_queries = queries.where(named(group).isNotNull()).withColumn(
        "groups", array(named(group))
    )
    # Over-fetch, since all vectors of each top-k row may outrank the next row's best vector.
    hits = top_matches(
        scoped_queries, candidates.withColumnRenamed(group, "group"), k * len(columns)
    )
    sort_key = struct("cosine", -array_position(lit(columns), col("source_column")))
    best_per_row = hits.groupBy("query_id", "id").agg(
        max_by("source_column", sort_key).alias("source_column"),
        F.max("cosine").alias("cosine"),
    )
    return rank_hits(best_per_row, ["id", "source_column"], k)


def top_text_matches(
    queries: DataFrame, corpus: DataFrame, model: BatchModel, k: int
) -> DataFrame:
    """Search by ``text``, embedding both sides with the same model. Hits with a cosine of 0 or less are dropped."""

    def prepare_text(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("vector", null_if_missing(col("text")))
            .drop("text")
            .where("vector IS NOT NULL")
        )

    return top_matches(
        prepare_text(queries),
        repartition_for_parallelism(prepare_text(corpus)),
        k,
        model.load,
    ).where("cosine > 0")


def with_nearest(
    df: DataFrame,
    candidates: DataFrame,
    k: int,
    max_broadcast_candidates: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Add a ``nearest`` column with the labels and ``cosine`` of each row's ``k`` nearest candidates, best first.

    Each row needs a unique ``id``, a ``vector`` and ``groups`` containing at least one candidate. Small candidate sets
    are broadcast; larger ones use a sharded block join. Both paths share the same scoring and tie-breaking code.
    """
    labels = _label_columns(candidates)
    if candidates.count() > max_broadcast_candidates:
        hits = match_sharded(
            df.select(col("id").alias("query_id"), "vector", "groups"), candidates, k
        )
        ranked_hits = collect_list(
            struct("hit_rank", struct(*map(quoted, labels), "cosine").alias("hit"))
        )
        nearest_by_id = hits.groupBy(col("query_id").alias("id")).agg(
            sort_array(ranked_hits)["hit"].alias("nearest")
        )
        return df.join(nearest_by_id, "id")

    candidate_table = candidates.toArrow()
    hit_type = (
        StructType([candidates.schema[name] for name in labels])
        .add("cosine", "double")
        .toNullable()
    )

    def build_hit_lists(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        query_batch = QueryBatch(
            pa.table({"query_id": np.arange(len(vectors)), "groups": groups}),
            to_matrix(vectors),
        )
        hits = query_batch.best_hits(
            candidate_table, to_matrix(candidate_table["vector"]), labels, k
        )
        fields = [hits[name].combine_chunks() for name in hit_type.names]
        counts = np.bincount(hits["query_id"].to_numpy(), minlength=len(vectors))
        return to_list_array(pa.StructArray.from_arrays(fields, hit_type.names), counts)

    @arrow_udf(ArrayType(hit_type))
    def nearest(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        tiles = iter_tile_slices(
            len(vectors), min(k, len(candidate_table)), MAX_HITS_PER_BATCH
        )
        return pa.concat_arrays(
            [build_hit_lists(vectors[tile], groups[tile]) for tile in tiles]
        )

    return df.withColumn("nearest", nearest("vector", "groups"))


def match_broadcast(
    queries: pa.Table,
    candidates: DataFrame,
    k: int,
    load_encoder: Callable[[], Encoder] = _load_vector_encoder,
) -> DataFrame:
    """Broadcast a query set known to be small and scan only the requested groups. No vectors are shuffled."""
    labels = _label_columns(candidates)
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder()
        query_batch = QueryBatch(
            broadcast_queries.value,
            encode(broadcast_queries.value["vector"].combine_chunks()),
        )
        for batch in batches:
            yield from query_batch.best_hits(
                pa.table(batch), encode(batch["vector"]), labels, k
            ).to_batches()

    groups = pc.unique(pc.list_flatten(queries["groups"])).to_pylist()
    filtered_candidates = candidates.where(
        f"`group` IN ({', '.join(f'{group:d}' for group in groups)})"
        if groups
        else "false"
    )
    hits = filtered_candidates.mapInArrow(
        match, _hit_schema(from_arrow_type(queries["query_id"].type), candidates)
    )
    return rank_hits(
        hits.groupBy("query_id", *map(quoted, labels)).agg(
            F.max("cosine").alias("cosine")
        ),
        labels,
        k,
    )


def match_sharded(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    load_encoder: Callable[[], Encoder] = _load_vector_encoder,
    block_rows: int = BLOCK_ROWS,
    groups_per_shard: int = 1,
) -> DataFrame:
    """Match any number of queries against candidates that are already deduplicated.

    Consecutive groups form a shard, and a query is routed to it once regardless of how many of its groups it searches.
    Both sides of a shard are split into blocks of about ``block_rows``, and each pair of query and candidate blocks is
    scored independently. A large group therefore needs more tasks, not more memory, and the search stays exhaustive.
    """
    labels = _label_columns(candidates)
    shard_expr = f"`group` div {groups_per_shard:d}"
    query_shards_expr = (
        f"explode(array_distinct(transform(groups, `group` -> {shard_expr}))) AS shard"
    )
    sharded_queries = queries.selectExpr(
        "struct(query_id, vector, groups) AS row",
        "xxhash64(query_id) AS hash",
        query_shards_expr,
    )
    sharded_candidates = candidates.select(
        struct("*").alias("row"),
        xxhash64(*map(quoted, labels)).alias("hash"),
        expr(shard_expr).alias("shard"),
    )
    block_counts = (
        sharded_queries.select("shard", lit(True).alias("asks"))
        .union(sharded_candidates.select("shard", lit(False)))
        .groupBy("shard")
        .agg(
            ceil(count_if("asks") / block_rows).alias("query_blocks"),
            ceil(count_if(~col("asks")) / block_rows).alias("candidate_blocks"),
        )
    )
    active_shards = broadcast_if_small(
        materialize(block_counts.where("query_blocks > 0 AND candidate_blocks > 0"))
    )

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_expr = f"pmod(hash, {side}_blocks) AS {side}_block"
        other_blocks_expr = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        replicated = df.join(active_shards, "shard").selectExpr(
            "row", "shard", block_expr, other_blocks_expr
        )
        return replicated.groupBy("shard", "query_block", "candidate_block")

    def match(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        encode = load_encoder()
        query_batches = _encode_batches(query_block, encode)
        candidate_batches = _encode_batches(candidate_block, encode)
        return pa.concat_tables(
            QueryBatch(*q).best_hits(*c, labels, k)
            for q in query_batches
            for c in candidate_batches
        )

    hits = (
        group_by_block_pair(sharded_queries, "query", "candidate")
        .cogroup(group_by_block_pair(sharded_candidates, "candidate", "query"))
        .applyInArrow(
            match, _hit_schema(queries.schema["query_id"].dataType, candidates)
        )
    )
    return rank_hits(hits, labels, k)


def rank_hits(hits: DataFrame, labels: Sequence[str], k: int) -> DataFrame:
    """Rank each query's hits and keep the top ``k``. Spark applies the limit in every task before the shuffle."""
    quoted_labels = list(map(quoted, labels))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("cosine"), *quoted_labels)
    )
    return hits.select(
        "query_id", rank.alias("hit_rank"), *quoted_labels, "cosine"
    ).where(f"hit_rank <= {k:d}")


def _encode_batches(
    block: pa.Table, encode: Encoder
) -> list[tuple[pa.Table, np.ndarray]]:
    """Return each Arrow batch in a block with its matrix. Concatenating the batches would copy every vector."""
    batches = block["row"].chunks or [block["row"].combine_chunks()]
    return [
        (pa.Table.from_struct_array(batch), encode(batch.field("vector")))
        for batch in batches
    ]


def _can_broadcast_queries(queries: DataFrame, max_queries: int) -> bool:
    """Check the broadcast limits. Row count is enough for fixed-size vectors; text also needs a byte-size check."""
    is_text = isinstance(queries.schema["vector"].dataType, StringType)
    sizes = queries.select(
        (octet_length("vector") if is_text else lit(0)).alias("bytes")
    )
    count, text_bytes = (
        sizes.limit(max_queries + 1).agg(F.count("*"), F.sum("bytes")).first()
    )
    return count <= max_queries and (text_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES


def _label_columns(candidates: DataFrame) -> list[str]:
    return [name for name in candidates.columns if name not in ("vector", "group")]


def _hit_schema(query_id_type: DataType, candidates: DataFrame) -> StructType:
    label_fields = [candidates.schema[name] for name in _label_columns(candidates)]
    return (
        StructType([*label_fields, StructField("query_id", query_id_type)])
        .add("cosine", "double")
        .toNullable()
    )

"""Find the nearest neighbours of every row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from vecmill.functions.vectors import vector_key
from vecmill.operators.cells import FAN_OUT, TRIAL_SEARCHES, fit_cells
from vecmill.operators.keys import deduplicate_by_key, salted_left_join
from vecmill.operators.search import BLOCK_ROWS, match_sharded
from vecmill.session import materialize

_MIN_SHARDS = 32


def find_related(
    vectors: DataFrame,
    k: int,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    fan_out: int = FAN_OUT,
    trials: int = TRIAL_SEARCHES,
) -> DataFrame:
    """Return ``hit_rank``, ``related_id`` and the exact ``cosine`` of ``k`` neighbours for each ``id`` and ``vector``.

    The search is approximate and is calibrated to the target ``recall`` on a sample of ``trials`` vectors.
    Duplicate rows count once. Identical vectors, such as those of boilerplate text, are deduplicated on both sides
    of the search, so they add no comparisons.
    """
    keyed = vectors.select(
        "id", "vector", vector_key(col("vector")).alias("vector_key")
    )
    id_mapping = materialize(keyed.select("vector_key", "id").distinct())
    unique_vectors = materialize(
        deduplicate_by_key(keyed.select(col("vector_key").alias("id"), "vector"), "id")
    )
    # Fetch k + 1 hits because each row matches itself.
    top_hits = _expand_to_top_k_rows(
        _find_similar_vectors(
            unique_vectors, k + 1, recall, block_rows, fan_out, trials
        ),
        id_mapping,
        k + 1,
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda hit: hit["related_id"] != col("id")), 1, k
    )
    return (
        salted_left_join(id_mapping, top_hits, "vector_key", spread_by="id")
        .select("id", posexplode(neighbours).alias("place", "hit"))
        .select(
            "id", (col("place") + 1).alias("hit_rank"), "hit.related_id", "hit.cosine"
        )
    )


def _find_similar_vectors(
    unique_vectors: DataFrame,
    k: int,
    recall: float,
    block_rows: int,
    fan_out: int,
    trials: int,
) -> DataFrame:
    """Find each vector's approximate nearest neighbours by probing its closest cells."""
    cells, assigned = fit_cells(unique_vectors, fan_out)
    routed = materialize(
        cells.calibrated(assigned, k - 1, recall, trials).with_groups(unique_vectors, k)
    )
    # A vector's closest cells are usually in the same shard, so large shards reduce replication in the shuffle.
    cells_per_shard = max(
        cells.levels[-1].count // max(2 * assigned.count() // block_rows, _MIN_SHARDS),
        1,
    )
    return match_sharded(
        routed.withColumnRenamed("id", "query_id"),
        assigned.withColumnRenamed("cell", "group"),
        k,
        block_rows=block_rows,
        groups_per_shard=cells_per_shard * cells.numbers_per_cell(),
    )


def _expand_to_top_k_rows(
    vector_hits: DataFrame, id_mapping: DataFrame, k: int
) -> DataFrame:
    """Map each vector's hits back to row ids and keep the top ``k``.

    Ties are broken by ascending id, so only a vector's ``k`` smallest ids can appear in any result. Spark applies that
    limit before the shuffle, and each result list is selected from at most ``k * k`` rows.
    """
    id_rank = row_number().over(Window.partitionBy("vector_key").orderBy("id"))
    # A vector with many neighbours skews the join. Checkpointing lets adaptive execution split the skewed partition.
    smallest_ids = materialize(
        id_mapping.withColumn("place", id_rank).filter(f"place <= {k:d}")
    )
    row_hits = vector_hits.join(
        smallest_ids.select(
            col("vector_key").alias("id"), col("id").alias("related_id")
        ),
        "id",
    )
    hits = collect_list(
        struct((-col("cosine")).alias("distance"), "related_id", "cosine")
    )
    return row_hits.groupBy(col("query_id").alias("vector_key")).agg(
        F.slice(sort_array(hits), 1, k).alias("shortlist")
    )

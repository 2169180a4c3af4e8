"""A persistent approximate nearest neighbour (ANN) index: vectors clustered by cell, plus the cell centroids."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vecmill.operators.cells import FAN_OUT, TRIAL_SEARCHES, Cells, fit_cells
from vecmill.operators.keys import deduplicate_by_key
from vecmill.operators.search import top_matches
from vecmill.session import materialize
from vecmill.sources.files import write_parquet

_SAFE_SEARCH_BREADTH = 32


def build_index(
    vectors: DataFrame,
    path: str,
    k: int = 10,
    recall: float = 0.97,
    fan_out: int = FAN_OUT,
    num_trials: int = TRIAL_SEARCHES,
) -> None:
    """Build an index in a new directory from rows of ``id`` and usable ``vector``, deduplicated by ``id``.

    The index is calibrated to reach the target ``recall`` at ``k``, using ``num_trials`` stored vectors as queries.
    """
    cells, assigned_df = fit_cells(
        materialize(deduplicate_by_key(vectors.select("id", "vector"), "id")), fan_out
    )
    # Rebalancing co-locates each cell but splits skewed ones. Parquet statistics then let searches skip cells.
    write_parquet(
        assigned_df.hint("rebalance", "cell").sortWithinPartitions("cell"),
        f"{path}/vectors",
    )
    write_parquet(
        cells.calibrated(assigned_df, k, recall, num_trials).to_frame(), f"{path}/cells"
    )


def search_index(
    spark: SparkSession, path: str, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Search nearby cells for the top ``k`` matches per ``query_id`` and usable ``vector``, with exact cosine scores."""
    cells = Cells.from_frame(spark.read.parquet(f"{path}/cells"))
    vectors = spark.read.parquet(f"{path}/vectors")
    if not cells.levels:
        return top_matches(queries, vectors.drop("cell"), k)
    # Stored vectors may have much closer neighbours than real queries do, so calibration can overestimate recall.
    min_cells = min(math.isqrt(cells.levels[-1].count) + 1, _SAFE_SEARCH_BREADTH)
    routed_queries = materialize(
        cells.with_groups(queries.withColumn("id", col("query_id")), k, min_cells)
    )
    return top_matches(routed_queries, vectors.withColumnRenamed("cell", "group"), k)

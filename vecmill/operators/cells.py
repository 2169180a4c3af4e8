"""Approximate nearest-neighbour search that clusters vectors into cells by cosine similarity (hierarchical k-means).

Vectors are split into at most about ``fan_out`` cells, and each cell is split recursively until the cells are small.
A search descends only into the nearest cells, so where vectors have close neighbours its cost is logarithmic in the
number of vectors. How many cells to probe depends on the data, so the limits are calibrated: exact search on a sample
of stored vectors provides the ground truth, and the limits are set to reach the target recall.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from vecmill.functions.matrices import to_matrix, unit_rows
from vecmill.functions.vectors import VECTOR
from vecmill.operators.clustering import lot
from vecmill.operators.keys import broadcast_if_small
from vecmill.operators.search import top_matches, with_nearest
from vecmill.operators.vector_sums import mean_vectors
from vecmill.session import materialize

FAN_OUT = 250
TRIAL_SEARCHES = 256

# A cell's id is its parent's id times this base, plus its index among its siblings.
_CELL_ID_BASE = 1000
_TRAINING_PASSES = 2
# Rounding error of cosine distances in single precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellLevel:
    """The ``count`` cells at one depth of the hierarchy, and their probe limits.

    ``cells`` has one row per ``cell``, with its parent as ``group``, its centroid as ``vector`` and its exact ``size``,
    which is never 0. A search probes the ``breadth`` nearest cells, skipping any whose squared distance exceeds
    ``reach`` times that of the nearest. Only queries in dense regions, with many nearly equidistant cells, probe many.
    """

    cells: DataFrame
    count: int
    breadth: int
    reach: float = math.inf

    def descend(
        self, queries: DataFrame, min_vectors: int, min_cells: int = 1
    ) -> DataFrame:
        """Replace ``groups`` with their nearest child cells, exceeding the probe limits only to meet the minimums."""

        def accumulate_cell(acc: Column, cell: Column) -> Column:
            return when(
                acc[1] < min_vectors, array(acc[0] + 1, acc[1] + cell["size"])
            ).otherwise(acc)

        num_required = aggregate(
            "nearest", lit([0, 0]).cast("array<long>"), accumulate_cell
        )[0]
        num_in_range = size(
            F.filter("nearest", lambda cell: _distance_ratio(cell) <= self.reach)
        )
        num_probes = greatest(
            least(num_in_range, lit(self.breadth)),
            num_required.cast("int"),
            lit(min_cells),
        )
        ranked = with_nearest(
            queries, self.cells, max(self.breadth, min_cells, min_vectors)
        )
        return ranked.withColumn("groups", F.slice("nearest.cell", 1, num_probes)).drop(
            "nearest"
        )


@dataclass(frozen=True)
class Cells:
    """A cell hierarchy, with levels ordered from root to leaf."""

    levels: tuple[CellLevel, ...]

    def with_groups(
        self, queries: DataFrame, min_vectors: int, min_cells: int = 1
    ) -> DataFrame:
        """Add the leaf cells to probe, as ``groups``, to queries with a unique ``id`` and a ``vector``.

        Each query's cells contain at least ``min_vectors`` vectors, or all vectors if there are fewer.
        """
        root_queries = queries.withColumn("groups", lit([0]))
        return reduce(
            lambda df, level: level.descend(df, min_vectors, min_cells),
            self.levels,
            root_queries,
        )

    def numbers_per_cell(self) -> int:
        """Return the average gap between leaf cell ids."""
        return max(
            self.levels[0].count
            * _CELL_ID_BASE ** (len(self.levels) - 1)
            // max(self.levels[-1].count, 1),
            1,
        )

    def calibrated(
        self,
        assigned: DataFrame,
        k: int,
        recall: float,
        num_queries: int = TRIAL_SEARCHES,
    ) -> "Cells":
        """Return a copy with probe limits tuned to reach ``recall`` on ``num_queries`` vectors from ``assigned``.

        Duplicate vectors count as one of the ``k`` neighbours. A query's self-match is always found, so it is excluded.
        """
        sample = (
            assigned.filter(lot(1) * assigned.count() < 2 * num_queries)
            .orderBy(lot(1))
            .limit(num_queries)
        )
        queries = materialize(sample.selectExpr("id", "vector", "array(0) AS groups"))
        candidates = assigned.selectExpr("xxhash64(vector) AS id", "cell", "vector")
        hits = top_matches(
            queries.withColumnRenamed("id", "query_id"), candidates, k + 1
        )
        neighbours = hits.filter("hit_rank > 1").select("query_id", "cell").collect()

        levels, limit = list(self.levels), _CELL_ID_BASE
        for depth, level in enumerate(self.levels):
            ranked = with_nearest(queries, level.cells, limit)
            rankings = ranked.select(
                "id", "nearest.cell", transform("nearest", _distance_ratio)
            ).collect()
            cell_stats = {
                (query, cell): rank_and_ratio
                for query, cells, ratios in rankings
                for cell, rank_and_ratio in zip(cells, enumerate(ratios))
            }
            ancestors = (
                (query, cell // _CELL_ID_BASE ** (len(levels) - depth - 1))
                for query, cell in neighbours
            )
            if hit_stats := [
                cell_stats[ancestor] for ancestor in ancestors if ancestor in cell_stats
            ]:
                # Split the allowed recall loss evenly across both limits of every level.
                rank, ratio = np.quantile(
                    hit_stats,
                    1 - (1 - recall) / (2 * len(levels)),
                    axis=0,
                    method="higher",
                )
                levels[depth] = replace(
                    level, breadth=int(rank) + 1, reach=float(ratio)
                )
            if depth + 1 < len(levels):
                queries = materialize(levels[depth].descend(queries, k))
                limit = levels[depth].breadth * _CELL_ID_BASE
        return Cells(tuple(levels))

    def to_frame(self) -> DataFrame:
        """Serialise the hierarchy to a DataFrame with one row per cell. The inverse of ``from_frame``."""

        def level_to_frame(depth: int, level: CellLevel) -> DataFrame:
            metadata = {"depth": depth, "breadth": level.breadth, "reach": level.reach}
            return level.cells.withColumns(
                {name: lit(value) for name, value in metadata.items()}
            )

        return reduce(
            DataFrame.unionByName,
            [level_to_frame(*item) for item in enumerate(self.levels)],
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Cells":
        return cls(
            tuple(
                CellLevel(
                    df.filter(col("depth") == depth).drop("depth", "breadth", "reach"),
                    count,
                    breadth,
                    reach,
                )
                for depth, breadth, reach, count in sorted(
                    df.groupBy("depth", "breadth", "reach").count().collect()
                )
            )
        )


def fit_cells(vectors: DataFrame, fan_out: int = FAN_OUT) -> tuple[Cells, DataFrame]:
    """Fit a cell hierarchy on all rows, which need a unique ``id`` and a ``vector`` and are scanned several times.

    Also return the rows, checkpointed with their leaf ``cell``. Cell sizes are computed from that exact assignment.
    Nearby cells get nearby ids. Until ``Cells.calibrated`` is applied, a search probes every cell.
    """
    if not 2 <= fan_out <= _CELL_ID_BASE // 4:
        raise ValueError(
            f"fan_out must be from 2 to {_CELL_ID_BASE // 4}, not {fan_out}"
        )
    num_vectors = vectors.count()
    assigned = vectors.withColumn("cell", lit(0).cast("long"))
    levels = []
    target_leaves = max(math.isqrt(num_vectors), num_vectors // fan_out)
    num_levels = math.ceil(math.log(max(target_leaves, 2), fan_out))
    for depth in range(1, num_levels + 1):
        members = assigned.select("id", "vector", array("cell").alias("groups"))
        centroids = _sample_seed_centres(
            assigned, target_leaves ** (depth / num_levels) / max(num_vectors, 1)
        )
        for _ in range(_TRAINING_PASSES):
            means = mean_vectors(
                _assign_to_cells(members, centroids),
                ["cell"],
                "vector",
                prepare=unit_rows,
            )
            centroids = materialize(
                means.select("cell", col("mean").cast(VECTOR).alias("vector"))
            )
        if depth == 1:
            centroids = _renumber_by_proximity(centroids)
        assigned = materialize(_assign_to_cells(members, centroids))
        sizes = assigned.groupBy("cell").agg(F.count("*").alias("size"))
        cells = materialize(_with_parent_cell(centroids).join(sizes, "cell"))
        num_cells = cells.count()
        levels.append(CellLevel(cells, num_cells, breadth=num_cells))
    return Cells(tuple(levels)), assigned


def _sample_seed_centres(assigned: DataFrame, fraction: float) -> DataFrame:
    """Sample a fraction of the rows as initial centroids for the next level, with at least one per parent cell.

    Dense regions get more cells this way, which keeps cell sizes balanced.
    """
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy(lot(), "id"))
    ranked = assigned.select("id", "cell", row_number.alias("place")).filter(
        col("place") <= _CELL_ID_BASE
    )
    seeds = ranked.filter((col("place") == 1) | (lot() < fraction))
    seeds = materialize(
        seeds.select(
            "id", (col("cell") * _CELL_ID_BASE + col("place") - 1).alias("cell")
        )
    )
    return materialize(
        assigned.drop("cell")
        .join(broadcast_if_small(seeds), "id")
        .select("cell", "vector")
    )


def _with_parent_cell(centroids: DataFrame) -> DataFrame:
    return centroids.withColumn("group", expr(f"cell div {_CELL_ID_BASE}"))


def _assign_to_cells(members: DataFrame, centroids: DataFrame) -> DataFrame:
    return with_nearest(members, _with_parent_cell(centroids), 1).selectExpr(
        "id", "vector", "nearest[0].cell AS cell"
    )


def _distance_ratio(cell: Column) -> Column:
    return (1 - cell["cosine"] + _ROUNDING_TOLERANCE) / (
        1 - col("nearest")[0]["cosine"] + _ROUNDING_TOLERANCE
    )


def _renumber_by_proximity(top_level: DataFrame) -> DataFrame:
    """Renumber the top-level centroids so that nearby ones get nearby ids. Collects at most 1,000 rows."""
    centroids = top_level.toArrow().sort_by("cell")["vector"]
    ordered = centroids.take(_spatial_sort_order(unit_rows(to_matrix(centroids))))
    return top_level.sparkSession.createDataFrame(
        pa.table({"cell": np.arange(len(ordered)), "vector": ordered})
    )


def _spatial_sort_order(points: np.ndarray) -> np.ndarray:
    """Return indices that order points by recursive bisection along their approximate principal axis."""
    if len(points) <= 2:
        return np.arange(len(points))
    centred = points - points.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(3):
        projection = centred @ (np.sign(projection) @ centred)
    return np.concatenate(
        [
            half[_spatial_sort_order(points[half])]
            for half in np.array_split(projection.argsort(), 2)
        ]
    )

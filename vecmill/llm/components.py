"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, posexplode

from vecmill.llm.blocks import checkpoint_and_clean_shuffles
from vecmill.operators.keys import salted_left_join

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge per non-root node, whose ``parent`` is the root (smallest node) of its component.

    ``edges`` point from a ``node`` to a smaller ``parent``. Each iteration contracts every partition's edges to stars
    and then redirects each edge to its grandparent. These are the small-star and large-star steps of Kiveris et al.
    (2014), which converge in few iterations even on long chains. Each task gets about ``links_per_task`` edges,
    regardless of component size. If all edges fit in one task, a single contraction suffices, with no further shuffle.
    """
    while True:
        edges = checkpoint_and_clean_shuffles(edges.distinct())
        num_tasks = edges.count() // links_per_task + 1
        if num_tasks == 1:
            return checkpoint_and_clean_shuffles(
                edges.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
            )
        edges = checkpoint_and_clean_shuffles(
            edges.repartition(num_tasks, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        grandparents_df = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined_df = salted_left_join(edges, grandparents_df, "parent", spread_by="node")
        edges = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract the ``src``-``dst`` edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield contract_to_stars(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == 0).alias("has_parent")
    )
    return degrees.filter("has_parent AND links > 1").count() == 0

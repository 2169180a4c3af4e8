"""Nearest-centroid classification by cosine similarity.

Training takes a single pass and averages out label noise, which suits manually labelled data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from vecmill.functions.names import quoted
from vecmill.operators.search import MAX_BROADCAST_CANDIDATES, with_nearest
from vecmill.operators.vector_sums import mean_vectors


def fit_centroids(labelled: DataFrame) -> DataFrame:
    """Return the ``size`` and ``mean`` vector of each non-null label, given rows of ``label`` and ``vector``."""
    return mean_vectors(labelled.filter("label IS NOT NULL"), ["label"], "vector")


def predict(
    vectors: DataFrame,
    centroids: DataFrame,
    max_broadcast_labels: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Replace ``vector`` with ``predicted`` in rows with a unique ``id``. Predict null if ``centroids`` is empty.

    Cosine similarities equal to nine decimal places are tied, and the smaller label is chosen. A model too large to
    broadcast is matched against the rows block by block, with the same result.
    """
    if centroids.isEmpty():
        return vectors.drop("vector").withColumn(
            "predicted", lit(None).cast(centroids.schema["label"].dataType)
        )
    candidates = centroids.select(
        "label", col("mean").alias("vector"), lit(0).alias("group")
    )
    matched = with_nearest(
        vectors.withColumn("groups", lit([0])), candidates, 1, max_broadcast_labels
    )
    return matched.select(
        *map(quoted, vectors.drop("vector").columns),
        col("nearest")[0]["label"].alias("predicted")
    )


def measure_accuracy(predictions: DataFrame) -> DataFrame:
    """Return ``tested``, ``correct`` and ``accuracy`` for rows of ``label`` and ``predicted``."""
    counts = predictions.selectExpr(
        "count(*) AS tested", "count_if(label = predicted) AS correct"
    )
    return counts.withColumn("accuracy", try_divide("correct", "tested"))

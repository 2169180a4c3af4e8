"""Clustering, classification, dimensionality reduction and quantization of stored vectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vecmill.operators.classification import fit_centroids, measure_accuracy, predict
from vecmill.operators.clustering import fit_clusters
from vecmill.operators.keys import deduplicate_by_key
from vecmill.operators.projection import fit_projection
from vecmill.operators.quantization import quantize
from vecmill.queries.company_data import (
    EMBEDDING,
    Workspace,
    read_description_vectors,
    load,
)
from vecmill.session import materialize

logger = logging.getLogger(__name__)


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored row to one of 16 clusters by description vector, and save the centroids and cluster sizes."""
    vectors_df = materialize(
        deduplicate_by_key(read_description_vectors(spark, data_dir), "id")
    )
    clustering = fit_clusters(vectors_df, k=16)
    Workspace(spark, "cluster").table("centres").replace(clustering.to_frame(spark))
    return clustering.assign(vectors_df)


def reduce_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project description vectors onto their top 64 principal components, and save the projection for reuse."""
    vectors_df = materialize(
        deduplicate_by_key(read_description_vectors(spark, data_dir), "id")
    )
    projection = fit_projection(vectors_df, size=64)
    Workspace(spark, "reduce").table("projection").replace(projection.to_frame(spark))
    return vectors_df.select("id", projection.reduce(col("vector")).alias("reduced"))


def quantize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize all valid stored vectors to one byte per element and write them to a table."""
    table = Workspace(spark, "quantize").table("codes")
    table.replace(quantize(load(spark, data_dir, "target_rows"), EMBEDDING, "id"))
    return table.read()


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every stored row, training on the description vectors of labelled rows.

    Labelled rows whose id is divisible by 5 are held out as the test set. The model and its test accuracy are saved.
    """
    split = expr(
        "CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"
    )
    vectors_df = read_description_vectors(
        spark, data_dir, "category"
    ).withColumnRenamed("category", "label")
    vectors_df = materialize(
        deduplicate_by_key(vectors_df, "id").withColumn("row_use", split)
    )
    workspace = Workspace(spark, "predict")
    model_table = workspace.table("model")
    accuracy_table = workspace.table("accuracy")

    model_table.replace(fit_centroids(vectors_df.filter("row_use = 'train'")))
    predictions_df = materialize(predict(vectors_df, model_table.read()))
    accuracy_table.replace(measure_accuracy(predictions_df.filter("row_use = 'test'")))
    logger.info("held-out categories: %s", accuracy_table.read().first().asDict())
    return predictions_df.selectExpr(
        "id", "row_use", "label AS category", "predicted AS predicted_category"
    )

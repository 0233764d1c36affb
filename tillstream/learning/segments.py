"""User segmentation by browsing and purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    log1p,
)

from tillstream.functions.conditions import all_not_null
from tillstream.session import materialize
from tillstream.shop import ACTIONS

COUNT_COLUMNS = ("page_views", "cart_adds", "checkouts", "payments")


def segment_users(logs: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's action counts and k-means `segment`, numbered from least to most active."""
    counts = (
        count_if(col("action") == action).alias(name)
        for action, name in zip(ACTIONS, COUNT_COLUMNS)
    )
    users = materialize(
        logs.where(all_not_null("user_id")).distinct().groupBy("user_id").agg(*counts)
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))

    # Many users have identical counts, so cluster the distinct feature vectors, weighted by frequency.
    features = [log1p(name) for name in COUNT_COLUMNS]
    training_df = (
        users.groupBy(*COUNT_COLUMNS)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    model = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=5e-3
    ).fit(training_df)

    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )

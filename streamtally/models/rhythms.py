"""Cluster items by their hour-of-day view distribution."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from streamtally.functions.times import hour_of_day
from streamtally.models.artifacts import save_model
from streamtally.sinks.scratch import materialize
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.shop import EVENT_MS, page_views

_HOURS = range(24)

# K-means converges to a local optimum, so run it with several seeds and keep the best model.
_NUM_RESTARTS = 3


def cluster_rhythms(
    events: DataFrame, output: str, *, clusters: int = 4, at_least: int = 24
) -> VersionedTable:
    """Cluster items with `at_least` views or more, and publish `clusters` and `centres` tables."""
    profiles = materialize(
        build_daily_profiles(events).filter(col("view_count") >= at_least)
    )
    if profiles.select("profile").distinct().limit(2).count() < 2:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        candidate_models = (
            KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster_id").fit(
                features_df
            )
            for seed in range(_NUM_RESTARTS)
        )
        best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)
        report = {"squared_distances": best_model.summary.trainingCost}
        save_model(events.sparkSession, output, PipelineModel([best_model]), report)
        assignments = best_model.transform(features_df)

    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("item_count"), centroid.alias("centre")
    )
    publish_table(centroids, f"{output}/centres")
    item_clusters = assignments.select("item_id", "view_count", "cluster_id")
    return publish_table(item_clusters, f"{output}/clusters")


def build_daily_profiles(events: DataFrame) -> DataFrame:
    """Return each item's `view_count` and `profile`, its share of views per UTC hour of day."""
    hourly_counts = (
        page_views(events)
        .groupBy("item_id", hour_of_day(EVENT_MS).alias("hour"))
        .count()
    )
    total_views = F.sum("count")
    shares = (
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / total_views
        for hour in _HOURS
    )
    return hourly_counts.groupBy("item_id").agg(
        total_views.alias("view_count"), array(*shares).alias("profile")
    )

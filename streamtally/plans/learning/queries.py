"""Queries that train a model on the event log and return its results."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.models.cart_conversion import score_carts
from streamtally.models.rhythms import cluster_rhythms
from streamtally.models.view_forecast import forecast_views
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.shop import read_events


def next_hour_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active item's next-hour views over a holdout set of the most recent hours."""
    output_dir = create_scratch_directory(spark, "forecast").path
    return forecast_views(read_events(spark, data_dir), output_dir).read()


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of purchase within an hour for a holdout set of the latest carts."""
    output_dir = create_scratch_directory(spark, "conversion").path
    return score_carts(read_events(spark, data_dir), output_dir).read()


def item_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by their hour-of-day view distribution."""
    output_dir = create_scratch_directory(spark, "rhythms").path
    return cluster_rhythms(read_events(spark, data_dir), output_dir).read()

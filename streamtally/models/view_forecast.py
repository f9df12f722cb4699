"""Forecast each active item's page views for the next hour.

A linear regression predicts the next hour's log views from the item's recent counts and the time
of day. It is trained on the hours covering the first 80% of views and evaluated on the rest against
two baselines: a naive forecast that repeats the current hour's count, and the best constant.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    expm1,
    greatest,
    lit,
    log1p,
    sin,
    var_pop,
)

from streamtally.functions.times import HOUR, hour_of_day
from streamtally.models.artifacts import save_model
from streamtally.operators.measures import aggregate, count, total
from streamtally.operators.running import running
from streamtally.operators.windows import (
    WINDOW_END,
    trailing_sum,
    aggregate_tumbling_windows,
)
from streamtally.sinks.scratch import materialize
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.shop import EVENT_MS, ITEM_PANE, page_views

_TRAINING_PERCENT = 80
_LOOKBACK_HOURS = (1, 3, 24, 72)


def forecast_views(events: DataFrame, output: str) -> VersionedTable:
    """Train and save the forecasting model, and publish its `forecasts` for the held-out hours."""
    examples = materialize(build_hourly_examples(events))
    cutoff = lit(_find_training_cutoff(examples))
    # The label comes from the following hour, which must also end by the cutoff to avoid leakage.
    model = _fit_model(examples.filter(col(WINDOW_END) + HOUR <= cutoff))

    forecast = greatest(expm1("prediction"), lit(0.0)).alias("forecast")
    predictions = model.transform(examples.filter(col(WINDOW_END) > cutoff))
    forecasts = publish_table(
        predictions.select(*ITEM_PANE, "view_count", "next_views", forecast),
        f"{output}/forecasts",
    )
    save_model(
        events.sparkSession, output, model, _compute_error_metrics(forecasts.read())
    )
    return forecasts


def build_hourly_examples(events: DataFrame) -> DataFrame:
    """Return one row per item and hour with views: end-of-hour features and `next_views`."""
    counts = aggregate_tumbling_windows(
        page_views(events), ["item_id"], EVENT_MS, HOUR, {"view_count": count()}
    )
    next_hour = (
        Window.partitionBy("item_id").orderBy(WINDOW_END).rangeBetween(HOUR, HOUR)
    )
    next_views = coalesce(F.sum("view_count").over(next_hour), lit(0))
    return counts.withColumns({"next_views": next_views, **_build_features()})


def _build_features() -> dict[str, Column]:
    levels = {"level_now": log1p("view_count")}
    for hours in _LOOKBACK_HOURS:
        hourly_mean = trailing_sum("view_count", ["item_id"], hours * HOUR) / hours
        levels[f"level_{hours}h"] = log1p(hourly_mean)
    angle = hour_of_day(WINDOW_END) * (2 * math.pi / 24)
    seasonality = {"day_sine": sin(angle), "day_cosine": cos(angle)}
    # Daily seasonality affects high-traffic items more than low-traffic ones.
    interactions = {
        f"{name}_by_level": term * levels["level_24h"]
        for name, term in seasonality.items()
    }
    return {**levels, **seasonality, **interactions}


def _find_training_cutoff(examples: DataFrame) -> int | None:
    """Return the earliest window end where cumulative views reach the training percentage."""
    hourly_views = materialize(
        aggregate(examples, [WINDOW_END], {"views": total("view_count")})
    )
    total_views = hourly_views.agg(F.sum("views")).scalar()
    cumulative_views = running(
        hourly_views, [], [WINDOW_END], {"views": total("views")}
    )
    candidates = cumulative_views.filter(
        100 * col("views") >= _TRAINING_PERCENT * total_views
    )
    return candidates.agg(F.min(WINDOW_END)).first()[0]


def _fit_model(train_df: DataFrame) -> PipelineModel:
    if train_df.isEmpty():
        naive_forecast_sql = "SELECT *, level_now AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=naive_forecast_sql)])
    stages = [
        VectorAssembler(inputCols=list(_build_features()), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", log1p("next_views"))
    )


def _compute_error_metrics(forecasts: DataFrame) -> dict:
    """Compute the mean squared logarithmic error (MSLE) of the model and both baselines."""
    log_actual = log1p("next_views")
    metrics = forecasts.agg(
        F.count("*").alias("held_out_rows"),
        avg((log1p("forecast") - log_actual) ** 2).alias("model_error"),
        avg((log1p("view_count") - log_actual) ** 2).alias("last_hour_error"),
        var_pop(log_actual).alias("best_constant_error"),
    )
    return metrics.first().asDict()

"""Predict whether an item added to a cart will be bought within an hour.

The model is a logistic regression on the historical purchase-to-cart rates of the user, item and
category. It is trained on the earliest 80% of cart events and evaluated on the rest.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, log, posexplode, when

from streamtally.functions.times import HOUR
from streamtally.models.artifacts import save_model
from streamtally.operators.deadlines import ANSWERED, flag_answered
from streamtally.operators.measures import count
from streamtally.operators.running import running
from streamtally.sinks.scratch import materialize
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.shop import (
    BUY,
    CART,
    EVENT_MS,
    TIME_ORDER,
    filter_user_item_events,
)

_TRAINING_PERCENT = 80
_FEATURES = {
    "user_rate": "user_id",
    "item_rate": "item_id",
    "category_rate": "category_id",
}

# Pseudo-counts that smooth the rate towards 0.5 when there is little history.
_PRIOR_BUYS, _PRIOR_CARTS = 1.5, 3.0


def score_carts(events: DataFrame, output: str) -> VersionedTable:
    """Train and save the cart conversion model, and publish its `scores` for the held-out carts."""
    examples = materialize(build_cart_examples(events))
    is_training = col("cart_no") <= examples.count() * _TRAINING_PERCENT // 100
    model = _fit_model(examples.filter(is_training))

    predictions = model.transform(examples.filter(~is_training))
    scores = publish_table(
        predictions.select("seq", "bought", "buy_probability"), f"{output}/scores"
    )
    save_model(events.sparkSession, output, model, _evaluate_model(scores.read()))
    return scores


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Return one row per cart event: `seq`, chronological `cart_no`, `bought` and the features."""
    actions = filter_user_item_events(events).filter(col("behavior").isin(CART, BUY))
    carts = actions.filter(col("behavior") == CART)
    buys = actions.filter(col("behavior") == BUY)
    labels = flag_answered(carts, buys, ["user_id", "item_id"], EVENT_MS, HOUR, ["seq"])
    numbered_carts = running(
        carts.select(*TIME_ORDER), [], TIME_ORDER, {"cart_no": count()}
    )
    return (
        labels.select("seq", col(ANSWERED).alias("bought"))
        .join(numbered_carts.select("seq", "cart_no"), "seq")
        .join(_compute_historical_rates(actions, carts), "seq")
    )


def _compute_historical_rates(actions: DataFrame, carts: DataFrame) -> DataFrame:
    """Compute point-in-time features for each cart event, using only strictly earlier actions."""
    # A cart's query row sorts before all actions in the same second, including the cart itself.
    query_rows = carts.withColumn("is_history", lit(False))
    timeline = actions.withColumn("is_history", lit(True)).unionByName(query_rows)
    entity_ids = array(*(col(column).cast("bigint") for column in _FEATURES.values()))
    is_history = col("is_history")
    behavior = col("behavior")
    running_counts = running(
        timeline.select("*", posexplode(entity_ids).alias("feature", "subject")),
        ["feature", "subject"],
        ["event_sec", "is_history", "seq"],
        {
            "buys": count(is_history & (behavior == BUY)),
            "carts": count(is_history & (behavior == CART)),
        },
    )
    log_rate = log((col("buys") + _PRIOR_BUYS) / (col("carts") + _PRIOR_CARTS))
    features = (
        F.max(when(col("feature") == index, log_rate)).alias(name)
        for index, name in enumerate(_FEATURES)
    )
    return running_counts.filter(~is_history).groupBy("seq").agg(*features)


def _fit_model(train_df: DataFrame) -> PipelineModel:
    """Fit a model that adds `buy_probability` using a readable, portable SQL expression."""
    terms = ["0"]
    if not train_df.isEmpty():
        features_df = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(train_df.withColumn("label", col("bought").cast("double")))
        lr_model = LogisticRegression(family="binomial", regParam=0.001).fit(
            features_df
        )
        weights = zip(
            ["1", *_FEATURES], [lr_model.intercept, *lr_model.coefficients], strict=True
        )
        terms = [f"{name} * double('{weight}')" for name, weight in weights]
    probability = f"1 / (1 + exp(-({' + '.join(terms)})))"
    statement = f"SELECT *, {probability} AS buy_probability FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def _evaluate_model(scores: DataFrame) -> dict:
    """Return the held-out row counts and, if both classes are present, the ROC AUC."""
    cart_count, bought_count = scores.agg(F.count("*"), count_if("bought")).first()
    auc = None
    if 0 < bought_count < cart_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="buy_probability")
        auc = evaluator.evaluate(
            scores.withColumn("label", col("bought").cast("double"))
        )
    return {
        "held_out_carts": cart_count,
        "bought_carts": bought_count,
        "area_under_roc": auc,
    }

"""Tests for model accuracy on held-out rows and for leakage of future data into features."""

import numpy as np
import pytest

from streamtally.models.artifacts import load_model
from streamtally.models.cart_conversion import build_cart_examples, score_carts
from streamtally.models.rhythms import cluster_rhythms, build_daily_profiles
from streamtally.models.view_forecast import forecast_views, build_hourly_examples
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.shop import EVENT_SCHEMA, read_events
from tests.support import bag, create_df


@pytest.fixture
def events(spark, data_root):
    return read_events(spark, f"{data_root}/sf0.01")


def create_events_df(spark, *actions):
    return create_df(
        spark,
        [(seq, 1, 10, 100, *row) for seq, row in enumerate(actions)],
        EVENT_SCHEMA,
    )


def test_forecast_outperforms_both_baselines(spark, events, tmp_path):
    forecasts = forecast_views(events, str(tmp_path)).read().toPandas()
    actual = np.log1p(forecasts.next_views)
    expected = {
        "held_out_rows": len(forecasts),
        "model_error": np.mean((np.log1p(forecasts.forecast) - actual) ** 2),
        "last_hour_error": np.mean((np.log1p(forecasts.view_count) - actual) ** 2),
        "best_constant_error": np.var(actual),
    }
    _, metrics = load_model(spark, str(tmp_path))
    assert metrics == pytest.approx(expected)
    assert metrics["model_error"] < 0.8 * min(
        metrics["last_hour_error"], np.var(actual)
    )


def test_forecast_features_ignore_future_views(spark):
    def build_features(*actions):
        examples = build_hourly_examples(
            create_events_df(spark, ("pv", 0), ("pv", 3600), *actions)
        )
        return bag(examples.where("window_end <= 7200000").drop("next_views"))

    assert build_features() == build_features(("pv", 7200), ("pv", 20_000))


def test_converted_carts_score_higher_and_saved_model_reproduces_scores(
    spark, events, tmp_path
):
    scores = score_carts(events, str(tmp_path)).read().toPandas()
    converted, abandoned = (
        scores.buy_probability[scores.bought == b].to_numpy() for b in (True, False)
    )
    auc = np.mean((np.sign(converted[:, None] - abandoned) + 1) / 2)
    assert auc > 0.68

    model, metrics = load_model(spark, str(tmp_path))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    rescored_df = model.transform(build_cart_examples(events)).select(
        "seq", "buy_probability"
    )
    assert np.allclose(
        scores.seq.map(dict(rescored_df.collect())), scores.buy_probability
    )


def test_cart_features_ignore_events_at_or_after_cart_timestamp(spark):
    def build_features(*actions):
        events_df = create_events_df(
            spark, *actions, ("cart", 0), ("buy", 1), ("cart", 9)
        )
        return bag(
            build_cart_examples(events_df).where("seq = 4").drop("bought", "cart_no")
        )

    baseline = build_features(("pv", 0), ("pv", 0))
    assert build_features(("buy", 9), ("cart", 10)) == baseline
    assert build_features(("buy", 8), ("cart", 10)) != baseline


def test_items_are_assigned_to_nearest_centroid(spark, events, tmp_path):
    clusters = cluster_rhythms(events, str(tmp_path)).read()
    items = clusters.join(
        build_daily_profiles(events).drop("view_count"), "item_id"
    ).toPandas()
    profiles = np.stack(items.profile)
    labels = items.cluster_id.to_numpy()
    centroids = np.stack(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.85 * len(
        labels
    ) * profiles.var(axis=0).sum()
    stored_df = (
        VersionedTable(spark, str(tmp_path / "centres")).read().orderBy("cluster_id")
    )
    assert np.allclose(np.stack(stored_df.toPandas().centre), centroids)


@pytest.mark.parametrize(
    ("job", "actions", "result_rows"),
    [
        (forecast_views, [], 0),
        (forecast_views, [("pv", 0)] * 4 + [("pv", 3600)], 1),
        (forecast_views, [("pv", 0)] + [("pv", 3600)] * 3 + [("pv", 7200)], 1),
        (score_carts, [("cart", 0)], 1),
        (score_carts, [("cart", 0), ("cart", 1)], 1),
        (cluster_rhythms, [("pv", 0)], 0),
        (cluster_rhythms, [("pv", 0)] * 24, 1),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, tmp_path, job, actions, result_rows
):
    results = job(create_events_df(spark, *actions), str(tmp_path)).read()
    assert results.dropna().count() == result_rows

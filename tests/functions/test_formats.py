from pyspark.sql.functions import create_map, lit

from streamtally.functions.formats import (
    EARLY_COUNT_MESSAGE,
    PAIR_LABEL,
    histogram_json,
    render_template,
)
from tests.support import create_df


def test_render_template_fills_placeholders_from_columns(spark):
    pairs_df = create_df(
        spark, [(2, -6), (None, 1)], "pair_key bigint, pair_value bigint"
    )
    assert pairs_df.select(render_template(PAIR_LABEL)).collect() == [
        ("key:2,value:-6",),
        (None,),
    ]


def test_render_template_accepts_placeholder_overrides(spark):
    counts_df = create_df(spark, [(10, 3)], "item_id bigint, view_count bigint")
    message = render_template(EARLY_COUNT_MESSAGE, window_end=lit(1704110400000))
    assert counts_df.select(message).first()[0] == "item:10, count:3,1704110400000"


def test_histogram_json_has_no_spaces(spark):
    histogram = create_map(lit("be"), lit(1), lit("to"), lit(2))
    (payload,) = spark.range(1).select(histogram_json(histogram)).first()
    assert payload == '{"count":{"be":1,"to":2}}'

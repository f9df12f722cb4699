from datetime import datetime, timedelta
from decimal import Decimal

from streamtally.functions.numbers import INT64_MAX, INT64_MIN, floor_div, wrap_int64
from streamtally.functions.times import (
    HOUR,
    hour_of_day,
    tumbling_window_end,
    utc_date,
    utc_millis,
    format_utc_timestamp,
)
from tests.support import create_df

# Includes both bounds of ten-digit epoch seconds, and a time in the session time zone's DST gap.
INSTANTS = [
    0,
    -1,
    1,
    HOUR,
    -HOUR,
    1_710_037_800_000,
    9_999_999_999_000,
    -9_999_999_999_000,
]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    df = create_df(spark, [(ms,) for ms in INSTANTS], "ms bigint")
    columns = [
        tumbling_window_end("ms", HOUR),
        utc_date("ms"),
        hour_of_day("ms"),
        format_utc_timestamp("ms"),
    ]
    for ms, *actual in df.select("ms", *columns).collect():
        dt = datetime(1970, 1, 1) + timedelta(milliseconds=ms)
        window_end = (ms // HOUR + 1) * HOUR
        assert actual == [window_end, dt.date(), dt.hour, f"{dt:%Y-%m-%d %H:%M:%S}"]


def test_utc_millis_treats_timestamp_ntz_as_utc_and_rounds_down(spark):
    rows = [
        (datetime(1969, 12, 31, 23, 59, 59, 999_999),),
        (datetime(2024, 3, 10, 2, 30),),
    ]
    actual = (
        create_df(spark, rows, "ts timestamp_ntz").select(utc_millis("ts")).collect()
    )
    assert [row[0] for row in actual] == [-1, 1_710_037_800_000]


def test_wrap_int64_wraps_on_overflow(spark):
    sums = [
        0,
        -5,
        INT64_MAX,
        INT64_MIN,
        INT64_MAX + 1,
        INT64_MIN - 1,
        7 * 2**64 + 3,
        -(10**30),
    ]
    df = create_df(spark, [(Decimal(value),) for value in sums], "value decimal(38,0)")
    actual = [row[0] for row in df.select(wrap_int64("value")).collect()]
    assert actual == [(value + 2**63) % 2**64 - 2**63 for value in sums]


def test_floor_division_is_exact_for_large_and_negative_values(spark):
    values = [-7, -6, 0, 7, 2**60 + 1]
    df = create_df(spark, [(value,) for value in values], "value bigint")
    assert [row[0] for row in df.select(floor_div("value", 3)).collect()] == [
        value // 3 for value in values
    ]

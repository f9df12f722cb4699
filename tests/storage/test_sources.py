import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from streamtally.functions.formats import PAIR_LABEL, render_template
from streamtally.sinks.console import print_stream, print_table
from streamtally.sources.histograms import read_histogram_files
from streamtally.sources.lines import stream_socket
from streamtally.sources.literals import create_literal_stream, create_literal_table
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import TRACKING_SCHEMA, read_tracked_views
from streamtally.sources.shop_csv import (
    parse_lines,
    filter_rejected_lines,
    filter_valid_events,
)
from tests.support import bag, create_df, write_table

# The malformed lines are synthetic test data.
REJECTED_LINES = {
    "": "blank",
    " ": "field_count",
    "1;2;3;pv;4": "field_count",
    "1,2,3,pv": "field_count",
    "x,2,3,pv,4,": "field_count",
    ",,,,": "bad_user",
    "user,item,category,behavior,time": "bad_user",
    '"1",2,3,pv,4': "bad_user",
    "+1,2,3,pv,4": "bad_user",
    "9223372036854775808,2,3,pv,4": "bad_user",
    "1, 2,3,pv,4": "bad_item",
    "1,2.0,3,pv,4": "bad_item",
    "1,-,3,pv,4": "bad_item",
    "1,2,2147483648,pv,4": "bad_category",
    "1,2,3,pv,１7": "bad_time",
    "1,2,3,pv,00000000004": "bad_time",
    "1,2,3,pv,4\n": "bad_time",
}
ACCEPTED_LINES = {
    "1,2,3,pv,4": (1, 2, 3, "pv", 4),
    f"{'0' * 30}7,-0,-2147483648,,-9999999999": (7, 0, -(2**31), "", -9999999999),
    '-9223372036854775808,2,3, "PV" ,0000000004': (-(2**63), 2, 3, ' "PV" ', 4),
}


def test_csv_lines_are_parsed_or_rejected_with_first_error(spark):
    parsed_df = parse_lines(
        create_df(
            spark,
            [(line,) for line in [*REJECTED_LINES, *ACCEPTED_LINES]],
            "line string",
        )
    )
    assert bag(filter_rejected_lines(parsed_df)) == bag(REJECTED_LINES.items())
    assert bag(filter_valid_events(parsed_df)) == bag(ACCEPTED_LINES.values())


def test_tracked_views_require_unquoted_integer_in_well_formed_json(spark, tmp_path):
    valid_props = {
        '{"k": 1}': 1,
        ' {"a": [{"k": 9}], "k": -2} ': -2,
        f'{{"k":{2**63 - 1}}}': 2**63 - 1,
    }
    # The malformed records are synthetic test data.
    invalid_props = [
        None,
        "",
        "3",
        '{"k": "3"}',
        '{"k": 3.0}',
        '{"k": 3e0}',
        f'{{"k": {2**63}}}',
    ]
    invalid_props += [
        "{'k': 3}",
        '{"K": 3}',
        '[{"k": 3}]',
        '{"k": 3',
        '{"k": 3,}',
        '{"k": 3} x',
    ]
    invalid_props += [
        '{"k": 03}',
        '{"k": 3}, {"k": 3}',
        '{"k": null}',
        '{"k": 3, "a": NaN}',
    ]
    rows = [
        (datetime(1970, 1, 1), "view", props)
        for props in [*valid_props, *invalid_props]
    ]
    rows += [(None, "view", '{"k": 3}'), (datetime(1970, 1, 1), "View", '{"k": 3}')]
    write_table(tmp_path, "events", rows, TRACKING_SCHEMA)
    assert bag(read_tracked_views(spark, str(tmp_path))) == bag(
        (k, 0) for k in valid_props.values()
    )


def test_histogram_files_support_words_of_any_length(spark, tmp_path):
    records = [(1, 60, {"42": 2}), (2, 60, {"a": 1, "b" * 100_000: 3})]
    lines = (
        json.dumps(
            {"conn_id": conn_id, "window_end": end, "count": counts},
            separators=(",", ":"),
        )
        for conn_id, end, counts in records
    )
    (tmp_path / "part.json").write_text("\n".join(lines))
    assert read_histogram_files(spark, str(tmp_path)).collect() == records


# The malformed records are synthetic test data.
@pytest.mark.parametrize("record", ['{"conn_id":1,"count":{"a":1', '{"count":{"a":x}}'])
def test_malformed_histogram_raises_error(spark, tmp_path, record):
    (tmp_path / "part.json").write_text(record)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_histogram_files(spark, str(tmp_path)).collect()


def test_socket_source_returns_stream_of_lines(spark):
    lines_df = stream_socket(spark, "lines.invalid", 9000)
    assert lines_df.isStreaming
    assert lines_df.dtypes == [("line", "string")]


def test_literal_rows_are_numbered_and_printed(spark, capsys):
    print_table(create_literal_table(spark, [(2, 6), (5, 3)], PAIR_SCHEMA))
    assert "|2  |5       |3         |" in capsys.readouterr().out


@pytest.mark.parametrize("column", ["id", "string(id)"])
def test_print_table_reports_omitted_rows_or_prints_all_without_limit(
    spark, capsys, column
):
    df = spark.range(25).selectExpr(column)
    print_table(df)
    assert capsys.readouterr().out.endswith("... and 5 more\n")
    print_table(df, limit=None)
    assert len(capsys.readouterr().out.splitlines()) == 25


def test_literal_stream_can_be_printed_as_text(spark, tmp_path, capsys):
    pairs_df = create_literal_stream(
        spark, [(2, 6), (5, 3)], PAIR_SCHEMA, str(tmp_path)
    )
    query = print_stream(pairs_df.select(render_template(PAIR_LABEL)))
    query.processAllAvailable()
    query.stop()
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "key:2,value:6",
        "key:5,value:3",
    ]


def test_literal_stream_rejects_checkpoint_for_different_rows(spark, tmp_path):
    create_literal_stream(spark, [(2, 6)], PAIR_SCHEMA, str(tmp_path))
    with pytest.raises(ValueError, match="another list"):
        create_literal_stream(spark, [(2, 7)], PAIR_SCHEMA, str(tmp_path))

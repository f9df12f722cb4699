import os
from pathlib import Path

import pytest

from streamtally.cli.commands import BATCH_JOBS, STREAMING_JOBS, main
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources import line_numbers
from streamtally.sources.shop import EVENT_SCHEMA
from tests.support import bag, setting, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in", tmp_path / "out", tmp_path / "checkpoint"


def run(*args):
    main([str(arg) for arg in args])


def deliver(path, text, mtime_offset):
    path.write_bytes(text.encode())
    os.utime(path, (1_700_000_000 + mtime_offset,) * 2)


def read_published_rows(spark, path):
    return bag(spark.read.parquet(str(path)).drop("batch"))


def read_current_version(spark, path):
    return bag(VersionedTable(spark, str(path)).read())


@pytest.mark.parametrize(
    "job", [*STREAMING_JOBS, *BATCH_JOBS], ids=lambda job: job.__name__
)
def test_every_job_is_documented(job, capsys):
    command = job.__name__.replace("_", "-")
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert "--output" in capsys.readouterr().out
    assert (
        f"| `{command}` |"
        in (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "--socket lines.invalid",
        "--socket lines.invalid:99999",
        "--socket lines.invalid:9000 --input lines",
        "--socket lines.invalid:9000 --until end",
        "--socket lines.invalid:9000 --until stopped --size 1m --every 7s",
        "--input lines --every 0s",
        "--input lines --size soon",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(
            "live-word-count",
            "--output",
            "out",
            "--checkpoint",
            "state",
            *arguments.split(),
        )
    assert capsys.readouterr().err.startswith("usage: streamtally")


def test_csv_files_are_streamed_in_arrival_order_across_runs(spark, folders):
    source, output, checkpoint = folders
    command = ["hot-items-report", "--top", 1, "--language", "en"]
    command += ["--input", source, "--output", output, "--checkpoint", checkpoint]
    deliver(source / "z.csv", "1,10,100,pv,0\r\n1,20,100,pv,1\r\n\r\n", 1)
    run(*command)
    deliver(source / "y.csv", "1,20,100,pv,2\n1,30,100,pv,3600\n", 2)
    deliver(source / "x.csv", "1,10,100,pv,3\n1,10,100,pv,4\n\n", 3)
    run(*command, "--until", "end")

    reports = sorted(read_published_rows(spark, output / "reports"))
    assert [report.splitlines()[2:-2] for _, report in reports] == [
        ["No1:  item=20  views=2"],
        ["No1:  item=30  views=1"],
    ]
    blank_lines = [(3, "z.csv", "", "blank"), (8, "x.csv", "", "blank")]
    assert read_published_rows(spark, output / "quarantine") == bag(blank_lines)


@pytest.mark.parametrize("most_parts", [100_000, 2])
def test_line_order_is_preserved_across_file_splits(
    spark, folders, monkeypatch, most_parts
):
    monkeypatch.setattr(line_numbers, "MAX_PARTS", most_parts)
    source, output, checkpoint = folders
    for i, item_ids in enumerate([range(1, 20), range(20, 2900), range(2900, 3001)]):
        deliver(
            source / f"{9 - i}.csv", "".join(f"1,{n},100,pv,0\n" for n in item_ids), i
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        run(
            "early-item-views",
            "--input",
            source,
            "--output",
            output,
            "--checkpoint",
            checkpoint,
        )
    fired = sorted(row[:2] for row in read_published_rows(spark, output / "messages"))
    assert fired == [(n, n) for n in range(6, 3001, 6)]


def test_strict_load_accepts_only_valid_files_and_is_idempotent(spark, folders):
    source, output, _ = folders
    deliver(source / "clean.csv", "1,10,100,pv,0\n1,10,100,pv,0\n", 1)
    # The malformed line is synthetic test data.
    deliver(source / "damaged.csv", "2,20,100,pv,0\n2;20\n", 2)
    for _ in range(2):
        run("load-clean-files", "--input", source, "--output", output)
    assert read_current_version(spark, output / "events") == bag(
        [(1, 10, 100, "pv", 0)] * 2
    )
    validation_results = [
        ("clean.csv", 2, 0, None, True),
        ("damaged.csv", 2, 1, 4, False),
    ]
    assert read_current_version(spark, output / "verdicts") == bag(validation_results)


def test_word_count_overwrites_previous_output(spark, folders, capsys):
    source, output, _ = folders
    for text in ("old words", "To be, or not to be"):
        deliver(source / "text.txt", text, 1)
        run("word-count", "--text", source, "--output", output)
    expected = [("to", 2), ("be", 2), ("or", 1), ("not", 1)]
    assert read_current_version(spark, output / "word_counts") == bag(expected)
    run("show", output / "word_counts")
    assert "|not |1 " in capsys.readouterr().out


def test_literal_pairs_are_labelled_once(spark, folders):
    _, output, checkpoint = folders
    for _ in range(2):
        run(
            "label-pairs",
            "--pairs",
            "2,6",
            "5,-3",
            "--output",
            output,
            "--checkpoint",
            checkpoint,
        )
    assert read_published_rows(spark, output / "labels") == bag(
        [(1, "key:2,value:6"), (2, "key:5,value:-3")]
    )


def test_comparison_field_is_configurable(spark, folders):
    _, output, checkpoint = folders
    path_args = ["--output", output, "--checkpoint", checkpoint]
    run(
        "running-best-pairs", "--pairs", "1,5", "1,2", "--field", "pair_key", *path_args
    )
    assert read_published_rows(spark, output / "running") == bag(
        [(1, 1, 1, 5), (2, 1, 1, 5)]
    )


def test_jobs_can_be_chained_and_accept_json_rules(spark, folders):
    source, output, checkpoint = folders
    write_table(
        source, "events", [(n, n % 2, 10, 100, "pv", n) for n in range(7)], EVENT_SCHEMA
    )
    run(
        *("route-events", "--input", source),
        *("--output", output / "routes", "--checkpoint", checkpoint / "routes"),
        *("--router", '{"rules": [["staff", "user_id = 1"]], "default": "public"}'),
    )
    run(
        *("item-views-by-rule", "--input", output / "routes" / "public"),
        *("--output", output / "counts", "--checkpoint", checkpoint / "counts"),
        *(
            "--rule",
            '{"on_row": "view_count = 3", "on_close": "false"}',
            "--size",
            "1m",
        ),
    )
    assert read_published_rows(spark, output / "counts" / "item_views") == bag(
        [(10, 60_000, 3, False, 4000)]
    )


def test_out_of_order_csv_events_are_sorted_for_downstream_job(spark, folders):
    source, output, checkpoint = folders

    def run_pipeline(until):
        upstream = source
        for job in ("ingest-events", "order-events", "running-item-views"):
            path_args = ["--output", output / job, "--checkpoint", checkpoint / job]
            run(
                job,
                "--input",
                upstream,
                *path_args,
                "--until",
                until,
                "--interval",
                "0s",
            )
            upstream = output / job / "events"

    deliver(source / "a.csv", "1,10,100,pv,0\n1,10,100,pv,400\n", 1)
    run_pipeline("caught-up")
    deliver(source / "b.csv", "1,10,100,pv,99\n1,10,100,pv,100\n", 2)
    run_pipeline("end")
    counts = read_published_rows(spark, output / "running-item-views" / "running_views")
    assert counts == bag([(1, 10, 1), (4, 10, 2), (2, 10, 3)])
    late_rows = read_published_rows(spark, output / "order-events" / "unplaced")
    assert late_rows == bag([(3, 1, 10, 100, "pv", 99)])


def test_named_query_result_is_written_to_parquet(spark, data_root, tmp_path):
    run(
        "query",
        "top_words",
        "--data",
        f"{data_root}/sf0.001",
        "--output",
        tmp_path / "words",
    )
    assert spark.read.parquet(str(tmp_path / "words")).count() == 100

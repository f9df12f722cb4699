"""Subcommands for `python -m streamtally`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from streamtally.cli import inputs
from streamtally.cli.options import (
    add_job_options,
    duration,
    get_job_options,
    positive_integer,
)
from streamtally.jobs import (
    corpus,
    csv_ingest,
    custom,
    early_counts,
    feed,
    histogram_files,
    hot_items,
    late_events,
    ledger,
    pairs,
    ranking_repair,
    shop_events,
    viewers,
)
from streamtally.models import cart_conversion, rhythms, view_forecast
from streamtally.plans.catalog import discover_queries
from streamtally.session import get_spark_session
from streamtally.sinks.console import print_stream, print_table
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.lines import CORPUS_SCHEMA, FEED_SCHEMA
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import EVENT_SCHEMA
from streamtally.sources.shop_csv import RECORDED_SCHEMA
from streamtally.streaming.runs import StreamRun, Until

_EVENTS_INPUT = inputs.ParquetInput(EVENT_SCHEMA)
_CSV_INPUT = inputs.CsvInput(RECORDED_SCHEMA)
_CORPUS_INPUT = inputs.ParquetInput(CORPUS_SCHEMA)
_FEED_INPUT = inputs.ParquetInput(FEED_SCHEMA)
_PAIRS_INPUT = inputs.PairsInput(PAIR_SCHEMA)

STREAMING_JOBS = {
    csv_ingest.ingest_events: _CSV_INPUT,
    ledger.ingest_with_ledger: _CSV_INPUT,
    hot_items.hourly_item_views: _CSV_INPUT,
    hot_items.hot_items_report: _CSV_INPUT,
    hot_items.sliding_hot_items: _EVENTS_INPUT,
    hot_items.early_leaderboard: _EVENTS_INPUT,
    hot_items.lead_changes: _EVENTS_INPUT,
    hot_items.heavy_items: _EVENTS_INPUT,
    hot_items.item_view_totals: _EVENTS_INPUT,
    hot_items.running_item_views: _EVENTS_INPUT,
    early_counts.early_item_views: _CSV_INPUT,
    early_counts.item_view_increments: _CSV_INPUT,
    early_counts.user_activity: _EVENTS_INPUT,
    early_counts.category_chunks: _EVENTS_INPUT,
    early_counts.item_views_by_rule: _EVENTS_INPUT,
    early_counts.refreshed_item_views: _EVENTS_INPUT,
    late_events.split_late_events: _EVENTS_INPUT,
    late_events.delayed_item_views: _EVENTS_INPUT,
    late_events.revised_item_views: _EVENTS_INPUT,
    late_events.order_events: _EVENTS_INPUT,
    late_events.reorder_user_events: _EVENTS_INPUT,
    shop_events.extract_page_views: _EVENTS_INPUT,
    shop_events.drop_resent_events: _EVENTS_INPUT,
    shop_events.route_events: _EVENTS_INPUT,
    shop_events.user_visits: _EVENTS_INPUT,
    shop_events.abandoned_carts: _EVENTS_INPUT,
    custom.apply_to_item_windows: _EVENTS_INPUT,
    custom.follow_users: _EVENTS_INPUT,
    corpus.short_word_counts: _CORPUS_INPUT,
    corpus.stamp_lines: _CORPUS_INPUT,
    feed.live_word_count: inputs.LiveLinesInput(FEED_SCHEMA),
    feed.delayed_word_counts: _FEED_INPUT,
    feed.handed_over_word_counts: _FEED_INPUT,
    feed.connection_histograms: _FEED_INPUT,
    feed.top_long_words: _FEED_INPUT,
    feed.vocabulary_growth: _FEED_INPUT,
    feed.word_bursts: _FEED_INPUT,
    feed.word_totals: _FEED_INPUT,
    feed.silent_connections: _FEED_INPUT,
    custom.accumulate_words: _FEED_INPUT,
    pairs.label_pairs: _PAIRS_INPUT,
    pairs.running_pair_sums: _PAIRS_INPUT,
    pairs.running_key_sums: _PAIRS_INPUT,
    pairs.running_best_pairs: _PAIRS_INPUT,
    pairs.reduce_pairs: _PAIRS_INPUT,
    pairs.pair_totals: _PAIRS_INPUT,
}

BATCH_JOBS = {
    csv_ingest.load_events: _CSV_INPUT,
    csv_ingest.quarantine_lines: _CSV_INPUT,
    csv_ingest.load_clean_files: _CSV_INPUT,
    corpus.word_count: inputs.TextInput(CORPUS_SCHEMA),
    corpus.route_tokens: _CORPUS_INPUT,
    histogram_files.write_histograms: _FEED_INPUT,
    histogram_files.add_up_histograms: inputs.HistogramInput(),
    pairs.reduce_stored_pairs: inputs.ParquetInput(PAIR_SCHEMA),
    ranking_repair.publish_on_time_ranking: _EVENTS_INPUT,
    ranking_repair.repair_ranking: _EVENTS_INPUT,
    viewers.unique_viewers: _EVENTS_INPUT,
    view_forecast.forecast_views: _EVENTS_INPUT,
    cart_conversion.score_carts: _EVENTS_INPUT,
    rhythms.cluster_rhythms: _EVENTS_INPUT,
}


def main(command_line: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a usage error if the parser or job rejects the arguments."""
    parser = build_parser()
    arguments = parser.parse_args(command_line)
    if getattr(arguments, "socket", None) and arguments.until != Until.STOPPED:
        parser.error("a socket has no end, so it needs --until stopped")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("streamtally").setLevel(logging.INFO)
    try:
        arguments.action(
            get_spark_session(f"streamtally {arguments.command}"), arguments
        )
    except ValueError as exc:
        parser.error(str(exc))


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="streamtally")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, func: Callable, **defaults: object) -> ArgumentParser:
        summary = func.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=func.__doc__)
        subparser.set_defaults(**defaults)
        return subparser

    for jobs, action in (
        (STREAMING_JOBS, _run_streaming_job),
        (BATCH_JOBS, _run_batch_job),
    ):
        for job, source in jobs.items():
            name = job.__name__.replace("_", "-")
            job_parser = add_command(name, job, action=action, job=job, source=source)
            job_parser.epilog = inspect.getmodule(job).__doc__
            source.add_arguments(job_parser)
            job_parser.add_argument(
                "--output", required=True, help="the folder for the results"
            )
            if jobs is STREAMING_JOBS:
                _add_run_arguments(job_parser)
            add_job_options(job_parser, job)

    query_parser = add_command("query", _run_query, action=_run_query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    _add_print_arguments(query_parser)

    show_parser = add_command("show", _show_output, action=_show_output)
    show_parser.add_argument("path", help="one table under a job's output folder")
    show_parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    show_parser.add_argument("--column", default="*", help="print only this column")
    show_parser.add_argument(
        "--follow", action="store_true", help="keep printing what is appended"
    )
    _add_print_arguments(show_parser)
    return parser


def _add_print_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=positive_integer, default=20, help="rows to print at once"
    )
    parser.add_argument(
        "--all", dest="rows", action="store_const", const=None, help="print all"
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for progress and state"
    )
    parser.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Until.CAUGHT_UP,
        help="stop when the present input is done (the default), also close all windows for good, "
        "or keep running",
    )
    parser.add_argument(
        "--files-per-batch", type=positive_integer, help="default: all new files"
    )
    parser.add_argument(
        "--interval",
        type=duration,
        default="1s",
        help="time between micro-batches (default: 1s)",
    )
    parser.add_argument(
        "--divert",
        action="store_true",
        help="write rows that break the job's order to out_of_order and go on, instead of failing",
    )


def _run_streaming_job(spark: SparkSession, arguments: Namespace) -> None:
    paths = arguments.output, arguments.checkpoint
    run = StreamRun(
        spark, *paths, arguments.until, arguments.interval, arguments.divert
    )
    stream_df = arguments.source.stream(spark, arguments)
    arguments.job(stream_df, run, **get_job_options(arguments, arguments.job))


def _run_batch_job(spark: SparkSession, arguments: Namespace) -> None:
    input_df = arguments.source.read(spark, arguments)
    arguments.job(
        input_df, arguments.output, **get_job_options(arguments, arguments.job)
    )


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on a directory of tables, and print or write the result."""
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        print_table(result_df, arguments.rows)


def _show_output(spark: SparkSession, arguments: Namespace) -> None:
    """Print one of a job's output tables."""
    versioned_table = VersionedTable(spark, arguments.path)
    if versioned_table.next_version() > 0:
        print_table(versioned_table.read().select(arguments.column), arguments.rows)
        return
    df = spark.read.format(arguments.format).load(arguments.path)
    if arguments.follow:
        stream_df = (
            spark.readStream.format(arguments.format)
            .schema(df.schema)
            .load(arguments.path)
        )
        print_stream(
            stream_df.select(arguments.column), arguments.rows
        ).awaitTermination()
    else:
        print_table(df.select(arguments.column), arguments.rows)

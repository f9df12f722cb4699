"""Jobs that count and route the words of a text corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.functions.text import ASCII_WORD
from streamtally.operators.measures import count
from streamtally.operators.routing import ROUTE, Router
from streamtally.operators.words import count_words
from streamtally.sinks.append_table import AppendTable, RoutedTables
from streamtally.sinks.folders import list_visible_names
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.lines import explode_tokens
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec
from streamtally.streaming.totals import with_running_totals
from streamtally.streaming.watermarks import with_processing_time

# Route by token length: long tokens go to two side outputs, and short ones to the main output.
LONG_WORD_ROUTES = ("overFive", "equalFive")
LENGTH_ROUTER = Router(
    rules=[("overFive", "length(word) > 5"), ("equalFive", "length(word) = 5")],
    default="main",
)

_TOKEN_SCHEMA = "seq bigint, pos int, word string"


def word_count(
    lines: DataFrame, output: str, *, pattern: str = ASCII_WORD
) -> VersionedTable:
    """Write the corpus word counts to `word_counts`, overwriting the results of any earlier run."""
    return publish_table(
        count_words(lines, "line", pattern=pattern), f"{output}/word_counts"
    )


def route_tokens(lines: DataFrame, output: str) -> RoutedTables:
    """Write the corpus tokens to one new directory per length bucket, in a single pass."""
    if list_visible_names(lines.sparkSession, output):
        raise ValueError(f"{output} is not empty")
    output_tables = RoutedTables(
        lines.sparkSession, output, LENGTH_ROUTER.routes, _TOKEN_SCHEMA
    )
    output_tables.append(LENGTH_ROUTER.assign(explode_tokens(lines)), batch_id=0)
    return output_tables


def short_word_counts(lines: DataFrame, run: StreamRun) -> AppendTable:
    """Route long words to two side outputs, and emit a running count for each short word.

    Lines must arrive in `seq` order.
    """
    output_table = run.table(
        LENGTH_ROUTER.default, f"{_TOKEN_SCHEMA}, running_count bigint"
    )
    side_outputs = run.routed_tables(LONG_WORD_ROUTES, _TOKEN_SCHEMA)
    tokens_df = LENGTH_ROUTER.assign(explode_tokens(lines))
    is_long = col(ROUTE).isin(*LONG_WORD_ROUTES)
    counts_spec = TotalsSpec(
        "counts", tokens_df.filter(~is_long), ["word"], {"running_count": count()}
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.publish(side_outputs, batch.rows.filter(is_long))
        counts_df = with_running_totals(
            batch, batch.rows.filter(~is_long), counts_spec, ["seq", "pos"]
        )
        batch.publish(output_table, counts_df)

    process_batches(tokens_df, run, process_batch, order=["seq"], totals=[counts_spec])
    return output_table


def stamp_lines(lines: DataFrame, run: StreamRun) -> AppendTable:
    """Add an ingestion timestamp to lines that have no event time, and append them to `lines`."""
    return run.append(with_processing_time(lines, "ingested_at"), "lines")

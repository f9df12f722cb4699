"""Format results as labels, JSON records and report lines."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, to_json

from streamtally.functions.columns import ColumnLike, as_column
from streamtally.functions.times import format_utc_timestamp

# Templates for the published single-line output formats. Each placeholder is a column name.
PAIR_LABEL = "key:{pair_key},value:{pair_value}"
VIEW_COUNT_LABEL = "itemId:{item_id}, count:{view_count}"
EARLY_COUNT_MESSAGE = "item:{item_id}, count:{view_count},{window_end}"


def render_template(template: str, **values: Column) -> Column:
    """Substitute each `{name}` from `values`, falling back to the column with that name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat(*parts)


def histogram_json(histogram: ColumnLike) -> Column:
    """Serialize a value-to-count map as `{"count":{"<value>":<n>,...}}`."""
    return to_json(struct(as_column(histogram).alias("count")))


@dataclass(frozen=True)
class ReportStyle:
    """Templates for a ranking report, and the number displayed for its top-ranked entry."""

    heading_template: str
    line_template: str
    first_number: int = 1
    rule: str = "=" * 36

    def heading(self, window_end: ColumnLike) -> Column:
        """Render the heading that identifies a window by its end time."""
        return render_template(
            self.heading_template, time=format_utc_timestamp(window_end)
        )

    def line(self, rank: ColumnLike) -> Column:
        """Render the report line for the entry with the given 1-based rank."""
        return render_template(
            self.line_template, number=as_column(rank) + (self.first_number - 1)
        )


# Published formats of the hot items report, keyed by language.
REPORT_STYLES = {
    "zh": ReportStyle(
        "时间: {time}.0", "No{number}:  商品ID={item_id}  浏览量={view_count}", 0
    ),
    "en": ReportStyle(
        "time: {time}.0", "No{number}:  item={item_id}  views={view_count}"
    ),
}

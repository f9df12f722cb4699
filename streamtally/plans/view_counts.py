"""Page view counts and rankings shared by several query modules."""

from pyspark.sql import DataFrame

from streamtally.functions.times import HOUR
from streamtally.operators.measures import count
from streamtally.operators.ranking import top_n
from streamtally.operators.windows import WINDOW_END, aggregate_tumbling_windows
from streamtally.sources.shop import EVENT_MS


def count_hourly_views(views: DataFrame) -> DataFrame:
    """Return the `view_count` per item and hour."""
    return aggregate_tumbling_windows(
        views, ["item_id"], EVENT_MS, HOUR, {"view_count": count()}
    )


def get_top_three_items(counts: DataFrame) -> DataFrame:
    """Return each window's three most viewed items and their `place`; the smaller ID wins ties."""
    return top_n(counts, [WINDOW_END], "view_count", "item_id", 3)

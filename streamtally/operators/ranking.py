"""Top-N ranking per group and text reports of the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from streamtally.functions.columns import ColumnLike
from streamtally.functions.formats import ReportStyle
from streamtally.operators.windows import WINDOW_END
from streamtally.session import get_shuffle_partitions

RANK = "place"


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break_col: str, n: int
) -> DataFrame:
    """Return the `n` highest-scoring rows per group, with a 1-based rank in `place`.

    Ties are broken by ascending `tie_break_col`, which must be unique within a group. No task ranks
    an entire group: for small `n`, Spark keeps only each task's top rows before the shuffle, and
    for larger `n` the groups are salted and ranked in two stages.
    """
    sort_order = [col(score_col).desc(), col(tie_break_col)]

    def filter_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[ColumnLike]
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        return candidates_df.withColumn(RANK, rank).filter(col(RANK) <= n)

    spark = df.sparkSession
    if not group_cols:
        df = df.orderBy(*sort_order).limit(n)
    elif n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(tie_break_col), get_shuffle_partitions(spark))
        df = filter_top_n(df, [*group_cols, salt])
    other_cols = [name for name in df.columns if name not in (*group_cols, RANK)]
    return filter_top_n(df, group_cols).select(*group_cols, RANK, *other_cols)


def format_ranking_reports(ranked_df: DataFrame, style: ReportStyle) -> DataFrame:
    """Format each window's `top_n` rows as one block of text in the `report` column."""
    entry = struct(RANK, style.line(RANK).alias("text"))
    lines = sort_array(collect_list(entry))["text"]
    separator = lit(style.rule)
    report = concat_ws("\n", separator, style.heading(WINDOW_END), lines, separator)
    return ranked_df.groupBy(WINDOW_END).agg(
        concat(report, lit("\n\n")).alias("report")
    )

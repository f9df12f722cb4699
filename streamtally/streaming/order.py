"""Input order validation that keeps out-of-order rows out of a job's results without data loss."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from streamtally.sinks.append_table import AppendTable
from streamtally.sinks.folders import make_directory
from streamtally.streaming.runs import StreamRun

OUT_OF_ORDER = "out_of_order"
IS_DUPLICATE = "is_repeat"

_log = logging.getLogger(__name__)


class InputOrderError(ValueError):
    """Raised when the input violates the ordering that a job's results depend on."""


class OrderValidator:
    """Detects rows that are out of order relative to earlier batches or arrive after end of input.

    Such rows fail the job or, if the run diverts them, are quarantined in the `out_of_order` table.

    If `is_identity` is set, rows with equal `order` values are duplicates. The validator then logs
    the positions it has seen, and reads that log only when a batch has out-of-order rows, to
    distinguish duplicates from new rows.
    """

    def __init__(self, run: StreamRun, order: Sequence[str], is_identity: bool):
        self._run = run
        self.order = list(order)
        self._is_identity = is_identity
        schema = ", ".join(f"{name} bigint" for name in order)
        self._seen = AppendTable(run.spark, f"{run.checkpoint}/positions", schema)

    def split(
        self,
        df: DataFrame,
        batch_id: int,
        min_position: list,
        high_water_mark: list | None,
        ended: bool,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the in-order rows and any out-of-order rows, the latter with `IS_DUPLICATE`.

        `min_position` is the batch's lowest position, and `high_water_mark` is the highest
        position seen before the batch.
        """
        if ended:
            is_out_of_order = lit(True)
            message = "rows arrived after the end of the input"
        elif high_water_mark and (
            min_position < high_water_mark
            or (min_position == high_water_mark and self._is_identity)
        ):
            position = array(*self.order)
            threshold = lit(high_water_mark)
            is_out_of_order = (
                position <= threshold if self._is_identity else position < threshold
            )
            message = f"{self.order} went back from {high_water_mark} to {min_position}"
        else:
            return df, None
        if not self._run.diverts:
            raise InputOrderError(
                f"{message}; to set such rows aside, resume with --divert"
            )
        return df.filter(~is_out_of_order), self._flag_repeats(
            df.filter(is_out_of_order), batch_id
        )

    def record(
        self, df: DataFrame, out_of_order_df: DataFrame | None, batch_id: int
    ) -> None:
        """Quarantine non-duplicate out-of-order rows and, if `is_identity`, log seen positions."""
        if out_of_order_df is not None:
            diverted_df = out_of_order_df.filter(~col(IS_DUPLICATE)).drop(IS_DUPLICATE)
            if diverted_count := diverted_df.count():
                _log.warning(
                    "batch %d set %d rows aside as out of order",
                    batch_id,
                    diverted_count,
                )
                self._run.table(OUT_OF_ORDER, diverted_df.schema).append(
                    diverted_df, batch_id
                )
                df = df.unionByName(diverted_df)
        if self._is_identity:
            self._seen.append(df, batch_id)

    def _flag_repeats(self, out_of_order_df: DataFrame, batch_id: int) -> DataFrame:
        if not self._is_identity:
            return out_of_order_df.withColumn(IS_DUPLICATE, lit(False))
        spark = self._run.spark
        leading_col = col(self.order[0])
        make_directory(spark, self._seen.path)
        # The range filter lets the scan skip all but the few logged batches that overlap it.
        is_in_range = leading_col.between(
            *out_of_order_df.agg(F.min(leading_col), F.max(leading_col)).first()
        )
        seen_df = (
            spark.read.schema(f"{self._seen.schema}, batch bigint")
            .parquet(self._seen.path)
            .filter((col("batch") < batch_id) & is_in_range)
            .select(*self.order, lit(True).alias(IS_DUPLICATE))
        )
        return out_of_order_df.join(seen_df, self.order, "left").fillna(
            False, IS_DUPLICATE
        )

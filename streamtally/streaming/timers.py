"""User-defined stateful processing with one event-time timer per key."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from streamtally.functions.times import format_interval
from streamtally.operators.user_functions import build_schema
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.watermarks import (
    EVENT_TIME,
    time_shift,
    with_shifted_watermark,
)


class KeyedResult(NamedTuple):
    """The return value of a `KeyedLogic` callback.

    Attributes:
        state: The key's new state. None clears the state and its timer.
        wake_at: The event time at which the key's timer fires, or None for no timer.
        results: The output tuples to emit.
    """

    state: tuple | None
    wake_at: int | None = None
    results: Iterable[tuple] = ()


@dataclass(frozen=True)
class KeyedLogic:
    """User-defined callbacks and schemas for `process_keyed`.

    Attributes:
        on_tick: Called with the key's state, or None, and the aggregates of its next tick.
        on_timer: Called with the key's state and the timer's timestamp, after all earlier rows are
            processed. All timers fire at end of input, so it must not set new ones indefinitely.
        state_schema: The state schema, as a DDL string.
        result_schema: The output schema, as a DDL string.
    """

    on_tick: Callable[[tuple | None, Row], KeyedResult]
    on_timer: Callable[[tuple, int], KeyedResult]
    state_schema: str
    result_schema: str


def process_keyed(
    stream: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    time_col: str,
    tick_ms: int,
    aggregates: dict[str, Column],
    logic: KeyedLogic,
    *,
    delay: int = 0,
) -> DataFrame:
    """Apply `logic` to each key in event-time order and return the key and result columns.

    Rows are pre-aggregated into ticks (tumbling windows of `tick_ms`), so Python receives one row
    per tick even for hot keys. That row contains the given aggregates and `first_ms`, the tick's
    earliest event time. A timer fires before the first tick whose `first_ms` is at or after the
    timer's timestamp, regardless of batch boundaries.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    ticks_df = (
        with_shifted_watermark(stream, run, time_col, tick_ms, delay)
        .groupBy(window(EVENT_TIME, format_interval(tick_ms)), *keys)
        .agg(F.min(time_col).alias("first_ms"), *agg_exprs)
        .select(*keys, "first_ms", *aggregates)
    )
    schema = build_schema(ticks_df, keys, logic.result_schema)
    processor = _KeyedLogicProcessor(logic, tick_ms, schema.names)
    return ticks_df.groupBy(*keys).transformWithState(
        processor, schema, "append", "EventTime"
    )


class _KeyedLogicProcessor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic, tick_ms: int, columns: list[str]):
        self._logic = logic
        self._row = Row(*columns)
        self._tick = tick_ms
        self._shift = time_shift(tick_ms)
        self._stored_schema = StructType.fromDDL(
            f"_wake_at bigint, {logic.state_schema}"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._stored = handle.getValueState("state", self._stored_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        updates = [self._load()]
        if _has_timer(updates[0]):
            self._handle.deleteTimer(self._expiry(updates[0]))
        for tick in sorted(rows, key=lambda row: row.first_ms):
            updates += self._fire_timers(updates[-1], tick.first_ms)
            updates.append(self._logic.on_tick(updates[-1].state, tick))
        return self._conclude(key, updates)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs() - self._shift
        stored = self._load()
        timer_updates = self._fire_timers(stored, watermark - watermark % self._tick)
        return self._conclude(key, [stored, *timer_updates])

    def _load(self) -> KeyedResult:
        if not self._stored.exists():
            return KeyedResult(None)
        timer_ms, *state = self._stored.get()
        return KeyedResult(tuple(state), timer_ms)

    def _fire_timers(
        self, latest: KeyedResult, event_time_ms: int
    ) -> Iterator[KeyedResult]:
        while _has_timer(latest) and latest.wake_at <= event_time_ms:
            latest = self._logic.on_timer(latest.state, latest.wake_at)
            yield latest

    def _conclude(self, key: tuple, updates: list[KeyedResult]) -> Iterator[Row]:
        """Save the last update's state and timer, and return the output rows of all updates."""
        latest = updates[-1]
        if latest.state is None:
            self._stored.clear()
        else:
            self._stored.update((latest.wake_at, *latest.state))
        if _has_timer(latest):
            self._handle.registerTimer(self._expiry(latest))
        return (
            self._row(*key, *result) for update in updates for result in update.results
        )

    def _expiry(self, update: KeyedResult) -> int:
        """Return the timer's shifted expiry time.

        It is rounded up to a tick boundary so that all ticks with earlier rows are delivered first.
        """
        return update.wake_at + -update.wake_at % self._tick + self._shift


def _has_timer(update: KeyedResult) -> bool:
    return update.state is not None and update.wake_at is not None

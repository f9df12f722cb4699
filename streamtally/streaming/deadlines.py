"""Streaming detection of requests that receive no response before their deadline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from streamtally.functions.columns import as_condition
from streamtally.operators.deadlines import ANSWERED, flag_answered
from streamtally.streaming.batches import MicroBatch

DEADLINE = "deadline"


@dataclass(frozen=True, eq=False)
class DeadlineRule:
    """A timer that is started by a request and canceled by a response with the same key.

    Attributes:
        keys: The join keys that match a response to its request.
        request: The predicate, as a Column or SQL, for rows that start a timer.
        response: The predicate for rows that cancel all active timers for their key.
        limit: The timeout duration. A response at either boundary counts as on time.
    """

    keys: Sequence[str]
    request: Column | str
    response: Column | str
    limit: int


def find_missed_deadlines(
    batch: MicroBatch, rule: DeadlineRule, time: str, id_col: str
) -> DataFrame:
    """Return unanswered requests whose `deadline` passed in this batch of a time-ordered stream.

    Rows stay in state only for the rule's `limit`. `id_col` distinguishes requests that share a
    key. Rows with a null key only advance event time.
    """
    deadline = col(time) + rule.limit
    is_request, is_response = map(as_condition, (rule.request, rule.response))
    relevant_df = batch.rows.dropna(subset=list(rule.keys)).filter(
        is_request | is_response
    )
    buffered_df = batch.hold("recent_rows", relevant_df, until=deadline + 1)
    flagged_df = flag_answered(
        buffered_df.filter(is_request & batch.passed(deadline + 1)),
        buffered_df.filter(is_response),
        rule.keys,
        time,
        rule.limit,
        [id_col],
    )
    return (
        flagged_df.filter(~col(ANSWERED)).drop(ANSWERED).withColumn(DEADLINE, deadline)
    )

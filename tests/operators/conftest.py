import random
from typing import NamedTuple

import pytest

from tests.support import create_df


class Reading(NamedTuple):
    seq: int
    key: int | None
    time: int
    value: int | None


@pytest.fixture(scope="session")
def readings() -> list[Reading]:
    """Return rows in arrival order.

    The data includes two hot keys (one of them null), out-of-order event times, ties and nulls.
    """
    rng = random.Random(7)
    return [
        Reading(
            seq=3 * n - 500,
            key=rng.choice([1, 1, None, rng.randrange(2, 30), rng.randrange(2, 30)]),
            time=n - 300 - rng.choice([0, 0, 0, 1, 5, 90]) + 60 * (n // 400),
            value=rng.choice([None, *range(-4, 5)]),
        )
        for n in range(1500)
    ]


@pytest.fixture(scope="session")
def table(spark, readings):
    """Return `readings` as a DataFrame with the rows in random order."""
    shuffled = random.Random(8).sample(readings, len(readings))
    return create_df(
        spark, shuffled, "seq bigint, key bigint, time bigint, value bigint"
    )

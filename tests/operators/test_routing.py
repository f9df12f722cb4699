import pytest
from pyspark.sql.functions import col

from streamtally.operators.routing import Router
from tests.support import bag, create_df


@pytest.fixture
def numbers(spark):
    return create_df(spark, [(12,), (4,), (3,), (None,)], "n int")


def test_routes_by_first_matching_rule(numbers):
    router = Router([("large", "n > 10"), ("even", col("n") % 2 == 0)], default="rest")
    expected = [(12, "large"), (4, "even"), (3, "rest"), (None, "rest")]
    assert bag(router.assign(numbers)) == bag(expected)
    assert bag(router.branch(numbers, "even")) == bag([(4, "even")])


def test_multiple_rules_can_share_a_route():
    assert Router([("a", "n = 1"), ("b", "n = 2"), ("a", "n = 3")], "b").routes == [
        "a",
        "b",
    ]


def test_branch_raises_on_unknown_route(numbers):
    with pytest.raises(ValueError, match="evn"):
        Router([("even", "n % 2 = 0")], "rest").branch(numbers, "evn")

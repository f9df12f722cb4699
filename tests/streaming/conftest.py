import pytest

from tests.support import setting


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use two shuffle partitions; these tests have so few rows that more would only add overhead."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield

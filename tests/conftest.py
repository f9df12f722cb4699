import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from streamtally.operators.skew import MIN_ROWS_CONF
from streamtally.session import SESSION_SETTINGS

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        # On small test data, the optimizing JIT and large memory pages cost more than they save.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.showConsoleProgress", "false")
        # `work_done` needs every stage of its jobs, and Spark evicts skipped stages first, even
        # recent ones.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        # Split even small inputs into slices to exercise the same code path as large inputs.
        .config(MIN_ROWS_CONF, "1")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample tables, one subfolder per scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from streamtally.sinks import scratch, versioned_table
from streamtally.sinks.append_table import AppendTable, RoutedTables
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from tests.support import bag, create_df, setting

SCHEMA = "day bigint, value string"


def create_failing_df(spark):
    value = when(col("id") == 7, raise_error(lit("lost"))).otherwise("new")
    return spark.range(8).select(col("id").alias("day"), value.alias("value"))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, rows in [(0, [(1, "a")]), (1, []), (0, [(1, "a")]), (2, [(2, "b")])]:
        table.append(create_df(spark, rows, SCHEMA), batch_id)
    assert bag(table.read()) == bag([(1, "a"), (2, "b")])


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark), 0)
    assert table.read().isEmpty()
    table.append(create_df(spark, [(1, "a")], SCHEMA), 0)
    assert bag(table.read()) == bag([(1, "a")])


def test_each_route_can_be_read_independently(spark, tmp_path):
    tables = RoutedTables(spark, str(tmp_path), ["left", "right", "unused"], SCHEMA)
    rows = [(1, "a", "left"), (2, "", "right")]
    for _ in range(2):
        tables.append(create_df(spark, rows, f"{SCHEMA}, route string"), 0)
    assert bag(tables.read()) == bag(rows)
    assert bag(spark.read.parquet(str(tmp_path / "right")).drop("batch")) == bag(
        [(2, "")]
    )
    assert tables.table("unused").read().isEmpty()


@pytest.mark.parametrize("route", ["", "../up", "_hidden", "a=b"])
def test_routes_must_be_plain_directory_names(spark, tmp_path, route):
    with pytest.raises(ValueError, match="cannot name a folder"):
        RoutedTables(spark, str(tmp_path), [route], SCHEMA)


def test_republishing_replaces_table_and_retains_old_files(spark, tmp_path):
    old_snapshot_df = publish_table(
        create_df(spark, [(1, "old")], SCHEMA), str(tmp_path)
    ).read()
    publish_table(create_df(spark, [(2, "new")], SCHEMA), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    assert bag(table.read()) == bag([(2, "new")])
    assert bag(old_snapshot_df) == bag([(1, "old")])
    assert table.superseded() == [f"{tmp_path}/version=0/part=0"]


def test_replaces_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition=col("day"))
    assert table.read().isEmpty()
    table.replace(create_df(spark, [(-1, "kept"), (2, "old"), (3, "emptied")], SCHEMA))
    table.replace(create_df(spark, [(2, "new")], SCHEMA), partitions={2, 3})
    assert bag(table.read()) == bag([(-1, "kept"), (2, "new")])
    assert bag(table.read({2})) == bag([(2, "new")])
    table.replace(create_df(spark, [(9, "only")], SCHEMA))
    assert bag(table.read()) == bag([(9, "only")])


def test_writer_expires_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "GRACE_VERSIONS", 1)
    previous_writer, table = (
        VersionedTable(spark, str(tmp_path), SCHEMA, partition=col("day"))
        for _ in range(2)
    )
    previous_writer.replace(create_df(spark, [(1, "a")], SCHEMA))
    table.replace(create_df(spark, [(1, "b"), (2, "kept")], SCHEMA))
    for value in "cde":
        table.replace(create_df(spark, [(1, value)], SCHEMA), partitions={1})
    assert bag(table.read()) == bag([(1, "e"), (2, "kept")])
    assert table.superseded() == [f"{tmp_path}/version={n}/part=1" for n in (0, 3)]
    assert not (tmp_path / "version=2").exists()


def test_failed_replace_leaves_table_readable(spark, tmp_path):
    table = publish_table(create_df(spark, [(1, "old")], SCHEMA), str(tmp_path))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert bag(table.read()) == bag([(1, "old")])


def test_scratch_tables_are_written_to_shared_checkpoint_directory(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_directory_requires_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    session = spark.newSession()
    with setting(session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        session.conf.unset("spark.checkpoint.dir")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_directory(session, "test")

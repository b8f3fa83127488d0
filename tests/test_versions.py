"""Versions of published tables, storage of a run's intermediates, and tables that change together."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from menagerie import session
from menagerie.plans.refresh import hourly_refresh, publish_generation
from menagerie.schemas import ENRICHED_TABLE
from menagerie.session import checkpoint_dir, new_run_folder, path_exists, run_storage
from menagerie.sources.checkpoint import reliable_checkpoint
from menagerie.sources.releases import current_release, publish_together
from menagerie.sources.sinks import fresh_namespace, point_table, publish_table, qualified, write_version
from menagerie.sources.tables import read_slices
from menagerie.sources.versions import published_version, remove_old_versions, republish, version_report, versions


def folders(spark):
    """What lies in the shared checkpoint folder."""
    path = checkpoint_dir(spark).removeprefix("file:")
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def data_folder(spark, namespace, table):
    return spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, table)}").filter("col_name = 'Location'").first()["data_type"]


def test_going_back_and_cleaning_up(spark, sf0001):
    ns, before = fresh_namespace(spark, "t_rollback"), folders(spark)
    first = sorted(map(repr, publish_generation(spark, *read_slices(spark, sf0001), ns, generation=1, run_id=1).collect()))
    for run in (2, 3, 4):
        publish_generation(spark, *read_slices(spark, sf0001), ns, generation=run, run_id=run)
    assert folders(spark) == before  # no intermediate outlives its run
    stored = versions(spark, ns, ENRICHED_TABLE)
    assert [v.run for v in stored] == [4, 3, 2, 1] and published_version(spark, ns, ENRICHED_TABLE) == stored[0].table

    again = republish(spark, ns, ENRICHED_TABLE, 1)
    assert sorted(map(repr, again.collect())) == first
    gone = data_folder(spark, ns, stored[2].table)
    assert remove_old_versions(spark, ns, ENRICHED_TABLE, keep=2) == [stored[2].table]
    assert remove_old_versions(spark, ns, ENRICHED_TABLE, keep=2) == []
    assert not path_exists(spark, gone)
    report = sorted(map(tuple, version_report(spark, ns, ENRICHED_TABLE).collect()))
    assert [(run, published) for run, published, _ in report] == [(1, True), (3, False), (4, False)]
    assert report[0][2] == len(first)
    with pytest.raises(ValueError, match="no version of run 2"):
        republish(spark, ns, ENRICHED_TABLE, 2)


def test_rows_are_counted_while_they_are_written(spark):
    ns = fresh_namespace(spark, "t_counts")
    rows = spark.range(0, 100, 1, 4).repartition(3).filter("id % 2 = 0")
    write_version(rows, ns, "t", 7)
    write_version(rows.filter("id > 1000"), ns, "t", 8)
    assert [(v.run, v.rows) for v in versions(spark, ns, "t")] == [(8, 0), (7, 50)]


def test_hourly_refresh_keeps_a_few_versions(spark, sf0001):
    ns, before = fresh_namespace(spark, "t_hourly"), folders(spark)
    for _ in range(3):
        result = hourly_refresh(spark, *read_slices(spark, sf0001), ns, keep=2)
    assert [v.run for v in versions(spark, ns, ENRICHED_TABLE)] == [3, 2]
    assert result.row_count == result.table.count() and folders(spark) == before


def test_versions_of_other_tables_stay(spark):
    ns = fresh_namespace(spark, "t_names")
    publish_table(spark.range(1), ns, "t")
    publish_table(spark.range(2), ns, "t__v2")
    spark.range(3).write.saveAsTable(qualified(ns, "t__var"))  # someone else's table with a similar name
    publish_table(spark.range(4), ns, "t")
    assert len(remove_old_versions(spark, ns, "t", keep=1)) == 1
    assert spark.table(qualified(ns, "t__v2")).count() == 2 and spark.table(qualified(ns, "t__var")).count() == 3


def test_intermediates_go_with_their_run_also_when_it_fails(spark):
    with pytest.raises(RuntimeError, match="made up"):
        with run_storage(spark, "outer") as outer:
            with run_storage(spark, "inner") as inner:
                stored = reliable_checkpoint(spark.range(5).withColumn("a b", F.lit("x")))
                assert inner.startswith(outer) and stored.count() == 5 and path_exists(spark, inner)
            assert not path_exists(spark, inner) and path_exists(spark, outer)
            raise RuntimeError("made up for the test")
    assert not path_exists(spark, outer)
    assert not new_run_folder(spark, "after").startswith(outer)


def test_a_cluster_without_shared_storage_is_an_error(spark, monkeypatch, tmp_path):
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    conf = SimpleNamespace(get=lambda name, default=None: settings.get(name, default))
    context = SimpleNamespace(master="spark://made-up:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    monkeypatch.setattr(session, "_scheme", lambda _, path: "file")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))


def test_a_table_is_replaced_by_its_location(spark):
    ns = fresh_namespace(spark, "t_location")
    for n in (4, 2):
        point_table(spark, ns, "t", write_version(spark.range(n), ns, "t"))
        assert spark.table(qualified(ns, "t")).count() == n
    point_table(spark, ns, "t", write_version(spark.range(3).withColumnRenamed("id", "other"), ns, "t"))
    assert spark.table(qualified(ns, "t")).columns == ["other"]


def test_tables_change_together_or_not_at_all(spark):
    ns = fresh_namespace(spark, "t_together")
    read = lambda: [spark.table(qualified(ns, name)).count() for name in ("a", "b")]
    publish_together(spark, ns, {"a": spark.range(1), "b": spark.range(2)})
    failing = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        publish_together(spark, ns, {"a": spark.range(5), "b": failing})
    assert read() == [1, 2] and current_release(spark, ns) == 1
    grown = spark.table(qualified(ns, "a")).unionAll(spark.range(3))
    publish_together(spark, ns, {"a": grown, "b": spark.range(0)})
    assert read() == [4, 0]
    publish_together(spark, ns, {"a": spark.range(6), "b": spark.range(7)})
    assert read() == [6, 7]
    assert spark.table(qualified(ns, "a__releases")).select("release").distinct().count() == 2

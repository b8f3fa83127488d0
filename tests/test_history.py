"""The catalog's history across downloads."""

import pytest
from pyspark.sql import functions as F

from menagerie.plans import history
from menagerie.plans.history import CATALOG_HISTORY_SQL, catalog_after, run_catalog_history, take_in
from menagerie.schemas import RAW_SCHEMA
from menagerie.sources.sinks import fresh_namespace, qualified
from menagerie.sources.tables import read_raw
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_matches_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_same(run_catalog_history(spark, source), duck(source), CATALOG_HISTORY_SQL)


def entries(spark, *rows):
    """Made-up catalog rows of (ID, NAME, HEIGHT_METERS); all other columns are NULL."""
    frame = spark.createDataFrame(list(rows), "ID bigint, NAME string, HEIGHT_METERS double")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


def versions(history_rows):
    return sorted(tuple(r) for r in history_rows.select("ID", "NAME", "valid_from", "valid_to").collect())


def test_versions_open_and_end(spark):
    ns, nan = fresh_namespace(spark, "t_history"), float("nan")
    take_in(entries(spark, (1, "a", nan), (2, "b", None), (3, "c", 1.0), (3, "c", 1.0)), ns)
    take_in(entries(spark, (1, "a", nan), (2, "B", None), (3, "x", 1.0), (3, "y", 1.0), (None, "z", 1.0)), ns)
    found = versions(take_in(entries(spark, (2, "b", None), (4, "d", 0.0)), ns))
    assert found == [(1, "a", 1, None), (2, "B", 2, 3), (2, "b", 1, 2), (2, "b", 3, None), (3, "c", 1, None), (4, "d", 3, None)]
    names = [sorted(r.NAME for r in catalog_after(spark, ns, n).collect()) for n in (1, 2, 3)]
    assert names == [["a", "b", "c"], ["B", "a", "c"], ["a", "b", "c", "d"]]
    aside = spark.table(qualified(ns, "catalog_history_quarantine"))
    assert sorted((r.NAME, r.load) for r in aside.collect()) == [("x", 2), ("y", 2), ("z", 2)]
    assert versions(take_in(entries(spark, (2, "b", None), (4, "d", 0.0)), ns)) == found
    assert versions(take_in(entries(spark, (1, "a", 0.0)).limit(0), ns)) == found


def test_an_empty_first_load_gives_an_empty_history(spark, sf0001):
    ns = fresh_namespace(spark, "t_empty")
    assert take_in(read_raw(spark, sf0001).limit(0), ns).count() == 0
    assert versions(take_in(entries(spark, (1, "a", 1.0)), ns)) == [(1, "a", 2, None)]


def test_a_stopped_load_is_not_seen_and_is_written_over(spark, monkeypatch):
    ns = fresh_namespace(spark, "t_stopped")
    before = spark_rows(take_in(entries(spark, (1, "a", 1.0)), ns))
    write = history._write_partition

    def write_and_stop(rows, namespace, name, column, load):
        write(rows, namespace, name, column, load)
        if name == history.VERSION_TABLE:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history, "_write_partition", write_and_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            take_in(entries(spark, (1, "wrong", 1.0), (2, "wrong", 1.0)), ns)
    assert spark_rows(spark.table(qualified(ns, "catalog_history"))) == before
    assert versions(take_in(entries(spark, (1, "b", 1.0)), ns)) == [(1, "a", 1, 2), (1, "b", 2, None)]

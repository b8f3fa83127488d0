"""Publishing: versioned replace, stop safety, run records appended once, lossless CSV."""

import decimal
import math

from pyspark.sql import functions as F

from menagerie.functions.sink_types import sink_type
from menagerie.plans.refresh import publish_via_csv
from menagerie.session import new_run_folder, path_exists
from menagerie.sources.checkpoint import write_parquet_checkpoint
from menagerie.sources.csv import export_csv, read_csv
from menagerie.sources.sinks import (
    append_once,
    conform_types,
    fresh_namespace,
    point_view,
    publish_table,
    qualified,
    write_version,
)
from menagerie.operators.audit import HISTORY_SCHEMA


def test_publish_replaces_whole_table(spark):
    ns = fresh_namespace(spark, "t_publish")
    publish_table(spark.range(5), ns, "t")
    publish_table(spark.range(3), ns, "t")
    publish_table(spark.range(3), ns, "t")
    assert sorted(r.id for r in spark.table(qualified(ns, "t")).collect()) == [0, 1, 2]


def test_stopped_run_leaves_previous_table(spark):
    ns = fresh_namespace(spark, "t_stop")
    publish_table(spark.range(4), ns, "t")
    version = write_version(spark.range(100), ns, "t")  # written, never published
    assert spark.table(qualified(ns, "t")).count() == 4
    point_view(spark, ns, "t", version)
    assert spark.table(qualified(ns, "t")).count() == 100


def test_append_once_is_idempotent(spark):
    ns = fresh_namespace(spark, "t_append")
    rows = spark.createDataFrame(
        [("catalog_enriched", 5, None, 1, "ID", "bigint")], HISTORY_SCHEMA
    )
    for _ in range(3):
        append_once(rows, ns, "h", ["table_name", "run_id", "position"], HISTORY_SCHEMA)
    assert spark.table(qualified(ns, "h")).count() == 1


# Strings made up for the test: blanks, quotes, separators, newlines, a lone backslash, Unicode.
TRICKY = [None, "", " p ", 'a,"b"', "line1\nline2", "back\\slash", "é ♀ ♂", '"', "x" * 1500, "\r\n"]


def test_csv_export_and_load_lose_nothing(spark):
    rows = [
        (i, s, [math.inf, -math.inf, -0.0, 0.1 + 0.2, 1e-300][i % 5], i % 2 == 0, decimal.Decimal("6.9"))
        for i, s in enumerate(TRICKY)
    ]
    rows.append((99, None, None, None, None))
    df = spark.createDataFrame(rows, "i long, s string, d double, b boolean, m decimal(38,1)")
    folder = new_run_folder(spark, "csv-test")
    export_csv(df.repartition(3), folder)
    back = read_csv(spark, folder, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_load_fails_on_bad_line(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    # A made-up broken file: the second data line has text where a number belongs.
    (bad / "part-0.csv").write_text("i,d\n1,2.0\ntwo,3.0\n")
    df = read_csv(spark, str(bad), spark.createDataFrame([], "i long, d double").schema)
    try:
        df.collect()
    except Exception as e:
        assert "Malformed" in str(e) or "FAILFAST" in str(e) or "parse" in str(e).lower()
    else:
        raise AssertionError("a bad line must fail the load")


def test_publish_via_csv_round_trip_and_staging_removed(spark, monkeypatch):
    df = spark.createDataFrame(
        [(i, s, float(i) / 3, i * 1.5) for i, s in enumerate(TRICKY)],
        "i int, s string, d double, f float",
    )
    made = []
    import menagerie.plans.refresh as refresh

    original = refresh.new_run_folder

    def remember(spark_, purpose):
        made.append(original(spark_, purpose))
        return made[-1]

    monkeypatch.setattr(refresh, "new_run_folder", remember)
    ns = fresh_namespace(spark, "t_csv")
    loaded = publish_via_csv(spark, df, ns, "t")
    assert [f.dataType.simpleString() for f in loaded.schema.fields] == ["bigint", "string", "double", "double"]
    expected = conform_types(df)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, expected.collect()))
    assert made and not path_exists(spark, made[0])


def test_conform_types_keeps_decimal_scale(spark):
    df = spark.createDataFrame([(decimal.Decimal("6.9"), 1)], "m decimal(38,1), i int")
    out = conform_types(df)
    assert out.schema["m"].dataType.simpleString() == "decimal(38,1)"
    assert out.first().m == decimal.Decimal("6.9")


def test_nested_columns_are_stored_as_the_reported_type(spark):
    df = spark.createDataFrame([((1, "x"), {2: 0.5}, b"ab", [1]), (None, None, None, None)], "s struct<a: int, b: string>, m map<int, double>, b binary, l array<int>")
    stored = publish_table(conform_types(df), fresh_namespace(spark, "t_variant"), "t")
    assert {f.name: sink_type(f.dataType) for f in stored.schema} == {f.name: sink_type(f.dataType) for f in df.schema}
    assert [f.dataType.simpleString() for f in stored.schema] == ["variant", "variant", "variant", "array<int>"]
    values = stored.selectExpr("variant_get(s, '$.b', 'string')", "variant_get(m, '$.2', 'double')", "cast(b AS binary)").collect()
    assert sorted(map(tuple, values), key=repr) == [("x", 0.5, b"ab"), (None, None, None)]


def test_struct_columns_are_published_through_csv(spark):
    df = spark.createDataFrame([(1, (5, 'a "b"'), ["x", None]), (2, None, [])], "i int, s struct<a: int, b: string>, l array<string>")
    loaded = publish_via_csv(spark, df, fresh_namespace(spark, "t_csv_nested"), "t")
    found = loaded.orderBy("i").selectExpr("i", "variant_get(s, '$.b', 'string') AS b", "l").collect()
    assert list(map(tuple, found)) == [(1, 'a "b"', ["x", None]), (2, None, [])]


def test_parquet_checkpoint_round_trip(spark):
    df = spark.createDataFrame([(1, " é ", float("nan")), (2, None, -0.0)], "i long, s string, d double")
    back = write_parquet_checkpoint(df, new_run_folder(spark, "ckpt-test"))
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert back.filter(F.col("s").isNull()).count() == 1


def test_failed_write_keeps_published_table(spark):
    import pytest

    ns = fresh_namespace(spark, "t_fail")
    publish_table(spark.range(10), ns, "t")
    # Some tasks write their files before one row makes the job fail.
    failing = spark.range(0, 1000, 1, 8).withColumn(
        "x", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped mid-write"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="stopped mid-write"):
        publish_table(failing, ns, "t")
    assert spark.table(qualified(ns, "t")).count() == 10
    publish_table(spark.range(7), ns, "t")
    assert spark.table(qualified(ns, "t")).count() == 7

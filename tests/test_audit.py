"""Schema snapshots and drift, row counts and key checks on small hand-built tables."""

from datetime import datetime, timezone

from pyspark.sql import types as T

from menagerie.functions.sink_types import sink_type
from menagerie.operators.audit import (
    HISTORY_SCHEMA,
    duplicate_key_rows,
    key_integrity_report,
    row_counts,
    schema_drift,
    schema_snapshot,
    unmatched_keys,
)

T0 = datetime(2026, 11, 22, tzinfo=timezone.utc)


def test_schema_drift_reports_each_change(spark):
    history = spark.createDataFrame(
        [
            ("out", 1, T0, 1, "ID", "bigint"),
            ("out", 1, T0, 2, "OLD", "int"),
            ("out", 2, T0, 1, "ID", "bigint"),
            ("out", 2, T0, 2, "GONE", "string"),
            ("out", 2, T0, 3, "RANK", "int"),
            ("out", 2, T0, 3, "RANK", "int"),
        ],
        HISTORY_SCHEMA,
    )
    current = schema_snapshot(
        spark,
        {"out": T.StructType([T.StructField("RANK", T.LongType()), T.StructField("ID", T.LongType()), T.StructField("NEW", T.DoubleType())]), "fresh": T.StructType([T.StructField("A", T.StringType())])},
        3,
        T0,
    )
    got = {tuple(r) for r in schema_drift(history, current, ["out", "fresh"]).collect()}
    assert got == {
        ("out", "GONE", "removed", "string", None),
        ("out", "RANK", "type_changed", "int", "bigint"),
        ("out", "NEW", "added", None, "double"),
        ("fresh", "A", "added", None, "string"),
    }


def test_snapshot_positions_and_types(spark):
    schema = T.StructType([T.StructField("ID", T.LongType()), T.StructField("M", T.DecimalType(38, 6))])
    rows = schema_snapshot(spark, {"t": schema}, 9, T0).collect()
    assert [(r.position, r.column_name, r.data_type, r.run_id) for r in rows] == [
        (1, "ID", "bigint", 9),
        (2, "M", "decimal(38,6)", 9),
    ]


def test_sink_type_map():
    assert sink_type(T.LongType()) == "INTEGER" and sink_type(T.ShortType()) == "INTEGER"
    assert sink_type(T.FloatType()) == "FLOAT" and sink_type(T.StringType()) == "VARCHAR"
    assert sink_type(T.DecimalType(12, 2)) == "DECIMAL(12,2)"
    assert sink_type(T.ArrayType(T.StringType())) == "ARRAY"
    assert sink_type(T.DayTimeIntervalType()) == "INTERVAL"
    assert sink_type(T.TimestampType()) == "TIMESTAMP" and sink_type(T.DateType()) == "DATE"
    assert sink_type(T.StructType([])) == "VARIANT" and sink_type(T.MapType(T.StringType(), T.LongType())) == "VARIANT"


def _slices(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z"), (None, "n"), (3, None), (3, None)], "ID long, v string")
    b = spark.createDataFrame([(1, 1.0), (2, 2.0), (4, 4.0)], "ID long, w double")
    c = spark.createDataFrame([(1, True), (2, None), (3, False), (None, True)], "ID long, f boolean")
    return {"a": a, "b": b, "c": c}


def test_key_integrity_report(spark):
    got = {r.table_name: tuple(r)[1:] for r in key_integrity_report(_slices(spark), "ID").collect()}
    assert got == {
        "a": (7, 1, 3, 3, 2, 1),
        "b": (3, 0, 3, 0, 0, 1),
        "c": (4, 1, 3, 0, 0, 1),
    }


def test_duplicate_and_unmatched_keys(spark):
    dup = {tuple(r) for r in duplicate_key_rows(_slices(spark), "ID").collect()}
    assert dup == {("a", 1, 2, 1), ("a", 2, 2, 2), ("a", 3, 2, 1)}
    flags = {"a": "in_a", "b": "in_b", "c": "in_c"}
    un = {tuple(r) for r in unmatched_keys(_slices(spark), "ID", flags).collect()}
    assert un == {(3, True, False, True), (4, False, True, False)}


def test_row_counts(spark):
    got = {tuple(r) for r in row_counts({"x": spark.range(3), "y": spark.range(0)}).collect()}
    assert got == {("x", 3), ("y", 0)}


def test_schema_change_timeline(spark):
    from menagerie.operators.audit import schema_change_timeline

    t1 = datetime(2026, 11, 22, 1, tzinfo=timezone.utc)
    t3 = datetime(2026, 11, 22, 3, tzinfo=timezone.utc)
    history = spark.createDataFrame(
        [
            # Run 3 is appended first (a late row for run 1 follows); run 2 recorded nothing.
            ("out", 3, t3, 1, "ID", "bigint"),
            ("out", 3, t3, 2, "RANK", "bigint"),
            ("out", 1, t1, 1, "ID", "bigint"),
            ("out", 1, t1, 2, "RANK", "int"),
            ("out", 1, t1, 3, "OLD", "string"),
            ("out", 1, t1, 3, "OLD", "string"),
        ],
        HISTORY_SCHEMA,
    )
    got = {tuple(r) for r in schema_change_timeline(history, ["out"]).collect()}
    assert got == {
        ("out", 3, t3.replace(tzinfo=None), 1, "RANK", "type_changed", "int", "bigint"),
        ("out", 3, t3.replace(tzinfo=None), 1, "OLD", "removed", "string", None),
    }

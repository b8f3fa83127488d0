"""Data checks run around a refresh: schema snapshots and drift, row counts, key integrity.

Everything is an aggregation in Spark; only schemas (metadata, one row per column) are built on
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.operators.names import as_column

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_started_at", T.TimestampType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("data_type", T.StringType(), True),
    ]
)
HISTORY_KEYS = ["table_name", "run_id", "position"]

ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)

DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("change", T.StringType(), True),
        T.StructField("previous_type", T.StringType(), True),
        T.StructField("current_type", T.StringType(), True),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """Lower-case type name as recorded in the schema history ('bigint', 'decimal(38,6)')."""
    return data_type.simpleString().lower()


def schema_snapshot(
    spark: SparkSession,
    outputs: Mapping[str, T.StructType],
    run_id: int,
    run_started_at: datetime,
) -> DataFrame:
    """One row per column of each output: table, run, 1-based position, name and type."""
    rows = [
        (table, int(run_id), run_started_at, i, f.name, type_name(f.dataType))
        for table, schema in outputs.items()
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def latest_snapshots(history: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The columns each table recorded in its latest run (greatest run_id), once each.

    Repeated rows (retried appends) count once; rows appended late count like any other.
    """
    h = history.filter(F.col("table_name").isin(list(tables))).dropDuplicates(HISTORY_KEYS)
    last = h.groupBy("table_name").agg(F.max("run_id").alias("run_id"))
    prev = h.join(last, ["table_name", "run_id"])
    # A name recorded twice in one run keeps its first position.
    return prev.groupBy("table_name", "column_name").agg(
        F.min_by("data_type", "position").alias("data_type")
    )


def schema_drift(history: DataFrame, current: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Columns added, removed or retyped per table since its latest recorded snapshot.

    Names match exactly (case-sensitive); moved positions are not changes. A table with no
    snapshot reports every current column as added.
    """
    prev = latest_snapshots(history, tables).select(
        "table_name", "column_name", F.col("data_type").alias("previous_type")
    )
    cur = (
        current.filter(F.col("table_name").isin(list(tables)))
        .groupBy("table_name", "column_name")
        .agg(F.min_by("data_type", "position").alias("current_type"))
    )
    both = prev.join(cur, ["table_name", "column_name"], "full")
    change = (
        F.when(F.col("previous_type").isNull(), F.lit("added"))
        .when(F.col("current_type").isNull(), F.lit("removed"))
        .when(F.lower("previous_type") != F.lower("current_type"), F.lit("type_changed"))
    )
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("table_name", "column_name", "change", "previous_type", "current_type")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table: one aggregation per table, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _presence(slices: Mapping[str, DataFrame], key: str) -> DataFrame:
    """One row per distinct non-NULL key with a flag per slice telling whether it occurs there."""
    names = list(slices)
    tagged = [
        df.select(as_column(key).alias(key))
        .filter(F.col(key).isNotNull())
        .distinct()
        .withColumn("__slice", F.lit(name))
        for name, df in slices.items()
    ]
    union = reduce(DataFrame.unionByName, tagged)
    return union.groupBy(key).agg(
        *[F.max(F.col("__slice") == F.lit(n)).alias(f"__in_{n}") for n in names]
    )


def unmatched_keys(
    slices: Mapping[str, DataFrame], key: str, flags: Mapping[str, str]
) -> DataFrame:
    """Distinct non-NULL keys present in some slices but not all, with one flag per slice."""
    pres = _presence(slices, key)
    cols = [F.col(f"__in_{n}") for n in slices]
    everywhere = reduce(lambda a, b: a & b, cols)
    return pres.filter(~everywhere).select(
        key, *[F.col(f"__in_{n}").alias(flags[n]) for n in slices]
    )


def duplicate_key_rows(slices: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per slice, every non-NULL key on more than one row: its rows and its distinct rows.

    Rows are compared on all columns with NULLs equal; map-side aggregation collapses exact
    copies before the shuffle, so a key repeated a million times costs no more than once.
    """
    parts = []
    for name, df in slices.items():
        per_row = (
            df.filter(as_column(key).isNotNull())
            .groupBy(*[as_column(c) for c in df.columns])
            .agg(F.count(F.lit(1)).alias("__copies"))
        )
        per_key = per_row.groupBy(as_column(key).alias(key)).agg(
            F.sum("__copies").cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        parts.append(
            per_key.filter(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"), key, "row_count", "distinct_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_integrity_report(slices: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per slice: rows, NULL keys, distinct keys, repeated keys, exact repeat rows and keys
    missing from at least one other slice."""
    pres = _presence(slices, key)
    names = list(slices)
    everywhere = reduce(lambda a, b: a & b, [F.col(f"__in_{n}") for n in names])
    unmatched = pres.agg(
        *[
            F.count(F.when(F.col(f"__in_{n}") & ~everywhere, True)).alias(n)
            for n in names
        ]
    )
    unmatched = unmatched.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("table_name"), F.col(n).cast("long").alias("unmatched_ids"))
                    for n in names
                ]
            )
        ).alias("u")
    ).select("u.*")
    parts = []
    for name, df in slices.items():
        k = as_column(key)
        basic = df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.count(F.when(k.isNull(), True)).cast("long").alias("null_id_rows"),
        )
        ids = (
            df.filter(k.isNotNull())
            .groupBy(k.alias("__k"))
            .agg(F.count(F.lit(1)).alias("__n"))
            .agg(
                F.count(F.lit(1)).cast("long").alias("distinct_ids"),
                F.count(F.when(F.col("__n") > 1, True)).cast("long").alias("repeated_ids"),
            )
        )
        copies = (
            df.groupBy(*[as_column(c) for c in df.columns])
            .agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("exact_repeat_rows"))
        )
        part = (
            basic.withColumn("table_name", F.lit(name))
            .join(ids.withColumn("table_name", F.lit(name)), "table_name")
            .join(copies.withColumn("table_name", F.lit(name)), "table_name")
        )
        parts.append(part)
    report = reduce(DataFrame.unionByName, parts).join(unmatched, "table_name", "left")
    return report.select(
        "table_name",
        "row_count",
        "null_id_rows",
        "distinct_ids",
        "repeated_ids",
        "exact_repeat_rows",
        F.coalesce("unmatched_ids", F.lit(0)).cast("long").alias("unmatched_ids"),
    )


def schema_change_timeline(history: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Every column change between consecutive recorded runs of each table.

    Runs are ordered by run id; a run that recorded nothing is skipped, so each run is compared
    with the latest run before it that recorded columns. Repeated rows count once. Only the
    list of runs per table (one row per run) is windowed; the column rows are joined by key.
    """
    h = history.filter(F.col("table_name").isin(list(tables))).dropDuplicates(HISTORY_KEYS)
    runs = h.groupBy("table_name", "run_id").agg(F.min("run_started_at").alias("run_started_at"))
    ordered = Window.partitionBy("table_name").orderBy("run_id")
    pairs = runs.withColumn("previous_run_id", F.lag("run_id").over(ordered)).filter(
        F.col("previous_run_id").isNotNull()
    )
    cols = h.groupBy("table_name", "run_id", "column_name").agg(
        F.min_by("data_type", "position").alias("data_type")
    )
    cur = cols.join(pairs.drop("run_started_at"), ["table_name", "run_id"]).select(
        "table_name", "run_id", "previous_run_id", "column_name", F.col("data_type").alias("current_type")
    )
    old = cols.select(
        "table_name",
        F.col("run_id").alias("previous_run_id"),
        "column_name",
        F.col("data_type").alias("previous_type"),
    ).join(pairs.select("table_name", "run_id", "previous_run_id"), ["table_name", "previous_run_id"])
    both = cur.join(old, ["table_name", "run_id", "previous_run_id", "column_name"], "full")
    change = (
        F.when(F.col("previous_type").isNull(), F.lit("added"))
        .when(F.col("current_type").isNull(), F.lit("removed"))
        .when(F.lower("previous_type") != F.lower("current_type"), F.lit("type_changed"))
    )
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .join(pairs.select("table_name", "run_id", "run_started_at"), ["table_name", "run_id"])
        .select(
            "table_name",
            "run_id",
            "run_started_at",
            "previous_run_id",
            "column_name",
            "change",
            "previous_type",
            "current_type",
        )
    )

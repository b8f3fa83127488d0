"""Run records kept beside the published tables: schema history and row counts.

Both are append-only tables in the job's namespace. Each run appends its rows once (keyed by
run), in a single committed file, so a retried or restarted run never leaves a partial or a
doubled record. Earlier history kept elsewhere (for example the snapshots of an older system)
can be passed in and is read together with the namespace's own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.operators.audit import HISTORY_KEYS, HISTORY_SCHEMA, schema_snapshot
from menagerie.sources.sinks import append_once, qualified, table_exists
from menagerie.sources.tables import scan_table, table_path

HISTORY_TABLE = "column_history"
COUNTS_TABLE = "built_row_counts"

COUNT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)


def schema_history(
    spark: SparkSession, namespace: str, prior: DataFrame | None = None
) -> DataFrame:
    """All recorded snapshots: the namespace's own history plus any prior history given."""
    parts = []
    if prior is not None:
        parts.append(prior.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields]))
    if table_exists(spark, namespace, HISTORY_TABLE):
        parts.append(spark.table(qualified(namespace, HISTORY_TABLE)))
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def next_run_id(spark: SparkSession, namespace: str, prior: DataFrame | None = None) -> int:
    """One more than the greatest run id recorded so far (1 for an empty history)."""
    last = schema_history(spark, namespace, prior).agg(F.max("run_id")).first()[0]
    return 1 if last is None else int(last) + 1


def record_run(
    spark: SparkSession,
    namespace: str,
    table: str,
    published: DataFrame,
    run_id: int,
    run_started_at: datetime,
    count: int,
) -> None:
    """Append the published table's schema snapshot and row count for this run, once."""
    snapshot = schema_snapshot(spark, {table: published.schema}, run_id, run_started_at)
    append_once(snapshot, namespace, HISTORY_TABLE, HISTORY_KEYS, HISTORY_SCHEMA)
    counts = spark.createDataFrame([(table, int(run_id), count)], COUNT_LOG_SCHEMA)
    append_once(counts, namespace, COUNTS_TABLE, ["table_name", "run_id"], COUNT_LOG_SCHEMA)


def run_log(records: DataFrame) -> DataFrame:
    """One row per refresh run, failed ones included: run_id, row_count, drift_count and published_at.

    A run that was started again under its id stays one row: its latest known row count (the greatest of equally
    late ones), the different columns of all its drift records, and its latest publish time. Repeated records
    and the order in which they were appended make no difference.
    """
    of = lambda record, value: F.when(F.col("record") == record, value)
    known = F.when(F.col("row_count").isNotNull(), F.struct("recorded_at", "row_count"))
    return records.groupBy("run_id").agg(
        F.max(of("row_count", known))["row_count"].alias("row_count"),
        F.count_distinct(of("drift", F.col("column_name"))).alias("drift_count"),
        F.max(of("published", F.col("recorded_at"))).alias("published_at"),
    )


def run_refresh_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The runs that a folder's ``refresh_records`` tell of."""
    return run_log(scan_table(spark, table_path(source_dir, "refresh_records")))


# Reference SQL (DuckDB).

REFRESH_RUN_LOG_SQL = """
SELECT run_id,
       arg_max(row_count, (recorded_at, row_count)) FILTER (record = 'row_count' AND row_count IS NOT NULL) AS row_count,
       count(DISTINCT column_name) FILTER (record = 'drift') AS drift_count,
       max(recorded_at) FILTER (record = 'published') AS published_at
FROM refresh_records GROUP BY run_id
"""

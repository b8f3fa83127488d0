"""Checks run around the refreshes: key integrity of the slices, schema snapshots and drift,
row counts of the built tables, and the sink type map of the enriched output."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.functions.sink_types import sink_type_table
from menagerie.operators.audit import (
    duplicate_key_rows,
    key_integrity_report,
    row_counts,
    schema_change_timeline,
    schema_drift,
    schema_snapshot,
    unmatched_keys,
)
from menagerie.plans.enriched import GENERATION_ONE_CATALOG_SQL, enriched_catalog, kept_rows
from menagerie.plans.mart import GENERATION_ONE_MART_SOURCE_SQL, build_mart_features, catalog_mart
from menagerie.schemas import (
    ENRICHED_SCHEMA,
    ENRICHED_TABLE,
    KEY,
    MART_SCHEMA,
    MART_TABLE,
    SLICE_SCHEMAS,
)
from menagerie.operators.audit import HISTORY_KEYS, HISTORY_SCHEMA
from menagerie.plans.records import HISTORY_TABLE
from menagerie.sources.sinks import append_once, create_typed_table, fresh_namespace, qualified
from menagerie.sources.tables import read_slices, scan_table, table_path

SLICE_FLAGS = {"creature_base": "in_base", "creature_battle": "in_battle", "creature_repro": "in_repro"}

# Run id and start time the snapshot job records when the caller gives none.
DEFAULT_RUN_ID = 1
DEFAULT_RUN_STARTED_AT = datetime(2026, 11, 23, 0, 0, 0, tzinfo=timezone.utc)


def slices(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return dict(zip(SLICE_SCHEMAS, read_slices(spark, source_dir)))


def run_key_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL-key, distinct, repeated, copy and unmatched counts per slice."""
    return key_integrity_report(slices(spark, source_dir), KEY)


def run_duplicate_id_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ID on more than one row of a slice, with its distinct rows."""
    return duplicate_key_rows(slices(spark, source_dir), KEY)


def run_unmatched_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """IDs present in some slices but not all, with presence flags."""
    return unmatched_keys(slices(spark, source_dir), KEY, SLICE_FLAGS)


def without_rows(frames: Iterable[DataFrame]) -> list[DataFrame]:
    """The frames with their columns only: enough to know the schema of what is built from them."""
    return [frame.limit(0) for frame in frames]


def built_outputs(spark: SparkSession, base: DataFrame, battle: DataFrame, repro: DataFrame) -> dict[str, DataFrame]:
    """The two outputs a refresh builds from the slices (not published)."""
    return {
        ENRICHED_TABLE: enriched_catalog(base, battle, repro),
        MART_TABLE: catalog_mart(spark, base, battle, repro),
    }


def built_row_counts(spark: SparkSession, base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """Row counts of both outputs, taken from the rows that they keep, before anything is ranked.

    Every BMI of the mart is computed, so a zero height fails the count as it fails the mart.
    """
    enriched = kept_rows(base, battle, repro)
    mart = build_mart_features(spark, base, battle, repro).frames["bmi"]
    computed = F.greatest(F.count(F.lit(1)), F.count("BMI"))
    counts = row_counts({ENRICHED_TABLE: enriched})
    return counts.unionByName(mart.agg(computed.alias("row_count")).select(F.lit(MART_TABLE).alias("table_name"), "row_count"))


def run_built_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the enriched catalog and the mart over the current slices."""
    return built_row_counts(spark, *read_slices(spark, source_dir))


def run_schema_snapshot(
    spark: SparkSession,
    source_dir: str,
    run_id: int = DEFAULT_RUN_ID,
    run_started_at: datetime = DEFAULT_RUN_STARTED_AT,
) -> DataFrame:
    """The current run's schema snapshot of both outputs, taken from the built frames, appended
    once to ``column_history`` in a new namespace; returns the appended rows."""
    outputs = built_outputs(spark, *without_rows(read_slices(spark, source_dir)))
    snapshot = schema_snapshot(spark, {n: df.schema for n, df in outputs.items()}, run_id, run_started_at)
    namespace = fresh_namespace(spark, "schema_snapshot")
    append_once(snapshot, namespace, HISTORY_TABLE, HISTORY_KEYS, HISTORY_SCHEMA)
    history = spark.table(qualified(namespace, HISTORY_TABLE))
    return history.filter(history.run_id == int(run_id))


def run_schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of both outputs' schemas against their latest snapshots in ``column_history``."""
    history = scan_table(spark, table_path(source_dir, "column_history"))
    current = schema_snapshot(
        spark,
        {ENRICHED_TABLE: ENRICHED_SCHEMA, MART_TABLE: MART_SCHEMA},
        DEFAULT_RUN_ID,
        DEFAULT_RUN_STARTED_AT,
    )
    return schema_drift(history, current, [ENRICHED_TABLE, MART_TABLE])


def run_schema_change_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column changes between consecutive recorded runs of both outputs in ``column_history``."""
    history = scan_table(spark, table_path(source_dir, "column_history"))
    return schema_change_timeline(history, [ENRICHED_TABLE, MART_TABLE])


def run_sink_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched output's type map; the empty typed target is created with these types."""
    enriched = enriched_catalog(*without_rows(read_slices(spark, source_dir)))
    create_typed_table(enriched, fresh_namespace(spark, "sink_schema"), ENRICHED_TABLE)
    return sink_type_table(spark, enriched)


# Reference SQL (DuckDB) for the key checks.

UNMATCHED_IDS_SQL = """
WITH ids AS (
  SELECT DISTINCT ID, 'b' AS s FROM creature_base WHERE ID IS NOT NULL
  UNION ALL SELECT DISTINCT ID, 't' FROM creature_battle WHERE ID IS NOT NULL
  UNION ALL SELECT DISTINCT ID, 'r' FROM creature_repro WHERE ID IS NOT NULL
), flags AS (
  SELECT ID, bool_or(s = 'b') AS in_base, bool_or(s = 't') AS in_battle, bool_or(s = 'r') AS in_repro
  FROM ids GROUP BY ID
)
SELECT * FROM flags WHERE NOT (in_base AND in_battle AND in_repro)
"""

DUPLICATE_ID_ROWS_SQL = """
SELECT 'creature_base' AS table_name, ID, COUNT(*) AS row_count, COUNT(DISTINCT x) AS distinct_rows
FROM (SELECT ID, b AS x FROM creature_base b WHERE ID IS NOT NULL) GROUP BY ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'creature_battle', ID, COUNT(*), COUNT(DISTINCT x)
FROM (SELECT ID, t AS x FROM creature_battle t WHERE ID IS NOT NULL) GROUP BY ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'creature_repro', ID, COUNT(*), COUNT(DISTINCT x)
FROM (SELECT ID, r AS x FROM creature_repro r WHERE ID IS NOT NULL) GROUP BY ID HAVING COUNT(*) > 1
"""

_INTEGRITY_PART = """
SELECT '{name}' AS table_name,
  (SELECT COUNT(*) FROM {name}) AS row_count,
  (SELECT COUNT(*) FROM {name} WHERE ID IS NULL) AS null_id_rows,
  (SELECT COUNT(DISTINCT ID) FROM {name}) AS distinct_ids,
  (SELECT COUNT(*) FROM (SELECT ID FROM {name} WHERE ID IS NOT NULL GROUP BY ID HAVING COUNT(*) > 1)) AS repeated_ids,
  (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_repeat_rows,
  (SELECT COUNT(*) FROM ({unmatched}) u WHERE u.{flag}) AS unmatched_ids
"""

KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _INTEGRITY_PART.format(name=n, flag=f, unmatched=UNMATCHED_IDS_SQL) for n, f in SLICE_FLAGS.items()
)


def _schema_values(outputs: dict) -> str:
    rows = [
        f"('{table}', {i}, '{f.name}', '{f.dataType.simpleString()}')"
        for table, schema in outputs.items()
        for i, f in enumerate(schema.fields, start=1)
    ]
    return ",\n  ".join(rows)


SCHEMA_DRIFT_CHECK_SQL = f"""
WITH cur(table_name, position, column_name, current_type) AS (
  VALUES {_schema_values({ENRICHED_TABLE: ENRICHED_SCHEMA, MART_TABLE: MART_SCHEMA})}
), h AS (
  SELECT DISTINCT table_name, run_id, position, column_name, data_type FROM column_history
  WHERE table_name IN ('{ENRICHED_TABLE}', '{MART_TABLE}')
), prev AS (
  SELECT table_name, column_name, arg_min(data_type, position) AS previous_type
  FROM h WHERE (table_name, run_id) IN (SELECT table_name, max(run_id) FROM h GROUP BY table_name)
  GROUP BY table_name, column_name
)
SELECT coalesce(p.table_name, c.table_name) AS table_name,
       coalesce(p.column_name, c.column_name) AS column_name,
       CASE WHEN p.previous_type IS NULL THEN 'added'
            WHEN c.current_type IS NULL THEN 'removed'
            ELSE 'type_changed' END AS change,
       p.previous_type, c.current_type
FROM prev p FULL OUTER JOIN cur c ON p.table_name = c.table_name AND p.column_name = c.column_name
WHERE p.previous_type IS NULL OR c.current_type IS NULL OR lower(p.previous_type) <> lower(c.current_type)
"""


BUILT_ROW_COUNTS_SQL = f"""
SELECT '{ENRICHED_TABLE}' AS table_name, COUNT(*) AS row_count FROM ({GENERATION_ONE_CATALOG_SQL})
UNION ALL
SELECT '{MART_TABLE}', COUNT(*) FROM ({GENERATION_ONE_MART_SOURCE_SQL})
"""


SCHEMA_CHANGE_TIMELINE_SQL = f"""
WITH h AS (
  SELECT DISTINCT table_name, run_id, run_started_at, position, column_name, data_type
  FROM column_history WHERE table_name IN ('{ENRICHED_TABLE}', '{MART_TABLE}')
), runs AS (
  SELECT table_name, run_id, min(run_started_at) AS run_started_at,
         lag(run_id) OVER (PARTITION BY table_name ORDER BY run_id) AS previous_run_id
  FROM h GROUP BY table_name, run_id
), cols AS (
  SELECT table_name, run_id, column_name, arg_min(data_type, position) AS data_type
  FROM h GROUP BY table_name, run_id, column_name
), cur AS (
  SELECT r.table_name, r.run_id, r.previous_run_id, c.column_name, c.data_type AS current_type
  FROM runs r JOIN cols c ON c.table_name = r.table_name AND c.run_id = r.run_id
  WHERE r.previous_run_id IS NOT NULL
), old AS (
  SELECT r.table_name, r.run_id, r.previous_run_id, c.column_name, c.data_type AS previous_type
  FROM runs r JOIN cols c ON c.table_name = r.table_name AND c.run_id = r.previous_run_id
  WHERE r.previous_run_id IS NOT NULL
)
SELECT coalesce(cur.table_name, old.table_name) AS table_name,
       coalesce(cur.run_id, old.run_id) AS run_id,
       runs.run_started_at,
       coalesce(cur.previous_run_id, old.previous_run_id) AS previous_run_id,
       coalesce(cur.column_name, old.column_name) AS column_name,
       CASE WHEN old.previous_type IS NULL THEN 'added'
            WHEN cur.current_type IS NULL THEN 'removed'
            ELSE 'type_changed' END AS change,
       old.previous_type, cur.current_type
FROM cur FULL OUTER JOIN old
  ON cur.table_name = old.table_name AND cur.run_id = old.run_id AND cur.column_name = old.column_name
JOIN runs ON runs.table_name = coalesce(cur.table_name, old.table_name)
         AND runs.run_id = coalesce(cur.run_id, old.run_id)
WHERE old.previous_type IS NULL OR cur.current_type IS NULL
   OR lower(old.previous_type) <> lower(cur.current_type)
"""

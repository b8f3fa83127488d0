"""Refresh jobs: the hourly full refresh, the bootstrap split of a new wide download, the release
refresh built on it, and publishing through CSV.

Publishing never empties a table in place: each run writes a complete new version and then
repoints the published view in one statement (see :mod:`menagerie.sources.sinks`). A run stopped
at any moment leaves readers on the previous complete table, and a rerun publishes one clean
copy. Run records (schema snapshot, row count, drift report) are appended once per run. What a run
stores on its way goes when it has published, and so do versions that are too old to go back to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.operators.audit import DRIFT_SCHEMA, schema_drift, schema_snapshot
from menagerie.operators.relational import split_table
from menagerie.plans.enriched import (
    ENRICHED_CATALOG_SQL,
    GENERATION_ONE_CATALOG_SQL,
    enriched_catalog,
    generation_catalog,
    joined_catalog,
    renamed_catalog,
)
from menagerie.plans.records import next_run_id, record_run, schema_history
from menagerie.schemas import BASE_COLUMNS, ENRICHED_TABLE, KEY, SLICE_GROUPS, SLICE_SCHEMAS
from menagerie.session import new_run_folder, run_storage
from menagerie.sources.checkpoint import write_parquet_checkpoint
from menagerie.sources.csv import export_csv, read_csv
from menagerie.sources.sinks import (
    append_once,
    conform_types,
    create_typed_table,
    fresh_namespace,
    point_view,
    publish_table,
    qualified,
    row_count,
    set_row_count,
    write_version,
)
from menagerie.sources.tables import read_raw, read_slices, scan_table, table_path
from menagerie.sources.versions import remove_old_versions

Step = Callable[[str], None]

REFRESH_STEPS = ("compute", "drift", "write", "publish", "record", "clean")
#: Versions of a published table that stay for readers and for going back.
KEPT_VERSIONS = 3
DRIFT_TABLE = "schema_drift_log"
DRIFT_LOG_SCHEMA = T.StructType([*DRIFT_SCHEMA.fields, T.StructField("run_id", T.LongType(), True)])


@dataclass
class RefreshResult:
    table: DataFrame
    drift: DataFrame
    run_id: int
    row_count: int


def _noop(step: str) -> None:
    return None


def hourly_refresh(
    spark: SparkSession,
    base: DataFrame,
    battle: DataFrame,
    repro: DataFrame,
    namespace: str,
    *,
    prior_history: DataFrame | None = None,
    run_id: int | None = None,
    run_started_at: datetime | None = None,
    on_step: Step | None = None,
    keep: int = KEPT_VERSIONS,
) -> RefreshResult:
    """Recompute the enriched catalog and replace the published ``catalog_enriched``.

    Order: report drift of the result's schema against the latest recorded snapshot (before this
    run's snapshot exists); write the new version; repoint the published view; append this run's
    snapshot and row count; remove all but the ``keep`` newest versions and the published one.
    ``on_step`` is called with each step name before the step runs (for logging, metrics or a
    controlled stop).
    """
    step = on_step or _noop
    started = run_started_at or datetime.now(timezone.utc)
    rid = next_run_id(spark, namespace, prior_history) if run_id is None else int(run_id)

    with run_storage(spark, "refresh"):
        step("compute")
        result = enriched_catalog(base, battle, repro)

        step("drift")
        history = schema_history(spark, namespace, prior_history)
        current = schema_snapshot(spark, {ENRICHED_TABLE: result.schema}, rid, started)
        drift = schema_drift(history, current, [ENRICHED_TABLE])
        append_once(
            drift.withColumn("run_id", F.lit(rid).cast("long")),
            namespace,
            DRIFT_TABLE,
            ["run_id", "table_name", "column_name"],
            DRIFT_LOG_SCHEMA,
        )

        step("write")
        version = write_version(result, namespace, ENRICHED_TABLE, rid)

    step("publish")
    published = point_view(spark, namespace, ENRICHED_TABLE, version)

    step("record")
    count = row_count(spark, namespace, version)
    record_run(spark, namespace, ENRICHED_TABLE, published, rid, started, count)

    step("clean")
    remove_old_versions(spark, namespace, ENRICHED_TABLE, keep)
    drift_log = spark.table(qualified(namespace, DRIFT_TABLE)).filter(F.col("run_id") == rid)
    return RefreshResult(published, drift_log.drop("run_id"), rid, count)


def publish_generation(
    spark: SparkSession, base: DataFrame, battle: DataFrame, repro: DataFrame, namespace: str, *, generation: int = 1, run_id: int | None = None
) -> DataFrame:
    """Compute the enriched catalog of one generation and make it the published ``catalog_enriched``."""
    with run_storage(spark, "enriched"):
        return publish_table(enriched_catalog(base, battle, repro, generation), namespace, ENRICHED_TABLE, run_id)


def run_hourly_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One hourly refresh into a new namespace, with ``column_history`` as the prior history."""
    prior = scan_table(spark, table_path(source_dir, "column_history"))
    result = hourly_refresh(
        spark, *read_slices(spark, source_dir), fresh_namespace(spark, "hourly"), prior_history=prior
    )
    return result.table


def bootstrap_split(raw: DataFrame, namespace: str) -> dict[str, DataFrame]:
    """Split the wide download into the three slice tables, each with the key and every row.

    The split is three projections of one scan (no shuffle); each slice replaces its earlier
    table whole.
    """
    return {
        name: publish_table(part, namespace, name)
        for name, part in split_table(raw, KEY, SLICE_GROUPS).items()
    }


def run_raw_bootstrap_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split a folder's wide download into slice tables; return the base slice."""
    tables = bootstrap_split(read_raw(spark, source_dir), fresh_namespace(spark, "bootstrap"))
    return tables["creature_base"]


def release_refresh(spark: SparkSession, raw: DataFrame, namespace: str) -> DataFrame:
    """Split a new wide download into slices, then rebuild and publish the enriched catalog."""
    tables = bootstrap_split(raw, namespace)
    base, battle, repro = (
        tables[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        for name, schema in SLICE_SCHEMAS.items()
    )
    return publish_generation(spark, base, battle, repro, namespace)


def run_release_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split a folder's wide download and publish the enriched catalog built on it."""
    return release_refresh(spark, read_raw(spark, source_dir), fresh_namespace(spark, "release"))


def publish_via_csv(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Publish ``df`` through CSV files: create the typed target, export, bulk-load, swap.

    The empty target (sink types, see :func:`conform_types`) is created first; the rows are
    written as CSV with a header into a staging folder new to this run; the files are loaded
    into the target by column position, skipping the header, with lines that do not fit the
    target's types failing the load; the staging folder is removed; then the published name is
    repointed at the loaded target.
    """
    version = create_typed_table(df, namespace, name)
    target = qualified(namespace, version)
    with run_storage(spark, "csv-publish"):
        staging, loaded = new_run_folder(spark, "csv-staging"), Observation()
        export_csv(conform_types(df), staging)
        lines = read_csv(spark, staging, spark.table(target).schema)
        lines.observe(loaded, F.count(F.lit(1)).alias("rows")).write.insertInto(target)
        set_row_count(spark, namespace, version, loaded.get["rows"])
    return point_view(spark, namespace, name, version)


def run_csv_publish_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enriched catalog through CSV and return the loaded target."""
    with run_storage(spark, "enriched"):
        enriched = enriched_catalog(*read_slices(spark, source_dir))
        return publish_via_csv(spark, enriched, fresh_namespace(spark, "csv_publish"), ENRICHED_TABLE)


def run_checkpoint_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the generation-1 catalog as Parquet in a new folder and continue from the copy."""
    kept = generation_catalog(renamed_catalog(joined_catalog(*read_slices(spark, source_dir))))
    return write_parquet_checkpoint(kept, new_run_folder(spark, "generation-one"))


# Reference SQL (DuckDB).

RAW_BOOTSTRAP_SPLIT_SQL = (
    "SELECT ID, " + ", ".join(BASE_COLUMNS) + " FROM creature_raw"
)

CHECKPOINT_ROUNDTRIP_SQL = GENERATION_ONE_CATALOG_SQL

HOURLY_CATALOG_REFRESH_SQL = ENRICHED_CATALOG_SQL

CSV_PUBLISH_ROUNDTRIP_SQL = ENRICHED_CATALOG_SQL


def _from_raw(sql: str) -> str:
    slices = {
        "creature_base": "(SELECT ID, " + ", ".join(SLICE_GROUPS["creature_base"]) + " FROM creature_raw)",
        "creature_battle": "(SELECT ID, " + ", ".join(SLICE_GROUPS["creature_battle"]) + " FROM creature_raw)",
        "creature_repro": "(SELECT ID, " + ", ".join(SLICE_GROUPS["creature_repro"]) + " FROM creature_raw)",
    }
    for name, sub in slices.items():
        sql = sql.replace(name, sub)
    return sql


RELEASE_REFRESH_SQL = _from_raw(ENRICHED_CATALOG_SQL)

"""The catalog's history: every version of each entry across downloads.

Versions are only ever added. A load writes the entries that it opens or changes as one partition, and a
version ends where the next one of its ID begins, so nothing that is stored has to be written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.operators.names import quoted
from menagerie.plans.enriched import JOINED_CATALOG_SQL, joined_catalog
from menagerie.plans.merge import few_broadcast, one_row_per_key, row_hashes
from menagerie.schemas import JOINED_COLUMNS, KEY
from menagerie.session import run_storage
from menagerie.sources.checkpoint import reliable_checkpoint
from menagerie.sources.sinks import ensure_namespace, fresh_namespace, qualified, table_exists, table_properties
from menagerie.sources.tables import read_raw, read_slices

HISTORY_VIEW = "catalog_history"
VERSION_TABLE = "catalog_history__versions"
ASIDE_TABLE = "catalog_history_quarantine"


def last_load(spark: SparkSession, namespace: str) -> int:
    """The number of the last load that readers see; 0 before the first one."""
    return int(table_properties(spark, namespace, HISTORY_VIEW)["last_load"]) if table_exists(spark, namespace, HISTORY_VIEW) else 0


def _versions_sql(namespace: str, load: int) -> str:
    """All versions that the loads up to ``load`` opened, each with the one that ended it."""
    columns = ", ".join(map(quoted, JOINED_COLUMNS))
    ended = f"lead(valid_from) OVER (PARTITION BY {quoted(KEY)} ORDER BY valid_from)"
    return f"SELECT {columns}, valid_from, {ended} AS valid_to FROM {qualified(namespace, VERSION_TABLE)} WHERE valid_from <= {load}"


def catalog_after(spark: SparkSession, namespace: str, load: int) -> DataFrame:
    """The catalog as it was after a load, each ID once."""
    return spark.sql(_versions_sql(namespace, min(load, last_load(spark, namespace)))).filter("valid_to IS NULL").select(*JOINED_COLUMNS)


def _write_partition(rows: DataFrame, namespace: str, name: str, column: str, load: int) -> None:
    spark, target = rows.sparkSession, qualified(namespace, name)
    if not table_exists(spark, namespace, name):
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {target} ({columns}, {column} BIGINT) USING parquet PARTITIONED BY ({column})")
    spark.sql(f"INSERT OVERWRITE {target} PARTITION ({column} = {load}) SELECT * FROM {{rows}}", rows=rows)
    # A load without rows writes no files, and so no partition until it is added.
    spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS PARTITION ({column} = {load})")


def _unchanged(rows: DataFrame, namespace: str, load: int) -> DataFrame:
    """The IDs (known_key) whose row is that of their version after a load. Only IDs and hashes are moved for it."""
    hashes = row_hashes(JOINED_COLUMNS)
    versions = rows.sparkSession.table(qualified(namespace, VERSION_TABLE)).filter(F.col("valid_from") <= load)
    versions = versions.select(F.col(KEY).alias("known_key"), F.struct("valid_from", *hashes).alias("version"))
    current = versions.groupBy("known_key").agg(F.max("version").alias("version"))
    same = (F.col(KEY) == F.col("known_key")) & (F.col("hash_1") == F.col("version.hash_1")) & (F.col("hash_2") == F.col("version.hash_2"))
    return reliable_checkpoint(rows.select(KEY, *hashes).join(current, same).select("known_key"))


def take_in(download: DataFrame, namespace: str) -> DataFrame:
    """Extend the history in ``namespace`` by a download with the catalog's 42 columns, and return all of it.

    Rows without an ID, and all rows of an ID whose rows differ, go to table ``catalog_history_quarantine``
    with the load's number. Every other ID's row opens a version if the ID has none or its current one differs
    in any column (NULL equals NULL, NaN equals NaN; case and blanks matter). IDs that the download lacks keep
    their version, so an empty download, or the last one again, changes nothing.

    Readers see a load when the view ``catalog_history`` is replaced, in one step. What a stopped load wrote has
    the number of the next one, which overwrites it.
    """
    spark = download.sparkSession
    ensure_namespace(spark, namespace)
    before = last_load(spark, namespace)
    load = before + 1
    with run_storage(spark, "history"):
        rows, aside = one_row_per_key(reliable_checkpoint(download.select(*JOINED_COLUMNS)), KEY)
        _write_partition(aside, namespace, ASIDE_TABLE, "load", load)
        if before:
            rows = rows.join(few_broadcast(_unchanged(rows, namespace, before)), F.col(KEY) == F.col("known_key"), "left_anti")
        _write_partition(rows, namespace, VERSION_TABLE, "valid_from", load)
    view = qualified(namespace, HISTORY_VIEW)
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('last_load' = '{load}') AS {_versions_sql(namespace, load)}")
    return spark.table(view)


def run_catalog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after three loads: the joined slices, the wide download, and the joined slices again."""
    namespace, slices = fresh_namespace(spark, "history"), joined_catalog(*read_slices(spark, source_dir))
    for download in (slices, read_raw(spark, source_dir), slices):
        history = take_in(download, namespace)
    return history


# Reference SQL (DuckDB, over views named like the tables).

_COLUMNS = ", ".join(JOINED_COLUMNS)

CATALOG_HISTORY_SQL = f"""
WITH joined AS ({JOINED_CATALOG_SQL}),
loads AS (
    SELECT DISTINCT {_COLUMNS}, 1::BIGINT AS valid_from FROM joined
    UNION ALL SELECT DISTINCT {_COLUMNS}, 2 FROM creature_raw
    UNION ALL SELECT DISTINCT {_COLUMNS}, 3 FROM joined
),
usable AS (SELECT *, row({_COLUMNS}) AS entry FROM loads WHERE ID IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ID, valid_from) = 1),
compared AS (SELECT *, lag(entry) OVER (PARTITION BY ID ORDER BY valid_from) AS earlier FROM usable)
SELECT {_COLUMNS}, valid_from, lead(valid_from) OVER (PARTITION BY ID ORDER BY valid_from) AS valid_to
FROM compared WHERE earlier IS NULL OR entry IS DISTINCT FROM earlier
"""

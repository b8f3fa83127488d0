"""Taking in a newer download that covers part of the catalog, and what it would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.operators.names import quoted
from menagerie.plans.enriched import joined_catalog
from menagerie.schemas import JOINED_COLUMNS, KEY, RAW_SCHEMA, SLICE_GROUPS
from menagerie.session import run_storage
from menagerie.sources.checkpoint import reliable_checkpoint
from menagerie.sources.csv import read_csv
from menagerie.sources.releases import publish_together
from menagerie.sources.sinks import publish_table, qualified
from menagerie.sources.tables import read_raw, read_slices
from menagerie.sources.versions import remove_old_versions

DOWNLOAD_TABLE = "creature_raw"
QUARANTINE_TABLE = "creature_quarantine"
#: Keys that every executor may get a copy of.
FEW_KEYS = 1_000_000


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``hash_1`` and ``hash_2``, that together stand for a row.

    Rows equal in every column (NULL equals NULL, NaN equals NaN) have equal hashes; others differ in one of them
    but for a chance of about 1 in 2^128. Hashes skip NULLs, so the places of the NULLs are hashed too.
    """
    blank = [F.col(quoted(c)).isNull() for c in columns]
    values = [F.col(quoted(c)) for c in columns]
    return [F.xxhash64(*values, *blank).alias("hash_1"), F.xxhash64(*blank, *values).alias("hash_2")]


def few_broadcast(keys: DataFrame) -> DataFrame:
    """Stored keys, marked for broadcast if they are few, so that a join leaves the other side's rows in place."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def one_row_per_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that can replace others, one for each key, and those to set aside.

    Rows equal in every column (NULL equals NULL, NaN equals NaN) count once. Rows without a key and all rows
    of a key that still has different ones are set aside, repeats included. Keys are counted and compared by
    the hashes of their rows, so that only rows of repeated keys are ever moved, and no task holds a key's rows.
    """
    known = F.col(key).isNotNull()
    keys = rows.filter(known).select(F.col(key).alias("of_key"), *row_hashes(rows.columns)).groupBy("of_key")
    ends = [F.min(h) == F.max(h) for h in ("hash_1", "hash_2")]
    repeated = keys.agg(F.count("*").alias("times"), (ends[0] & ends[1]).alias("one_row")).filter("times > 1")
    repeated = reliable_checkpoint(repeated.select("of_key", "one_row"))
    same_key = F.col(key) == F.col("of_key")
    different, equal = few_broadcast(repeated.filter("NOT one_row")), few_broadcast(repeated.filter("one_row"))
    aside = rows.filter(~known).unionByName(rows.join(different, same_key, "left_semi"))
    once = rows.filter(known).join(few_broadcast(repeated), same_key, "left_anti")
    return once.unionByName(rows.join(equal, same_key, "left_semi").dropDuplicates([key])), aside


def merge_release(spark: SparkSession, csv_path: str, namespace: str) -> dict[str, DataFrame]:
    """Merge a download of CSV files into the three slice tables of ``namespace``; return the merged slices.

    The download is stored as table ``creature_raw``; a line that does not fit its schema fails the merge. Rows
    set aside (see :func:`one_row_per_key`) replace table ``creature_quarantine``. Each other ID's row, cut into
    the slices' columns, takes the place of all rows of that ID, also where it holds NULLs. All other rows stay.
    The three slices change at one moment. Merging the same download again changes nothing.
    """
    with run_storage(spark, "merge"):
        download = publish_table(read_csv(spark, csv_path, RAW_SCHEMA, by_position=False), namespace, DOWNLOAD_TABLE)
        new, aside = one_row_per_key(download, KEY)
        publish_table(aside, namespace, QUARANTINE_TABLE)
        new_keys = new.select(F.col(KEY).alias("new_key"))
        merged = {}
        for name, columns in SLICE_GROUPS.items():
            old = spark.table(qualified(namespace, name)).select(KEY, *columns)
            merged[name] = old.join(new_keys, F.col(KEY) == F.col("new_key"), "left_anti").unionByName(new.select(KEY, *columns))
        slices = publish_together(spark, namespace, merged)
    for table in (DOWNLOAD_TABLE, QUARANTINE_TABLE):
        remove_old_versions(spark, namespace, table)
    return slices


def merged_catalog(spark: SparkSession, csv_path: str, base: DataFrame, battle: DataFrame, repro: DataFrame, namespace: str) -> DataFrame:
    """Publish the slices in ``namespace``, merge a download into them, and return them joined."""
    publish_together(spark, namespace, dict(zip(SLICE_GROUPS, (base, battle, repro))))
    return joined_catalog(*merge_release(spark, csv_path, namespace).values())


def release_changes(download: DataFrame, base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """One row per ID of a download: ID, new_in and changed_columns, before it is taken in.

    ``new_in`` lists the slices (base, battle, repro) without the ID. ``changed_columns`` lists the columns whose
    set of values on the download's rows of the ID is not that on the rows of the slice that holds the column.
    NULL is a value, NaN equals NaN, repeats and order don't matter, and text is compared exactly.

    Two rows can't be compared one by one, as an ID may have several. Both sides are turned into one row per ID,
    column and value, which meet in a single aggregation; a value that only one side has is a change.
    """
    columns = JOINED_COLUMNS[1:]
    slices = dict(zip(("base", "battle", "repro"), (base, battle, repro)))
    parts = [(download, columns, 1)] + [(frame, group, 2) for frame, group in zip(slices.values(), SLICE_GROUPS.values())]
    wanted = download.filter(F.col(KEY).isNotNull()).select(F.col(KEY).alias("wanted")).distinct()

    def values(frame: DataFrame, names: list[str], side: int) -> DataFrame:
        # -0.0 and 0.0 are one number but two texts.
        doubles = {c for c, kind in frame.dtypes if kind == "double"}
        pairs = [F.struct(F.lit(columns.index(c)).alias("place"), (F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).cast("string").alias("value")) for c in names]
        rows = frame if side == 1 else frame.join(wanted, F.col(KEY) == F.col("wanted"), "left_semi")
        rows = rows.filter(F.col(KEY).isNotNull()).select(KEY, F.explode(F.array(*pairs)).alias("pair"))
        return rows.select(KEY, "pair.*", F.lit(side).alias("side"))

    found = values(*parts[0])
    for part in parts[1:]:
        found = found.unionByName(values(*part))
    sides = found.groupBy(KEY, "place", "value").agg(F.bit_or("side").alias("sides"))
    by_column = sides.groupBy(KEY, "place").agg(F.bit_or("sides").alias("held"), F.bit_and("sides").alias("shared"))
    changed = F.when((F.col("held") == 3) & (F.col("shared") != 3), F.element_at(F.array(*map(F.lit, columns)), F.col("place") + 1))
    missing = [F.when(F.col("place") == columns.index(group[0]), F.col("held") == 1) for group in SLICE_GROUPS.values()]
    result = by_column.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.when(changed.isNotNull(), F.struct("place", changed.alias("name"))))).alias("changes"),
        *[F.max(m).alias(name) for name, m in zip(slices, missing)],
    )
    new_in = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in slices]))
    return result.select(KEY, new_in.alias("new_in"), F.col("changes.name").alias("changed_columns"))


def run_release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a folder's wide download would add to its slices, and change in them."""
    return release_changes(read_raw(spark, source_dir), *read_slices(spark, source_dir))


# Reference SQL (DuckDB, over views named like the tables).

_GROUPS = list(zip(("base", "battle", "repro"), SLICE_GROUPS.items()))

_VALUES = "SELECT ID, '{column}' AS name, list(DISTINCT {column}::VARCHAR ORDER BY {column}::VARCHAR NULLS FIRST) AS held, bool_or({column} IS NULL) AS blank FROM {table} GROUP BY ID"

_CHANGED_SQL = " UNION ALL ".join(
    f"SELECT d.ID, {JOINED_COLUMNS.index(column)} AS place, d.name FROM ({_VALUES.format(column=column, table='creature_raw')}) d "
    f"JOIN ({_VALUES.format(column=column, table=table)}) s ON d.ID = s.ID WHERE d.held IS DISTINCT FROM s.held OR d.blank != s.blank"
    for _, (table, columns) in _GROUPS
    for column in columns
)

_NEW_SQL = ", ".join(f"CASE WHEN ID NOT IN (SELECT ID FROM {table} WHERE ID IS NOT NULL) THEN '{name}' END" for name, (table, _) in _GROUPS)

RELEASE_CHANGES_SQL = f"""
SELECT ids.ID, list_filter([{_NEW_SQL}], lambda x: x IS NOT NULL) AS new_in, coalesce(changed_columns, []) AS changed_columns
FROM (SELECT DISTINCT ID FROM creature_raw WHERE ID IS NOT NULL) ids
LEFT JOIN (SELECT ID AS changed, list(name ORDER BY place) AS changed_columns FROM ({_CHANGED_SQL}) GROUP BY ID) ON ID = changed
"""


def _merged(table: str) -> str:
    columns = ", ".join([KEY, *SLICE_GROUPS[table]])
    return f"SELECT {columns} FROM {table} WHERE ID IS NULL OR ID NOT IN (SELECT ID FROM download) UNION ALL SELECT {columns} FROM download"


MERGED_CATALOG_SQL = f"""
WITH repeats AS (SELECT DISTINCT * FROM creature_raw WHERE ID IS NOT NULL),
download AS (SELECT * FROM repeats QUALIFY count(*) OVER (PARTITION BY ID) = 1)
SELECT b.*, t.* EXCLUDE (ID), r.* EXCLUDE (ID)
FROM ({_merged("creature_base")}) b JOIN ({_merged("creature_battle")}) t ON b.ID = t.ID JOIN ({_merged("creature_repro")}) r ON b.ID = r.ID
"""

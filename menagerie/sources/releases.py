"""Tables that change together.

A view can be repointed in one step, but several can't. Tables that must fit each other therefore share one
pointer: every release writes a partition of each table, and the tables' views show the partitions of the
release that ``current_release`` names. Replacing that one view switches all tables at once. The number is
known when a query is planned, so a reader scans only its partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from menagerie.operators.names import quoted
from menagerie.sources.sinks import ensure_namespace, qualified, table_exists

POINTER = "current_release"
NUMBER = "release"


def current_release(spark: SparkSession, namespace: str) -> int:
    """The release that readers get; 0 before the first one."""
    return spark.table(qualified(namespace, POINTER)).first()[0] if table_exists(spark, namespace, POINTER) else 0


def _point(spark: SparkSession, namespace: str, release: int) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, POINTER)} AS SELECT {release}L AS {NUMBER}")


def _partitions(spark: SparkSession, namespace: str, name: str) -> list[int]:
    """The releases of a table that are on disk, those of stopped runs included."""
    if not table_exists(spark, namespace, name + "__releases"):
        return []
    return sorted(int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {qualified(namespace, name + '__releases')}").collect())


def publish_together(spark: SparkSession, namespace: str, frames: Mapping[str, DataFrame], keep: int = 2) -> dict[str, DataFrame]:
    """Replace the tables named in ``frames`` with their rows, all at one moment.

    The frames may read the tables that they replace. A run that stops on the way leaves all old tables, and what
    it wrote goes with older releases: the ``keep`` newest stay on disk for running readers.
    """
    ensure_namespace(spark, namespace)
    current = current_release(spark, namespace)
    if not table_exists(spark, namespace, POINTER):
        _point(spark, namespace, current)
    release = 1 + max([current, *(number for name in frames for number in _partitions(spark, namespace, name))])
    for name, frame in frames.items():
        stored = name + "__releases"
        if not table_exists(spark, namespace, stored):
            columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in frame.schema.fields)
            spark.sql(f"CREATE TABLE {qualified(namespace, stored)} ({columns}, {NUMBER} BIGINT) USING parquet PARTITIONED BY ({NUMBER})")
        spark.sql(f"INSERT INTO {qualified(namespace, stored)} PARTITION ({NUMBER} = {release}) SELECT * FROM {{frame}}", frame=frame)
        # An empty table has no files, and so no partition until it is added.
        spark.sql(f"ALTER TABLE {qualified(namespace, stored)} ADD IF NOT EXISTS PARTITION ({NUMBER} = {release})")
        if not table_exists(spark, namespace, name):
            columns = ", ".join(map(quoted, frame.columns))
            pointer = f"(SELECT {NUMBER} FROM {qualified(namespace, POINTER)})"
            spark.sql(f"CREATE VIEW {qualified(namespace, name)} AS SELECT {columns} FROM {qualified(namespace, stored)} WHERE {NUMBER} = {pointer}")
    _point(spark, namespace, release)
    for name in frames:
        for old in _partitions(spark, namespace, name)[:-keep]:
            spark.sql(f"ALTER TABLE {qualified(namespace, name + '__releases')} DROP IF EXISTS PARTITION ({NUMBER} = {old})")
    return {name: spark.table(qualified(namespace, name)) for name in frames}

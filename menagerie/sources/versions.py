"""The versions of a published table: which exist, going back to an earlier one, and removing old ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from menagerie.sources.sinks import point_view, qualified, table_properties


@dataclass(frozen=True)
class Version:
    table: str
    run: int | None
    written_at: int
    rows: int | None


def versions(spark: SparkSession, namespace: str, name: str) -> list[Version]:
    """The stored versions of ``namespace.name``, newest first."""
    found = []
    for table in spark.catalog.listTables(namespace, f"{name}__v*"):
        properties = table_properties(spark, namespace, table.name)
        if properties.get("version_of") == name:
            run, rows = properties.get("run"), properties.get("rows")
            found.append(Version(table.name, None if run is None else int(run), int(properties["written_at"]), None if rows is None else int(rows)))
    return sorted(found, key=lambda v: (v.written_at, v.table), reverse=True)


def published_version(spark: SparkSession, namespace: str, name: str) -> str:
    """The version table that readers of ``namespace.name`` get."""
    return table_properties(spark, namespace, name)["published_version"]


def republish(spark: SparkSession, namespace: str, name: str, run: int) -> DataFrame:
    """Return readers to the version that an earlier run wrote, as it was; nothing is computed anew.

    Of a run that wrote several versions, the newest complete one is taken. A run without a version is an error.
    """
    written = [v for v in versions(spark, namespace, name) if v.run == run and v.rows is not None]
    if not written:
        raise ValueError(f"{namespace}.{name} has no version of run {run}")
    return point_view(spark, namespace, name, written[0].table)


def remove_old_versions(spark: SparkSession, namespace: str, name: str, keep: int = 2) -> list[str]:
    """Drop all versions but the ``keep`` newest and the published one, with their data; return what went.

    Readers that started on a dropped version lose its files, so ``keep`` should cover the longest read.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    published = published_version(spark, namespace, name)
    old = [v.table for v in versions(spark, namespace, name)[keep:] if v.table != published]
    for table in old:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, table)}")
    return old


def version_report(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """One row per stored version: run, published (whether readers get it) and row_count."""
    published = published_version(spark, namespace, name)
    rows = [(v.run, v.table == published, v.rows) for v in versions(spark, namespace, name)]
    return spark.createDataFrame(rows, "run bigint, published boolean, row_count bigint")

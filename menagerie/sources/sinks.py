"""Publishing results: namespaces, views, versioned tables, appends and typed targets.

A published table ``ns.name`` is a view over one complete version table ``ns.name__v<run>``. A refresh
writes a new version first and then repoints the view with one ``CREATE OR REPLACE VIEW``; a run stopped
at any point leaves the old view, and so the old complete table, readable. Each version carries its run,
the time it was written and its number of rows, counted while it was written. See
:mod:`menagerie.sources.versions` for going back to an earlier version and for removing old ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.operators.names import quoted
from menagerie.session import new_token


def fresh_namespace(spark: SparkSession, stem: str) -> str:
    """Create a database no earlier run used (in the catalog's warehouse) and return its name."""
    name = f"{stem}_{new_token()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")
    return name


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
    return namespace


def qualified(namespace: str, name: str) -> str:
    return f"{quoted(namespace)}.{quoted(name)}"


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{quoted(namespace)}.{quoted(name)}")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view that later steps and SQL read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(quoted(name))


def sql_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish a SQL query as a session view."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {quoted(name)} AS {select_sql}")
    return spark.table(quoted(name))


def write_version(df: DataFrame, namespace: str, name: str, run: int | None = None) -> str:
    """Write ``df`` as a new version table and return its name; nothing reads it yet."""
    spark = df.sparkSession
    version = f"{name}__v{'' if run is None else f'{run}_'}{new_token()}"
    ensure_namespace(spark, namespace)
    counted = Observation()
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).writeTo(qualified(namespace, version)).using("parquet")
    writer = writer.tableProperty("version_of", name).tableProperty("written_at", str(time.time_ns()))
    (writer if run is None else writer.tableProperty("run", str(run))).create()
    set_row_count(spark, namespace, version, counted.get["rows"])
    return version


def set_row_count(spark: SparkSession, namespace: str, version: str, rows: int) -> None:
    """Note how many rows a version holds, so that nobody has to read it for that."""
    spark.sql(f"ALTER TABLE {qualified(namespace, version)} SET TBLPROPERTIES ('rows' = '{int(rows)}')")


def table_properties(spark: SparkSession, namespace: str, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, name)}").collect()}


def row_count(spark: SparkSession, namespace: str, version: str) -> int:
    """The number of rows that was counted while a version was written."""
    return int(table_properties(spark, namespace, version)["rows"])


def point_view(spark: SparkSession, namespace: str, name: str, version: str) -> DataFrame:
    """Atomically repoint the published name at a complete version table."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(namespace, name)} TBLPROPERTIES ('published_version' = '{version}') AS "
        f"SELECT * FROM {qualified(namespace, version)}"
    )
    return spark.table(qualified(namespace, name))


def point_table(spark: SparkSession, namespace: str, name: str, version: str) -> DataFrame:
    """Like :func:`point_view`, for readers that need a table of their own and not a view.

    The table has the version's folder as its location, and one change of location replaces it whole. A
    session that has read the table before goes on with the old version until it refreshes the table. If
    the columns have changed, the table is created anew.
    """
    target, source = qualified(namespace, name), qualified(namespace, version)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {source}").filter("col_name = 'Location'").first()["data_type"].replace("'", "\\'")
    if table_exists(spark, namespace, name) and spark.table(target).schema != spark.table(source).schema:
        spark.sql(f"DROP TABLE {target}")
    if table_exists(spark, namespace, name):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('published_version' = '{version}')")
    return spark.table(target)


def publish_table(df: DataFrame, namespace: str, name: str, run: int | None = None) -> DataFrame:
    """Fully replace the published table ``namespace.name`` with the rows of ``df``."""
    version = write_version(df, namespace, name, run)
    return point_view(df.sparkSession, namespace, name, version)


materialize_table = publish_table


def append_once(
    df: DataFrame, namespace: str, name: str, keys: list[str], schema: T.StructType
) -> None:
    """Append ``df`` to ``namespace.name`` unless rows with the same ``keys`` are already there.

    The rows are written in one task, so the append commits as one file: readers see all of it
    or none. A retried run finds its rows present and appends nothing, so a repeat never doubles
    a record.
    """
    spark = df.sparkSession
    target = qualified(namespace, name)
    ensure_namespace(spark, namespace)
    if not table_exists(spark, namespace, name):
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}) USING parquet")
    if spark.table(target).inputFiles():
        existing = spark.table(target).select(*keys).distinct()
        df = df.join(existing, keys, "left_anti").select(*[quoted(c) for c in df.columns])
    df.coalesce(1).write.insertInto(target)


def conform_types(df: DataFrame) -> DataFrame:
    """Cast columns to the types the target table stores: every integer to 64-bit, every
    floating type to double; structs, maps and binary values to variants; decimals keep precision
    and scale; other types are unchanged. A map's keys become text, as a variant's names are."""
    casts = []
    for f in df.schema.fields:
        c = F.col(quoted(f.name))
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("long")
        elif isinstance(f.dataType, T.FloatType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.StructType):
            c = F.to_variant_object(c)
        elif isinstance(f.dataType, T.MapType):
            c = F.to_variant_object(F.transform_keys(c, lambda key, _: key.cast("string")))
        elif isinstance(f.dataType, T.BinaryType):
            c = c.cast("variant")
        casts.append(c.alias(f.name))
    return df.select(*casts)


def create_typed_table(df: DataFrame, namespace: str, name: str) -> str:
    """Create an empty version table with the conformed schema of ``df``; return its name."""
    return write_version(conform_types(df).limit(0), namespace, name)

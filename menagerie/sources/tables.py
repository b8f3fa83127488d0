"""Scans of the catalog's tables: Parquet folders or files, catalog tables, declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from menagerie.schemas import RAW_SCHEMA, SLICE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def require_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if the files at ``path`` lack a declared column, which a scan would read as all NULL."""
    held = set(spark.read.parquet(path).columns)
    missing = [name for name in schema.names if name not in held]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row of a Parquet table, read with ``schema`` when one is declared.

    A declared schema fixes names and types instead of trusting the files; Catalyst still
    prunes columns and pushes filters into the scan. A declared column that the files lack is an error.
    """
    reader = spark.read
    if schema is not None:
        require_columns(spark, path, schema)
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_source(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """A declared source table of the catalog, looked up in the namespace of the environment."""
    return spark.table(f"{namespace}.{table}")


def read_slices(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The base, battle and reproduction slices, each with its declared schema."""
    return tuple(
        scan_table(spark, table_path(source_dir, name), schema)
        for name, schema in SLICE_SCHEMAS.items()
    )


def read_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide download with its declared 42-column schema."""
    return scan_table(spark, table_path(source_dir, "creature_raw"), RAW_SCHEMA)

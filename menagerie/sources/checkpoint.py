"""Stored intermediates: Parquet tables that cut lineage and end with the run that made them.

A stored table fixes values that must not change when a lost task is recomputed (such as row ids).
It goes to the session's shared checkpoint folder, never to local disk, and later steps read only the
columns that they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.session import new_run_folder

ROW_ID = "__row_id"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in a new folder of the current run and continue from the stored copy."""
    return write_parquet_checkpoint(df, new_run_folder(df.sparkSession, "checkpoint"))


def with_row_id(df: DataFrame, row_id: str = ROW_ID) -> DataFrame:
    """Add a unique 64-bit row id and checkpoint, so the id survives recomputation.

    Ranks use the id to break exact ties (so every tie group can be split across tasks) and to
    salt hot keys; both need the same id on every read.
    """
    return reliable_checkpoint(df.withColumn(row_id, F.monotonically_increasing_id()))


def write_parquet_checkpoint(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the frame read back from it.

    The write fails if the folder exists, so an earlier run's data is never mixed in.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_checkpoint(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)

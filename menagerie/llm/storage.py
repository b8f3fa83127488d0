"""Intermediate tables of a run, stored as Parquet where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.session import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a rerun of the readers' tasks, not of what made
    the table. Later steps read only the columns that they use.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has at most ``most_rows`` rows.

    Larger tables are joined as Spark sees fit, by a shuffle.
    """
    return F.broadcast(table) if table.count() <= most_rows else table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, longer by as many underscores as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

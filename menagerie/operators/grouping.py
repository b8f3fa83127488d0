"""Per-row group sizes without moving a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.operators.keyed import attach_by_key
from menagerie.operators.names import as_column


def group_size(
    df: DataFrame, by: str | Sequence[str], out: str, *, row_id: str | None = None
) -> DataFrame:
    """Add ``out``: how many rows share this row's values of ``by``, itself included.

    Equality is exact (case and blanks matter) and NULLs form one group. ``count(*) OVER
    (PARTITION BY by)`` would shuffle every row of a group to one task, so a type holding a third
    of all rows would run in one task. Instead the counts are aggregated map-side first and then
    attached by key (broadcast after a size check; hot keys salted beyond it).
    """
    by = [by] if isinstance(by, str) else list(by)
    counts = df.groupBy(*[as_column(c) for c in by]).agg(F.count(F.lit(1)).alias(out))
    counts = counts.withColumn("__weight_n", F.col(out))
    return attach_by_key(df, counts, by, weight="__weight_n", row_id=row_id)

"""Relational steps of both jobs: staging, renaming, filtering, key joins, splitting, sorting.

All of them are plain DataFrame transformations, so Catalyst prunes columns and pushes filters
(including the inferred ``ID IS NOT NULL`` of an inner join) into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.operators.names import as_column


def stage_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a fixed, ordered list of columns; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*[as_column(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping positions; an unknown source name raises.

    ``toDF`` renames by position, so swaps such as ``{a: b, b: a}`` work, unlike
    ``withColumnsRenamed``, which ignores unknown names.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def filter_equals(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Keep rows whose columns equal the given literals; NULLs never match."""
    cond = None
    for name, value in values.items():
        c = as_column(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def join_on_key(
    frames: Sequence[DataFrame], key: str, how: str = "inner", suffix: str = "_right"
) -> DataFrame:
    """Join frames on one key column, keeping a single key column.

    Columns: the key, then every other column of each frame in order. A non-key name that
    clashes with one already present gets ``suffix`` on the right side. Equal keys on a, b and
    c rows give a*b*c rows; NULL keys never match. Each join is a shuffle on the key; joins after
    the first reuse the key partitioning, and adaptive execution splits skewed key partitions.
    """
    result = frames[0]
    for right in frames[1:]:
        present = set(result.columns)
        renames = {c: c + suffix for c in right.columns if c != key and c in present}
        if renames:
            right = rename_columns(right, renames)
        result = result.join(right, on=key, how=how)
    return result


def join_select(
    frames: Sequence[DataFrame], key: str, columns: Sequence[Sequence[str]]
) -> DataFrame:
    """Inner-join frames with ``ON a.key = b.key`` conditions and pick named columns from each.

    ``columns[i]`` lists the columns taken from ``frames[i]``; the key comes from the first
    frame only if it is listed there.
    """
    aliased = [f.alias(f"_j{i}") for i, f in enumerate(frames)]
    joined = aliased[0]
    for i, f in enumerate(aliased[1:], start=1):
        joined = joined.join(f, F.col(f"_j0.{key}") == F.col(f"_j{i}.{key}"), "inner")
    picks = [
        F.col(f"_j{i}.`{c}`").alias(c) for i, cols in enumerate(columns) for c in cols
    ]
    return joined.select(*picks)


def join_using(
    df: DataFrame, features: Sequence[tuple[DataFrame, Sequence[str]]], key: str
) -> DataFrame:
    """Join feature tables onto ``df`` with ``USING (key)`` and take named columns from each.

    Equal keys multiply rows as joins do; when the key is unique, adding the same expressions
    with ``withColumns`` gives the same rows with fewer scans.
    """
    result = df
    for feature, cols in features:
        result = result.join(feature.select(as_column(key), *[as_column(c) for c in cols]), key)
    return result


def attach_features(df: DataFrame, features: Sequence[DataFrame], key: str) -> DataFrame:
    """Join whole feature tables (key plus derived columns) onto ``df``, one after another."""
    return join_using(df, [(f, [c for c in f.columns if c != key]) for f in features], key)


def split_table(
    df: DataFrame, key: str, groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a wide table into column groups, each with the key and every row (no shuffle)."""
    return {name: stage_columns(df, [key, *cols]) for name, cols in groups.items()}


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by the key ascending, NULLs last (a range-partitioned, distributed sort)."""
    return df.orderBy(F.asc_nulls_last(as_column(key)))

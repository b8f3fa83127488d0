"""Attach per-key values (group sizes, ranks, offsets) back onto the rows that share the key.

The keyed table is broadcast only after its size is checked: at most ``broadcast_keys + 1`` of its
rows are fetched, and if that is all of them they are broadcast from the driver. Beyond that
bound, the hottest
keys (at most ``heavy_keys`` of them, so again a proven size) are broadcast and all other keys are
shuffle-joined. Rows of hot keys get a salt that matches nothing on the shuffled side, so they
spread across tasks instead of landing in one; every light key holds at most 1/heavy_keys of the
rows. NULL keys match NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie.operators.names import as_column

BROADCAST_KEYS = 50_000
HEAVY_KEYS = 1_000
SALT_BUCKETS = 256


def _null_safe(pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [as_column(l).eqNullSafe(as_column(r)) for l, r in pairs])


def attach_by_key(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    row_id: str | None = None,
    broadcast_keys: int = BROADCAST_KEYS,
    heavy_keys: int = HEAVY_KEYS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left-join ``table`` (unique on ``keys``) onto ``rows``; rows keep their order of columns.

    ``weight`` names a column of ``table`` holding how many rows carry each key; it is needed to
    pick hot keys when the table is too large to broadcast. ``row_id`` names a stable unique
    column of ``rows`` used for salting; without it a hash of the whole row is used.
    """
    keys = list(keys)
    payload = [c for c in table.columns if c not in keys and c != weight]
    key_alias = [f"__key{i}" for i in range(len(keys))]
    t = table.select(
        *[as_column(k).alias(a) for k, a in zip(keys, key_alias)],
        *[as_column(c) for c in payload],
        *([as_column(weight).alias("__weight")] if weight else []),
    )
    cond = _null_safe(list(zip(keys, key_alias)))
    small = t.drop("__weight") if weight else t
    fetched = small.limit(broadcast_keys + 1).collect()
    if len(fetched) <= broadcast_keys:
        local = rows.sparkSession.createDataFrame(fetched, small.schema)
        return rows.join(F.broadcast(local), cond, "left").drop(*key_alias)
    if weight is None:
        raise ValueError("a keyed table too large to broadcast needs a weight column")

    hot_alias = [f"__hot{i}" for i in range(len(keys))]
    hot = (
        t.orderBy(F.desc("__weight"))
        .limit(heavy_keys)
        .select(
            *[F.col(a).alias(h) for a, h in zip(key_alias, hot_alias)],
            *[F.col(c).alias(f"__hotval_{c}") for c in payload],
            F.lit(True).alias("__is_hot"),
        )
    )
    tagged = rows.join(F.broadcast(hot), _null_safe(list(zip(keys, hot_alias))), "left")
    salt_source = F.xxhash64(
        *([as_column(row_id)] if row_id else [as_column(c) for c in rows.columns])
    )
    tagged = tagged.withColumn(
        "__salt",
        F.when(F.col("__is_hot"), F.pmod(salt_source, F.lit(salt_buckets)) + 1).otherwise(0),
    )
    light = t.drop("__weight").withColumn("__tsalt", F.lit(0))
    joined = tagged.join(light, cond & (F.col("__salt") == F.col("__tsalt")), "left")
    merged = joined.withColumns(
        {c: F.when(F.col("__is_hot"), F.col(f"__hotval_{c}")).otherwise(F.col(c)) for c in payload}
    )
    helpers = [*key_alias, *hot_alias, *[f"__hotval_{c}" for c in payload]]
    return merged.drop(*helpers, "__is_hot", "__salt", "__tsalt")

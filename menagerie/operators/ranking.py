"""Global and per-partition ranks computed without a single-partition window.

``row_number() OVER (ORDER BY v)`` with no PARTITION BY moves every row into one task. Here the
rows are range-partitioned on the full sort order instead (Spark samples the keys and cuts the
range into pieces), each piece is sorted locally, and a row's rank is the number of rows in
earlier pieces plus its position in its own piece.

The range cut is taken once and stored with a reliable checkpoint together with each row's piece
and position, and everything after reads that one copy: piece sizes (a bounded table, one row per
piece) and ranks always describe the same cut, also when a lost task is recomputed. Every sort
order ends with a unique, stable row id, so the order is total and the cut can split any run of
equal values, even a value or a group of copies holding a third of all rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menagerie.operators.keyed import attach_by_key
from menagerie.operators.names import as_column
from menagerie.sources.checkpoint import ROW_ID, reliable_checkpoint, with_row_id

NULLS = ("first", "last")


def _value_order(value: str, descending: bool) -> Column:
    # Spark orders NaN above +Infinity, so NaN comes first when descending; NULL goes last.
    v = as_column(value)
    return F.desc_nulls_last(v) if descending else F.asc_nulls_last(v)


def _range_cut(df: DataFrame, num_partitions: int | None, order: list[Column]) -> DataFrame:
    """``df`` in pieces along ``order``; without a number Spark sizes them by what it shuffles.

    Asking the frame for its partition count instead would run every shuffle below it once more.
    """
    return df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)


def _stable(df: DataFrame, row_id: str | None) -> tuple[DataFrame, str, bool]:
    if row_id is not None:
        return df, row_id, False
    return with_row_id(df, ROW_ID), ROW_ID, True


def _piece_offsets(cut: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per piece of a stored cut: how many rows (or how much weight) precede it."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = sorted(tuple(r) for r in cut.groupBy("__piece").agg(w.alias("n")).collect())
    rows, before = [], 0
    for piece, n in sizes:
        rows.append((piece, before, n))
        before += n or 0
    return cut.sparkSession.createDataFrame(rows, "__piece int, __offset long, __size long")


def _positions(rows: DataFrame, order: list[Column], pieces: int | None) -> DataFrame:
    """Add ``__before``: how many rows sort strictly before this one in the total ``order``."""
    cut = _range_cut(rows, pieces, order).sortWithinPartitions(*order)
    cut = cut.withColumn("__piece", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.col("__piece").cast("long"), 33)
    )
    cut = reliable_checkpoint(cut)
    offsets = _piece_offsets(cut).drop("__size")
    placed = cut.join(F.broadcast(offsets), "__piece")
    return placed.withColumn("__before", F.col("__offset") + F.col("__local")).drop(
        "__piece", "__local", "__offset"
    )


def ordinal_rank(
    df: DataFrame,
    value: str,
    key: str,
    out: str,
    *,
    descending: bool = True,
    partition_by: Sequence[str] = (),
    row_id: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..m over rows with non-NULL ``value``: every row a distinct rank.

    Highest first by default (NaN above +Infinity), equal values ordered by ``key`` ascending,
    rows equal in both in any order. NULL values get a NULL rank and shift no other rank. With
    ``partition_by`` the ranks restart at 1 within each partition value (NULL partition values
    form one partition).

    ``row_id`` names a unique column that is stable under recomputation (for example from
    :func:`with_row_id`); without it the input is checkpointed with a new id first.
    """
    base, rid, added = _stable(df, row_id)
    parts = list(partition_by)
    v = as_column(value)
    order = [
        *[F.asc_nulls_first(as_column(p)) for p in parts],
        _value_order(value, descending),
        F.asc_nulls_last(as_column(key)),
        F.asc(as_column(rid)),
    ]
    # NULL values sort after every value of their partition, so they shift no rank.
    placed = _positions(base, order, num_partitions)
    if parts:
        starts = placed.groupBy(*[as_column(p) for p in parts]).agg(
            F.min("__before").alias("__start"), F.count(F.lit(1)).alias("__weight_n")
        )
        placed = attach_by_key(placed, starts, parts, weight="__weight_n", row_id=rid)
        rank = F.col("__before") - F.col("__start") + 1
    else:
        rank = F.col("__before") + 1
    ranked = placed.withColumn(out, F.when(v.isNotNull(), rank).cast("long"))
    ranked = ranked.drop("__before", "__start")
    return ranked.drop(rid) if added else ranked


def competition_rank(
    df: DataFrame,
    value: str,
    out: str,
    *,
    descending: bool = True,
    nulls: str = "first",
    partition_by: Sequence[str] = (),
    row_id: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1 + the number of rows whose ``value`` sorts strictly before this row's.

    Ties share a rank and leave a gap (1, 2, 2, 4). With ``nulls="first"`` NULL sorts before
    every value, so all NULL rows rank 1; with ``"last"`` after every value. With
    ``partition_by`` ranks are computed within each partition value.

    The ranks are computed on distinct values: rows are first counted per value map-side, so
    copies and hot values collapse before any shuffle, then the distinct values get weighted
    positions by range partitioning, and the rank is attached back by value (broadcast after a
    size check; hot values salted by ``row_id`` beyond it).
    """
    if nulls not in NULLS:
        raise ValueError(f"nulls must be one of {NULLS}")
    parts = list(partition_by)
    v = as_column(value)
    pcols = [as_column(p) for p in parts]
    counted = df.groupBy(*pcols, v).agg(F.count(F.lit(1)).alias("__n"))
    # One row per (partition, value), NULL value last in its partition; stored once.
    order = [*[F.asc_nulls_first(p) for p in pcols], _value_order(value, descending)]
    cut = _range_cut(counted, num_partitions, order)
    cut = reliable_checkpoint(cut.withColumn("__piece", F.spark_partition_id()))
    earlier_in_piece = (
        Window.partitionBy("__piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = cut.withColumn("__pre", F.coalesce(F.sum("__n").over(earlier_in_piece), F.lit(0)))
    offsets = _piece_offsets(cut, weight=F.col("__n")).drop("__size")
    before = within.join(F.broadcast(offsets), "__piece").withColumn(
        "__before", F.col("__offset") + F.col("__pre")
    )
    if parts:
        info = before.groupBy(*pcols).agg(
            F.min("__before").alias("__start"),
            F.sum(F.when(v.isNull(), F.col("__n"))).alias("__nulls"),
            F.lit(1).alias("__weight_n"),
        )
        before = attach_by_key(before, info, parts, weight="__weight_n")
        start = F.col("__start")
        null_count = F.coalesce(F.col("__nulls"), F.lit(0))
    else:
        start = F.lit(0)
        null_count = F.lit(cut.filter(v.isNull()).agg(F.sum("__n")).first()[0] or 0)
    # Rows of a partition before this value: all its non-NULL rows for the NULL row when
    # NULLs go last, since the NULL row sorts after every value.
    preceding = F.col("__before") - start
    if nulls == "first":
        rank = F.when(v.isNull(), F.lit(1)).otherwise(1 + preceding + null_count)
    else:
        rank = 1 + preceding
    table = before.select(*pcols, v, "__n", rank.cast("long").alias(out))
    return attach_by_key(df, table, [*parts, value], weight="__n", row_id=row_id)


def _cut_place(cuts: Column, value: Column, n_cuts: int) -> Column:
    """Where ``value`` stands among sorted cuts: 2i between two cuts, 2i + 1 if it equals cut i."""
    steps = [1 << i for i in reversed(range((n_cuts + 1).bit_length()))]
    below = F.aggregate(  # a binary search for the number of smaller cuts
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(F.get(cuts, low + step - 1) < value, low + step).otherwise(low),
    )
    return F.aggregate(F.array(below), F.lit(0), lambda _, i: 2 * i + F.when(F.get(cuts, i) == value, 1).otherwise(0))


def _buckets(cuts: Sequence[float]) -> tuple[list[float], set[int]]:
    """Bucket borders from cut points, and the buckets that hold a single value.

    Each cut, each infinity and NaN (after the last border) has a bucket of its own.
    """
    largest = sys.float_info.max
    points = {c + 0.0 for c in cuts} | {-largest, largest}  # -0.0 as 0.0
    borders = sorted({-math.inf, math.inf} | points | {math.nextafter(p, math.inf) for p in points})
    n = len(borders) - 1
    return borders, {0, n - 1, n} | {i for i in range(n) if math.nextafter(borders[i], math.inf) == borders[i + 1]}


def approximate_ordinal_rank(
    df: DataFrame,
    value: str,
    key: str,
    out: str,
    *,
    rel_error: float = 0.001,
    descending: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Ordinal rank within ``rel_error * m + 1`` of the exact one, without sorting or shuffling the rows.

    A quantile sketch of the m non-NULL values gives cut points. Rows are counted between and on the
    cuts, and each row gets the middle rank of its bucket. A value with too many rows for one bucket is
    cut again by ``key``, ascending. Rows equal in both may stand in any order: they are dealt evenly over
    their ranks by a hash of the row id. ``value`` and ``key`` must be numbers. The driver gets a few
    counts for each cut, so their number depends on ``rel_error`` alone.
    """
    if not 0 < rel_error < 1:
        raise ValueError("rel_error must be in (0, 1)")
    # Three passes read the rows, so they are stored once.
    base, rid, added = (reliable_checkpoint(df), row_id, False) if row_id else _stable(df, None)
    n_cuts = int(1 / rel_error) + 1
    shares, accuracy = [i / n_cuts for i in range(n_cuts + 1)], 4 * n_cuts
    v = as_column(value).cast("double")
    m, cuts = base.agg(F.count(v), F.percentile_approx(F.when(~F.isnan(v), v), shares, accuracy)).first()
    most = 2 * int(rel_error * m + 1) + 1  # a middle rank is at most half a bucket from any rank in it
    borders, one_value = _buckets(cuts or [])
    number = F.when(v == 0, 0.0).otherwise(v)  # -0.0 as 0.0
    bucketizer = Bucketizer(splits=borders, inputCol="__number", outputCol="__bucket", handleInvalid="keep")
    placed = bucketizer.transform(base.withColumn("__number", number)).drop("__number")
    placed = placed.withColumn("__bucket", F.when(v.isNotNull(), F.col("__bucket").cast("int")))

    counts = [(b, 0, n) for b, n in placed.filter(v.isNotNull()).groupBy("__bucket").count().collect()]
    single = [b for b, _, n in counts if n > most and b in one_value]
    k = as_column(key)
    if single:
        by_key = placed.filter(F.col("__bucket").isin(single)).groupBy(F.col("__bucket").alias("__of"))
        by_key = by_key.agg(F.percentile_approx(k, shares, accuracy).alias("all_cuts"), F.count(F.lit(1)).alias("n"))
        # Fewer cuts for fewer rows: all buckets together get about twice as many as there are shares.
        every = F.floor(F.lit(m) / F.col("n"))
        by_key = by_key.select("__of", F.filter("all_cuts", lambda _, i: i % every == 0).alias("__cuts"))
        placed = placed.join(F.broadcast(by_key), F.col("__bucket") == F.col("__of"), "left")
        last = F.lit(2 * n_cuts + 4)  # NULL keys come last
        place = F.when(k.isNull(), last).otherwise(_cut_place(F.col("__cuts"), k, n_cuts))
        placed = placed.withColumn("__part", F.when(F.col("__of").isNotNull(), place).otherwise(0)).drop("__of", "__cuts")
        counts = placed.filter(v.isNotNull()).groupBy("__bucket", "__part").count().collect()
    else:
        placed = placed.withColumn("__part", F.lit(0))

    rows, before = [], 0
    for bucket, part, n in sorted(counts, key=lambda c: (-c[0] if descending else c[0], c[1])):
        rows.append((bucket, part, before, n))
        before += n
    offsets = df.sparkSession.createDataFrame(rows, "__b int, __p int, __offset long, __size long")
    here = (F.col("__bucket") == F.col("__b")) & (F.col("__part") == F.col("__p"))
    evenly = F.floor(F.pmod(F.xxhash64(as_column(rid)), F.lit(1 << 20)) / (1 << 20) * F.col("__size"))
    inside = F.when(F.col("__size") > most, evenly).otherwise(F.floor(F.col("__size") / 2))
    ranked = placed.join(F.broadcast(offsets), here, "left").withColumn(out, (F.col("__offset") + inside + 1).cast("long"))
    ranked = ranked.drop("__bucket", "__part", "__b", "__p", "__offset", "__size")
    return ranked.drop(rid) if added else ranked

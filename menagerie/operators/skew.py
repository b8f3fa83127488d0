"""Inner equi-joins of several tables that split hot keys instead of sending them to one task.

A shuffle join sends every row of one key to one task, so a key holding a third of a table stalls
the whole join. Rows are therefore counted per key first (only the key columns are read, and counts
are summed map-side). The rows of a hot key are dealt over as many salts as its joined rows need:
the table with most of its rows is split, and the other tables' rows of that key are copied once per
salt. All other keys join as usual. The output is exactly the plain inner join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.operators.names import as_column
from menagerie.operators.relational import join_on_key

#: Joined rows of one key that a task may get.
HOT_ROWS = 1_000_000
#: The keys with most joined rows are looked at, so many of them. Each other key has less than this
#: fraction of all joined rows, so it can't stall the join.
MOST_HOT_KEYS = 100_000


def _hot_keys(frames: Sequence[DataFrame], key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` joined rows: __hot_key, __salts and __split (the table to split)."""
    rows = [f.select(as_column(key).alias("__hot_key"), F.lit(i).alias("table")) for i, f in enumerate(frames)]
    tables = range(len(frames))
    counts = reduce(DataFrame.unionAll, rows).filter("__hot_key IS NOT NULL").groupBy("__hot_key")
    counts = counts.agg(*[F.count_if(F.col("table") == i).alias(f"n{i}") for i in tables])
    # A key that one table lacks still meets in the joins before that table's.
    joined = reduce(lambda a, b: a * b, [F.greatest(F.col(f"n{i}"), F.lit(1)).cast("double") for i in tables])
    most = F.greatest(*[F.col(f"n{i}") for i in tables])
    counts = counts.withColumn("joined", joined).filter(F.col("joined") > hot_rows)
    return counts.orderBy(F.desc("joined")).limit(MOST_HOT_KEYS).select(
        "__hot_key",
        F.least(F.ceil(F.col("joined") / hot_rows), most).cast("int").alias("__salts"),
        (F.array_position(F.array(*[F.col(f"n{i}") for i in tables]), most) - 1).cast("int").alias("__split"),
    )


def skew_join(frames: Sequence[DataFrame], key: str, *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``join_on_key(frames, key)`` (inner) with hot keys split.

    Rows of a split table are dealt by their place in the scan, so the frames should come straight from
    files (filters and projections are fine): a repeated task then sends each row to the same salt.
    """
    found = _hot_keys(frames, key, hot_rows).collect()  # at most MOST_HOT_KEYS short rows
    if not found:
        return join_on_key(frames, key)
    hot = frames[0].sparkSession.createDataFrame(found, f"__hot_key {frames[0].schema[key].dataType.simpleString()}, __salts int, __split int")

    def salted(frame: DataFrame, table: int) -> DataFrame:
        numbered = frame.withColumn("__place", F.monotonically_increasing_id())
        tagged = numbered.join(F.broadcast(hot), as_column(key) == F.col("__hot_key"), "left")
        own = F.array(F.pmod("__place", F.col("__salts")).cast("int"))
        every = F.sequence(F.lit(0), F.col("__salts") - 1)
        salts = F.when(F.col("__salts").isNull(), F.array(F.lit(0))).when(F.col("__split") == table, own).otherwise(every)
        salted_key = F.struct(as_column(key).alias("key"), F.col("__salt").alias("salt"))
        tagged = tagged.withColumn("__salt", F.explode(salts)).filter(as_column(key).isNotNull()).withColumn("__salted_key", salted_key)
        return tagged.drop("__place", "__hot_key", "__salts", "__split", "__salt", *([key] if table else []))

    return join_on_key([salted(f, i) for i, f in enumerate(frames)], "__salted_key").drop("__salted_key")

"""Logged conversations as training texts, without the snapshots that a longer log repeats.

Chat logs often store a conversation again after every turn. Every turn gets a hash of all turns up to it, so
a conversation whose last hash is an earlier hash of another one is a snapshot of that one and can go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.storage import stored
from menagerie.sources.tables import scan_table, table_path

#: Turns of one conversation that a task hashes or renders together at most. Longer ones have several parts.
PART_TURNS = 256
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """The turns with n_turns and prefix: how many turns there are up to each, and a hash of them."""
    # First within parts of a conversation, then over the parts' totals, so that no task needs a whole one.
    by_part = turns.groupBy("conv_id", "part").agg(F.count("*").alias("part_turns"), F.bit_xor("turn_hash").alias("part_hash"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("conv_id", "part", F.coalesce(F.sum("part_turns").over(earlier), F.lit(0)).alias("turns_before"), F.coalesce(F.bit_xor("part_hash").over(earlier), F.lit(0)).alias("hash_before"))
    up_to = Window.partitionBy("conv_id", "part").orderBy("turn", "turn_hash").rowsBetween(Window.unboundedPreceding, 0)
    inside = turns.select("conv_id", "part", "turn", F.count("*").over(up_to).alias("n"), F.bit_xor("turn_hash").over(up_to).alias("h"))
    return inside.join(before, ["conv_id", "part"]).select("conv_id", "turn", (F.col("turns_before") + F.col("n")).alias("n_turns"), F.col("hash_before").bitwiseXOR(F.col("h")).alias("prefix"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """The maximal conversations as text: conv_id, part, n_turns (of the part) and chat.

    ``conversations`` needs conv_id, turn, role and text. A conversation is left out if all its turns are the
    first turns of a longer one; of equal ones the smallest conv_id stays. Turns are equal if number, role and
    text are. Rows that repeat a turn count once; other texts under the same number follow one another. A NULL
    turn comes before all others; a NULL role is ``user`` in the chat and a NULL text is empty, but neither
    equals a given value. Rows without a conv_id belong to no conversation and are left out. Conversations of
    more than ``PART_TURNS`` turn numbers have several parts. Turn marks inside a text get a blank, so that no
    text can end its own turn.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), "role", "text")
    marked = F.xxhash64("turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    turns = turns.withColumn("turn_hash", marked).withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS)).dropDuplicates(["conv_id", "turn", "turn_hash"])
    prefixes = stored(_prefixes(turns.select("conv_id", "turn", "part", "turn_hash")), "chat-prefixes")

    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("n_turns", "prefix")).alias("last")).select("conv_id", "last.*")
    whole = stored(whole, "chat-ends")
    # Hashed prefixes are counted before they are joined, so a first turn that all share is one row.
    ends_here = whole.groupBy("n_turns", "prefix").agg(F.count("*").alias("ends"), F.min("conv_id").alias("conv_id"))
    passes_here = prefixes.groupBy("n_turns", "prefix").agg(F.count("*").alias("passes"))
    longer = passes_here.join(ends_here.select("n_turns", "prefix", "ends"), ["n_turns", "prefix"]).filter("passes > ends")
    maximal = ends_here.join(longer, ["n_turns", "prefix"], "left_anti").select("conv_id")

    safe = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    role = F.replace(F.coalesce("role", F.lit("user")), F.lit("<|im_"), F.lit("< |im_"))
    line = F.concat(F.lit(TURN_START), role, F.lit("\n"), safe, F.lit(f"{TURN_END}\n"))
    kept = turns.join(maximal, "conv_id", "left_semi").groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("turn", "turn_hash", line.alias("line")))).alias("lines"))
    return kept.select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("chat"))


def run_formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The maximal conversations of the whole ``conversations`` table."""
    return formatted_chats(scan_table(spark, table_path(source_dir, "conversations")))

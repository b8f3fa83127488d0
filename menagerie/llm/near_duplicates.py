"""Near-duplicate documents: a join on the Jaccard similarity of word shingles by parity sketches.

Each distinct shingle flips one cell of a sketch, so the cells in which two sketches differ are at most
as many as the shingles that only one of the texts has. Similar texts therefore agree in many cells.
Texts are sketched per band of set sizes; texts that agree in a cell meet in a join, the Hamming
distance of a bit sketch discards most of them, and the shingle sets themselves decide the rest.
Where too many texts agree in a cell, they are compared only if they share one of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.components import connected_components
from menagerie.llm.storage import broadcast_if_small, stored
from menagerie.llm.words import mix, pieces, shingle_hashes, span_hashes, text_bytes, word_spans
from menagerie.sources.tables import scan_table, table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: Cells of a sketch. A pair at 75 % agrees in about 20 of them; that it agrees in none has a chance below 1e-8.
CELLS = 48
#: Sets of fewer than 8 shingles get a cell for nearly every shingle, as few cells could agree by chance alone.
SMALL_SET_CELLS = 4096
#: Sets with more shingles than this many per cell are thinned by hash, alike for all sets of a band.
PER_CELL = 2
#: Bits of a sketch, and the shingles that flip them at most. Up to that many, no set is thinned.
BITS = 2048
BIT_SHINGLES = 1024
SKETCH = [f"bits{i}" for i in range(BITS // 64)]
#: The sketch folded in half, by which texts that meet in a cell are compared first. A comparison of all of it is too
#: long a method for the JVM to compile, and takes a hundred times as long.
FIRST_LOOK = [f"fold{i}" for i in range(len(SKETCH) // 2)]
#: Texts in a cell that are compared one by one. The members of larger groups are found by their rarest shingles.
FEW = 32
#: Sizes that differ by less than this factor share a band when texts are matched by their rarest shingles.
SIZE_STEP = 1.05

SKETCH_SCHEMA = (
    "doc_id bigint, set_id bigint, n_shingles bigint, "
    "bands array<struct<level: int, cells: array<bigint>, bits: array<bigint>, n_bits: int, home: boolean>>"
)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (55-bit hashes, sorted) of up to 512 texts, and each text's first one."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    found, begin = shingle_hashes(span_hashes(data, starts, ends, lower=True), first, size)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(begin))
    tagged = np.sort((text << np.uint64(55)) | (found >> np.uint64(9)))
    if len(tagged):
        tagged = tagged[np.concatenate(([True], tagged[1:] != tagged[:-1]))]
    begin = np.searchsorted(tagged, np.arange(len(offsets), dtype=np.uint64) << np.uint64(55))
    if len(offsets) == 513:
        begin[-1] = len(tagged)
    return tagged & np.uint64((1 << 55) - 1), begin


def _xor_by(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups that occur, sorted, and the XOR of the values of each."""
    if len(values) == 0:
        return groups, values
    order = np.argsort(groups, kind="stable")
    groups, values = groups[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    return groups[first], np.bitwise_xor.reduceat(values, first)


def _sketches(shingles: np.ndarray, begin: np.ndarray, percent: int):
    """For each text one sketch per band that a similar set may lie in, first for its own band."""
    n = np.diff(begin)
    band = np.frexp(np.maximum(n, 1).astype(np.float64))[1] - 1  # 2^band <= n < 2^(band + 1)
    for step in (0, 1):
        level = band + step
        # A similar set has at most n * 100 / percent shingles, so only the larger sets need the next band.
        used = (n > 0) & (n * 100 >= percent * 2.0**level)
        text = np.repeat(np.arange(len(n)), n)
        rate = np.minimum(1.0, PER_CELL * CELLS / 2.0**level)
        spread = mix(shingles)
        share = (spread >> np.uint64(32)).astype(np.float64) / 2.0**32
        taken = used[text] & (share < rate[text])
        which, values = text[taken], spread[taken]
        cells = np.where(level < 3, SMALL_SET_CELLS, CELLS)[which]
        slot = (values & np.uint64(0xFFFFFFFF)).astype(np.int64) % cells
        group, parity = _xor_by(mix(values + np.uint64(1)), which * SMALL_SET_CELLS + slot)
        owner = group // SMALL_SET_CELLS
        name = (group % SMALL_SET_CELLS + SMALL_SET_CELLS * level[owner]).astype(np.uint64)
        keys = mix(parity ^ mix(name))
        bit_rate = np.minimum(1.0, BIT_SHINGLES / 2.0 ** (level + 1))
        bit_taken = used[text] & (share < bit_rate[text])
        place = mix(spread[bit_taken] + np.uint64(2)) & np.uint64(BITS - 1)
        part, bits = _xor_by(np.uint64(1) << (place & np.uint64(63)), text[bit_taken] * len(SKETCH) + (place >> np.uint64(6)).astype(np.int64))
        sketch = np.zeros(len(SKETCH) * len(n), dtype=np.uint64)
        sketch[part] = bits
        n_bits = np.bincount(text[bit_taken], minlength=len(n))
        ends = np.searchsorted(owner, np.arange(len(n) + 1))
        yield step == 0, used, level, keys.view(np.int64), ends, sketch.view(np.int64).reshape(len(n), -1), np.where(bit_rate >= 1.0, n_bits, -n_bits)


def _set_ids(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """An id for each text's set of shingles; equal sets have equal ids."""
    padded = np.concatenate((mix(shingles + np.uint64(3)), [np.uint64(0)]))
    total = np.concatenate(([np.uint64(0)], np.cumsum(padded[:-1], dtype=np.uint64)))
    return mix(total[begin[1:]] - total[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def _sketch_batches(size: int, percent: int):
    def run(batches):
        for batch in pieces(batches):
            shingles, begin = shingle_sets(batch.column("text"), size)
            n = np.diff(begin)
            set_id = _set_ids(shingles, begin)
            bands: list[list] = [[] for _ in n]
            for home, used, level, keys, ends, sketch, n_bits in _sketches(shingles, begin, percent):
                for i in np.flatnonzero(used):
                    bands[i].append({"level": level[i], "cells": keys[ends[i] : ends[i + 1]], "bits": sketch[i], "n_bits": n_bits[i], "home": home})
            kind = pa.list_(pa.struct([("level", pa.int32()), ("cells", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())), ("n_bits", pa.int32()), ("home", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(set_id), pa.array(n.astype(np.int64)), pa.array(bands, type=kind)],
                names=["doc_id", "set_id", "n_shingles", "bands"],
            )

    return run


def _set_batches(size: int):
    def run(batches):
        for batch in pieces(batches):
            shingles, begin = shingle_sets(batch.column("text"), size)
            sets = pa.ListArray.from_arrays(pa.array(begin, type=pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, begin)), sets], names=["set_id", "shingles"])

    return run


def _distance(a: str, b: str, columns: list[str]):
    return sum((F.bit_count(F.col(a + c).bitwiseXOR(F.col(b + c))) for c in columns), F.lit(0))


def _most_different(n_bits, thinned, percent: int):
    """The largest Hamming distance of similar sets that together have ``n_bits`` flips; see :func:`_may_be_similar`."""
    most = n_bits * ((100 - percent) / (100 + percent))
    return F.when(thinned, BITS / 2 * (1 - F.exp(-2 * most / BITS)) + 5 * F.sqrt(most) + 2).otherwise(most + 1e-9)


def _may_be_similar(a: str, b: str, percent: int):
    """Whether the Hamming distance of two bit sketches allows the similarity.

    The symmetric difference of similar sets is at most (100 - percent) / (100 + percent) of the sum of
    their sizes. That bound is exact for sets that were not thinned (n_bits > 0). For thinned ones it holds
    on average: of so many flips some meet in one bit, and five standard deviations are added. Two sets
    that both come from the band below are left to that band, where they are thinned less.
    """
    limit = _most_different(F.abs(f"{a}n_bits") + F.abs(f"{b}n_bits"), F.col(f"{a}n_bits") < 0, percent)
    return (F.col(f"{a}home") | F.col(f"{b}home")) & (_distance(a, b, SKETCH) <= limit)


def _sets_of(set_ids: DataFrame, documents: DataFrame, owners: DataFrame, size: int) -> DataFrame:
    """The shingles of each set_id, from the text of its owner. Repeated rows of an owner repeat its set."""
    wanted = stored(set_ids.join(owners, "set_id").select("doc_id").distinct(), "near-duplicate-texts")
    picked = documents.join(broadcast_if_small(wanted), "doc_id", "left_semi")
    return stored(picked.select("text").mapInArrow(_set_batches(size), "set_id bigint, shingles array<bigint>"), "near-duplicate-sets")


def _sharing_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (level, a_set_id, b_set_id) of different components that may be similar, with none that is left out.

    ``members`` has set_id and component, ``sets`` the shingles. All sets are put in one order, with the rarest
    shingles first. Similar sets share so many that the first shared one comes early in both: what stands at
    ``place`` of n leaves n - place for the overlap. Passages that many texts have come late, and edits that only
    one text has match nothing, so large families and common lines make few pairs. Shingles of a single component
    can't be shared with another one and count as rarest.
    """
    items = sets.join(members, "set_id").select("set_id", "component", F.explode("shingles").alias("shingle"))
    held = items.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    held = items.select("set_id", "shingle").join(held.filter("low < high").select("shingle", "times"), "shingle")
    held = held.groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("held"))
    sizes = sets.select("set_id", F.size("shingles").cast("bigint").alias("n")).distinct().join(members, "set_id")
    placed = held.join(sizes, "set_id").select("set_id", "component", "n", (F.col("n") - F.size("held")).alias("before"), F.posexplode("held.shingle").alias("i", "shingle"))

    def reaches(n, place, other):
        """Whether an overlap of n - place is enough for a set of n shingles and one of ``other``."""
        return (n - place) * (100 + percent) >= percent * (n + other)

    n, place, least = F.col("n"), F.col("place"), F.col("n") * percent / 100
    early = placed.withColumn("place", F.col("before") + F.col("i")).drop("before", "i").filter(reaches(n, place, least))
    early = stored(early, "near-duplicate-rare")
    # Members of a shingle's largest component are compared only with those outside of it.
    counts = early.groupBy("shingle", "component").count()
    largest = counts.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    early = early.join(largest.filter("components > 1"), "shingle").withColumn("outside", F.col("component") != F.col("largest"))

    band = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))
    columns = lambda side: [F.col(c).alias(side + c) for c in ("set_id", "component", "n", "place")]
    smaller = early.filter(reaches(n, place, n)).withColumn("with_outside", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    smaller = smaller.select("shingle", band(n).alias("band"), "with_outside", *columns("a_"))
    larger = early.withColumn("band", F.explode(F.sequence(band(least), band(n))))
    larger = larger.filter(reaches(n, place, F.greatest(least, F.floor(F.pow(F.lit(SIZE_STEP), "band")))))
    larger = larger.select("shingle", "band", F.col("outside").alias("with_outside"), *columns("b_"))
    a_n, b_n = F.col("a_n"), F.col("b_n")
    ordered = F.struct("a_n", "a_set_id") < F.struct("b_n", "b_set_id")
    enough = reaches(a_n, F.col("a_place"), b_n) & reaches(b_n, F.col("b_place"), a_n)
    same = [smaller[c] == larger[c] for c in ("shingle", "band", "with_outside")]
    pairs = smaller.join(larger, [*same, F.col("a_component") != F.col("b_component"), ordered, enough])
    # The larger set's own band, in which the smaller one has a sketch too.
    return pairs.select((F.length(F.bin("b_n")) - 1).alias("level"), "a_set_id", "b_set_id").distinct()


def _verified(pairs: DataFrame, documents: DataFrame, owners: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the pairs (a, b: set ids), those whose shingle sets have the similarity."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), documents, owners, size)
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.filter(100 * shared >= percent * union).select("a", "b")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to.

    ``documents`` needs doc_id (bigint) and text; other columns are ignored. Two documents link when
    the distinct runs of ``size`` words (A-Z as a-z) that both have are at least ``percent`` % of those
    that either has. A text of fewer words counts as one run. Texts that are NULL or have no word have
    no runs and link with nothing, and neither do rows without a doc_id, whose component is NULL.
    Repeated rows are all returned. An empty table gives no rows.

    Equal sets are joined first and are one node from then on, however many copies there are. In every
    cell's group the texts are then compared with one leader, which links most of a large family without
    comparing its members with each other. What the groups still hold of different components is compared
    in a second join: in small groups one by one, first by the folded sketches, whose distance is at most that
    of the whole ones; in larger groups by the rarest shingles (see :func:`_sharing_rare_shingles`).
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text"))
    sketches = stored(documents.mapInArrow(_sketch_batches(size, percent), SKETCH_SCHEMA), "near-duplicate-sketches")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    owners = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "near-duplicate-classes")

    one_each = filled.join(owners, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id"])
    bands = one_each.select("set_id", "doc_id", F.explode("bands").alias("band"))
    sketch = bands.select("set_id", "band.level", "band.n_bits", "band.home", *[F.get("band.bits", F.lit(i)).alias(c) for i, c in enumerate(SKETCH)])
    sketch = stored(sketch, "near-duplicate-bits")
    of = lambda side: sketch.select(*[F.col(c).alias(c if c == "level" else side + c) for c in sketch.columns])
    cells = bands.select("set_id", "doc_id", "band.level", F.explode("band.cells").alias("cell"))
    same_cell = Window.partitionBy("cell")
    # The smallest id is most often the original, which is closer to its copies than they are to each other.
    leader = F.min(F.struct("doc_id", "set_id")).over(same_cell)
    met = cells.withColumn("leader", leader["set_id"]).withColumn("members", F.count("*").over(same_cell)).filter("members > 1")
    met = stored(met.select("cell", "level", "set_id", "leader"), "near-duplicate-cells")

    pairs = met.filter("set_id != leader").select("level", F.least("set_id", "leader").alias("a_set_id"), F.greatest("set_id", "leader").alias("b_set_id")).distinct()

    def close(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(of("a_"), ["level", "a_set_id"]).join(of("b_"), ["level", "b_set_id"]).filter(_may_be_similar("a_", "b_", percent))
        return pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()

    pairs = stored(close(pairs), "near-duplicate-pairs")
    links = stored(_verified(pairs, documents, owners, size, percent), "near-duplicate-links")
    parts = stored(connected_components(links), "near-duplicate-parts")

    apart = met.select("cell", "level", "set_id").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    apart = apart.withColumn("component", F.coalesce("component", "set_id"))
    mixed = apart.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    apart = stored(apart.join(mixed.filter("low < high").select("cell", "members"), "cell"), "near-duplicate-apart")
    crowd = stored(apart.filter(F.col("members") > FEW).select("set_id", "component").distinct(), "near-duplicate-crowd")
    rare = _sharing_rare_shingles(crowd, _sets_of(crowd.select("set_id"), documents, owners, size), percent)

    # The limit for two sets of one size grows with it, so the larger of two such limits holds for both sets.
    limit = _most_different(2 * F.abs("n_bits"), F.col("n_bits") < 0, percent).alias("limit")
    folds = [F.col(a).bitwiseXOR(F.col(b)).alias(c) for a, b, c in zip(SKETCH, SKETCH[len(FIRST_LOOK) :], FIRST_LOOK)]
    apart = apart.filter(F.col("members") <= FEW).drop("members").join(sketch.select("level", "set_id", "home", limit, *folds), ["level", "set_id"])
    apart = stored(apart, "near-duplicate-apart")
    left = apart.select("cell", *[F.col(c).alias(f"a_{c}") for c in apart.columns if c != "cell"])
    right = apart.select("cell", *[F.col(c).alias(f"b_{c}") for c in apart.columns if c != "cell"])
    other = (F.col("a_set_id") < F.col("b_set_id")) & (F.col("a_component") != F.col("b_component")) & (F.col("a_home") | F.col("b_home"))
    near = _distance("a_", "b_", FIRST_LOOK) <= F.greatest("a_limit", "b_limit")
    rest = left.join(right, (left["cell"] == right["cell"]) & other & near).select(F.col("a_level").alias("level"), "a_set_id", "b_set_id")
    rest = rest.union(rare.select("level", F.least("a_set_id", "b_set_id"), F.greatest("a_set_id", "b_set_id"))).distinct()
    rest = stored(close(rest).join(pairs, ["a", "b"], "left_anti"), "near-duplicate-pairs")
    links = links.union(_verified(rest, documents, owners, size, percent))
    parts = connected_components(links).withColumnRenamed("node", "set_id")

    ids = parts.join(owners, "set_id")
    smallest = ids.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = ids.join(smallest, "component").select("set_id", "linked_id")
    classes = owners.join(linked, "set_id", "left").select("set_id", F.coalesce("linked_id", "doc_id").alias("component_id"))
    found = sketches.select("doc_id", "set_id", "n_shingles").join(classes, "set_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table: five words, 75 %."""
    return near_duplicates(scan_table(spark, table_path(source_dir, "documents")))

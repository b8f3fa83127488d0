"""Benchmark items inside training documents: a MinHash search for containment.

A document may be thousands of times longer than a test item, so their Jaccard similarity says nothing.
What counts is the share of the item's shingles that the document holds. An item is known by its smallest
shingle hashes, the more of them the larger it is. Above the largest of these no shingle of a document needs to be looked up; with a short item
among the others that leaves out next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.sql_words import lower_words, own_shingles, shingles, spaced
from menagerie.llm.storage import broadcast_if_small, free_name, stored
from menagerie.sources.tables import scan_table, table_path

SHINGLE_WORDS = 5
CONTAINED = 0.75
#: Items with fewer words don't make a document go.
LEAST_WORDS = 5
#: Most of an item's smallest hashes that are looked up. Items of up to 60 shingles need no more to be found for
#: certain; a larger one that is held at 75 % misses all of them with a chance of 0.25^16.
MIN_HASHES = 16


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, size: int = SHINGLE_WORDS, contained: float = CONTAINED) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, containment.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Containment is the share of the item's distinct runs of ``size`` words that the document has too;
    case and punctuation don't count. An item with fewer words is one run of its own length, so an item of a
    single common word is held by many documents. In scripts without blanks between words, such as Chinese,
    Japanese and Thai, each character is a word. Items without words are not searched for. Documents without text hold nothing. Rows that repeat an id with
    another text count as one document or item that has both texts' runs; a NULL id is an id like any other.
    """
    items = benchmark.select("item_id", F.explode(own_shingles(F.col("text"), size)).alias("shingle")).distinct()
    items = items.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    items = stored(items, "benchmark-items")
    # A document that holds enough of an item lacks so few of its shingles that it has one of the smallest.
    lacking = F.size("shingles") - F.ceil(F.size("shingles") * contained - 1e-9)
    n_keys = F.least(lacking.cast("int") + 1, F.lit(MIN_HASHES))
    keys = stored(items.select(F.explode(F.slice("shingles", F.lit(1), n_keys)).alias("shingle"), "item_id"), "benchmark-hashes")
    highest = keys.agg(F.max("shingle")).first()[0]

    n_words = F.size(lower_words(spaced(F.col("text"))))
    short = benchmark.select(n_words.alias("n")).filter(F.col("n").between(1, size - 1)).distinct().collect()  # size - 1 rows at most
    sizes = [size, *sorted(r["n"] for r in short)]
    runs = documents.select("doc_id", F.explode(shingles(F.col("text"), sizes)).alias("shingle"))
    runs = runs.filter(F.col("shingle") <= F.lit(highest).cast("bigint"))
    met = stored(runs.join(broadcast_if_small(keys), "shingle").select("doc_id", "item_id").distinct(), "benchmark-candidates")

    ids = stored(met.select(F.col("doc_id").alias("met_id")).distinct(), "benchmark-documents")
    picked = documents.select("doc_id", "text").join(broadcast_if_small(ids), F.col("doc_id").eqNullSafe(F.col("met_id")), "left_semi")
    picked = picked.select(F.col("doc_id").alias("of_id"), shingles(F.col("text"), sizes).alias("held"))
    both = met.join(picked, F.col("doc_id").eqNullSafe(F.col("of_id"))).join(items.withColumnRenamed("item_id", "of_item"), F.col("item_id").eqNullSafe(F.col("of_item")))
    found = both.select("doc_id", "item_id", F.size("shingles").alias("n"), F.explode(F.array_intersect("shingles", "held")).alias("shingle")).distinct()
    shares = found.groupBy("doc_id", "item_id").agg((F.count("*") / F.first("n")).alias("containment"))
    return shares.filter(F.col("containment") >= contained)


def without_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of at least ``least_words`` words, with all their columns.

    A shorter item, such as the answer "yes", stands in many documents that never saw the benchmark.
    :func:`benchmark_leaks` reports those as well.
    """
    telling = benchmark.filter(F.size(lower_words(spaced(F.col("text")))) >= least_words)
    leaked_id = free_name(documents, "leaked_id")
    leaks = stored(benchmark_leaks(documents, telling).select(F.col("doc_id").alias(leaked_id)).distinct(), "benchmark-leaks")
    return documents.join(broadcast_if_small(leaks), F.col("doc_id").eqNullSafe(F.col(leaked_id)), "left_anti")


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return benchmark_leaks(scan_table(spark, table_path(source_dir, "documents")), scan_table(spark, table_path(source_dir, "benchmark")))

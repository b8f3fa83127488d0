"""From raw documents to training tokens, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm import decontamination, near_duplicates, personal_data, quality_classifier, sentence_pieces
from menagerie.llm.storage import broadcast_if_small, free_name, stored
from menagerie.sources.tables import scan_table, table_path


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each text, and that column's name.

    The key is the doc_id. Where that is NULL or stands at several rows, it is a negative hash of id and text,
    so that a decision on one text leaves the others alone. Rows with equal id and text share a key.
    """
    key, repeated_id = free_name(docs, "text_key"), free_name(docs, "repeated_id")
    hashed = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    repeated = stored(repeated.select(F.col("doc_id").alias(repeated_id)), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn(key, F.coalesce("doc_id", hashed)), key
    marked = docs.join(broadcast_if_small(repeated), F.col("doc_id") == F.col(repeated_id), "left")
    own = F.when(F.col(repeated_id).isNull(), F.col("doc_id"))
    return marked.withColumn(key, F.coalesce(own, hashed)).drop(repeated_id), key


def _without(docs: DataFrame, key: str, found: DataFrame, purpose: str) -> DataFrame:
    """The documents whose key is not a doc_id of ``found``."""
    gone_id = free_name(docs, "gone_id")
    gone = broadcast_if_small(stored(found.select(F.col("doc_id").alias(gone_id)).distinct(), purpose))
    return docs.join(gone, F.col(key) == F.col(gone_id), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Each text of a repeated or NULL doc_id is judged by itself."""
    docs, key = _keyed(docs)
    scores = quality_classifier.quality_scores(docs.select(F.col(key).alias("doc_id"), "text"), scan_table(spark, table_path(sf_dir, "labels")))
    return _without(docs, key, scores.filter("predicted = 0"), "rejected-documents").drop(key)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Of rows with equal id and text any one stays. Different texts under one doc_id all stay. Texts without
    words are no duplicates of each other.
    """
    docs, key = _keyed(docs)
    groups = stored(near_duplicates.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text")), "duplicate-groups")
    kept = _without(docs, key, groups.filter("doc_id != component_id"), "duplicate-documents")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-documents")
    if not repeated.isEmpty():
        once = kept.join(broadcast_if_small(repeated.withColumnRenamed("doc_id", key)), key, "left_semi").dropDuplicates([key])
        kept = _without(kept, key, repeated, "repeated-documents").unionByName(once.select(kept.columns))
    return kept.drop(key)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, scan_table(spark, table_path(sf_dir, "benchmark")))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = personal_data.redacted(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document."""
    return sentence_pieces.encoded(docs, sentence_pieces.model_path())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("PII", private_documents),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before it has stored."""
    docs = scan_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Quality rules for documents: counts with fixed limits, and a classifier of hashed n-grams.

The classifier is a logistic regression on the mean weight of a text's word and character n-grams. Tasks
train it on parts of a bounded sample of labelled rows and the driver averages their weights. Its scores
are turned into probabilities on rows it has not seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.folds import held_out
from menagerie.llm.storage import stored
from menagerie.llm.words import mix, pieces, shingle_hashes, span_hashes, text_bytes, word_spans
from menagerie.sources.tables import scan_table, table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"[#*$%&|<>]"[1:-1]
#: Texts with a lower probability of being good are not kept.
MIN_GOOD = 0.5

#: Weights for word unigrams, word pairs and runs of four bytes, this many for each.
BUCKETS = 1 << 15
#: Labelled documents that teach the classifier at most (those with the smallest hashed ids).
TRAINING_ROWS = 8000
TRAINING_TASKS = 4
PASSES = 80


def _n_grams(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the buckets of all texts in a row and each text's first one."""
    pairs, pairs_begin = shingle_hashes(hashes, first, 2)
    wide = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    runs = wide[:-3] | (wide[1:-2] << 8) | (wide[2:-1] << 16) | (wide[3:] << 24)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(17)
    kinds = [(hashes, first), (pairs, pairs_begin)]
    return [((h >> np.uint64(49)).astype(np.int32) + k * BUCKETS, b) for k, (h, b) in enumerate(kinds)] + [(runs.astype(np.int32) + 2 * BUCKETS, offsets)]


def _means(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return (total[begin[1:]] - total[begin[:-1]]) / np.maximum(np.diff(begin), 1)


def rule_counts(texts: pa.Array) -> tuple[dict[str, np.ndarray], list]:
    """The counts that the rules use, for each text, and the texts' n-grams."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    n_texts = len(offsets) - 1

    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    length = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS)] = True
    symbols = np.concatenate(([0], np.cumsum(is_symbol[data])))

    # Lines, cut at line feeds and at the ends of texts.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:])
    line_start = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    line_start, cuts = line_start[line_start < len(data)], cuts[cuts > 0]
    line_end = np.where(data[cuts - 1] == 10, cuts - 1, cuts)
    with_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_text = np.searchsorted(offsets, line_start, side="right") - 1
    lines = mix(span_hashes(data, line_start, line_end) + mix(line_text.astype(np.uint64)))
    repeats_line = pd.Series(lines).duplicated(keep="first").to_numpy()

    # Words in runs of three that the text has twice or more.
    runs, begin = shingle_hashes(hashes, first, 3)
    at = np.arange(len(runs)) + np.repeat(first[:-1] - begin[:-1], np.diff(begin))
    run_text = np.repeat(np.arange(n_texts), np.diff(begin))
    twice = pd.Series(mix(runs + mix(run_text.astype(np.uint64)))).duplicated(keep=False).to_numpy()
    repeated = np.zeros(len(hashes) + 3, dtype=bool)
    for k in range(3):
        repeated[at[twice] + k] = True
    counts = {
        "n_words": np.diff(first),
        "word_chars": length[first[1:]] - length[first[:-1]],
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": np.bincount(line_text[repeats_line], minlength=n_texts),
        "n_repeat_words": np.bincount(text[repeated[: len(hashes)]], minlength=n_texts),
    }
    return {k: v.astype(np.int64) for k, v in counts.items()}, _n_grams(data, offsets, hashes, first)


def _logit(weights: np.ndarray, grams: list) -> np.ndarray:
    return weights[-1] + sum(_means(weights[buckets], begin) for buckets, begin in grams)


def _training(batches):
    """Weights learned from the rows of one task by gradient steps scaled for each weight."""
    parts = []
    for batch in pieces(batches):
        parts.append((rule_counts(batch.column("text"))[1], np.asarray(batch.column("quality"), dtype=np.float64)))
    weights, seen, rows = np.zeros(3 * BUCKETS + 1), np.full(3 * BUCKETS + 1, 1e-10), sum(len(y) for _, y in parts)
    for _ in range(PASSES if rows else 0):
        slope = np.zeros(len(weights))
        for grams, quality in parts:
            error = 1 / (1 + np.exp(-_logit(weights, grams))) - quality
            slope[-1] += error.sum()
            for buckets, begin in grams:
                each = np.repeat(error / np.maximum(np.diff(begin), 1), np.diff(begin))
                slope += np.bincount(buckets, weights=each, minlength=len(weights))
        slope = slope / rows + 1e-7 * weights
        seen += slope**2
        weights -= slope / np.sqrt(seen)
    yield pa.RecordBatch.from_arrays([pa.array([rows], type=pa.int64()), pa.array([weights.tobytes()])], names=["rows", "weights"])


def _calibrated(bins: list) -> tuple[float, float]:
    """Slope and shift of the logistic curve through counted (logit, rows, good) bins, by Newton's method."""
    x, n, good = (np.array([float(b[k]) for b in bins]) for k in ("logit", "n", "good"))
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((n - good).sum() + 2)  # no row is certain
    target = (good * high + (n - good) * low) / n
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        w = n * p * (1 - p) + 1e-9
        gradient = np.array([(n * (p - target) * x).sum() + 1e-3 * (slope - 1), (n * (p - target)).sum()])
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        slope, shift = max(slope - np.clip(step[0], -1, 1), 0.05), shift - np.clip(step[1], -1, 1)
    return slope, shift


def _n_gram_model(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float] | None:
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double").alias("quality")).filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    known = known.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = stored(documents.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality").repartition(TRAINING_TASKS, "doc_id"), "quality-rules-training")
    fits = F.crc32(F.concat(F.lit("fit "), F.col("doc_id").cast("string"))) % 5 != 0  # the rest calibrates
    parts = [p for p in rows.filter(fits).select("text", "quality").coalesce(TRAINING_TASKS).mapInArrow(_training, "rows bigint, weights binary").collect() if p["rows"]]
    if not parts:
        return None
    weights = sum(p["rows"] * np.frombuffer(p["weights"]) for p in parts) / sum(p["rows"] for p in parts)

    def logits(batches):
        for batch in pieces(batches):
            found = _logit(weights, rule_counts(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(found, -50, 50)), batch.column("quality")], names=["logit", "quality"])

    bins = rows.filter(~fits).select("text", "quality").mapInArrow(logits, "logit double, quality double").groupBy(F.round("logit", 1).alias("logit"))
    bins = bins.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).collect()
    return weights, *(_calibrated(bins) if bins else (1.0, 0.0))


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its counts, ``base_failed``, ``kept`` and ``good``.

    Words are runs of anything but white space. n_words; word_chars: their characters; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in runs
    of three words that the text has twice or more. base_failed: fewer than 50 words, or more than half of
    the words in such runs. kept: not failed, and the classifier's probability ``good`` is 0.5 or more.

    ``labels`` (doc_id, quality) teaches the classifier; held-out documents do not. Without labels the counts
    alone decide and ``good`` is NULL. NULL texts count as empty. Repeated rows are all returned.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    model = _n_gram_model(documents, labels)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in pieces(batches):
            counts, grams = rule_counts(batch.column("text"))
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            good = pa.nulls(len(failed), pa.float64())
            kept = ~failed
            if model:
                weights, slope, shift = model
                chance = 1 / (1 + np.exp(-np.clip(slope * _logit(weights, grams) + shift, -50, 50)))
                good, kept = pa.array(chance), kept & (chance >= MIN_GOOD)
            columns = [batch.column("doc_id"), *[pa.array(counts[k]) for k in names], pa.array(failed), pa.array(kept), good]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *names, "base_failed", "kept", "good"])

    return documents.mapInArrow(run, f"doc_id bigint, {', '.join(f'{k} bigint' for k in names)}, base_failed boolean, kept boolean, good double")


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table, with the classifier learned from ``labels``."""
    return quality_rules(scan_table(spark, table_path(source_dir, "documents")), scan_table(spark, table_path(source_dir, "labels")))

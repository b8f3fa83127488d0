"""A quality score for documents from statistics of their texts.

Random Fourier features approximate a Gaussian kernel over the statistics. The tasks sum the normal
equations of a ridge regression over their labelled rows, the driver adds a fixed number of such sums and
solves them, and isotonic regression turns the raw scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.folds import calibrates, held_out
from menagerie.llm.storage import stored
from menagerie.llm.words import pieces, span_hashes, text_bytes, word_spans
from menagerie.sources.tables import scan_table, table_path

FOURIER_FEATURES = 256
KERNEL_WIDTH = 4.0
#: Ridge penalty for each training row.
RIDGE = 3e-4
#: Tasks that sum the normal equations; each sends one matrix of 0.5 MB to the driver.
SUMMING_TASKS = 16
SCORE_BINS = 1000
GOOD_SCORE = 0.7

SYMBOLS = b"#*$%&|<>"
STATISTICS = [
    "log_bytes", "log_words", "word_length", "capitals", "digits", "symbols", "exclamations", "stops",
    "line_ends", "beyond_ascii", "repeats_last_word", "distinct_words",
]


def _share_of(data: np.ndarray, chars: bytes) -> np.ndarray:
    wanted = np.zeros(256)
    wanted[list(chars)] = 1.0
    return data @ wanted


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text (NULL counts as empty; an empty text has only zeros)."""
    data, offsets = text_bytes(texts)
    histogram = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])]).astype(np.float64)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    n_words = np.diff(first).astype(np.float64)
    text = np.repeat(np.arange(len(n_words)), np.diff(first))
    same = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))) if len(hashes) else np.zeros(0, bool)
    tagged = np.sort((text.astype(np.uint64) << np.uint64(54)) | (hashes >> np.uint64(10)))
    new = np.concatenate(([True], tagged[1:] != tagged[:-1])) if len(tagged) else np.zeros(0, bool)
    distinct = np.bincount((tagged[new] >> np.uint64(54)).astype(np.int64), minlength=len(n_words))
    n_bytes, per_word = np.diff(offsets).astype(np.float64), 1.0 / np.maximum(n_words, 1)
    letters = histogram[:, 65:91].sum(1) + histogram[:, 97:123].sum(1)
    return np.stack(
        [
            np.log1p(n_bytes), np.log1p(n_words), np.minimum(n_bytes * per_word, 50), histogram[:, 65:91].sum(1) / np.maximum(letters, 1),
            histogram[:, 48:58].sum(1) / np.maximum(n_bytes, 1), _share_of(histogram, SYMBOLS) * per_word, _share_of(histogram, b"!") * per_word,
            _share_of(histogram, b".,") * per_word, _share_of(histogram, b"\n") * per_word, histogram[:, 128:].sum(1) / np.maximum(n_bytes, 1),
            np.bincount(text[same], minlength=len(n_words)) * per_word, distinct * per_word,
        ],
        axis=1,
    )


def _statistics_batches(batches):
    for batch in pieces(batches):
        values = text_statistics(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "statistics"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


class FourierRidge:
    """Raw scores: a ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.directions = rng.standard_normal((len(mean), FOURIER_FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -10, 10)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.concatenate((waves, np.ones((len(waves), 1))), axis=1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)


def isotonic_curve(scores: list[float], counts: list[float], good: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function nearest to the shares good / counts (pool adjacent violators).

    Each pooled step gives its first and last score; between two steps the curve is straight.
    """
    steps: list[list[float]] = []
    for score, n, g in zip(scores, counts, good):
        steps.append([score, score, n, g])
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            _, last, n2, g2 = steps.pop()
            steps[-1] = [steps[-1][0], last, steps[-1][2] + n2, steps[-1][3] + g2]
    return np.array([x for s in steps for x in s[:2]]), np.array([s[3] / s[2] for s in steps for _ in range(2)])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, held_out, score (0 to 1) and predicted (1: good).

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). Only labels of
    documents that are not held out teach the model; several labels of one document count as their mean,
    NULL labels are ignored. Every text is scored by its statistics alone; NULL and empty texts have
    statistics of zero. Without any label nothing speaks against a document, and every score is 1.
    """
    statistics = stored(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_statistics_batches, "doc_id bigint, statistics array<double>"), "quality-statistics")
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double").alias("quality")).filter("quality IS NOT NULL")
    known = known.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    training = stored(statistics.join(known, "doc_id").repartition(SUMMING_TASKS, "doc_id"), "quality-training")
    width = len(STATISTICS)
    moments = training.agg(F.count("*"), *[f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    with_fold = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "statistics")
    if not moments[0]:
        return with_fold.select("doc_id", "held_out", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))
    model = FourierRidge(np.array(moments[1 : width + 1]), np.maximum(np.array(moments[width + 1 :]), 1e-6))

    def sums(batches):
        size = FOURIER_FEATURES + 1
        total, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics"), width))
            total += x.T @ x
            right += x.T @ np.asarray(batch.column("quality"))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([right.tobytes()])], names=["total", "right"])

    parts = training.filter(~calibrates(F.col("doc_id"))).coalesce(SUMMING_TASKS).mapInArrow(sums, "total binary, right binary").collect()
    total = sum(np.frombuffer(p["total"]) for p in parts).reshape(FOURIER_FEATURES + 1, -1)
    right = sum(np.frombuffer(p["right"]) for p in parts)
    # The constant is free of the penalty: texts unlike all others get the mean label and not 0.
    penalty = np.append(np.full(FOURIER_FEATURES, RIDGE * max(1.0, total[-1, -1])), 1e-9)
    model.weights = np.linalg.solve(total + np.diag(penalty), right)

    def raw_scores(batches):
        for batch in batches:
            raw = model.raw(_matrix(batch.column("statistics"), width))
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("quality")], names=["raw", "quality"])

    bins = training.filter(calibrates(F.col("doc_id"))).mapInArrow(raw_scores, "raw double, quality double").groupBy(F.floor(F.col("raw") * SCORE_BINS).alias("bin"))
    bins = sorted(bins.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).collect())
    at, share = isotonic_curve([b["bin"] / SCORE_BINS for b in bins], [b["n"] for b in bins], [b["good"] for b in bins]) if bins else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def scores(batches):
        for batch in batches:
            raw = model.raw(_matrix(batch.column("statistics"), width))
            found = np.interp(raw, at, share)
            predicted = (found >= GOOD_SCORE).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array(predicted)], names=["doc_id", "held_out", "score", "predicted"])

    return with_fold.mapInArrow(scores, "doc_id bigint, held_out boolean, score double, predicted int")


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return quality_scores(scan_table(spark, table_path(source_dir, "documents")), scan_table(spark, table_path(source_dir, "labels")))

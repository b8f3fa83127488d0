"""Language identification with string kernels.

Two texts are as alike as the runs of one, two and three bytes that occur in both (how often doesn't count).
A few texts of each language are landmarks. The kernel values between a text and the landmarks, whitened by
those among the landmarks (the Nyström method), are the features of one ridge regression per language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.folds import held_out
from menagerie.llm.storage import stored
from menagerie.llm.words import pieces, text_bytes
from menagerie.sources.tables import scan_table, table_path

#: Hashed runs that a text can have; all of one and two letters differ in practice.
RUNS = 1 << 13
#: Texts of each language, with the smallest hashed ids, that teach the model, and how many are landmarks.
TRAINING_TEXTS = 400
LANDMARKS = 40
RIDGE = 1e-3
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Bytes as the kernel sees them: letters in lower case, all other ASCII characters as a blank."""
    table = np.full(256, 32, dtype=np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def present_runs(texts: pa.Array) -> np.ndarray:
    """For each text, which hashed runs of one to three bytes occur, as a vector of length 1."""
    data, offsets = text_bytes(texts)
    found = np.zeros((len(offsets) - 1, RUNS), dtype=bool)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) * RUNS, np.diff(offsets))
    padded = np.concatenate((_LETTERS[data], np.full(2, 32, np.uint32)))
    padded_row = np.concatenate((row, np.full(2, -1)))
    code = np.zeros(len(data), dtype=np.uint32)
    for k in range(3):
        code = (code << np.uint32(8)) | padded[k : k + len(data)]
        slot = ((code + np.uint32(k + 1)) * np.uint32(0x9E3779B1)) >> np.uint32(19)
        inside = padded_row[k : k + len(data)] == row
        found.ravel()[(row + slot)[inside]] = True
    found = found.astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def languages(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, lang): doc_id, held_out, lang_pred and score.

    The model learns from texts with a language that are not held out, a fixed number of each language;
    only the text decides a prediction. ``lang_pred`` is one of those languages, ``score`` (0 to 1) the share
    of its value among the positive ones. Texts that are NULL or have no letter are ``und`` with score 0, and
    so is every text if no language is known. Repeated rows are all returned.
    """
    known = documents.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").filter(~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("order")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TRAINING_TEXTS)
    chosen = stored(chosen.groupBy("doc_id").agg(F.min(F.struct("lang", "place")).alias("known")), "language-sample")
    # At most TRAINING_TEXTS ids for each language.
    training = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "known.*").filter("text IS NOT NULL"), "language-training")

    def packed(batches):
        for batch in pieces(batches):
            bits = np.packbits(present_runs(batch.column("text")) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array([b.tobytes() for b in bits])], names=["lang", "place", "runs"])

    rows = sorted(training.filter(F.length("text") > 0).mapInArrow(packed, "lang string, place int, runs binary").collect())
    names = sorted({r["lang"] for r in rows})
    if names:
        present = np.unpackbits(np.stack([np.frombuffer(r["runs"], dtype=np.uint8) for r in rows]), axis=1).astype(np.float32)
        present /= np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        marks = present[[r["place"] <= LANDMARKS for r in rows]] if any(r["place"] <= LANDMARKS for r in rows) else present[:1]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
        x = np.concatenate(((present @ marks.T) @ whiten, np.ones((len(present), 1))), axis=1)
        y = np.array([[1.0 if r["lang"] == name else -1.0 for name in names] for r in rows])
        weights = np.linalg.solve(x.T @ x + RIDGE * len(x) * np.eye(x.shape[1]), x.T @ y)
        # The kernel, its whitening and the regressions are linear after the runs: one matrix does them all.
        direct, shift = (marks.T @ (whiten @ weights[:-1])).astype(np.float32), weights[-1].astype(np.float32)

    def run(batches):
        for batch in pieces(batches):
            if names:
                values = np.clip((present_runs(batch.column("text")) @ direct + shift + 1) / 2, 1e-6, None)
                best, score = values.argmax(1), values.max(1) / values.sum(1)
                predicted = pa.array(names).take(pa.array(best))
            else:
                predicted, score = pa.nulls(batch.num_rows, pa.string()), np.zeros(batch.num_rows)
            has_letter = batch.column("has_letter")
            predicted = pa.compute.if_else(has_letter, predicted, UNKNOWN).fill_null(UNKNOWN)
            score = pa.compute.if_else(has_letter, pa.array(score.astype(np.float64)), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), predicted, score], names=["doc_id", "held_out", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text", has_letter.alias("has_letter"))
    return texts.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    return languages(scan_table(spark, table_path(source_dir, "documents")))

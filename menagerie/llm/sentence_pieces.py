"""Sampled SentencePiece segmentations, and their lossless decoding.

The pieces of a vocabulary that match a text form a lattice between its bytes. Going forward, every place
gets the summed weight of all ways to reach it; going backward from the end, pieces are drawn in proportion
to that weight, so each segmentation comes up with its own probability. No piece goes on after the end of
a word, so equal words of a batch share one lattice and only the draws are made for each of them.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.words import mix, pieces, span_hashes, text_bytes
from menagerie.sources.tables import scan_table, table_path

#: Words of more bytes, as in scripts without blanks, are cut into lattices wherever no piece crosses.
LONG_WORD = 64
#: After so many bytes the summed weights of a lattice are scaled anew, to stay within the range of a double.
SCALED_AFTER = 16
#: The weight of a single byte's token, against at least 1/33,000 for a piece.
BYTE_WEIGHT = 1e-7
SLOTS = 1 << 19
CHANCES = 1 << 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A SentencePiece vocabulary with byte tokens, as arrays that all tasks share."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts: dict[bytes, int] = {}
        self.byte_tokens = np.full(256, -1, dtype=np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_tokens[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts.setdefault(piece.replace("▁", " ").encode(), i)
        if (self.byte_tokens < 0).any():
            raise ValueError(f"{model_file} has no token for some bytes, so that some texts could not be decoded")
        size = model.get_piece_size()
        # Pieces are stored by frequency; by Zipf's law their probability falls with the rank.
        self.weights = 1.0 / (10.0 + np.arange(size))
        self.weights[self.byte_tokens] = BYTE_WEIGHT
        self.longest = max(map(len, texts))
        prefixes = {t[:k] for t in texts for k in range(1, len(t) + 1)}
        keys = np.array([self._hash(p) for p in prefixes], dtype=np.uint64)
        ids = np.array([texts.get(p, -1) for p in prefixes], dtype=np.int32)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.starts = np.searchsorted(self.keys >> np.uint64(45), np.arange(SLOTS + 1, dtype=np.uint64)).astype(np.int32)
        self.single = np.array([bytes([value]) in texts for value in range(256)])
        self.texts = [b""] * size
        for text, i in texts.items():
            self.texts[i] = text
        for value, i in enumerate(self.byte_tokens):
            self.texts[i] = bytes([value])
        self.lengths = np.array([len(t) for t in self.texts])
        self.begins = np.concatenate(([0], np.cumsum(self.lengths)))[:-1]
        self.joined = np.frombuffer(b"".join(self.texts), dtype=np.uint8)

    @staticmethod
    def _hash(text: bytes) -> int:
        code = 0
        for byte in text:
            code = (code + byte + 1) * int(_STEP) % (1 << 64)
            code ^= code >> 32
        return code

    def find(self, codes: np.ndarray) -> np.ndarray:
        """For hashed texts: the piece, -1 for the beginning of a piece that is none itself, -2 for neither."""
        slot = (codes >> np.uint64(45)).astype(np.int64)
        at, end = self.starts[slot], self.starts[slot + 1]
        found = np.where((at < end) & (self.keys[np.minimum(at, len(self.keys) - 1)] == codes), self.ids[np.minimum(at, len(self.keys) - 1)], np.int32(-2))
        left = np.flatnonzero((found == -2) & (at + 1 < end))
        while len(left):
            at[left] += 1
            hit = self.keys[at[left]] == codes[left]
            found[left[hit]] = self.ids[at[left[hit]]]
            left = left[~hit]
            left = left[at[left] + 1 < end[left]]
        return found

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        n = self.lengths[tokens]
        begin = np.concatenate(([0], np.cumsum(n)))
        return self.joined[np.arange(begin[-1]) + np.repeat(self.begins[tokens] - begin[:-1], n)]


def _word_cuts(vocabulary: Pieces, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lattices begin: at each text, at a blank after something else, and before and after a line feed.

    Long words are cut further at places that no piece crosses. Every segmentation has a boundary there, so
    the cuts change no probability.
    """
    blank, feed = data == 32, data == 10
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = (blank[1:] & ~blank[:-1]) | feed[1:] | feed[:-1]
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    n = np.diff(cuts)
    long = np.repeat(n > LONG_WORD, n)
    place = np.flatnonzero(long)
    if not len(place):
        return cuts
    end = np.repeat(cuts[1:], n)[place]
    crossings = np.zeros(len(data) + 1, dtype=np.int32)
    at, code = place, np.zeros(len(place), dtype=np.uint64)
    for k in range(1, vocabulary.longest + 1):
        code = _extended(code, data[at + k - 1])
        token = vocabulary.find(code)
        hit = at[token >= 0]
        crossings[hit + 1] += 1  # no place is twice among the hits
        crossings[hit + k] -= 1
        more = (token > -2) & (at + k < end)
        at, end, code = at[more], end[more], code[more]
        if not len(at):
            break
    begins[place] |= np.cumsum(crossings)[place] == 0
    return np.flatnonzero(begins)


def _extended(code: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hashes of texts with one more byte each; see ``Pieces``."""
    code = (code + byte + np.uint64(1)) * _STEP
    return code ^ (code >> np.uint64(32))


def _lattice(vocabulary: Pieces, data: np.ndarray, begins: np.ndarray, ends: np.ndarray):
    """The lattices of words: for every place, the pieces that end there and their chances.

    The words must be sorted by length, the longest first. Places are numbered level by level: first the
    beginnings of all words, then the places after their first byte, and so on. Returns each place's first
    piece in the list, the chances (summed up within a place), where the pieces start, their tokens, and
    the number of each level's first place.
    """
    n = ends - begins
    longest = int(n[0])
    alive = np.searchsorted(-n, -np.arange(longest + 1), side="right")  # words with so many bytes
    level = np.concatenate(([0], np.cumsum(alive)))
    total = np.zeros(level[-1])
    total[: alive[0]] = 1.0
    # A weight stands for itself times two to the power of its place's scale.
    scale, power = np.zeros(len(total), dtype=np.int32), np.zeros(len(n), dtype=np.int32)
    found, joined = [], []
    for t in range(longest + 1):
        if t and t % SCALED_AFTER == 0:
            change = np.frexp(total[level[t] : level[t + 1]])[1]
            power[: alive[t]] += change
            for ahead in range(t, min(t + vocabulary.longest, longest + 1)):
                total[level[ahead] : level[ahead + 1]] = np.ldexp(total[level[ahead] : level[ahead + 1]], -change[: alive[ahead]])
        scale[level[t] : level[t + 1]] = power[: alive[t]]
        if t == longest:
            break
        word = np.arange(alive[t + 1])
        code = np.zeros(len(word), dtype=np.uint64)
        for k in range(1, min(vocabulary.longest, longest - t) + 1):
            text = data[begins[word] + t + k - 1]
            code = _extended(code, text)
            token = vocabulary.find(code)
            hit = token >= 0
            uses = [(word[hit], token[hit])]
            if k == 1:
                alone = ~vocabulary.single[text]
                uses.append((word[alone], vocabulary.byte_tokens[text[alone]]))
            for who, what in uses:
                if not len(who):
                    continue
                # The same factor for every byte changes no probability and keeps the products within range.
                part = total[level[t] + who] * (vocabulary.weights[what] * 100.0**k)
                total[level[t + k] + who] += part
                found.append((level[t + k] + who, level[t] + who, what, part))
            more = (token > -2) & (n[word] > t + k)
            word, code = word[more], code[more]
            if not len(word):
                break
        if len(found) > 4096:  # thousands of short arrays take far more memory than their content
            joined.append([np.concatenate(c) for c in zip(*found)])
            found = []
    end, at, token, part = (np.concatenate(c) for c in zip(*joined, *found))
    order = np.argsort(end, kind="stable")
    end, at, token, part = end[order], at[order], token[order], part[order]
    part = np.ldexp(part, scale[at] - scale[end])
    head = np.searchsorted(end, np.arange(len(total) + 1))
    # Whole numbers, so that the sums do not depend on the other words of the batch.
    chance = np.cumsum(np.rint(part / total[end] * CHANCES).astype(np.int64))
    chance -= np.concatenate(([0], chance))[head[end]]
    chance[head[1:][head[1:] > head[:-1]] - 1] = CHANCES  # the last piece of a place takes what is left
    return head, chance, at, token, level


def sampled_tokens(vocabulary: Pieces, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, each text's first one, and whether each text decodes to itself.

    The draws depend on a text's key and the place in the text alone, so that a rerun gives the same tokens.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), np.ones(len(offsets) - 1, bool)
    cuts = _word_cuts(vocabulary, data, offsets)
    begins, ends = cuts[:-1], cuts[1:]
    kind, words = pd.factorize(span_hashes(data, begins, ends))
    example = np.empty(len(words), dtype=np.int64)
    example[kind[::-1]] = np.arange(len(kind))[::-1]
    by_length = np.argsort(begins[example] - ends[example], kind="stable")
    rank = np.empty(len(words), dtype=np.int64)
    rank[by_length] = np.arange(len(words))
    head, chance, start, token, level = _lattice(vocabulary, data, begins[example[by_length]], ends[example[by_length]])

    text = np.searchsorted(offsets, begins, side="right") - 1
    seed = mix(mix(keys.astype(np.uint64))[text] + (begins - offsets[text]).astype(np.uint64))
    at, who = level[ends - begins] + rank[kind], np.arange(len(kind))
    counts, drawn, step = np.zeros(len(kind), dtype=np.int64), [], 0
    while len(who):
        step += 1
        u = (mix(seed[who] + np.uint64(step)) >> np.uint64(32)).astype(np.int64)
        piece = head[at]
        left = np.flatnonzero(chance[piece] <= u)
        while len(left):
            piece[left] += 1
            left = left[chance[piece[left]] <= u[left]]
        drawn.append((who, token[piece]))
        at = start[piece]
        done = at < level[1]
        counts[who[done]] = step
        at, who = at[~done], who[~done]
    place = np.cumsum(counts)  # the end of each word's tokens, which were drawn from the last to the first
    tokens = np.empty(place[-1], dtype=np.int32)
    for k, (who, found) in enumerate(drawn):
        tokens[place[who] - 1 - k] = found
    first_token = np.concatenate(([0], place))[np.searchsorted(begins, offsets)]
    back = vocabulary.decode(tokens)
    if len(back) == len(data):
        wrong = np.concatenate(([0], np.cumsum(back != data)))
        lossless = wrong[offsets[1:]] == wrong[offsets[:-1]]
    else:
        lossless = np.array([vocabulary.decode(tokens[a:b]).tobytes() == data[c:d].tobytes() for a, b, c, d in zip(first_token[:-1], first_token[1:], offsets[:-1], offsets[1:])])
    return tokens, first_token, lossless


def model_path(folder: str | None = None) -> str:
    """The default vocabulary in a folder of tokenizers, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _token_batches(vocabulary: Pieces):
    """Encodes Arrow batches in small slices: a lattice takes some 250 times the memory of its text, and workers keep much of it."""

    def run(batches):
        for batch in pieces(batches, rows=2048):
            tokens, first, lossless = sampled_tokens(vocabulary, batch.column("text"), np.asarray(batch.column("seed"), dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(first, type=pa.int32()), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(np.diff(first)), pa.array(lossless)], names=["doc_id", "tokens", "n_tokens", "lossless"])

    return run


def encoded(documents: DataFrame, model_file: str) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, tokens, n_tokens and lossless.

    ``tokens`` is one segmentation, drawn by its probability with the doc_id as seed: the same id and text
    give the same tokens in every run. A NULL doc_id is a seed like any other. ``lossless`` says that
    decoding gave the text back. NULL and empty texts have no tokens. Blanks belong to the pieces; control
    tokens written in a text are ordinary characters. The driver reads ``model_file`` and sends it to the tasks.
    """
    vocabulary = Pieces(model_file)

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("seed"))
    return texts.mapInArrow(_token_batches(vocabulary), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, tokens array<int>, n_tokens bigint, lossless boolean")


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """The texts (doc_id, text) of rows with ``tokens``; no tokens give an empty text."""
    vocabulary = Pieces(model_file)

    def run(batches):
        for batch in batches:
            texts = [vocabulary.decode(np.array(row or [], dtype=np.int64)).tobytes().decode() for row in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, type=pa.string())], names=["doc_id", "text"])

    return tokens.select("doc_id", "tokens").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")


def run_encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled tokens of the whole ``documents`` table."""
    return encoded(scan_table(spark, table_path(source_dir, "documents")), model_path())

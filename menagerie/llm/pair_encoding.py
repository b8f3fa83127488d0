"""Byte-pair encoding that reuses the ids of passages which many documents hold.

A rolling hash of the last bytes decides where a text is cut, so a passage is cut alike wherever it
stands. A worker encodes each chunk once and remembers its ids for all further documents. The ids at the
ends of a chunk depend on what follows it in a document. They are therefore encoded anew across each join,
taking in further text until white space ends the stretch on both sides: no token holds white space, so
from there on the parts agree exactly with an encoding of the whole text.

Nothing is shuffled: moving all chunks to meet their copies would cost more than encoding them again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.words import mix, pieces, text_bytes
from menagerie.sources.tables import scan_table, table_path

#: Bytes of a chunk, on average and at least (the last chunk of a text may be shorter).
CHUNK_BYTES = 512
LEAST_BYTES = 64
#: Memory for remembered chunks in each worker, in bytes.
CHUNK_MEMORY = 32_000_000
#: Ids of so many words are remembered in a task, and only of words up to so many bytes.
KNOWN_WORDS = 400_000
KNOWN_BYTES = 64
#: Bytes of ids that are decoded at a time.
BATCH_BYTES = 4_000_000

_BLANKS = bytes.maketrans(b"\t\n\r", b"   ")


class WordIds(dict):
    """The ids of words as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes() if word else b""
        if len(word) <= KNOWN_BYTES:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def learn(self, text: bytes) -> None:
        """Encode the short new words of a text together, which takes half as long as one by one."""
        if len(self) >= KNOWN_WORDS:
            self.clear()
        new = [word for word in set(text.split(b" ")) - self.keys() if 0 < len(word) <= KNOWN_BYTES]
        for at in range(0, len(new), 1000):
            part = new[at : at + 1000]
            texts = [word.decode() for word in part]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids, starts = np.array(found.ids, dtype="<u4").tobytes(), np.cumsum([0, *(len(t) + 1 for t in texts)])
            first = (4 * np.searchsorted([start for start, _ in found.offsets], starts)).tolist()
            self.update((word, ids[a:b]) for word, a, b in zip(part, first, first[1:]))

    def of(self, text: bytes) -> bytes:
        """The ids of a text that white space, or nothing, surrounds."""
        return b"".join(map(self.__getitem__, text.split(b" ")))


class ChunkIds:
    """The encoded chunks of a worker. When its memory is full, those that were not used lately go."""

    def __init__(self, vocabulary: str, memory: int = CHUNK_MEMORY):
        self.words, self.memory, self.size = WordIds(vocabulary), memory, 0
        self.lately: dict[bytes, tuple] = {}
        self.before: dict[bytes, tuple] = {}

    def encode(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        """The text before the first blank, the ids between the outer blanks, and the text after the last one.

        A chunk without blanks is all first text and has no last one.
        """
        known = self.lately.get(chunk)
        if known is None:
            known = self.before.get(chunk) or self._encode_new(chunk)
            self.size += 2 * len(chunk) + len(known[1]) + 400
            if self.size > self.memory // 2:
                self.before, self.lately, self.size = self.lately, {}, 0
            self.lately[chunk] = known
        return known

    def _encode_new(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        head, blank, rest = chunk.translate(_BLANKS).partition(b" ")
        if not blank:
            return head, b"", None
        body, _, tail = rest.rpartition(b" ")
        return head, self.words.of(body), tail

    def join(self, chunks: list[bytes]) -> bytes:
        """The ids of the text that the chunks make up, with the words across their joins encoded anew."""
        ids, crossing = [], []
        for chunk in chunks:
            head, body, tail = self.encode(chunk)
            crossing.append(head)
            if tail is not None:
                ids += self.words[b"".join(crossing)], body
                crossing = [tail]
        ids.append(self.words[b"".join(crossing)])
        return b"".join(ids)


@lru_cache(maxsize=2)
def _chunk_ids(vocabulary: str) -> ChunkIds:
    """Kept by a worker from one task to the next."""
    return ChunkIds(vocabulary)


def read_vocabulary(vocabulary_file: str) -> str:
    """The vocabulary file's text, if its tokens never hold white space."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    words = WordIds(vocabulary)
    whole = words.tokenizer.encode("one  two\n'three", add_special_tokens=False).ids
    if np.array(whole, dtype="<u4").tobytes() != words.of(b"one  two 'three"):
        raise ValueError(f"{vocabulary_file} has tokens that hold white space, so texts can't be encoded in parts")
    return vocabulary


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, start and end of every chunk, in order. Each text has one chunk at least.

    The eight bytes before a place decide whether it is a cut; of places close to each other only the first is.
    """
    window = data.astype(np.uint64)
    for n in (1, 2, 4):
        window[n:] |= window[:-n] << np.uint64(8 * n)
    places = np.flatnonzero(mix(window) % np.uint64(CHUNK_BYTES) == 0) + 1
    places = places[places < len(data)]
    places = places[(data[places] & 0xC0) != 0x80]  # not inside a character
    text = np.searchsorted(offsets, places, side="right") - 1
    inside = places - offsets[text] >= LEAST_BYTES
    places, text = places[inside], text[inside]
    apart = np.diff(places, prepend=-LEAST_BYTES) >= LEAST_BYTES
    places, text = places[apart], text[apart]
    n = len(offsets) - 1
    text = np.concatenate((np.arange(n), text))
    starts = np.concatenate((offsets[:-1], places))
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    last = np.concatenate((text[1:] != text[:-1], [True])) if n else np.zeros(0, dtype=bool)
    ends = np.where(last, offsets[text + 1], np.concatenate((starts[1:], [0]))[: len(starts)])
    return text, starts, ends


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in a folder of tokenizers, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, and ids as little-endian unsigned 32-bit integers.

    The ids are those that the tokenizers library gives for the whole text without adding special tokens;
    special tokens written in a text count as such. Works for vocabularies whose tokens hold no white space,
    others are an error. NULL, empty and blank texts have no ids. Repeated rows are all returned, a NULL
    doc_id is kept, other columns are ignored, and an empty table gives no rows. Text without blanks is
    encoded in each document anew.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def run(batches):
        known = _chunk_ids(vocabulary)
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            text, starts, ends = chunk_spans(data, offsets)
            whole = data.tobytes()
            known.words.learn(whole.translate(_BLANKS))
            chunks = [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            first = np.searchsorted(text, np.arange(batch.num_rows + 1)).tolist()
            ids = [known.join(chunks[a:b]) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, type=pa.binary())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def decoded(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Rows of :func:`encoded` with the text that their ids stand for, special tokens included.

    The text is what the vocabulary keeps of the original, which may have lost case and white space."""
    vocabulary = read_vocabulary(vocabulary_file)

    def run(batches):
        tokenizer = _chunk_ids(vocabulary).words.tokenizer
        # Without a decoder the text is the tokens with blanks between them; joining them here is faster.
        plain = tokenizer.decoder is None and [tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)]
        for batch in pieces(batches, "ids", size=BATCH_BYTES):
            rows = [np.frombuffer(ids or b"", dtype="<u4").tolist() for ids in batch.column("ids").to_pylist()]
            texts = [" ".join(map(plain.__getitem__, row)) if plain else tokenizer.decode(row, skip_special_tokens=False) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, type=pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def run_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for the whole ``documents`` table."""
    documents = scan_table(spark, table_path(source_dir, "documents"))
    texts = decoded(encoded(documents, vocabulary_path()), vocabulary_path())
    return texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )

import random

import numpy as np
import pytest

from menagerie.llm import pair_encoding
from tests.llm import brute_force

#: Made-up texts whose tokens depend on what stands next to them: contractions, marks, special tokens, combining signs.
JOINED = ["don't we'll I'VE 'tis", "<|endoftext|>a<|startoftext|> b", "é ́x", "a b c\x85d", "\r\n\t x\x0by", "İstanbul ΣΑΣ", "1234567 89", "日本語" * 500, "!?" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(pair_encoding.vocabulary_path())


def ids_and_text(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_equal_those_of_the_whole_text(spark, tokenizer):
    rng = random.Random(4)
    passage = " ".join(rng.choice(["don't", "ox,", "Ü-bung", "x" * 90, "\n", "42"]) for _ in range(900))
    texts = [*brute_force.ODD_TEXTS, *JOINED, *(f"{'y' * i} {passage[i:]}{passage}" for i in range(12)), passage.replace(" ", "")]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, passage, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = pair_encoding.decoded(pair_encoding.encoded(documents.repartition(5), pair_encoding.vocabulary_path()), pair_encoding.vocabulary_path())
    expected = [(i, *ids_and_text(tokenizer, t)) for i, t, _ in rows]
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_a_passage_is_cut_alike_in_every_text():
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefg é") for _ in range(20_000)).encode()
    data = np.frombuffer(b"start " + passage + b"another" * 20 + passage, dtype=np.uint8)
    text, starts, ends = pair_encoding.chunk_spans(data, np.array([0, 6 + len(passage), len(data)]))
    chunks = [[data[a:b].tobytes() for t, a, b in zip(text, starts, ends) if t == k] for k in (0, 1)]
    assert b"".join(chunks[0] + chunks[1]) == data.tobytes()
    assert len(set(chunks[0]) & set(chunks[1])) >= len(chunks[0]) - 2 > 10


def test_chunks_are_encoded_once_while_they_are_in_use(monkeypatch):
    known = pair_encoding.ChunkIds(pair_encoding.read_vocabulary(pair_encoding.vocabulary_path()), memory=20_000)
    encoded, encode = [], known._encode_new
    monkeypatch.setattr(known, "_encode_new", lambda chunk: encoded.append(chunk) or encode(chunk))
    for i in range(200):
        assert known.join([b"one passage that ", b"all texts hold", b" %d" % i]) == known.words.of(b"one passage that all texts hold %d" % i)
    assert encoded.count(b"one passage that ") == 1
    assert len(known.lately) + len(known.before) < 60


def test_no_documents_have_no_ids(spark):
    assert pair_encoding.encoded(brute_force.odd_documents(spark).limit(0), pair_encoding.vocabulary_path()).count() == 0


def test_vocabularies_with_blanks_in_tokens_are_an_error():
    import os

    with pytest.raises(ValueError, match="white space"):
        pair_encoding.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

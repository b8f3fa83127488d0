import gzip
import hashlib
import io
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from menagerie.llm import chats, decontamination, folds, languages, licenses, near_duplicates, personal_data
from menagerie.llm import quality_classifier, quality_rules, sentence_pieces, web_archives
from menagerie.llm.components import connected_components
from tests.llm import brute_force

LABELS = "doc_id bigint, quality int"


def made_up_text(rng, n, words=300, start="w"):
    return " ".join(f"{start}{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: plain ones are good, those with a mark after every word are bad."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        text = made_up_text(rng, rng.randrange(60, 120), start="dog" if i % 2 else "chat")
        rows.append((i, text if i % 4 else text.replace(" ", "### "), "en" if i % 2 else "fr", int(i % 4 > 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    return frame.select("doc_id", "text", "lang"), frame.select("doc_id", "quality")


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert dict(map(tuple, connected_components(edges).collect())) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = dict(enumerate(brute_force.ODD_TEXTS))
    for family in range(20):
        base = made_up_text(rng, rng.choice([6, 12, 40, 200, 700]), words=5000).split()
        for copy in range(6):
            changed = [w if rng.random() > 0.01 * copy else "new" for w in base]
            texts[len(texts)] = " ".join(changed)
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == brute_force.components(texts)


def crowded_texts():
    """Made-up texts: edited copies of one text, many of them too different to link, and others that share a passage."""
    rng = random.Random(5)
    base, passage = made_up_text(rng, 120, words=10**6).split(), made_up_text(rng, 30, words=10**6)
    copies = [[w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in base] for share in [0.01, 0.03, 0.05] * 60]
    copies += [[w for w in copy if rng.random() > 0.01] for copy in copies[:60]]
    return dict(enumerate([" ".join(copy) for copy in copies] + [f"{passage} {made_up_text(rng, 40, words=10**6)}" for _ in range(120)]))


def test_large_groups_of_texts_are_not_compared_one_by_one(spark, monkeypatch):
    texts, groups, store = crowded_texts(), [], near_duplicates.stored

    def watched(frame, purpose):
        kept = store(frame, purpose)
        if purpose == "near-duplicate-apart":
            groups.append(kept)
        return kept

    monkeypatch.setattr(near_duplicates, "stored", watched)
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == brute_force.components(texts)
    # The last of these tables is joined with itself on the cell.
    assert groups[-1].groupBy("cell").count().agg(F.max("count")).first()[0] <= 32


def test_rare_shingles_find_every_similar_pair(spark):
    sets = [{hash(s) for s in brute_force.shingle_set(text)} for text in crowded_texts().values()]
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    frame = spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "set_id bigint, shingles array<bigint>")
    members = frame.select("set_id", F.col("set_id").alias("component"))
    pairs = near_duplicates._sharing_rare_shingles(members, frame.union(frame.limit(9)), 75).collect()
    found = {tuple(sorted((r["a_set_id"], r["b_set_id"]))) for r in pairs}
    assert len(similar) > 1000 and similar <= found
    assert len(found - similar) < len(sets) ** 2 / 8


def test_operators_take_odd_rows(spark):
    odd = brute_force.odd_documents(spark)
    n = odd.count()
    no_labels = spark.createDataFrame([], LABELS)
    assert near_duplicates.near_duplicates(odd).count() == n
    assert {r["score"] for r in quality_classifier.quality_scores(odd, no_labels).collect()} == {1.0}
    assert languages.languages(odd).count() == n
    assert licenses.license_scan(odd).count() == n
    assert all(r["lossless"] for r in sentence_pieces.encoded(odd, sentence_pieces.model_path()).collect())
    assert personal_data.redacted(odd).columns == odd.columns


def test_operators_take_empty_tables(spark):
    empty = brute_force.odd_documents(spark).limit(0)
    labels = spark.createDataFrame([], LABELS)
    results = [near_duplicates.near_duplicates(empty), quality_classifier.quality_scores(empty, labels), quality_rules.quality_rules(empty, labels),
               languages.languages(empty), licenses.license_scan(empty), personal_data.personal_data(empty),
               decontamination.benchmark_leaks(empty, empty.withColumnRenamed("doc_id", "item_id"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_rule_counts_match_brute_force(spark):
    odd = brute_force.odd_documents(spark)
    found = quality_rules.quality_rules(odd, spark.createDataFrame([], LABELS)).collect()
    expected = sorted((r["doc_id"] or -1, *brute_force.rule_counts(r["text"])) for r in odd.collect())
    assert sorted((r["doc_id"] or -1, *r[1:6]) for r in found) == expected


def test_models_are_right_on_held_out_rows(spark, labelled):
    documents, labels = labelled
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    scores = [r for r in quality_classifier.quality_scores(documents, labels).collect() if r["held_out"]]
    assert scores and sum(r["predicted"] == truth[r["doc_id"]] for r in scores) >= 0.95 * len(scores)
    rules = quality_rules.quality_rules(documents, labels).collect()
    assert sum(r["kept"] == bool(truth[r["doc_id"]]) for r in rules) >= 0.95 * len(rules)
    spoken = [r for r in languages.languages(documents).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == ("en" if r["doc_id"] % 2 else "fr") for r in spoken) >= 0.95 * len(spoken)


@pytest.mark.parametrize("start", [1, 10**6, 10**7, 10**11])
def test_documents_of_any_id_calibrate(spark, start):
    ids = spark.range(start, start + 4000).filter(~folds.held_out(F.col("id")))
    assert 0.2 < ids.filter(folds.calibrates(F.col("id"))).count() / ids.count() < 0.3


def test_a_short_item_is_found_in_a_long_document(spark):
    rng = random.Random(2)
    item = made_up_text(rng, 30, start="q")
    documents = [(1, f"{made_up_text(rng, 20_000)} {item.upper()}! {made_up_text(rng, 500)}"), (2, made_up_text(rng, 500)), (3, item[:60]), (4, None)]
    items = [(7, item), (8, "too short"), (9, None)]
    found = decontamination.benchmark_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1.0)]


def test_short_items_leave_documents_alone(spark):
    documents = spark.createDataFrame([(1, "yes and no", 0), (2, "Say: yes, we can do it together!", 0), (None, None, 1)], "doc_id bigint, text string, leaked_id int")
    items = spark.createDataFrame([(1, "yes"), (2, "yes we can do it")], "item_id bigint, text string")
    kept = decontamination.without_leaks(documents, items)
    assert kept.columns == documents.columns and [r.doc_id for r in kept.orderBy("doc_id").collect()] == [None, 1]


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    items = {i: made_up_text(rng, n, words=10**6) for i, n in enumerate([1, 4, 5, 6, 8, 9, 12, 16, 30, 80, 300])}
    documents = {}
    for text in items.values():
        for changed in (0, 1, 2, 5, 20):
            words = text.split()
            for at in rng.sample(range(len(words)), min(changed, len(words))):
                words[at] = "new"
            documents[len(documents)] = " ".join([made_up_text(rng, 50), *words, made_up_text(rng, 50)])
    expected = set()
    for i, text in items.items():
        size = min(5, len(text.split()))
        wanted = brute_force.shingle_set(text, size)
        expected |= {(d, i) for d, held in documents.items() if len(wanted & brute_force.shingle_set(held, size)) >= 0.75 * len(wanted)}
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(documents.items()), "doc_id bigint, text string"), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_items_of_few_words_are_found(spark):
    documents = [(1, "So what is love? Nobody knows."), (2, "他说：“中国的首都是哪里？”我不知道。"), (3, "what is it, love"), (4, "首都在哪里"), (5, "ประเทศไทยอยู่ที่ไหน")]
    items = [(1, "What is love"), (2, "中国的首都是哪里？"), (3, "อยู่ที่ไหน"), (4, "。"), (5, "首都")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (2, 5, 1.0), (4, 5, 1.0), (5, 3, 1.0)]


def test_license_phrases_and_changed_notices(spark):
    texts = ["see the MIT-License, mit license", "Licensed under the old Apache License, version 2.0", "cc, by the way", "gnu general license", None]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [(2, 2, 4, "mit"), (1, 4, 4, "apache"), (1, 0, 0, "cc-by"), (0, None, None, ""), (0, None, None, "")]
    assert rows[1]["labels"] == "apache,apache-2.0"


def test_license_notices_are_verified(spark):
    gpl, reserved = "This work is licensed under the GNU General Public License", "All rights reserved. "
    texts = [gpl, f"{gpl} version 2", f"{gpl}, version 3", "all rights, all rights", reserved * 4, f"{gpl} version 3. ".replace("General", "Lesser General")]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["gpl", "gpl", "gpl,gpl-3.0", "", "all-rights-reserved", "lgpl"]


def test_the_most_specific_license_counts(spark):
    cc = "Licensed under Creative Commons Attribution"
    texts = {f"{cc} 4.0": "cc-by", f"{cc}-NonCommercial 4.0": "cc-by-nc", f"{cc}-ShareAlike 4.0": "cc-by-sa", f"{cc}-NonCommercial-ShareAlike": "cc-by-nc-sa",
             f"{cc}-NoDerivatives": "cc-by-nd", f"{cc} 4.0, its pictures under other terms: {cc}-NonCommercial": "cc-by,cc-by-nc", "GNU Affero General Public License": "agpl"}
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(texts.values())


def test_personal_data_matches_brute_force(spark):
    # All of it is made up for the test.
    texts = ["a@b.co_x@y.com 1.2.3.4.5.6.7.8 +1 415 555 2671", "é a.b@c.d.e. 4111-1111 1111 1111 300.1.1.1 000255.1.1.1", "1 " * 20_000 + "a@b" + ".c" * 20_000, "@@a@b @c.d a@.b a@-.-", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in personal_data.personal_data(frame).collect()}
    assert found == {i: brute_force.personal_data(t) for i, t in enumerate(texts)}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(frame).collect()}
    assert clean[0] == "[email][email] [ip].[ip] [phone]" and clean[3] == "@@a@b @c.d a@.b [email]" and clean[4] is None


def test_personal_data_inside_runs_of_numbers(spark):
    # All numbers are made up for the test.
    texts = ["see 7536784127813050 4845168114407329 there", "4111 1111 1111 1111 12 2031 000", "+1 (826) 555-4081 190.137.223.204", "(415) 555-2671, 415-555-2671 and 219-09-9999", "in 1990 1991 1992 1993 1994 1995 1996", "passport no: 123456789"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(frame).collect()}
    assert clean == {0: "see [number] [number] there", 1: "[number] 12 2031 000", 2: "[number] [ip]", 3: "[number], [number] and [number]", 4: texts[4], 5: "passport no: [number]"}
    found = {r["doc_id"]: tuple(r)[1:6] for r in personal_data.personal_data(frame).collect()}
    assert found == {i: brute_force.personal_data(t) for i, t in enumerate(texts)}


def test_tokens_are_reproducible_and_decode_to_the_text(spark):
    odd = brute_force.odd_documents(spark).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = sentence_pieces.model_path()
    first = {r["doc_id"]: r["tokens"] for r in sentence_pieces.encoded(odd, path).collect()}
    again = sentence_pieces.encoded(odd.repartition(5), path)
    assert {r["doc_id"]: r["tokens"] for r in again.collect()} == first
    texts = {r["doc_id"]: r["text"] for r in sentence_pieces.decoded(again, path).collect()}
    assert texts == {i: t or "" for i, t in enumerate(brute_force.ODD_TEXTS)}


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.Pieces(sentence_pieces.model_path())


@pytest.mark.parametrize("text", ["abcab", " the", "é1"])
def test_drawn_segmentations_have_their_probability(vocabulary, text):
    data = text.encode()
    tokens = {t: i for i, t in enumerate(vocabulary.texts) if t}
    tokens |= {bytes([b]): int(vocabulary.byte_tokens[b]) for b in data if not vocabulary.single[b]}

    def segmentations(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if (token := tokens.get(rest[:k])) is not None:
                for others, weight in segmentations(rest[k:]):
                    yield (token, *others), vocabulary.weights[token] * weight

    weights = dict(segmentations(data))
    n = 20_000
    drawn, first, lossless = sentence_pieces.sampled_tokens(vocabulary, pa.array([text] * n), np.arange(n))
    counts = Counter(tuple(drawn[a:b].tolist()) for a, b in zip(first[:-1], first[1:]))
    assert lossless.all() and set(counts) <= set(weights)
    for tokens_of, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(counts[tokens_of] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_long_words_are_one_lattice(vocabulary):
    rng = random.Random(4)
    stretch = "".join(rng.choice(["the", "in", "er", "x", "Q"]) for _ in range(1000))
    drawn, first, lossless = sentence_pieces.sampled_tokens(vocabulary, pa.array([stretch] * 200), np.arange(200))
    assert lossless.all()
    ends = [set(np.cumsum(vocabulary.lengths[drawn[a:b]]).tolist()) for a, b in zip(first[:-1], first[1:])]
    for place in set.intersection(*ends) - {len(stretch)}:  # a boundary in every draw: few or no pieces cross it
        crossing = [stretch[a:b] for a in range(max(0, place - 8), place) for b in range(place + 1, place + 9) if stretch[a:b].encode() in vocabulary.texts]
        assert sum(vocabulary.weights[vocabulary.texts.index(c.encode())] for c in crossing) < 0.01


def test_encoding_a_large_batch_takes_little_memory(vocabulary):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=7)) for _ in range(250)) for _ in range(700)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(700), "text": texts, "seed": range(700)})
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in sentence_pieces._token_batches(vocabulary)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 700 and peak < 200e6


def test_snapshots_of_longer_chats_go(spark):
    # Made-up chat turns: 1 is a snapshot of 2, 4 equals 2, 3 has the same first turn only.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|>"), (3, 0, "user", "hi"), (3, 1, None, None), (4, 0, "user", "hi"), (4, 1, "assistant", "<|im_end|>"), (4, 1, "assistant", "<|im_end|>")]
    rows += [(5, t, "user", str(t)) for t in range(300)] + [(6, t, "user", str(t)) for t in range(290)]
    found = chats.formatted_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in found) == [(2, 0, 2), (3, 0, 2), (5, 0, 256), (5, 1, 44)]
    assert next(r["chat"] for r in found if r["conv_id"] == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"


def test_archives_are_inflated_in_bounded_parts():
    record = lambda text: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    records = [record(b" " * 50_000_000), record(b""), record(b"a\r\n\r\nb"), record(b"\0" * (1 << 20))]
    joined = gzip.compress(b"".join(records[:2])) + gzip.compress(b"".join(records[2:]))
    assert max(map(len, web_archives.inflated(io.BytesIO(joined)))) <= web_archives.BLOCK
    assert list(web_archives.records(io.BytesIO(joined))) == records


def test_storage_addresses_for_workers():
    known = {"s3a://b/k": "s3://b/k", "s3n://b/k": "s3://b/k", "dbfs:/a/b": "file:///dbfs/a/b", "file:/a": "file:///a", "/a": "file:///a", "hdfs://h:1/a": "hdfs://h:1/a"}
    assert {path: web_archives.worker_address(path) for path in known} == known


def test_archives_give_back_every_page(spark):
    html = {1: "<p>é</p>\r\n\r\n" * 20, 2: None, 3: "<p>é</p>\r\n\r\n" * 20, 4: "short", 5: "short", 6: "x" * 3_000_000}
    pages = spark.createDataFrame([(i, "http://a\nb", h) for i, h in html.items()], "page_id bigint, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in web_archives.archived_pages(pages).collect()}
    expected = {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "response", None) for i, h in html.items()}
    expected[3] = (*expected[3][:2], "revisit", 1)
    assert found == expected


def test_pipeline_keeps_columns_until_the_tokens(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        before, documents = documents, stage(spark, documents, sf0001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert documents.columns == before.columns
    assert all(r["lossless"] for r in documents.collect())


def test_pipeline_stages_take_odd_rows(spark, sf0001):
    import corpus_pipeline

    rng = random.Random(8)
    long, other = made_up_text(rng, 80, words=5000), made_up_text(rng, 80, words=5000)
    rows = [(1, long, 0), (1, other, 1), (1, other, 1), (2, long + " more", 2), (None, long, 3), (None, None, 4), (4, "", 5), (5, "", 6)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, gone_id int").selectExpr("*", "'s' AS source", "'en' AS lang", "length(text) AS n_chars", "1 AS text_key")
    distinct = corpus_pipeline.distinct_documents(spark, documents, sf0001)
    kept = distinct.collect()
    assert distinct.columns == documents.columns
    assert sum((r.text or "").startswith(long) for r in kept) == 1 and [r.doc_id for r in kept if r.text == other] == [1]
    assert sorted(r.gone_id for r in kept if not r.text) == [4, 5, 6]
    for table in (documents, documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            before, table = table, stage(spark, table, sf0001)
            assert name == corpus_pipeline.STAGES[-1][0] or table.columns == before.columns
        assert all(r["lossless"] for r in table.collect())

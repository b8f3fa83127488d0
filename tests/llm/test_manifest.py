import hashlib

import pytest
from pyspark.sql import functions as F

from menagerie.llm.manifest import manifest
from tests.llm import brute_force

DOCUMENTS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each node its siblings with the side that they are on."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for k in (0, 1):
                for m in members[i + k]:
                    siblings[m].append((1 - k, nodes[i + 1 - k]))
        if len(nodes) % 2:
            for m in members[-1]:
                siblings[m].append((1, ""))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], siblings


def expected(rows, changed):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    of_lang = {x: sorted((r[:5] for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0)) for x in langs}
    subtrees = {x: tree([leaf(*r) for r in of_lang[x]]) for x in langs}
    root, upper = tree([subtrees[x][0] for x in langs])
    found = []
    for x, above in zip(langs, upper):
        for row, below in zip(of_lang[x], subtrees[x][1]):
            now = leaf(*row[:3], changed(row[3]), row[4])
            for side, sibling in below + above:
                now = digest(now, sibling) if side else digest(sibling, now)
            found.append((row[0], leaf(*row), subtrees[x][0], root, digest(*(s for _, s in below + above)), now, now == root))
    return sorted(found, key=repr)


ODD = [(i, None, [None, "en", "", "é"][i % 4 if i < 30 else 1], i if i % 5 else None, t, "x") for i, t in enumerate([*brute_force.ODD_TEXTS, *map(str, range(40))])]
ODD += [(None, "s", "en", 1, "no id", None), (2**60 + 1, "s", "en", 1, "large id", None), (7, *ODD[7][1:])]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [r for r in ODD if r[2] == "en"][:9], [ODD[0], ODD[1]]], ids=["all", "one row", "one language", "lone leaves"])
@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_matches_brute_force(spark, rows, levels):
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    found = manifest(documents, {"n_chars": F.when(F.col("n_chars") % 7 == 0, 0).otherwise(F.col("n_chars"))}, levels).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, lambda n: 0 if n is not None and n % 7 == 0 else n)


def test_unchanged_rows_are_verified_and_no_rows_have_no_proof(spark):
    documents = spark.createDataFrame(ODD, DOCUMENTS)
    assert all(r.verified for r in manifest(documents, levels=3).collect())
    assert manifest(documents.limit(0)).count() == 0

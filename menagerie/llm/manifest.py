"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Each language's rows form a tree by doc_id, and the languages' roots form one more. A tree is worked on in
superblocks of up to 4096 neighbouring nodes, so no task holds a whole language. Going up, each superblock
gives one node. Going down, every superblock meets the path that leads from its node to the root; there its
nodes get their own paths, and the leaves' paths are folded with the rows' digests as they are now.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.storage import stored
from menagerie.sources.tables import scan_table, table_path

#: A superblock holds up to 2^LEVELS nodes.
LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

NODE_SCHEMA = "tree string, place bigint, n bigint, digest string"
PATH_SCHEMA = "tree string, place bigint, name string, path string, subroot string, root string"
PROOF_SCHEMA = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """The SHA-256 of the fields: ``-`` for NULL, otherwise the UTF-8 byte count, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    marked = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def placed(nodes: DataFrame, tree: str, order: list[str], purpose: str) -> DataFrame:
    """Add each node's place in its tree (from 0, by ``order``) and n, the number of the tree's nodes.

    The nodes are cut into ranges by tree and order, so a large tree lies in many tasks. The cut is stored, as
    places are counted from it: the nodes of the tree in earlier ranges, and those before it in its own.
    """
    cut = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    cut = stored(cut.withColumn("at", F.monotonically_increasing_id()), purpose)
    piece = F.shiftright("at", 33)
    pieces = cut.groupBy(F.col(tree).alias("of_tree"), piece.alias("piece")).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    of_tree = Window.partitionBy("of_tree")
    earlier = F.sum("held").over(of_tree.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("of_tree", "piece", "first", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.sum("held").over(of_tree).alias("n"))
    found = cut.join(pieces, (cut[tree] == pieces["of_tree"]) & (piece == pieces["piece"]))
    return found.select(*nodes.columns, (F.col("at") - F.col("first") + F.col("earlier")).alias("place"), "n")


def _heights(n: int, levels: int) -> int:
    """How often the nodes of a superblock are paired: until one is left, of a tree that has no more."""
    return min(levels, (n - 1).bit_length())


def _pair(nodes: list[str]) -> list[str]:
    return [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]


def _roots(levels: int):
    """The one node that the nodes of a superblock come to."""

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        n = int(block["n"].iloc[0])
        nodes = block.sort_values("place")["digest"].tolist()
        for _ in range(_heights(n, levels)):
            nodes = _pair(nodes)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "n": [-(-n // (1 << levels))], "digest": nodes})

    return run


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", levels).alias("block"))


def _paths(digests: list[str], n: int, levels: int) -> list[list[str]]:
    """For each node of a superblock the siblings on its way up, marked < for a left one, > for a right one and | for none."""
    paths, nodes = [[] for _ in digests], digests
    for height in range(_heights(n, levels)):
        marked = [mark + node for node, mark in zip(nodes, "<>" * len(nodes))] + ["|"]
        for i, path in enumerate(paths):
            path.append(marked[min((i >> height) ^ 1, len(nodes))])
        nodes = _pair(nodes)
    return paths


def fold(node: str, path: list[str]) -> str:
    """The root that a node and the marked siblings on its path lead to."""
    for sibling in path:
        node = digest(sibling[1:], node) if sibling[0] == "<" else digest(node, sibling[1:])
    return node


def _inner_paths(levels: int):
    """The whole path to the root for each node of a superblock, from the path of the superblock's own node."""

    def run(key: tuple, block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, up = block.sort_values("place"), outer.iloc[0]
        paths = _paths(block["digest"].tolist(), int(block["n"].iloc[0]), levels)
        return pd.DataFrame(
            {"tree": key[0], "place": block["place"], "name": block["name"], "path": [" ".join(p + up["path"].split()) for p in paths], "subroot": up["subroot"], "root": up["root"]}
        )

    return run


def _proofs(levels: int):
    """The leaves' results: local paths, joined with the superblock's path, and folded with the present digests."""

    def run(key: tuple, block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, up = block.sort_values("place"), outer.iloc[0]
        rest, rows = up["path"].split(), []
        for doc_id, leaf, present, path in zip(block["doc_id"], block["digest"], block["present"], _paths(block["digest"].tolist(), int(block["n"].iloc[0]), levels)):
            path += rest
            folded = fold(present, path)
            rows.append((doc_id, leaf, up["subroot"], up["root"], digest(*(sibling[1:] for sibling in path)), folded, folded == up["root"]))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, those of their superblocks, and so on until every tree has one node left."""
    heights = [nodes]
    while (heights[-1].agg(F.max("n")).first()[0] or 0) > 1:
        above = _blocks(heights[-1].select("tree", "place", "n", "digest"), levels).applyInPandas(_roots(levels), NODE_SCHEMA)
        heights.append(stored(above, "manifest-nodes"))
    return heights


def _descend(heights: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """Paths to the root for the nodes of the lowest height, from those of the trees' last nodes."""
    for nodes in reversed(heights):
        if "name" not in nodes.columns:
            nodes = nodes.withColumn("name", F.lit(""))
        blocks = _blocks(nodes.select("tree", "place", "n", "digest", "name"), levels)
        paths = stored(blocks.cogroup(paths.groupBy("tree", "place")).applyInPandas(_inner_paths(levels), PATH_SCHEMA), "manifest-paths")
    return paths


def manifest(documents: DataFrame, present: Mapping[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``documents`` needs doc_id, source, lang, n_chars and text; other columns are ignored. ``leaf`` is the row's
    digest, ``subroot`` its language's and ``root`` the dataset's. ``proof_sha256`` is the digest of the siblings
    between the leaf and the root. ``folded_root`` is what they make of the row as it is now, and ``verified``
    whether that is the root. ``present`` gives the columns that have changed since the manifest was made.

    Leaves ascend by doc_id, NULL first; repeated rows are neighbours and each have a proof. NULL is a language
    of its own and comes first. An empty table gives no rows.
    """
    now = {name: F.col(name) for name in FIELDS} | dict(present or {})
    tree = F.when(F.col("lang").isNull(), "-").otherwise(F.concat(F.lit("="), F.col("lang")))
    leaves = documents.select(
        F.col("doc_id").cast("bigint"), tree.alias("tree"), row_digest([F.col(c) for c in FIELDS]).alias("digest"), row_digest(list(now.values())).alias("present")
    )
    leaves = placed(stored(leaves, "manifest-leaves"), "tree", ["doc_id", "digest", "present"], "manifest-order")
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would make it a float where ids are missing

    heights = _climb(leaves, levels)
    subroots = heights[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = placed(subroots, "tree", ["name"], "manifest-languages")
    tops = _climb(subroots, levels)
    blank, first = F.lit(""), F.lit(0).cast("bigint")
    top = tops[-1].select(blank.alias("tree"), first.alias("place"), blank.alias("name"), blank.alias("path"), blank.alias("subroot"), F.col("digest").alias("root"))
    paths = _descend(tops[:-1] or tops, top, levels).drop("tree", "subroot")

    paths = paths.join(subroots.select("name", F.col("digest").alias("subroot")), "name")
    paths = paths.select(F.col("name").alias("tree"), first.alias("place"), blank.alias("name"), "path", "subroot", "root")
    paths = _descend(heights[1:-1], paths, levels)
    proofs = _blocks(leaves, levels).cogroup(paths.groupBy("tree", "place")).applyInPandas(_proofs(levels), PROOF_SCHEMA)
    return proofs.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def run_tampered_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of the whole ``documents`` table, checked after every seventh row's n_chars has changed by one."""
    documents = scan_table(spark, table_path(source_dir, "documents"))
    changed = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    return manifest(documents, {"n_chars": changed})

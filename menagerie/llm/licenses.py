"""License notices in documents, found by diagonal voting.

Every run of two words of a document is joined with the places where license texts have the same run.
Runs that match one after another lie on one diagonal (place in the document less place in the license
text), so each match votes for its diagonal. A few inserted or missing words move the rest of a notice
to a neighbouring diagonal; such diagonals are merged. Then the span is verified: a stretch about as long as
the notice must have enough different places of it, and the words that tell its license from others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.sql_words import lower_words, once
from menagerie.llm.storage import stored
from menagerie.sources.tables import scan_table, table_path

#: Phrases that name a license wherever their words stand together, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences of public license notices, found also with changed, missing or added words, and their labels.
#: Where a notice and a longer one that begins with it stand in the same place, only the longer one counts.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Two-word runs that tell one license from another: a notice that has them is not found without them.
DECISIVE = [
    "version 2", "version 3", "gnu general", "gnu lesser", "gnu affero", "apache license", "mit license", "mozilla public",
    "commons attribution", "attribution noncommercial", "attribution non", "attribution sharealike", "attribution share",
    "attribution noderivatives", "attribution noderivs", "noncommercial sharealike", "noncommercial noderivatives", "noncommercial noderivs",
]

#: Share of a notice's two-word runs that a span must have.
COVERED = 0.8
#: Diagonals at most this far apart belong to one span: so many words may be added or missing in a row.
NEIGHBOURS = 3


def _license_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every two-word run of the license texts with its place: a few hundred rows at most, by their constants."""
    beginning = lambda text, texts: min((t for t in texts if f"{text} ".startswith(f"{t} ")), key=len)
    rows = [(text, beginning(text, texts), label, base) for texts, base in ((phrases, True), (notices, False)) for text, label in texts.items()]
    texts = spark.createDataFrame(rows, "license_text string, beginning string, label string, is_phrase boolean")
    words = F.split("license_text", " ")
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
    decisive = F.array(*[F.xxhash64(*map(F.lit, run.split(" "))) for run in DECISIVE])
    n_decisive = F.size(F.filter(runs, lambda r: F.array_contains(decisive, r)))
    placed = texts.select("license_text", "beginning", "label", "is_phrase", (F.size(words) - 1).alias("n_runs"), n_decisive.alias("n_decisive"), F.posexplode(runs).alias("license_at", "run"))
    return placed.withColumn("decisive", F.array_contains(decisive, F.col("run")))


def _verified(spans: DataFrame, key: list[str], longest: int) -> DataFrame:
    """The spans of notices with the largest share of different places that one stretch of the text has.

    Of notices that begin alike and stand in the same place, the longest is kept: it names the license exactly.
    """
    matches = spans.select(*key, "span", "first_word", F.explode(F.flatten("matches")).alias("match")).select("*", "match.at")
    stretch = Window.partitionBy("doc_id", "text_id", "license_text", "span").orderBy("at").rangeBetween(0, longest + NEIGHBOURS * 2 - 1)
    near = F.filter(F.collect_list("match").over(stretch), lambda m: m["at"] < F.col("at") + F.col("n_runs") + NEIGHBOURS * 2)
    places = F.array_distinct(F.transform(near, lambda m: F.struct(m["license_at"], m["decisive"])))
    matches = matches.select(*key, "span", "first_word", places.alias("places"))
    whole = F.size(F.filter("places", lambda p: p["decisive"])) == F.col("n_decisive")
    share = F.size("places") / F.col("n_runs")
    found = matches.withColumn("share", share).filter((share >= COVERED) & whole)
    found = found.groupBy(*key, "span", "first_word").agg(F.max("share").alias("share"))
    same_place = Window.partitionBy("doc_id", "text_id", "beginning").orderBy("first_word").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    found = found.withColumn("longest_runs", F.max("n_runs").over(same_place)).filter("n_runs = longest_runs")
    return found.select("doc_id", "text_id", "label", "is_phrase", "span", "first_word", "share")


def license_scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licenses named in each document: one row per row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word and last_word (the smallest
    and largest first word of those places, from 0; else NULL), base_labels and labels (distinct, sorted,
    comma-joined; empty without any; labels adds those of ``notices``), and score: 1 if a phrase stands
    in the text, else the largest covered share of a notice, 0 if none reaches ``COVERED``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; case doesn't count. NULL texts
    have no words. Rows that repeat a doc_id count once for each row; a doc_id may be NULL.
    """
    words = lower_words(F.col("text"))
    # One id per distinct id and text, so that repeated rows don't add up.
    runs = once(words, lambda all_words: F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1))))
    placed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(runs).alias("at", "run"))
    licenses = F.broadcast(_license_runs(documents.sparkSession, phrases, notices))
    key = ["doc_id", "text_id", "license_text", "beginning", "label", "is_phrase", "n_runs", "n_decisive"]
    votes = placed.join(licenses, "run").select(*key, "license_at", "decisive", "at", (F.col("at") - F.col("license_at")).alias("diagonal")).distinct()
    diagonals = votes.groupBy(*key, "diagonal").agg(F.count("*").alias("votes"), F.collect_list(F.when(~F.col("is_phrase"), F.struct("at", "license_at", "decisive"))).alias("matches"))

    # A phrase needs all its runs on one diagonal. A notice gathers the votes of neighbouring ones.
    in_order = Window.partitionBy("doc_id", "text_id", "license_text").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_order)
    starts_span = F.when(F.col("is_phrase") | gap.isNull() | (gap > NEIGHBOURS), 1).otherwise(0)
    spans = diagonals.withColumn("starts_span", starts_span).withColumn("span", F.sum("starts_span").over(in_order))
    spans = spans.groupBy(*key, "span").agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("first_word"), F.collect_list("matches").alias("matches"))
    least = F.when(F.col("is_phrase"), F.col("n_runs")).otherwise(COVERED * F.col("n_runs"))
    spans = stored(spans.filter(F.col("votes") >= least), "license-spans")
    named = spans.filter("is_phrase").withColumn("share", F.lit(1.0))
    noticed = _verified(spans.filter("NOT is_phrase"), key, max((len(n.split(" ")) for n in notices), default=0))
    spans = named.select(noticed.columns).unionByName(noticed)

    base = F.col("is_phrase")
    joined = lambda found: F.array_join(F.array_sort(found), ",")
    found = spans.groupBy("doc_id", "text_id").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("bigint").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.withColumnsRenamed({"doc_id": "of_id", "text_id": "of_text"})
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(words).cast("bigint").alias("n_words"))
    scanned = counted.join(found, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_id") == F.col("of_text")), "left")
    return scanned.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return license_scan(scan_table(spark, table_path(source_dir, "documents")))

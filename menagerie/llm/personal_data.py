"""Personal data in documents: exact formats, and boosted trees for what no format settles.

Generators with a high recall propose spans. E-mail addresses, IP addresses, card and phone numbers that pass
their checks are taken as they are. Long numbers and keys are judged by trees that see their format and
surroundings. The trees learn from the corpus itself: numbers with a valid check digit and keys that follow a
word such as "token" are the examples, and neither the check digit nor that word is among the features.
Short numbers such as local phone numbers and national ids have their usual formats and words as examples.
A run of numbers that fails as a whole is also searched for cards and phone numbers among its groups of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from menagerie.llm.boosting import Cell, boosted, log_odds, log_odds_column
from menagerie.llm.storage import broadcast_if_small, stored
from menagerie.sources.tables import scan_table, table_path

#: A character of the private use area that stands for a separator inside a number or domain.
JOINT = "\ue000"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Phone numbers without a country code and social security numbers as they are usually written.
_USUAL = r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"

#: How each kind is found: how separators inside it are marked first, and the pattern. Marked separators keep
#: the patterns free of repeated groups, which overflow the stack on long texts.
GENERATORS = {
    "email": (r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", rf"(?:\G|(?<![A-Za-z0-9._%+{JOINT}-]))[A-Za-z0-9._%+{JOINT}-]++@[A-Za-z0-9-]++{JOINT}[A-Za-z0-9{JOINT}-]++"),
    "ip": (None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"(?<=[0-9])[\x20-](?=[0-9])", rf"[0-9][0-9{JOINT}]++"),
    "phone": (None, r"\+[0-9][\x20().0-9-]+[0-9]"),
    "short": (None, rf"(?<![0-9A-Za-z+.,/-])(?<!\+[0-9]{{1,3}}[\x20.-])(?:{_USUAL}|\(?[0-9]{{2,5}}\)?([\x20-])[0-9]{{2,8}}(?:\1[0-9]{{2,5}}){{0,4}}|[0-9]{{7,12}})(?![0-9A-Za-z])"),
    "secret": (None, r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+"),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Kinds of the spans that the trees select.
LEARNED = {"card": "number", "secret": "secret", "short": "number"}
KEY_WORDS = r"(?i)(?:token|secret|password|passwd|api.?key|access.?key|credential)[\x20:=\"']*$"
NUMBER_WORDS = r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|ssn|social.security|national.id|passport|tax.id|id)(?:\x20?(?:number|no|nr))?[\x20.:=#\"']*$"
#: Card numbers as they are printed, in groups, with the first digit of a card issuer.
PRINTED_CARD = r"^[3-6][0-9]{3} (?:[0-9]{4} [0-9]{4} [0-9]{1,4}(?: [0-9]{1,3})?|[0-9]{6} [0-9]{4,5})$"
#: The phone number at the start of a longer run: 10 to 15 digits that end with a group.
LEADING_PHONE = r"^\+[0-9](?:[\x20().-]*+[0-9]){9,14}(?![0-9]|\.[0-9])"
MOST_CARD_DIGITS = 19
CONTEXT = 32
#: Share of true examples that the spans above a threshold must have.
PRECISION = 0.9


def _proposed(documents: DataFrame) -> DataFrame:
    """Every span that a generator finds: row, kind, value, before, start and end in characters."""
    text = F.translate("text", JOINT, "?")
    found = []
    for kind, (joints, pattern) in GENERATORS.items():
        marked = F.regexp_replace(text, joints, JOINT) if joints else text
        spans = F.arrays_zip(F.regexp_extract_all(marked, F.lit(pattern), F.lit(0)).alias("value"), F.split(marked, pattern, -1).alias("before"))
        possible = F.contains(text, F.lit("@")) if kind == "email" else F.lit(True)
        found.append(F.struct(F.lit(kind).alias("kind"), F.when(possible, spans).alias("spans")))
    # A row number of the scan keeps repeated rows apart; all spans of a row come from one task.
    rows = documents.filter(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("text").alias("text_id"), F.monotonically_increasing_id().alias("row"), "text")
    rows = rows.select("doc_id", "text_id", "row", F.explode(F.array(*found)).alias("found"))
    rows = rows.select("doc_id", "text_id", "row", "found.kind", F.posexplode("found.spans").alias("place", "span")).filter("span.value IS NOT NULL")
    length = F.length("span.before") + F.length("span.value")
    rows = rows.withColumn("end", F.sum(length).over(Window.partitionBy("row", "kind").orderBy("place")))
    value = F.when(F.col("kind") == "email", F.translate("span.value", JOINT, ".")).otherwise(F.translate("span.value", JOINT, " "))
    start = F.col("end") - F.length("span.value")
    return rows.select("doc_id", "text_id", "row", "kind", value.alias("value"), F.right("span.before", F.lit(CONTEXT)).alias("before"), start.alias("start"), "end")


def _passes(kind: Column, value: Column) -> Column:
    """Whether a span of a base kind passes the kind's own check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    octets = value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    return (
        F.when(kind == "email", True).when(kind == "ip", octets)
        .when(kind == "card", F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15)).otherwise(False)
    )


def _features(kind: Column, value: Column, before: Column) -> list[Column]:
    """Format and surroundings of a span as small integers."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    switches = F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"))
    last = F.right(before, F.lit(1))
    return [
        F.when(kind == "secret", 1).when(kind == "short", 2).otherwise(0),
        F.least(F.length(value), F.lit(48)),
        F.floor(4 * digits / F.length(value)).cast("int"),
        F.least(switches, F.lit(6)),
        F.when(value.rlike("[A-Z]"), 1).otherwise(0) + F.when(value.rlike("[a-z]"), 2).otherwise(0),
        F.when(value.rlike("[^A-Za-z0-9]"), 1).otherwise(0),
        F.when(last.isin("'", '"', "=", ":"), 2).when(last.rlike(r"^\s?$"), 1).otherwise(0),
    ]


def _card_parts(spans: DataFrame) -> DataFrame:
    """Neighbouring groups of digits that make a valid card number inside a run that is none as a whole."""
    runs = spans.filter((F.col("kind") == "card") & F.contains("value", F.lit(" ")) & ~_passes(F.col("kind"), F.col("value")))
    groups = runs.select("doc_id", "text_id", "row", "kind", "before", "start", F.posexplode(F.split("value", " ")).alias("place", "group"))
    in_run = Window.partitionBy("row", "start").orderBy("place")
    groups = groups.withColumn("from", F.col("start") + F.sum(F.length("group") + 1).over(in_run) - F.length("group") - 1)
    groups = groups.withColumn("next", F.collect_list("group").over(in_run.rowsBetween(0, MOST_CARD_DIGITS - 1)))
    joined = F.transform(F.sequence(F.lit(1), F.size("next")), lambda n: F.array_join(F.slice("next", F.lit(1), n), " "))
    before = F.when(F.col("place") == 0, F.col("before")).otherwise(" ")
    parts = groups.select("doc_id", "text_id", "row", "kind", F.explode(joined).alias("value"), before.alias("before"), F.col("from").alias("start"))
    digits = F.translate("value", " ", "")
    parts = parts.filter(F.length(digits).between(13, MOST_CARD_DIGITS)).filter(F.call_function("luhn_check", digits))
    return parts.withColumn("end", F.col("start") + F.length("value"))


def _leading_phones(spans: DataFrame) -> DataFrame:
    """Phone numbers at the start of runs that are too long for one."""
    runs = spans.filter((F.col("kind") == "phone") & ~_passes(F.col("kind"), F.col("value")))
    runs = runs.withColumn("value", F.regexp_extract("value", LEADING_PHONE, 0)).filter("value != ''")
    return runs.withColumn("end", F.col("start") + F.length("value")).withColumn("kind", F.lit("number"))


def _judged(spans: DataFrame) -> DataFrame:
    """The stored spans that pass their check, and those that the trees select under a kind of their own."""
    kind, value, before = F.col("kind"), F.col("value"), F.col("before")
    features = _features(kind, value, before)
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    learned = spans.filter(kind.isin(*LEARNED)).filter(F.when(kind == "secret", True).when(kind == "short", digits.between(7, 12)).otherwise(digits >= 13))
    usual = value.rlike(f"^(?:{_USUAL})$") | before.rlike(NUMBER_WORDS)
    example = F.when(kind == "secret", before.rlike(KEY_WORDS)).when(kind == "short", usual).otherwise(_passes(kind, value))
    kept_out = F.pmod(F.xxhash64("text_id"), F.lit(4)) == 0
    counted = learned.groupBy(kept_out.alias("kept_out"), F.array(*[f.cast("int") for f in features]).alias("features"))
    counted = counted.agg(F.count("*").alias("rows"), F.count_if(example).alias("positive")).collect()  # bounded by the features' ranges
    cells = {out: [Cell(tuple(c["features"]), c["rows"], c["positive"]) for c in sorted(counted, key=lambda c: c["features"]) if c["kept_out"] == out] for out in (False, True)}
    trees = boosted(cells[False], len(features))
    thresholds = {}
    for name, flag in (("card", 0), ("secret", 1), ("short", 2)):
        # From the surest spans down, as long as enough of the rows that no tree has seen are true examples.
        rows = positive = 0.0
        thresholds[name] = float("inf")
        ranked = sorted((c for c in cells[True] or cells[False] if c.features[0] == flag), key=lambda c: -log_odds(trees, c.features))
        for cell in ranked:
            rows, positive = rows + cell.rows, positive + cell.positive
            if positive >= PRECISION * rows:
                thresholds[name] = log_odds(trees, cell.features)
    score = log_odds_column(trees, features)
    selected = score >= F.when(kind == "card", thresholds["card"]).when(kind == "short", thresholds["short"]).otherwise(thresholds["secret"])
    names = F.when(kind == "secret", LEARNED["secret"]).otherwise("number")
    added = learned.filter(selected | ((kind != "card") & example)).filter(~_passes(kind, value)).withColumn("kind", names)
    # A whole group with a valid check digit is as sure as one that stands alone.
    parts = _card_parts(spans).filter(~F.contains(value, F.lit(" ")) | value.rlike(PRINTED_CARD) | selected).withColumn("kind", F.lit("number"))
    added = added.unionByName(parts).unionByName(_leading_phones(spans))
    return spans.filter(_passes(kind, value)).unionByName(added.dropDuplicates(["row", "start", "end", "kind"]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _found(documents: DataFrame) -> DataFrame:
    """For each distinct id and text with personal data: of_id, of_text (a hash), counts, base and spans."""
    found = _judged(stored(_proposed(documents), "personal-data-spans"))
    order = F.when(F.col("kind").isin(*BASE_KINDS), F.array_position(F.array(*map(F.lit, BASE_KINDS)), F.col("kind"))).otherwise(9)
    span = F.struct("start", order.alias("order"), "kind", "end")
    base = F.col("kind").isin(*BASE_KINDS)
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE_KINDS]
    found = found.groupBy("row", "doc_id", "text_id").agg(*counts, _listed(F.collect_list(F.when(base, span))).alias("base"), _listed(F.collect_list(span)).alias("spans"))
    return found.drop("row").dropDuplicates(["doc_id", "text_id"]).withColumnsRenamed({"doc_id": "of_id", "text_id": "of_text"})


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the personal data in its text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (the SHA-256 of those spans as a list) and
    spans: all spans as ``kind:start:end`` by start and then kind, joined by commas. Start and end count
    characters, the end is exclusive. The trees add the kinds ``number`` and ``secret``. Spans of different
    kinds may overlap. NULL and empty texts have none; repeated rows are all returned.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"))
    joined = texts.join(_found(documents), F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_id") == F.col("of_text")), "left")
    return joined.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def redacted(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, each span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans become one, named for the first. All other text stays as it is.
    """
    names = {c: f"own_{i}" for i, c in enumerate(documents.columns)}  # free of clashes with the names used here
    id_name, text_name = names["doc_id"], names["text"]
    found = stored(_found(documents.select("doc_id", "text")).select("of_id", "of_text", "spans"), "personal-data-found")
    parts = F.transform(F.split("spans", ","), lambda s: F.split(s, ":"))
    spans = F.transform(parts, lambda p: F.struct(F.get(p, F.lit(0)).alias("kind"), F.get(p, F.lit(1)).cast("int").alias("start"), F.get(p, F.lit(2)).cast("int").alias("end")))
    # Each span with the end of all earlier ones: what lies between is kept.
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    text = F.col(text_name)

    def step(done, s):
        kept = F.substring(text, done["end"] + 1, F.greatest(s["start"] - done["end"], F.lit(0)))
        new = F.when(s["start"] >= done["end"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.concat(done["out"], new).alias("out"))

    def finish(done):
        return F.concat(F.array_join(done["out"], ""), F.substring(text, done["end"] + 1, F.length(text)))

    replaced = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate(spans, start, step, finish))
    same = F.col(id_name).eqNullSafe(F.col("of_id")) & (F.xxhash64(text_name) == F.col("of_text"))
    joined = documents.withColumnsRenamed(names).join(broadcast_if_small(found, most_rows=100_000), same, "left").withColumn(text_name, replaced)
    return joined.select(*[F.col(own).alias(name) for name, own in names.items()])


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(scan_table(spark, table_path(source_dir, "documents")))

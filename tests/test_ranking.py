"""Distributed ranks and group sizes equal the plain (single-partition) windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from menagerie.operators import keyed
from menagerie.operators.grouping import group_size
from menagerie.operators.ranking import competition_rank, ordinal_rank
from tests.helpers import norm_rows


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    values = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 2.5]
    data = []
    for _ in range(1500):
        v = rnd.choice(values) if rnd.random() < 0.4 else round(rnd.random() * 20, 1)
        g = "Water" if rnd.random() < 0.4 else rnd.choice([None, "water", "Fire ", "Fire"])
        data.append((rnd.randint(0, 300), v, g, rnd.choice([None, 1, 2])))
    data += data[:200]  # exact copies
    return spark.createDataFrame(data, "k long, v double, g string, p long").repartition(5)


@pytest.fixture(params=["broadcast", "hot-key split"])
def attach_mode(request, monkeypatch):
    if request.param != "broadcast":
        defaults = dict(keyed.attach_by_key.__kwdefaults__)
        defaults.update(broadcast_keys=0, heavy_keys=2)
        monkeypatch.setattr(keyed.attach_by_key, "__kwdefaults__", defaults)
    return request.param


def _same(a, b):
    assert norm_rows(map(tuple, a.collect())) == norm_rows(map(tuple, b.collect()))


def test_group_size(rows, attach_mode):
    got = group_size(rows, ["p", "g"], "n").select("k", "v", "g", "p", "n")
    _same(got, rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("p", "g"))))


@pytest.mark.parametrize("nulls", ["first", "last"])
@pytest.mark.parametrize("parts", [[], ["p"]])
def test_competition_rank(rows, attach_mode, nulls, parts):
    order = F.desc_nulls_first("v") if nulls == "first" else F.desc_nulls_last("v")
    got = competition_rank(rows, "v", "r", nulls=nulls, partition_by=parts).select("k", "v", "g", "p", "r")
    expected = rows.withColumn("r", F.rank().over(Window.partitionBy(*parts).orderBy(order)).cast("long"))
    _same(got, expected)


@pytest.mark.parametrize("parts,pieces", [([], None), ([], 3), (["p"], 4)])
def test_ordinal_rank(rows, attach_mode, parts, pieces):
    got = ordinal_rank(rows, "v", "k", "r", partition_by=parts, num_partitions=pieces)
    w = Window.partitionBy(*parts, F.col("v").isNull()).orderBy(F.desc("v"), "k")
    expected = rows.withColumn("r", F.when(F.col("v").isNotNull(), F.row_number().over(w)).cast("long"))
    # Rows equal in (partition, value, key) may hold each other's ranks.
    cols = [*parts, "v", "k", "r"]
    _same(got.select(*cols), expected.select(*cols))


def test_ordinal_rank_ascending(rows):
    got = ordinal_rank(rows, "v", "k", "r", descending=False, num_partitions=2)
    w = Window.partitionBy(F.col("v").isNull()).orderBy(F.asc("v"), "k")
    expected = rows.withColumn("r", F.when(F.col("v").isNotNull(), F.row_number().over(w)).cast("long"))
    _same(got.select("v", "k", "r"), expected.select("v", "k", "r"))


def test_rank_plan_has_no_single_partition_window(rows):
    ranked = ordinal_rank(rows, "v", "k", "r")
    plan = ranked._jdf.queryExecution().executedPlan().toString().lower()
    # The rows are read from the stored range cut and joined with a small broadcast table.
    assert "singlepartition" not in plan and "window" not in plan
    assert "broadcast" in plan and "python" not in plan


@pytest.mark.parametrize("rel_error", [0.001, 0.05])
def test_approximate_rank_within_bound(rows, rel_error):
    from collections import defaultdict

    from menagerie.operators.ranking import approximate_ordinal_rank
    from tests.helpers import norm_value

    exact = ordinal_rank(rows, "v", "k", "exact", num_partitions=3)
    both = approximate_ordinal_rank(exact, "v", "k", "approx", rel_error=rel_error).collect()
    ranked = [r for r in both if r.v is not None]
    m = len(ranked)
    slack = rel_error * m + 1
    assert all(r.approx is None for r in both if r.v is None)
    assert all(1 <= r.approx <= m for r in ranked)
    # Rows equal in value and key may take any rank of their group: compare with its interval.
    ties = defaultdict(list)
    for r in ranked:
        ties[(norm_value(r.v), r.k)].append(r.exact)
    for r in ranked:
        group = ties[(norm_value(r.v), r.k)]
        assert min(group) - slack <= r.approx <= max(group) + slack
    # A higher value never gets a rank more than the slack above that of a lower one.
    by_value = defaultdict(list)
    for r in ranked:
        by_value[norm_value(r.v)].append(r)
    ordered = sorted(by_value.values(), key=lambda g: min(x.exact for x in g))
    highest = None
    for group in ordered:
        if highest is not None:
            assert highest - min(x.approx for x in group) <= slack
        top = max(x.approx for x in group)
        highest = top if highest is None else max(highest, top)


def test_approximate_rank_of_a_million_rows_with_hot_values(spark):
    from pyspark.sql import functions as F

    from menagerie.operators.ranking import approximate_ordinal_rank

    # Made-up values: a third of the rows share one value, a tenth are infinite, a few NaN or NULL.
    i = F.col("id")
    v = F.when(i % 3 == 0, 20.0).when(i % 10 == 1, float("inf")).when(i % 1000 == 2, float("nan"))
    v = v.when(i % 1000 == 5, None).otherwise((i * 7919 % 1_000_003) / 1000)
    rows = spark.range(1_000_000).select(i.alias("k"), v.alias("v"))
    exact = ordinal_rank(rows, "v", "k", "exact")
    both = approximate_ordinal_rank(exact, "v", "k", "approx")
    m, worst, low, high, missing = both.agg(
        F.count("v"), F.max(F.abs(F.col("exact") - F.col("approx"))), F.min("approx"), F.max("approx"),
        F.count_if(F.col("approx").isNull() != F.col("v").isNull()),
    ).first()
    assert worst <= 0.001 * m + 1
    assert (1 <= low, high <= m, missing) == (True, True, 0)

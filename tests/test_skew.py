"""The hot-key join returns exactly the plain inner join, with hot keys split."""

import pytest
from pyspark.sql import functions as F

from menagerie.operators import skew
from menagerie.operators.relational import join_on_key
from menagerie.plans import enriched, mart
from tests.helpers import assert_same_up_to_tied_ranks, duck, norm_rows


@pytest.fixture
def split_repeated_ids(monkeypatch):
    """Treat every ID with more than one joined row as hot."""
    monkeypatch.setattr(skew.skew_join, "__kwdefaults__", {"hot_rows": 1})


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_split_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most of the first table, key 2 most of the second; the third lacks key 3.
    a = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, 1).when(F.col("id") < 2100, 2).otherwise(F.col("id") % 50 + 3).alias("k"),
        F.col("id").alias("a"),
    )
    b = spark.range(0, 900).select(
        F.when(F.col("id") < 5, 1).when(F.col("id") < 700, 2).otherwise(F.col("id") % 60 + 3).alias("k"),
        (F.col("id") + 10_000).alias("b"),
    )
    b = b.unionByName(spark.createDataFrame([(None, 99)], "k long, b long"))
    c = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (4, 4), (None, 5)], "k long, c long")
    got, plain = skew.skew_join([a, b, c], "k", hot_rows=50), join_on_key([a, b, c], "k")
    assert got.columns == plain.columns
    assert norm_rows(map(tuple, got.collect())) == norm_rows(map(tuple, plain.collect()))
    assert "__salted_key" in _optimized(got)


def test_tables_without_hot_keys_join_directly(spark):
    left = spark.createDataFrame([(1, 1)], "k long, a long")
    right = spark.createDataFrame([(1, 2)], "k long, b long")
    got = skew.skew_join([left, right], "k")
    assert "__salted_key" not in _optimized(got)
    assert got.count() == 1


def test_enriched_catalog_with_every_repeated_id_split(spark, odd_dir, split_repeated_ids):
    result = enriched.run_enriched_catalog(spark, odd_dir)
    assert_same_up_to_tied_ranks(result, duck(odd_dir), enriched.ENRICHED_CATALOG_SQL, "BMI_RANK", ["BMI", "ID"])


def test_mart_join_with_every_repeated_id_split(spark, odd_dir, split_repeated_ids):
    result = mart.run_joined_catalog_sql(spark, odd_dir)
    assert "__salted_key" in _optimized(result)
    expected = duck(odd_dir).execute(mart.JOINED_CATALOG_SQL_SQL).fetchall()
    assert norm_rows(map(tuple, result.collect())) == norm_rows(expected)

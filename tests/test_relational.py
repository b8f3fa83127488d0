"""Staging, renaming, filtering and key joins."""

import pytest

from menagerie.operators.relational import (
    attach_features,
    filter_equals,
    join_on_key,
    join_select,
    join_using,
    rename_columns,
    sort_by_key,
    split_table,
    stage_columns,
)


def test_rename_swap_and_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    swapped = rename_columns(df, {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a"] and tuple(swapped.first()) == (1, 2)
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "x"})


def test_awkward_names_and_stage(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`ID` long, `Sp. Attack` long, `Type 1` long")
    staged = stage_columns(df, ["Type 1", "ID"])
    assert staged.columns == ["Type 1", "ID"] and tuple(staged.first()) == (3, 1)
    with pytest.raises(ValueError):
        stage_columns(df, ["missing"])


def test_filter_equals_drops_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "ID long, GEN long")
    assert [r.ID for r in filter_equals(df, {"GEN": 1}).collect()] == [1]


def test_join_on_key_multiplies_and_drops_null_keys(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (None, "n"), (2, "z")], "ID long, v string")
    b = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (None, 0), (3, 3)], "ID long, w long")
    c = spark.createDataFrame([(1, "c"), (None, "n")], "ID long, v string")
    out = join_on_key([a, b, c], "ID")
    assert out.columns == ["ID", "v", "w", "v_right"]
    assert out.count() == 2 * 3 * 1


def test_split_then_join_restores_unique_keys(spark):
    raw = spark.createDataFrame([(1, "a", 1.0, 5), (2, None, 2.0, 6)], "ID long, n string, h double, s long")
    parts = split_table(raw, "ID", {"p": ["n"], "q": ["h"], "r": ["s"]})
    back = join_on_key([parts["p"], parts["q"], parts["r"]], "ID")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))


def test_join_backs_multiply_duplicate_keys(spark):
    kept = spark.createDataFrame([(7, 1), (7, 2)], "ID long, x long")
    features = [kept.selectExpr("ID", f"x * {i} AS f{i}") for i in range(4)]
    assert attach_features(kept, features, "ID").count() == 2**5
    using = join_using(kept, [(f, [f.columns[1]]) for f in features[:3]], "ID")
    assert using.count() == 2**4


def test_join_select_picks_qualified_columns(spark):
    a = spark.createDataFrame([(1, "a")], "ID long, n string")
    b = spark.createDataFrame([(1, "b")], "ID long, n string")
    out = join_select([a, b], "ID", [["ID", "n"], []])
    assert out.columns == ["ID", "n"] and tuple(out.first()) == (1, "a")


def test_sort_by_key(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "ID long")
    assert [r.ID for r in sort_by_key(df, "ID").collect()] == [1, 2, 3, None]

"""Per-row features on small hand-built rows, including NULLs, zeros and ties."""

import math

import pytest
from pyspark.sql import functions as F

from menagerie.functions.features import ceil_div, ratio_to_square, ratio_to_square_f32, row_sum


def test_ceil_div_exact(spark):
    df = spark.createDataFrame([(5120,), (5100,), (1,), (0,), (None,), (-150,), (9007199254740993,)], "x long")
    got = [r[0] for r in df.select(ceil_div("x", 100)).collect()]
    assert got == [52, 51, 1, 0, None, -1, 90071992547410]


def test_row_sum_null_and_zero(spark):
    df = spark.createDataFrame([(1, 2, 3), (0, 0, 0), (1, None, 3)], "a long, b long, c long")
    assert [r[0] for r in df.select(row_sum(["a", "b", "c"])).collect()] == [6, 0, None]


def test_bmi_float32_versus_double(spark):
    df = spark.createDataFrame([(6.9, 0.7)], "w double, h double")
    f32, f64 = df.select(ratio_to_square_f32("w", "h"), ratio_to_square("w", "h")).first()
    assert f32 == 14.081633235453989
    assert f64 == 14.081632653061227


def test_zero_height_policies(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (None, 0.0), (5.0, None)], "w double, h double")
    ieee = [r[0] for r in df.select(ratio_to_square_f32("w", "h", on_zero="ieee")).collect()]
    assert ieee[0] == math.inf and math.isnan(ieee[1]) and ieee[2] is None and ieee[3] is None
    nulls = [r[0] for r in df.select(ratio_to_square("w", "h", on_zero="null")).collect()]
    assert nulls == [None, None, None, None]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        df.select(ratio_to_square("w", "h", on_zero="error")).collect()
    # A NULL weight over a zero height is NULL, not an error.
    ok = spark.createDataFrame([(None, 0.0)], "w double, h double")
    assert ok.select(ratio_to_square("w", "h")).first()[0] is None


def test_bad_policy_rejected():
    with pytest.raises(ValueError):
        ratio_to_square_f32(F.col("w"), F.col("h"), on_zero="clip")

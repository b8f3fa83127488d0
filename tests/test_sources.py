import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.schemas import RAW_SCHEMA, SLICE_SCHEMAS
from menagerie.sources.csv import export_csv, load_raw, read_csv
from menagerie.sources.tables import read_slices


def test_a_missing_source_column_is_an_error(spark, sf0001, tmp_path):
    for name in SLICE_SCHEMAS:
        frame = spark.read.parquet(f"{sf0001}/{name}.parquet")
        frame.drop("TYPE1").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="TYPE1"):
        read_slices(spark, str(tmp_path))


def test_csv_keeps_private_use_characters(spark, tmp_path):
    rows = [("\ue000", 1), ("", 2), (None, 3)]
    frame = spark.createDataFrame(rows, "a string, b int")
    export_csv(frame, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), frame.schema).collect()), key=str) == sorted(rows, key=str)


def test_csv_keeps_nested_values(spark, tmp_path):
    kind = "i int, a array<string>, s struct<t: timestamp, d: double, n: decimal(20,3)>, m map<string, array<int>>"
    moment = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [
        (1, ["a,b", None, "", 'x"y\n'], (moment, float("inf"), None), {"k": [1, None], "": []}),
        (2, [], (None, None, None), {}),
        (3, None, None, None),
    ]
    frame = spark.createDataFrame(rows, kind)
    export_csv(frame.withColumn("v", F.to_variant_object("s")), str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), T.StructType.fromDDL(kind + ", v variant"))
    assert back.schema["v"].dataType == T.VariantType()
    assert sorted(back.drop("v").collect()) == sorted(frame.collect())
    assert [r[0] for r in back.orderBy("i").select(F.expr("variant_get(v, '$.t', 'timestamp')")).collect()] == [moment, None, None]


def test_nested_text_that_does_not_fit_fails(spark, tmp_path):
    spark.createDataFrame([("[1, 2",)], "a string").write.option("header", True).csv(str(tmp_path / "out"))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "out"), T.StructType.fromDDL("a array<int>")).collect()


def test_a_header_with_swapped_columns_fails(spark, sf0001, tmp_path):
    frame = spark.read.parquet(f"{sf0001}/creature_raw.parquet")
    names = ["NAME" if c == "FORMS" else "FORMS" if c == "NAME" else c for c in RAW_SCHEMA.names]
    export_csv(frame.select(*names), str(tmp_path / "out"))
    with pytest.raises(Exception, match="(?i)header"):
        load_raw(spark, str(tmp_path / "out"), RAW_SCHEMA).collect()

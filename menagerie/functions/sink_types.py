"""Map Spark column types to the type names of the target warehouse table.

Integers of every width become INTEGER, floating types FLOAT, decimals keep their precision and
scale, arrays become ARRAY, intervals INTERVAL, and anything without a direct counterpart
(structs, maps, variants, binary) becomes VARIANT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SIMPLE = [
    ((T.LongType, T.IntegerType, T.ShortType, T.ByteType), "INTEGER"),
    ((T.DoubleType, T.FloatType), "FLOAT"),
    ((T.BooleanType,), "BOOLEAN"),
    ((T.StringType, T.CharType, T.VarcharType), "VARCHAR"),
    ((T.DateType,), "DATE"),
    ((T.TimestampType, T.TimestampNTZType), "TIMESTAMP"),
    ((T.ArrayType,), "ARRAY"),
    ((T.DayTimeIntervalType, T.YearMonthIntervalType), "INTERVAL"),
]


def sink_type(data_type: T.DataType) -> str:
    """The target type name for one Spark type, matched on the type's class."""
    if isinstance(data_type, T.DecimalType):
        return f"DECIMAL({data_type.precision},{data_type.scale})"
    for classes, name in _SIMPLE:
        if isinstance(data_type, classes):
            return name
    return "VARIANT"


SINK_SCHEMA_DDL = "position int, column_name string, spark_type string, sink_type string"


def sink_type_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, exact name, Spark type and target type."""
    rows = [
        (i, f.name, f.dataType.simpleString(), sink_type(f.dataType))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SINK_SCHEMA_DDL)

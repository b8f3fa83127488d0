"""Lossless CSV export and load.

Spark's CSV defaults trim blanks, split rows at embedded newlines and read empty strings as NULL.
These options keep every value: blanks are kept, quotes are escaped by doubling, files are read
multi-line, and on read only an unquoted empty field is NULL while a quoted ``""`` stays an empty
string. Doubles are written in their shortest exact form (``Infinity``, ``NaN`` included).
Multi-line files cannot be split, so exports keep one file per task.

CSV has no nested values. Arrays, structs, maps and variants are written as JSON text and read back by the
declared schema. A map needs text as keys, and a binary value in a variant comes back as its Base64 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menagerie.operators.names import quoted
from menagerie.session import new_run_folder, new_token
from menagerie.sources.checkpoint import write_parquet_checkpoint


def _null_marker() -> str:
    """A stand-in for an unquoted empty field, new for each read, so that no value equals it."""
    return f"null-{new_token()}"


_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


_NESTED = (T.ArrayType, T.StructType, T.MapType, T.VariantType)
#: JSON keeps NULL fields, and all six decimals of a second.
_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _to_text(field: T.StructField):
    column = F.col(quoted(field.name))
    return F.to_json(column, _JSON).alias(field.name) if isinstance(field.dataType, _NESTED) else column


def _from_text(field: T.StructField):
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, T.VariantType):
        return F.parse_json(column).alias(field.name)
    if isinstance(field.dataType, _NESTED):
        return F.from_json(column, field.dataType, {**_JSON, "mode": "FAILFAST"}).alias(field.name)
    return column


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with one header line each into a folder that must be new."""
    df = df.select(*map(_to_text, df.schema))
    df.write.mode("errorifexists").options(**_COMMON).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, by_position: bool = True
) -> DataFrame:
    """Read CSV files with a header using a declared schema; a line that does not fit fails.

    Columns are taken by position; without ``by_position`` a header with other names fails too.
    """
    flat = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, _NESTED) else f.dataType) for f in schema])
    lines = (
        spark.read.schema(flat)
        .options(**_COMMON)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", _null_marker())
        .option("emptyValue", "")
        .option("enforceSchema", by_position)
        .csv(path)
    )
    return lines.select(*map(_from_text, schema))


def load_raw(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load the wide download from CSV files with a header, and continue from a stored copy of it.

    With a declared schema every column is typed, and a line that does not fit fails the load, whatever
    columns are read later: storing the rows parses all their values once. Without a schema the types are
    inferred (slower: an extra pass, and inference can guess wrong).
    """
    if schema is not None:
        return write_parquet_checkpoint(read_csv(spark, path, schema, by_position=False), new_run_folder(spark, "csv-load"))
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", True)
        .option("inferSchema", True)
        .option("nullValue", _null_marker())
        .option("emptyValue", "")
        .csv(path)
    )

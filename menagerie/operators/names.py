"""Column references that survive awkward names (spaces, dots, backticks)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def as_column(c: str | Column) -> Column:
    """A Column for a name taken literally: ``Sp. Attack`` is a column, not a struct field."""
    return F.col(quoted(c)) if isinstance(c, str) else c

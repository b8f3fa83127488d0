"""The split of documents into those that models learn from and those kept to measure them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training: a quarter of the ids, by a checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def calibrates(doc_id: Column) -> Column:
    """Whether a labelled document calibrates a model instead of fitting it: a quarter of those not held out.

    The hash has nothing in common with the checksum above, whose remainders depend on each other.
    """
    return F.pmod(F.xxhash64(F.lit("calibration"), doc_id), F.lit(4)) == 0

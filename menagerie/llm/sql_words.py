"""Words and shingles as Spark SQL expressions, for operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every ASCII character but letters and digits ends a word.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Characters of scripts that put no blanks between words, and (outside the group) marks and blanks beyond ASCII.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])|[[\p{IsPunctuation}\p{Z}]&&[^\x00-\x7F]]"


def lower_words(text: Column) -> Column:
    """The words of a text in lower case, in order; NULL and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    The optimizer may put an expression in every place where its column is used, also inside a function
    that runs for each element of an array. A variable of an outer function is safe from that.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spaced(text: Column) -> Column:
    """The text with blanks around each character of an unspaced script, and in place of marks beyond ASCII."""
    return F.regexp_replace(text, UNSPACED, " $1 ")


def _runs(hashes: Column, size: int) -> Column:
    last = F.size(hashes) - size
    found = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(last >= 0, found).otherwise(F.array().cast("array<bigint>"))


def shingles(text: Column, sizes: list[int]) -> Column:
    """A 64-bit hash of each run of words of a text, for each of the ``sizes``; characters of unspaced scripts are words."""
    hashes = F.transform(lower_words(spaced(text)), lambda w: F.xxhash64(w))
    return once(hashes, lambda h: F.concat(*[_runs(h, size) for size in sizes]))


def own_shingles(text: Column, size: int) -> Column:
    """The ``shingles`` of ``size`` words; a text with fewer words is one shingle of its own length."""
    hashes = F.transform(lower_words(spaced(text)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        found = _runs(h, size)
        for fewer in range(1, size):
            found = F.when(F.size(h) == fewer, _runs(h, fewer)).otherwise(found)
        return found

    return once(hashes, runs)

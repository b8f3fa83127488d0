"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["creature_base", "creature_battle", "creature_repro", "creature_raw", "column_history", "refresh_records", "part", "orders"]


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return norm_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, norm_rows(cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names
    got = spark_rows(df)
    assert len(got) == len(expected)
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:3]


def assert_same_up_to_tied_ranks(df, con, sql: str, rank: str, tie: list[str]) -> None:
    """Like :func:`assert_same`, but rows equal in ``tie`` may hold each other's ranks.

    Every other column must match exactly, and within each group of equal ``tie`` values the
    multiset of ranks must match.
    """
    from collections import Counter, defaultdict

    names, expected = duck_rows(con, sql)
    assert df.columns == names
    got = spark_rows(df)
    assert len(got) == len(expected)
    r = names.index(rank)
    idx = [names.index(c) for c in tie]

    def strip(rows):
        return Counter(tuple(v for i, v in enumerate(row) if i != r) for row in rows)

    assert strip(got) == strip(expected)

    def ranks(rows):
        out = defaultdict(Counter)
        for row in rows:
            out[repr(tuple(row[i] for i in idx))][row[r]] += 1
        return out

    assert ranks(got) == ranks(expected)

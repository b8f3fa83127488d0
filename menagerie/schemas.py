"""Declared schemas and column groups of the catalog tables.

The sources declare no types, keys or constraints, so the jobs read every slice with the
schemas below instead of trusting whatever a file says about itself.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "ID"

# Base slice columns after the key, in table order.
BASE_COLUMNS = [
    "NAME",
    "HEIGHT_INCHES",
    "HEIGHT_METERS",
    "WEIGHT_POUNDS",
    "WEIGHT_KILOGRAMS",
    "CLASSIFICATION_INFO",
    "FORMS",
    "GEN",
    "IS_LEGENDARY",
    "IS_MYTHICAL",
]

STAT_COLUMNS = ["HP", "ATTACK", "DEFENSE", "SPATTACK", "SPDEFENSE", "SPEED"]

# The eighteen elemental types whose damage multipliers the battle slice carries, in table order.
WEAKNESS_TYPES = [
    "NORMAL",
    "FIRE",
    "WATER",
    "ELECTRIC",
    "GRASS",
    "ICE",
    "FIGHTING",
    "POISON",
    "GROUND",
    "FLYING",
    "PSYCHIC",
    "BUG",
    "ROCK",
    "GHOST",
    "DRAGON",
    "DARK",
    "STEEL",
    "FAIRY",
]
WEAKNESS_COLUMNS = [f"{t}_WEAKNESS" for t in WEAKNESS_TYPES]

# Battle slice columns after the key, in table order.
BATTLE_COLUMNS = ["TYPE1", "TYPE2", "ABILITIES", *STAT_COLUMNS, *WEAKNESS_COLUMNS]

# Reproduction slice columns after the key, in table order.
REPRO_COLUMNS = ["CAPTURING_RATE", "GENDER_MALE_RATIO", "EGG_STEPS", "EGG_CYCLES"]

_STRING = T.StringType()
_DOUBLE = T.DoubleType()
_LONG = T.LongType()
_BOOL = T.BooleanType()

_TYPES = {
    KEY: _LONG,
    "NAME": _STRING,
    "HEIGHT_INCHES": _DOUBLE,
    "HEIGHT_METERS": _DOUBLE,
    "WEIGHT_POUNDS": _DOUBLE,
    "WEIGHT_KILOGRAMS": _DOUBLE,
    "CLASSIFICATION_INFO": _STRING,
    "FORMS": _STRING,
    "GEN": _LONG,
    "IS_LEGENDARY": _BOOL,
    "IS_MYTHICAL": _BOOL,
    "TYPE1": _STRING,
    "TYPE2": _STRING,
    "ABILITIES": _STRING,
    **{c: _LONG for c in STAT_COLUMNS},
    **{c: _DOUBLE for c in WEAKNESS_COLUMNS},
    "CAPTURING_RATE": _LONG,
    "GENDER_MALE_RATIO": _DOUBLE,
    "EGG_STEPS": _LONG,
    "EGG_CYCLES": _LONG,
}


def struct(columns: list[str]) -> T.StructType:
    """A nullable StructType of the named catalog columns, in the given order."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


BASE_SCHEMA = struct([KEY, *BASE_COLUMNS])
BATTLE_SCHEMA = struct([KEY, *BATTLE_COLUMNS])
REPRO_SCHEMA = struct([KEY, *REPRO_COLUMNS])
# The wide download: the key, then the base, battle and reproduction columns.
RAW_SCHEMA = struct([KEY, *BASE_COLUMNS, *BATTLE_COLUMNS, *REPRO_COLUMNS])

SLICE_SCHEMAS = {
    "creature_base": BASE_SCHEMA,
    "creature_battle": BATTLE_SCHEMA,
    "creature_repro": REPRO_SCHEMA,
}

# Column groups of the wide download, each kept with the key when it is split into slices.
SLICE_GROUPS = {
    "creature_base": BASE_COLUMNS,
    "creature_battle": BATTLE_COLUMNS,
    "creature_repro": REPRO_COLUMNS,
}

# The four source names that are renamed in place before any feature is derived.
RENAMES = {
    "TYPE1": "TYPE_1",
    "TYPE2": "TYPE_2",
    "SPATTACK": "SP_ATTACK",
    "SPDEFENSE": "SP_DEFENSE",
}

RENAMED_STATS = ["HP", "ATTACK", "DEFENSE", "SP_ATTACK", "SP_DEFENSE", "SPEED"]

# The SQL-style mart stages the battle slice without these two columns.
MART_DROPPED = ["DARK_WEAKNESS", "STEEL_WEAKNESS"]
MART_BATTLE_COLUMNS = [c for c in BATTLE_COLUMNS if c not in MART_DROPPED]

JOINED_COLUMNS = [KEY, *BASE_COLUMNS, *BATTLE_COLUMNS, *REPRO_COLUMNS]
RENAMED_COLUMNS = [RENAMES.get(c, c) for c in JOINED_COLUMNS]
MART_SOURCE_COLUMNS = [
    RENAMES.get(c, c) for c in [KEY, *BASE_COLUMNS, *MART_BATTLE_COLUMNS, *REPRO_COLUMNS]
]

ENRICHED_FEATURES = ["TYPE_COUNT", "BASE_STATS", "EGG_HATCH_TIME", "BMI", "BMI_RANK"]
ENRICHED_COLUMNS = [*RENAMED_COLUMNS, *ENRICHED_FEATURES]
MART_FEATURES = ["BMI", "BMI_RANK", "EGG_HATCH_TIME", "BASE_STATS"]
MART_COLUMNS = [*MART_SOURCE_COLUMNS, *MART_FEATURES]

# Names of the published outputs.
ENRICHED_TABLE = "catalog_enriched"
MART_TABLE = "catalog_mart"


_FEATURE_TYPES = {
    "TYPE_COUNT": _LONG,
    "BASE_STATS": _LONG,
    "EGG_HATCH_TIME": _LONG,
    "BMI": _DOUBLE,
    "BMI_RANK": _LONG,
}


def _output_struct(columns: list[str]) -> T.StructType:
    back = {v: k for k, v in RENAMES.items()}
    fields = []
    for c in columns:
        t = _FEATURE_TYPES.get(c) or _TYPES[back.get(c, c)]
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


# Schemas the two published outputs are built with.
ENRICHED_SCHEMA = _output_struct(ENRICHED_COLUMNS)
MART_SCHEMA = _output_struct(MART_COLUMNS)

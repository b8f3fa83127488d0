"""Who hits whom how hard: the catalog's types and entries as attackers and defenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menagerie.functions.features import row_sum
from menagerie.plans.merge import one_row_per_key
from menagerie.schemas import BATTLE_SCHEMA, KEY, STAT_COLUMNS, WEAKNESS_TYPES
from menagerie.sources.tables import scan_table, table_path


def primary_type() -> Column:
    """TYPE1 in lower case, without spaces around it."""
    return F.lower(F.trim("TYPE1"))


def _multiplier(attack_type: str) -> Column:
    """What an attack of a type does to the row's entry; NaN counts as NULL."""
    value = F.col(f"{attack_type}_WEAKNESS")
    return F.when(~F.isnan(value), value)


def type_effectiveness(battle: DataFrame) -> DataFrame:
    """How hard each of the 18 attacking types hits each primary type: 18 rows for every defending type.

    ``entries`` is the number of known multipliers, ``mean_multiplier`` their mean (NULL without any),
    ``weak_entries`` how many are above 1 and ``immune_entries`` how many are 0. Equal rows count once; rows
    without an ID or a type don't count. The rows are counted per type before the 18 columns become rows.
    """
    rows = battle.filter(F.col(KEY).isNotNull() & F.col("TYPE1").isNotNull()).distinct()

    def hits(attack_type: str) -> Column:
        value = _multiplier(attack_type)
        return F.struct(
            F.lit(attack_type.lower()).alias("attack_type"),
            F.count(value).alias("entries"),
            F.avg(value).alias("mean_multiplier"),
            F.count_if(value > 1).alias("weak_entries"),
            F.count_if(value == 0).alias("immune_entries"),
        )

    by_type = rows.groupBy(primary_type().alias("defending_type")).agg(F.array(*map(hits, WEAKNESS_TYPES)).alias("hits"))
    return by_type.select("defending_type", F.inline("hits"))


def best_counters(battle: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest entries whose primary type each entry is weak against: ID, place, counter_id, multiplier, base_stats.

    Stronger is a higher multiplier, then higher total stats, then a smaller ID. Equal rows count once, and IDs
    with different rows are left out. Entries with an unknown type or stat hit nobody but can be hit.

    The multiplier depends on the attacker's type alone, so nobody outside the k + 1 strongest of a type can be
    among an entry's k best (one place is for the entry itself). Only these few go to all tasks, and no pairs of
    entries are made.
    """
    entries, _ = one_row_per_key(battle, KEY)
    types = [t.lower() for t in WEAKNESS_TYPES]
    attackers = entries.select(KEY, primary_type().alias("type"), row_sum(STAT_COLUMNS).alias("base_stats"))
    attackers = attackers.filter(F.col("type").isin(types) & F.col("base_stats").isNotNull())
    strongest = Window.partitionBy("type").orderBy(F.desc("base_stats"), KEY)
    attackers = attackers.withColumn("place", F.row_number().over(strongest)).filter(F.col("place") <= k + 1)
    by_type = attackers.groupBy("type").agg(F.collect_list(F.struct((-F.col("base_stats")).alias("less"), F.col(KEY).alias("id"))).alias("best"))
    by_type = by_type.agg(F.map_from_entries(F.collect_list(F.struct("type", "best"))).alias("best_of"))

    def hitting(attack_type: str) -> Column:
        value = _multiplier(attack_type)
        others = F.filter(F.col("best_of")[attack_type.lower()], lambda a: a["id"] != F.col(KEY))
        return F.when(value > 1, F.transform(others, lambda a: F.struct((-value).alias("milder"), a["less"].alias("less"), a["id"].alias("id"))))

    hit = F.flatten(F.array_compact(F.array(*map(hitting, WEAKNESS_TYPES))))
    found = entries.crossJoin(F.broadcast(by_type)).select(KEY, F.posexplode(F.slice(F.array_sort(hit), 1, k)).alias("at", "counter"))
    return found.select(
        KEY,
        (F.col("at") + 1).alias("place"),
        F.col("counter.id").alias("counter_id"),
        (-F.col("counter.milder")).alias("multiplier"),
        (-F.col("counter.less")).alias("base_stats"),
    )


def _battle(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_table(spark, table_path(source_dir, "creature_battle"), BATTLE_SCHEMA)


def run_type_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How hard each attacking type hits each primary type of a folder's catalog."""
    return type_effectiveness(_battle(spark, source_dir))


def run_best_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best opponents for each entry of a folder's catalog."""
    return best_counters(_battle(spark, source_dir))


# Reference SQL (DuckDB, over views named like the tables).

_HITS_SQL = " UNION ALL ".join(
    f"SELECT *, '{t.lower()}' AS attack_type, CASE WHEN isnan({t}_WEAKNESS) THEN NULL ELSE {t}_WEAKNESS END AS multiplier FROM entries" for t in WEAKNESS_TYPES
)

TYPE_EFFECTIVENESS_SQL = f"""
WITH entries AS (SELECT DISTINCT * FROM creature_battle WHERE ID IS NOT NULL AND TYPE1 IS NOT NULL), hits AS ({_HITS_SQL})
SELECT lower(trim(TYPE1, ' ')) AS defending_type, attack_type, count(multiplier) AS entries, avg(multiplier) AS mean_multiplier,
       count(*) FILTER (multiplier > 1) AS weak_entries, count(*) FILTER (multiplier = 0) AS immune_entries
FROM hits GROUP BY ALL
"""

BEST_COUNTERS_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM creature_battle WHERE ID IS NOT NULL),
entries AS (SELECT *, lower(trim(TYPE1, ' ')) AS type, HP + ATTACK + DEFENSE + SPATTACK + SPDEFENSE + SPEED AS base_stats
            FROM rows QUALIFY count(*) OVER (PARTITION BY ID) = 1),
hits AS ({_HITS_SQL})
SELECT h.ID, CAST(row_number() OVER strongest AS INTEGER) AS place, a.ID AS counter_id, h.multiplier, a.base_stats
FROM hits h JOIN entries a ON a.type = h.attack_type AND a.base_stats IS NOT NULL AND a.ID != h.ID
WHERE h.multiplier > 1
WINDOW strongest AS (PARTITION BY h.ID ORDER BY h.multiplier DESC, a.base_stats DESC, a.ID)
QUALIFY place <= 5
"""

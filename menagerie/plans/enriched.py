"""The enriched catalog: the DataFrame-style refresh of the creature catalog.

Steps: inner-join the base, battle and reproduction slices on ``ID``; rename four source
columns in place; keep one generation; derive per-row features; count rows sharing the primary
type; rank by 32-bit-height BMI with distinct ranks. Features are added as columns on the same
rows rather than split off and joined back, which would rescan the input once per feature.

Plan at scale: the three slices are shuffled once on ``ID`` (the generation filter reaches the
base scan); the kept rows are checkpointed once with a row id, because the type count and the
rank each read them again; the type counts are a map-side aggregate attached by a size-checked
broadcast; the rank is one range shuffle with a bounded table of piece offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.functions.features import ceil_div, ratio_to_square_f32, row_sum
from menagerie.operators.grouping import group_size
from menagerie.operators.ranking import approximate_ordinal_rank, ordinal_rank
from menagerie.operators.relational import filter_equals, rename_columns
from menagerie.operators.skew import skew_join
from menagerie.schemas import ENRICHED_COLUMNS, KEY, RENAMED_STATS, RENAMES
from menagerie.sources.checkpoint import ROW_ID, reliable_checkpoint
from menagerie.sources.tables import read_slices


def joined_catalog(base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """The three slices inner-joined on non-NULL ``ID``: one ``ID``, then all other columns.

    Hot IDs are split rather than sent to one task."""
    return skew_join([base, battle, repro], KEY)


def renamed_catalog(joined: DataFrame) -> DataFrame:
    """``TYPE1``, ``TYPE2``, ``SPATTACK``, ``SPDEFENSE`` renamed in place."""
    return rename_columns(joined, RENAMES)


def generation_catalog(renamed: DataFrame, generation: int = 1) -> DataFrame:
    """Rows of one generation; NULL and other generations drop out."""
    return filter_equals(renamed, {"GEN": generation})


def egg_hatch_time() -> F.Column:
    return ceil_div("EGG_STEPS", 100)


def bmi_float32() -> F.Column:
    return ratio_to_square_f32("WEIGHT_KILOGRAMS", "HEIGHT_METERS", on_zero="ieee")


def with_row_features(df: DataFrame) -> DataFrame:
    """Add BASE_STATS, EGG_HATCH_TIME and the 32-bit-height BMI: per-row, no shuffle."""
    return df.withColumns(
        {
            "BASE_STATS": row_sum(RENAMED_STATS),
            "EGG_HATCH_TIME": egg_hatch_time(),
            "BMI": bmi_float32(),
        }
    )


def with_scan_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a row id assigned right after the scan: stable across recomputation, because file
    splits and the row order inside them are fixed. Apply filters before, so they still reach
    the scan."""
    return df.withColumn(name, F.monotonically_increasing_id())


def kept_rows(
    base: DataFrame, battle: DataFrame, repro: DataFrame, generation: int | None = 1
) -> DataFrame:
    """The renamed catalog rows of one generation (``None``: every non-NULL generation), each
    with a unique, stable ``ROW_ID`` made of the ids of the three slice rows it joins.

    The generation filter is applied to the base slice before the join (the same rows as
    filtering after it, since GEN is a base column), so it reaches the base scan.
    """
    gen = F.col("GEN")
    kept_base = base.filter(gen.isNotNull() if generation is None else gen == F.lit(generation))
    return renamed_catalog(_joined_with_ids(kept_base, battle, repro))


def _joined_with_ids(base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """The slice join with a stable ``ROW_ID``; hot IDs are split rather than sent to one task."""
    parts = [
        with_scan_ids(frame.filter(F.col(KEY).isNotNull()), f"__scan_{i}")
        for i, frame in enumerate([base, battle, repro])
    ]
    ids = [f"__scan_{i}" for i in range(3)]
    return skew_join(parts, KEY).withColumn(ROW_ID, F.struct(*ids)).drop(*ids)


def enrich(kept: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the five features to kept rows that carry a stable ``ROW_ID``.

    The rank runs first: its stored range cut holds every kept row with its row features, and
    the type counts (a map-side aggregate attached by a size-checked broadcast) read that copy
    instead of recomputing the join.
    """
    parts = list(partition_by)
    feats = with_row_features(kept)
    ranked = ordinal_rank(feats, "BMI", KEY, "BMI_RANK", partition_by=parts, row_id=ROW_ID)
    counted = group_size(ranked, [*parts, "TYPE_1"], "TYPE_COUNT", row_id=ROW_ID)
    return counted.select(*ENRICHED_COLUMNS)


def enriched_catalog(
    base: DataFrame, battle: DataFrame, repro: DataFrame, generation: int = 1
) -> DataFrame:
    """The 47-column enriched catalog of one generation."""
    return enrich(kept_rows(base, battle, repro, generation))


def enriched_catalog_every_generation(
    base: DataFrame, battle: DataFrame, repro: DataFrame
) -> DataFrame:
    """The enriched catalog of every non-NULL generation at once.

    Type counts and BMI ranks are computed within each generation, so the generation-1 rows
    equal :func:`enriched_catalog`. One plan serves all generations: the ranks are range-
    partitioned on (GEN, BMI, ID), so a large generation is split like any other run.
    """
    return enrich(kept_rows(base, battle, repro, None), partition_by=["GEN"])


def type_count_table(kept: DataFrame) -> DataFrame:
    """ID and TYPE_COUNT for each kept row."""
    return type_group_sizes(kept).select(KEY, "TYPE_COUNT")


def base_stats_table(kept: DataFrame) -> DataFrame:
    return kept.select(KEY, row_sum(RENAMED_STATS).alias("BASE_STATS"))


def egg_hatch_time_table(kept: DataFrame) -> DataFrame:
    return kept.select(KEY, egg_hatch_time().alias("EGG_HATCH_TIME"))


def bmi_float32_table(kept: DataFrame) -> DataFrame:
    return kept.select(KEY, bmi_float32().alias("BMI"))


def ranked_bmi_table(bmi_table: DataFrame, row_id: str | None = None) -> DataFrame:
    """ID, BMI and the ordinal BMI_RANK (highest first, ties by ID, NULL BMI unranked)."""
    ranked = ordinal_rank(bmi_table, "BMI", KEY, "BMI_RANK", row_id=row_id)
    return ranked.select(KEY, "BMI", "BMI_RANK")


def catalog_bmi_ordinal_rank(joined: DataFrame, row_id: str | None = None) -> DataFrame:
    """Ordinal 32-bit-height BMI rank over every joined row of all generations."""
    bmi = joined.select(KEY, "GEN", bmi_float32().alias("BMI"), *([row_id] if row_id else []))
    ranked = ordinal_rank(bmi, "BMI", KEY, "BMI_RANK", row_id=row_id)
    return ranked.select(KEY, "GEN", "BMI", "BMI_RANK")


def type_group_sizes(renamed: DataFrame) -> DataFrame:
    """ID, TYPE_1 and TYPE_COUNT over every renamed row of all generations."""
    # Counted and attached from one stored copy, so that the join runs once.
    types = reliable_checkpoint(renamed.select(KEY, "TYPE_1"))
    return group_size(types, "TYPE_1", "TYPE_COUNT").select(KEY, "TYPE_1", "TYPE_COUNT")


# Jobs over a folder of catalog tables (one ``<name>.parquet`` per table).


def _kept(spark: SparkSession, source_dir: str, generation: int = 1) -> DataFrame:
    return generation_catalog(renamed_catalog(joined_catalog(*read_slices(spark, source_dir))), generation)


def run_joined_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three slices of a folder joined on ID, all generations."""
    return joined_catalog(*read_slices(spark, source_dir))


def run_renamed_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined catalog with the four awkward names replaced in place."""
    return renamed_catalog(joined_catalog(*read_slices(spark, source_dir)))


def run_generation_one_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The renamed catalog's generation-1 rows."""
    return _kept(spark, source_dir)


def run_type_count_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ID and TYPE_COUNT for each generation-1 row."""
    return type_count_table(_kept(spark, source_dir))


def run_base_stats_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ID and BASE_STATS for each generation-1 row."""
    return base_stats_table(_kept(spark, source_dir))


def run_egg_hatch_time_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ID and EGG_HATCH_TIME for each generation-1 row."""
    return egg_hatch_time_table(_kept(spark, source_dir))


def run_bmi_float32_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ID and the 32-bit-height BMI for each generation-1 row."""
    return bmi_float32_table(_kept(spark, source_dir))


def run_ranked_bmi_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """ID, BMI and the exact ordinal BMI rank of the generation-1 rows."""
    kept = kept_rows(*read_slices(spark, source_dir))
    return ranked_bmi_table(kept.select(KEY, bmi_float32().alias("BMI"), ROW_ID), row_id=ROW_ID)


def run_enriched_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 47-column enriched generation-1 catalog of a folder's slices."""
    return enriched_catalog(*read_slices(spark, source_dir))


def run_enriched_catalog_every_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched catalog of every generation, ranked within each."""
    return enriched_catalog_every_generation(*read_slices(spark, source_dir))


def run_catalog_bmi_ordinal_rank_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal 32-bit BMI rank over every joined row of all generations."""
    base, battle, repro = read_slices(spark, source_dir)
    return catalog_bmi_ordinal_rank(_all_rows(base, battle, repro), row_id=ROW_ID)


def _all_rows(base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """Every joined row of all generations (NULL GEN included) with a stable ``ROW_ID``."""
    return _joined_with_ids(base, battle, repro)


def run_type_group_sizes_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-type group sizes over every renamed row of all generations."""
    return type_group_sizes(renamed_catalog(joined_catalog(*read_slices(spark, source_dir))))


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

JOINED_CATALOG_SQL = """
SELECT b.*, t.* EXCLUDE (ID), r.* EXCLUDE (ID)
FROM creature_base b
JOIN creature_battle t ON b.ID = t.ID
JOIN creature_repro r ON b.ID = r.ID
"""

RENAMED_CATALOG_SQL = f"""
SELECT * RENAME (TYPE1 AS TYPE_1, TYPE2 AS TYPE_2, SPATTACK AS SP_ATTACK, SPDEFENSE AS SP_DEFENSE)
FROM ({JOINED_CATALOG_SQL})
"""

GENERATION_ONE_CATALOG_SQL = f"SELECT * FROM ({RENAMED_CATALOG_SQL}) WHERE GEN = 1"

_FEATURES_SQL = """
SELECT *,
  CAST(HP AS BIGINT) + ATTACK + DEFENSE + SP_ATTACK + SP_DEFENSE + SPEED AS BASE_STATS,
  CAST(CEIL(EGG_STEPS / 100) AS BIGINT) AS EGG_HATCH_TIME,
  CASE
    WHEN WEIGHT_KILOGRAMS IS NULL OR HEIGHT_METERS IS NULL THEN NULL
    WHEN CAST(CAST(HEIGHT_METERS AS FLOAT) * CAST(HEIGHT_METERS AS FLOAT) AS DOUBLE) = 0
      THEN WEIGHT_KILOGRAMS * CAST('inf' AS DOUBLE)
    ELSE WEIGHT_KILOGRAMS / CAST(CAST(HEIGHT_METERS AS FLOAT) * CAST(HEIGHT_METERS AS FLOAT) AS DOUBLE)
  END AS BMI
FROM ({kept})
"""

TYPE_COUNT_TABLE_SQL = f"""
SELECT ID, COUNT(*) OVER (PARTITION BY TYPE_1) AS TYPE_COUNT FROM ({GENERATION_ONE_CATALOG_SQL})
"""

BASE_STATS_TABLE_SQL = f"""
SELECT ID, BASE_STATS FROM ({_FEATURES_SQL.format(kept=GENERATION_ONE_CATALOG_SQL)})
"""

EGG_HATCH_TIME_TABLE_SQL = f"""
SELECT ID, EGG_HATCH_TIME FROM ({_FEATURES_SQL.format(kept=GENERATION_ONE_CATALOG_SQL)})
"""

BMI_FLOAT32_TABLE_SQL = f"""
SELECT ID, BMI FROM ({_FEATURES_SQL.format(kept=GENERATION_ONE_CATALOG_SQL)})
"""

RANKED_BMI_TABLE_SQL = f"""
SELECT ID, BMI,
  CASE WHEN BMI IS NULL THEN NULL
       ELSE ROW_NUMBER() OVER (PARTITION BY BMI IS NULL ORDER BY BMI DESC, ID) END AS BMI_RANK
FROM ({BMI_FLOAT32_TABLE_SQL})
"""

_ENRICHED_SQL = """
SELECT * EXCLUDE (BASE_STATS, EGG_HATCH_TIME, BMI),
  COUNT(*) OVER (PARTITION BY {parts}TYPE_1) AS TYPE_COUNT,
  BASE_STATS, EGG_HATCH_TIME, BMI,
  CASE WHEN BMI IS NULL THEN NULL
       ELSE ROW_NUMBER() OVER (PARTITION BY {parts}BMI IS NULL ORDER BY BMI DESC, ID) END AS BMI_RANK
FROM ({features})
"""

ENRICHED_CATALOG_SQL = _ENRICHED_SQL.format(
    parts="", features=_FEATURES_SQL.format(kept=GENERATION_ONE_CATALOG_SQL)
)

ENRICHED_CATALOG_EVERY_GENERATION_SQL = _ENRICHED_SQL.format(
    parts="GEN, ",
    features=_FEATURES_SQL.format(kept=f"SELECT * FROM ({RENAMED_CATALOG_SQL}) WHERE GEN IS NOT NULL"),
)

CATALOG_BMI_ORDINAL_RANK_ALL_SQL = f"""
SELECT ID, GEN, BMI,
  CASE WHEN BMI IS NULL THEN NULL
       ELSE ROW_NUMBER() OVER (PARTITION BY BMI IS NULL ORDER BY BMI DESC, ID) END AS BMI_RANK
FROM ({_FEATURES_SQL.format(kept=RENAMED_CATALOG_SQL)})
"""

TYPE_GROUP_SIZES_ALL_SQL = f"""
SELECT ID, TYPE_1, COUNT(*) OVER (PARTITION BY TYPE_1) AS TYPE_COUNT FROM ({RENAMED_CATALOG_SQL})
"""


def ranked_bmi_approx(
    bmi_table: DataFrame, rel_error: float = 0.001, row_id: str | None = None
) -> DataFrame:
    """ID, BMI and an ordinal BMI_RANK within ``rel_error * m + 1`` of the exact rank."""
    ranked = approximate_ordinal_rank(
        bmi_table, "BMI", KEY, "BMI_RANK", rel_error=rel_error, row_id=row_id
    )
    return ranked.select(KEY, "BMI", "BMI_RANK")


def run_ranked_bmi_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate ordinal BMI rank of the generation-1 rows (error at most 0.001*m + 1)."""
    kept = kept_rows(*read_slices(spark, source_dir))
    return ranked_bmi_approx(kept.select(KEY, bmi_float32().alias("BMI"), ROW_ID), row_id=ROW_ID)

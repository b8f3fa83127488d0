"""Reconcile the two refresh jobs' BMI ranks.

The enriched catalog ranks a 32-bit-height BMI with distinct ranks; the mart ranks the
double-precision BMI with shared ranks. For every ID on exactly one row, this lists the IDs
whose two ranks differ (a NULL rank differs from any number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.plans.enriched import ENRICHED_CATALOG_SQL, enriched_catalog
from menagerie.plans.mart import CATALOG_MART_SQL, catalog_mart
from menagerie.schemas import KEY
from menagerie.sources.tables import read_slices


def rank_reconciliation(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    e = enriched.select(KEY, F.col("BMI").alias("BMI_F32"), F.col("BMI_RANK").alias("RANK_ORDINAL"))
    m = mart.select(KEY, F.col("BMI").alias("BMI_F64"), F.col("BMI_RANK").alias("RANK_COMPETITION"))
    single = e.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n")).filter("__n = 1").select(KEY)
    both = e.join(single, KEY, "left_semi").join(m, KEY)
    return both.filter(~F.col("RANK_ORDINAL").eqNullSafe(F.col("RANK_COMPETITION"))).select(
        KEY, "BMI_F32", "RANK_ORDINAL", "BMI_F64", "RANK_COMPETITION"
    )


def run_rank_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    base, battle, repro = read_slices(spark, source_dir)
    return rank_reconciliation(
        enriched_catalog(base, battle, repro), catalog_mart(spark, base, battle, repro)
    )


RANK_RECONCILIATION_SQL = f"""
WITH e AS ({ENRICHED_CATALOG_SQL}), m AS ({CATALOG_MART_SQL}),
single AS (SELECT ID FROM e GROUP BY ID HAVING COUNT(*) = 1)
SELECT e.ID, e.BMI AS BMI_F32, e.BMI_RANK AS RANK_ORDINAL, m.BMI AS BMI_F64, m.BMI_RANK AS RANK_COMPETITION
FROM e JOIN single s ON e.ID = s.ID JOIN m ON m.ID = e.ID
WHERE e.BMI_RANK IS DISTINCT FROM m.BMI_RANK
"""

"""Every job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

import pytest

from menagerie.plans import battle, checks, enriched, mart, orders, reconcile, records, refresh
from menagerie.streaming import refresh as streaming
from tests.helpers import assert_same, assert_same_up_to_tied_ranks, duck

CASES = [
    ("joined_catalog", enriched.run_joined_catalog, enriched.JOINED_CATALOG_SQL),
    ("renamed_catalog", enriched.run_renamed_catalog, enriched.RENAMED_CATALOG_SQL),
    ("generation_one_catalog", enriched.run_generation_one_catalog, enriched.GENERATION_ONE_CATALOG_SQL),
    ("type_count_table", enriched.run_type_count_table, enriched.TYPE_COUNT_TABLE_SQL),
    ("base_stats_table", enriched.run_base_stats_table, enriched.BASE_STATS_TABLE_SQL),
    ("egg_hatch_time_table", enriched.run_egg_hatch_time_table, enriched.EGG_HATCH_TIME_TABLE_SQL),
    ("bmi_float32_table", enriched.run_bmi_float32_table, enriched.BMI_FLOAT32_TABLE_SQL),
    ("ranked_bmi_table", enriched.run_ranked_bmi_table, enriched.RANKED_BMI_TABLE_SQL),
    ("enriched_catalog", enriched.run_enriched_catalog, enriched.ENRICHED_CATALOG_SQL),
    (
        "enriched_catalog_every_generation",
        enriched.run_enriched_catalog_every_generation,
        enriched.ENRICHED_CATALOG_EVERY_GENERATION_SQL,
    ),
    ("catalog_bmi_ordinal_rank_all", enriched.run_catalog_bmi_ordinal_rank_all, enriched.CATALOG_BMI_ORDINAL_RANK_ALL_SQL),
    ("type_group_sizes_all", enriched.run_type_group_sizes_all, enriched.TYPE_GROUP_SIZES_ALL_SQL),
    ("staged_base", mart.run_staged_base, mart.STAGED_BASE_SQL),
    ("staged_battle", mart.run_staged_battle, mart.STAGED_BATTLE_SQL),
    ("staged_repro", mart.run_staged_repro, mart.STAGED_REPRO_SQL),
    ("joined_catalog_sql", mart.run_joined_catalog_sql, mart.JOINED_CATALOG_SQL_SQL),
    ("generation_one_mart_source", mart.run_generation_one_mart_source, mart.GENERATION_ONE_MART_SOURCE_SQL),
    ("mart_bmi_table", mart.run_mart_bmi_table, mart.MART_BMI_TABLE_SQL),
    ("mart_bmi_rank", mart.run_mart_bmi_rank, mart.MART_BMI_RANK_SQL),
    ("catalog_mart", mart.run_catalog_mart, mart.CATALOG_MART_SQL),
    ("catalog_mart_every_generation", mart.run_catalog_mart_every_generation, mart.CATALOG_MART_EVERY_GENERATION_SQL),
    (
        "catalog_bmi_competition_rank_all",
        mart.run_catalog_bmi_competition_rank_all,
        mart.CATALOG_BMI_COMPETITION_RANK_ALL_SQL,
    ),
    ("key_integrity_report", checks.run_key_integrity_report, checks.KEY_INTEGRITY_REPORT_SQL),
    ("duplicate_id_rows", checks.run_duplicate_id_rows, checks.DUPLICATE_ID_ROWS_SQL),
    ("unmatched_ids", checks.run_unmatched_ids, checks.UNMATCHED_IDS_SQL),
    ("built_row_counts", checks.run_built_row_counts, checks.BUILT_ROW_COUNTS_SQL),
    ("schema_drift_check", checks.run_schema_drift_check, checks.SCHEMA_DRIFT_CHECK_SQL),
    ("schema_change_timeline", checks.run_schema_change_timeline, checks.SCHEMA_CHANGE_TIMELINE_SQL),
    ("orders_price_ordinal_rank", orders.run_orders_price_ordinal_rank, orders.ORDERS_PRICE_ORDINAL_RANK_SQL),
    (
        "orders_price_competition_rank",
        orders.run_orders_price_competition_rank,
        orders.ORDERS_PRICE_COMPETITION_RANK_SQL,
    ),
    ("orders_status_group_size", orders.run_orders_status_group_size, orders.ORDERS_STATUS_GROUP_SIZE_SQL),
    ("rank_reconciliation", reconcile.run_rank_reconciliation, reconcile.RANK_RECONCILIATION_SQL),
    ("checkpoint_roundtrip", refresh.run_checkpoint_roundtrip, refresh.CHECKPOINT_ROUNDTRIP_SQL),
    ("raw_bootstrap_split", refresh.run_raw_bootstrap_split, refresh.RAW_BOOTSTRAP_SPLIT_SQL),
    ("release_refresh", refresh.run_release_refresh, refresh.RELEASE_REFRESH_SQL),
    ("hourly_catalog_refresh", refresh.run_hourly_catalog_refresh, refresh.HOURLY_CATALOG_REFRESH_SQL),
    ("csv_publish_roundtrip", refresh.run_csv_publish_roundtrip, refresh.CSV_PUBLISH_ROUNDTRIP_SQL),
    ("refresh_run_log", records.run_refresh_run_log, records.REFRESH_RUN_LOG_SQL),
    ("type_effectiveness", battle.run_type_effectiveness, battle.TYPE_EFFECTIVENESS_SQL),
    ("best_counters", battle.run_best_counters, battle.BEST_COUNTERS_SQL),
    ("catalog_refresh_streaming", streaming.run_catalog_refresh_streaming, enriched.ENRICHED_CATALOG_SQL),
]


ORDINAL_TIES = {
    "release_refresh": ["BMI", "ID"],
    "hourly_catalog_refresh": ["BMI", "ID"],
    "csv_publish_roundtrip": ["BMI", "ID"],
    "catalog_refresh_streaming": ["BMI", "ID"],
    "ranked_bmi_table": ["BMI", "ID"],
    "enriched_catalog": ["BMI", "ID"],
    "enriched_catalog_every_generation": ["GEN", "BMI", "ID"],
    "catalog_bmi_ordinal_rank_all": ["BMI", "ID"],
}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    source_dir = request.getfixturevalue(folder)
    result = job(spark, source_dir)
    if name in ORDINAL_TIES:
        # Rows equal in BMI and ID (and generation) may take each other's ordinal ranks.
        assert_same_up_to_tied_ranks(result, duck(source_dir), sql, "BMI_RANK", ORDINAL_TIES[name])
    else:
        assert_same(result, duck(source_dir), sql)

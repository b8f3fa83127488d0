"""Plan properties: filters reach the scans, columns are pruned, no Python in the plans."""

from menagerie.plans import enriched, orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_filter_reaches_base_scan(spark, sf0001):
    plan = _plan(enriched.run_generation_one_catalog(spark, sf0001))
    assert "PushedFilters: [IsNotNull(GEN), EqualTo(GEN,1)" in plan or "EqualTo(GEN,1)" in plan
    assert "IsNotNull(ID)" in plan


def test_feature_tables_read_only_needed_columns(spark, sf0001):
    plan = _plan(enriched.run_base_stats_table(spark, sf0001))
    battle_scan = [line for line in plan.splitlines() if "creature_battle" in line][0]
    assert "ABILITIES" not in battle_scan and "FAIRY_WEAKNESS" not in battle_scan


def test_group_size_has_no_python_and_no_window_shuffle(spark, sf0001):
    plan = _plan(orders.run_orders_status_group_size(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan and "Python" not in plan


def test_mart_bmi_rank_comes_in_id_order(spark, odd_dir):
    from menagerie.plans import mart

    ids = [r.ID for r in mart.run_mart_bmi_rank(spark, odd_dir).collect()]
    assert ids == sorted(ids)


def test_ranks_do_not_depend_on_partition_count(spark, sf0001):
    from tests.helpers import spark_rows

    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(spark_rows(enriched.run_catalog_bmi_ordinal_rank_all(spark, sf0001)))
            results.append(spark_rows(orders.run_orders_price_competition_rank(spark, sf0001)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2] and results[1] == results[3]


def test_schema_snapshot_job_appends_once(spark, sf0001):
    from menagerie.plans import checks
    from menagerie.schemas import ENRICHED_COLUMNS, MART_COLUMNS

    rows = checks.run_schema_snapshot(spark, sf0001, run_id=7).collect()
    assert len(rows) == len(ENRICHED_COLUMNS) + len(MART_COLUMNS)
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.position, r.column_name))
    assert [c for _, c in sorted(by_table["catalog_enriched"])] == ENRICHED_COLUMNS
    assert [c for _, c in sorted(by_table["catalog_mart"])] == MART_COLUMNS
    assert {r.run_id for r in rows} == {7}


def test_mart_views_push_filter_and_prune_columns(spark, sf0001):
    from menagerie.plans import mart
    from menagerie.sources.tables import read_slices

    layers = mart.build_mart_features(spark, *read_slices(spark, sf0001))
    plan = _plan(layers.frames["features"])
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    base_scan = [s for s in scans if "creature_base" in s][0]
    battle_scan = [s for s in scans if "creature_battle" in s][0]
    assert "EqualTo(GEN,1)" in base_scan
    assert "DARK_WEAKNESS" not in battle_scan and "STEEL_WEAKNESS" not in battle_scan


def test_hourly_refresh_drift_matches_drift_check(spark, odd_dir):
    from menagerie.plans import checks
    from menagerie.plans.refresh import hourly_refresh
    from menagerie.sources.sinks import fresh_namespace
    from menagerie.sources.tables import read_slices, scan_table, table_path

    prior = scan_table(spark, table_path(odd_dir, "column_history"))
    result = hourly_refresh(spark, *read_slices(spark, odd_dir), fresh_namespace(spark, "t_drift"), prior_history=prior)
    expected = checks.run_schema_drift_check(spark, odd_dir).filter("table_name = 'catalog_enriched'")
    assert {tuple(r) for r in result.drift.collect()} == {tuple(r) for r in expected.collect()}
    last = prior.agg({"run_id": "max"}).first()[0]
    assert result.run_id == last + 1

"""Both jobs on a small hand-computed catalog: NULL groups, NULL stats, zeros, ties, gaps."""

from menagerie.plans.enriched import enriched_catalog
from menagerie.plans.mart import catalog_mart, publish_mart, build_mart
from menagerie.schemas import BASE_SCHEMA, BATTLE_SCHEMA, ENRICHED_COLUMNS, MART_COLUMNS, REPRO_SCHEMA
from menagerie.sources.sinks import fresh_namespace, qualified

# Made-up entries for the test: (ID, GEN, TYPE1, HEIGHT_METERS, WEIGHT_KILOGRAMS, HP, EGG_STEPS).
ENTRIES = [
    (1, 1, "A", 1.0, 20.0, 50, 5120),
    (2, 1, "A", 2.0, 80.0, 60, 5100),
    (3, 1, "B", 0.5, 10.0, None, 1),
    (4, 1, None, None, 5.0, 10, None),
    (5, 1, None, 4.0, 16.0, 0, 0),
    (6, 2, "A", 1.0, 99.0, 10, 100),
    (7, None, "A", 1.0, 99.0, 10, 100),
    (8, 1, "A", 1.0, 99.0, 10, None),
]

# ID: (TYPE_COUNT, BASE_STATS, EGG_HATCH_TIME, BMI, ordinal rank, competition rank)
EXPECTED = {
    1: (2, 100, 52, 20.0, 2, 3),
    2: (2, 110, 51, 20.0, 3, 3),
    3: (1, None, 1, 40.0, 1, 2),
    4: (2, 60, None, None, None, 1),
    5: (2, 50, 0, 1.0, 4, 5),
}


def _slices(spark, entries):
    base = [(i, f"e{i}", 1.0, h, 1.0, w, "c", "[]", g, False, False) for i, g, _, h, w, _, _ in entries]
    battle = [(i, t, None, "[]", hp, 10, 10, 10, 10, 10, *([1.0] * 18)) for i, _, t, _, _, hp, _ in entries]
    repro = [(i, 45, 50.0, s, 20) for i, _, _, _, _, _, s in entries if i != 8]
    return (
        spark.createDataFrame(base, BASE_SCHEMA),
        spark.createDataFrame(battle, BATTLE_SCHEMA),
        spark.createDataFrame(repro, REPRO_SCHEMA),
    )


def test_enriched_catalog_edge_rows(spark):
    out = enriched_catalog(*_slices(spark, ENTRIES))
    assert out.columns == ENRICHED_COLUMNS
    got = {r.ID: (r.TYPE_COUNT, r.BASE_STATS, r.EGG_HATCH_TIME, r.BMI, r.BMI_RANK) for r in out.collect()}
    assert got == {k: v[:5] for k, v in EXPECTED.items()}


def test_catalog_mart_edge_rows(spark):
    out = catalog_mart(spark, *_slices(spark, ENTRIES))
    assert out.columns == MART_COLUMNS
    got = {r.ID: (r.BASE_STATS, r.EGG_HATCH_TIME, r.BMI, r.BMI_RANK) for r in out.collect()}
    assert got == {k: (v[1], v[2], v[3], v[5]) for k, v in EXPECTED.items()}


def test_no_kept_rows_gives_empty_tables_with_full_schema(spark):
    none_kept = [(i, 3, t, h, w, hp, s) for i, _, t, h, w, hp, s in ENTRIES]
    slices = _slices(spark, none_kept)
    assert enriched_catalog(*slices).count() == 0
    ns = fresh_namespace(spark, "t_empty")
    published = publish_mart(spark, build_mart(spark, *slices), ns)
    assert published.count() == 0 and published.columns == MART_COLUMNS
    assert spark.table(qualified(ns, "built_row_counts")).first().row_count == 0


def test_mart_zero_height_fails_and_publishes_nothing(spark):
    import pytest

    zero = ENTRIES + [(9, 1, "A", 0.0, 5.0, 10, 100)]
    ns = fresh_namespace(spark, "t_zero")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_mart(spark, build_mart(spark, *_slices(spark, zero)), ns)
    assert not spark.catalog.tableExists(f"{ns}.catalog_mart")


def test_sink_schema_maps_every_column_and_creates_an_empty_target(spark, sf0001):
    from menagerie.plans.checks import run_sink_schema
    from menagerie.schemas import ENRICHED_COLUMNS, ENRICHED_TABLE

    earlier = {d.name for d in spark.catalog.listDatabases()}
    assert run_sink_schema(spark, sf0001).count() == len(ENRICHED_COLUMNS) == 47
    (made,) = {d.name for d in spark.catalog.listDatabases()} - earlier
    (target,) = [t.name for t in spark.catalog.listTables(made) if t.name.startswith(ENRICHED_TABLE)]
    assert spark.table(f"{made}.{target}").columns == ENRICHED_COLUMNS
    assert spark.table(f"{made}.{target}").isEmpty()


def test_schema_snapshot_holds_both_outputs(spark, sf0001):
    from menagerie.plans.checks import run_schema_snapshot

    assert run_schema_snapshot(spark, sf0001).count() == 91

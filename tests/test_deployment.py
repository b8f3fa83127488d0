"""The mart deployed to an environment, as another session reads it."""

import pytest
from pyspark.sql import functions as F

from menagerie.plans.deployment import LAYERS, deploy_mart, layer_report
from menagerie.plans.mart import run_catalog_mart
from menagerie.schemas import SLICE_SCHEMAS
from menagerie.sources.sinks import fresh_namespace, publish_table, qualified
from menagerie.sources.tables import read_slices


@pytest.fixture(scope="module")
def sources(spark, sf0001):
    """Two environments: 'small' lacks the rows with an even ID."""
    found = {name: fresh_namespace(spark, f"{name}_sources") for name in ("full", "small")}
    for name, rows in zip(SLICE_SCHEMAS, read_slices(spark, sf0001)):
        publish_table(rows, found["full"], name)
        publish_table(rows.filter("ID % 2 = 1"), found["small"], name)
    return found


def test_layers_outlive_the_session_that_made_them(spark, sources, sf0001):
    ns, reader = fresh_namespace(spark, "t_deploy"), spark.newSession()
    deploy_mart(spark, "full", sources, ns)
    report = {r.layer: r for r in layer_report(reader, "full", ns).collect()}
    assert list(report) == LAYERS and {r.environment for r in report.values()} == {"full"}
    assert [r.column_count for r in report.values()] == [11, 26, 5, 40, 40, 40, 2, 3, 2, 2, 44]
    assert [name for name, r in report.items() if r.kind == "table"] == ["mart"]
    expected = sorted(map(repr, run_catalog_mart(spark, sf0001).collect()))
    assert sorted(map(repr, reader.table(qualified(ns, "mart")).collect())) == expected
    ranks = reader.table(qualified(ns, "bmi_rank"))
    assert ranks.count() == len(expected) == report["filter"].row_count

    deploy_mart(spark, "small", sources, ns)  # the same namespace, now from other sources
    assert spark.table(qualified(ns, "mart")).filter("ID % 2 = 0").count() == 0
    assert spark.newSession().table(qualified(ns, "base")).filter("ID % 2 = 0").count() == 0


def test_a_failed_deployment_leaves_the_old_mart(spark, sources, sf0001):
    ns = fresh_namespace(spark, "t_flat")
    before = deploy_mart(spark, "full", sources, ns).count()
    flat = {"flat": fresh_namespace(spark, "flat_sources")}
    for name, rows in zip(SLICE_SCHEMAS, read_slices(spark, sf0001)):
        publish_table(rows.withColumn("HEIGHT_METERS", F.lit(0.0)) if name == "creature_base" else rows, flat["flat"], name)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        deploy_mart(spark, "flat", flat, ns)
    assert spark.table(qualified(ns, "mart")).count() == before


def test_unknown_environments_and_missing_sources_are_errors(spark, sources):
    with pytest.raises(ValueError, match="'staging'"):
        deploy_mart(spark, "staging", sources, "nowhere")
    with pytest.raises(Exception, match="creature_base"):
        deploy_mart(spark, "empty", {"empty": fresh_namespace(spark, "empty")}, "nowhere")

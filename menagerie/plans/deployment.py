"""The catalog mart deployed to an environment: lasting views over that environment's own sources.

Each environment, such as ``dev`` or ``prod``, has a namespace with its three slice tables, and the mart's
layers are published in a namespace of their own. Ten layers are views of the catalog that every session can
read; each reads the layers below it, so they follow the sources. The mart itself is a table that every
deployment replaces whole. The BMI rank reads the mart, because a rank over all rows needs the distributed
sort that the deployment runs, and would put every row into one task if the view computed it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.operators.names import quoted
from menagerie.plans.mart import FEATURES_MODEL, FILTER_MODEL, RENAME_MODEL, STAGE_MODEL, with_bmi_rank
from menagerie.schemas import BASE_COLUMNS, KEY, MART_BATTLE_COLUMNS, MART_COLUMNS, RENAMES, REPRO_COLUMNS, SLICE_SCHEMAS
from menagerie.session import run_storage
from menagerie.sources.sinks import ensure_namespace, point_table, qualified, write_version
from menagerie.sources.tables import scan_source
from menagerie.sources.versions import remove_old_versions

STAGED = {"base": BASE_COLUMNS, "battle": MART_BATTLE_COLUMNS, "repro": REPRO_COLUMNS}

JOIN_MODEL = """
SELECT base.*, {battle_columns}, {repro_columns}
FROM {base} AS base
JOIN {battle} AS battle ON base.ID = battle.ID
JOIN {repro} AS repro ON base.ID = repro.ID
"""

#: Each row's own values, from the rows with all features.
FEATURE_LAYERS = {"bmi": "BMI", "egg_hatch_time": "EGG_HATCH_TIME", "stats": "BASE_STATS"}

LAYERS = [*STAGED, "join", "rename", "filter", "bmi", "bmi_rank", "egg_hatch_time", "stats", "mart"]


def _columns(names: list[str], table: str = "") -> str:
    return ", ".join(table + quoted(name) for name in names)


def layer_views(environment_sources: str, namespace: str, generation: int = 1) -> dict[str, str]:
    """The SQL of every view but the rank's, in the order in which they can be created."""
    layer = {name: qualified(namespace, name) for name in LAYERS}
    sources = [qualified(environment_sources, table) for table in SLICE_SCHEMAS]
    views = {name: STAGE_MODEL.format(columns=_columns([KEY, *columns]), source=source) for (name, columns), source in zip(STAGED.items(), sources)}
    views["join"] = JOIN_MODEL.format(battle_columns=_columns(MART_BATTLE_COLUMNS, "battle."), repro_columns=_columns(REPRO_COLUMNS, "repro."), **layer)
    columns = [KEY, *BASE_COLUMNS, *MART_BATTLE_COLUMNS, *REPRO_COLUMNS]
    renamed = ", ".join(f"{quoted(c)} AS {quoted(RENAMES.get(c, c))}" for c in columns)
    views["rename"] = RENAME_MODEL.format(columns=renamed, joined=layer["join"])
    views["filter"] = FILTER_MODEL.format(renamed=layer["rename"], condition=f"GEN = {int(generation)}")
    features = FEATURES_MODEL.format(filtered=layer["filter"])
    return views | {name: f"SELECT {KEY}, {column} FROM ({features})" for name, column in FEATURE_LAYERS.items()}


def deploy_mart(spark: SparkSession, environment: str, sources: Mapping[str, str], namespace: str, *, generation: int = 1, keep: int = 2) -> DataFrame:
    """Publish all layers of the mart in ``namespace`` from the sources of ``environment``; return the mart table.

    ``sources`` names the namespace that holds creature_base, creature_battle and creature_repro in each
    environment; an environment without one, or a missing source table, is an error before anything changes.
    A kept row with height 0 makes the deployment fail and leaves the old mart. The ``keep`` newest versions of
    the mart stay on disk for sessions that still read them.
    """
    if environment not in sources:
        raise ValueError(f"no sources are known for environment {environment!r}, only for {', '.join(sorted(sources))}")
    for table in SLICE_SCHEMAS:
        scan_source(spark, sources[environment], table)
    ensure_namespace(spark, namespace)
    for name, sql in layer_views(sources[environment], namespace, generation).items():
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {sql}")
    with run_storage(spark, "deployment"):
        features = spark.sql(FEATURES_MODEL.format(filtered=qualified(namespace, "filter")))
        version = write_version(with_bmi_rank(features).select(*MART_COLUMNS), namespace, "mart")
    mart = point_table(spark, namespace, "mart", version)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, 'bmi_rank')} AS SELECT {KEY}, BMI, BMI_RANK FROM {qualified(namespace, 'mart')}")
    remove_old_versions(spark, namespace, "mart", keep)
    return mart


def layer_report(spark: SparkSession, environment: str, namespace: str) -> DataFrame:
    """One row per deployed layer as this session reads it: environment, layer, kind, column_count and row_count."""

    def row(layer: str) -> DataFrame:
        table, found = spark.table(qualified(namespace, layer)), spark.catalog.getTable(qualified(namespace, layer))
        kind = "view" if found.tableType == "VIEW" else "table"
        values = {"environment": F.lit(environment), "layer": F.lit(layer), "kind": F.lit(kind), "column_count": F.lit(len(table.columns)).cast("bigint")}
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(*[v.alias(k) for k, v in values.items()], "row_count")

    return reduce(DataFrame.unionByName, map(row, LAYERS))

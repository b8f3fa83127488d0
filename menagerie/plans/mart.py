"""The catalog mart: the SQL-style build of the generation-1 catalog.

Layers, each published as a session view that the next one reads by name:

1. ``staged_base``, ``staged_battle``, ``staged_repro``: fixed column lists (the battle slice
   without dark and steel weakness);
2. ``joined``: the staged slices inner-joined on ``ID``, 40 columns;
3. ``renamed`` and ``filtered``: four columns renamed in place, one generation kept;
4. ``features``: double-precision BMI (a zero height fails the build), hatch time, total stats;
5. ``bmi`` and ``bmi_ranked``: the competition BMI rank, highest first, NULL first;
6. ``bmi_rank``: ``ID, BMI, BMI_RANK`` in ID order; ``mart``: the 44 published columns.

Two layers are written with the DataFrame API. The join splits hot IDs. ``RANK() OVER (ORDER BY BMI)``
has no partition and would run in one task, so the distributed competition rank takes its place.
The mart is then published as a table, fully replaced, with its row count and schema recorded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from menagerie.operators.names import quoted
from menagerie.operators.ranking import competition_rank
from menagerie.operators.skew import skew_join
from menagerie.schemas import (
    BASE_COLUMNS,
    KEY,
    MART_BATTLE_COLUMNS,
    MART_COLUMNS,
    MART_TABLE,
    RENAMES,
    REPRO_COLUMNS,
)
from menagerie.session import run_storage
from menagerie.sources.checkpoint import ROW_ID, with_row_id
from menagerie.plans.records import next_run_id, record_run
from menagerie.sources.sinks import fresh_namespace, materialize_view, point_view, row_count, sql_view, write_version
from menagerie.sources.tables import read_slices

# Model SQL. Placeholders in braces name the views (or column lists) a model reads.

STAGE_MODEL = "SELECT {columns} FROM {source}"

RENAME_MODEL = "SELECT {columns} FROM {joined}"

FILTER_MODEL = "SELECT * FROM {renamed} WHERE {condition}"

FEATURES_MODEL = """
SELECT *,
  CASE
    WHEN WEIGHT_KILOGRAMS IS NULL OR HEIGHT_METERS IS NULL THEN CAST(NULL AS DOUBLE)
    WHEN HEIGHT_METERS * HEIGHT_METERS = 0
      THEN raise_error('[DIVIDE_BY_ZERO] Division by zero: HEIGHT_METERS is 0 on a kept row')
    ELSE WEIGHT_KILOGRAMS / (HEIGHT_METERS * HEIGHT_METERS)
  END AS BMI,
  EGG_STEPS div 100 + CASE WHEN EGG_STEPS % 100 > 0 THEN 1 ELSE 0 END AS EGG_HATCH_TIME,
  CAST(HP AS BIGINT) + ATTACK + DEFENSE + SP_ATTACK + SP_DEFENSE + SPEED AS BASE_STATS
FROM {filtered}
"""

BMI_MODEL = "SELECT ID, BMI FROM {features}"

BMI_RANK_MODEL = "SELECT ID, BMI, BMI_RANK FROM {ranked} ORDER BY ID ASC NULLS LAST"

MART_MODEL = "SELECT {columns} FROM {ranked}"


def _list(columns: list[str]) -> str:
    return ", ".join(quoted(c) for c in columns)


@dataclass
class MartLayers:
    """The views of one mart build, by layer name, and the final mart frame."""

    views: dict[str, str] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def mart(self) -> DataFrame:
        return self.frames["mart"]


def _view(spark: SparkSession, layers: MartLayers, prefix: str, name: str, sql: str) -> None:
    layers.views[name] = prefix + name
    layers.frames[name] = sql_view(spark, prefix + name, sql)


def build_mart_source(
    spark: SparkSession,
    base: DataFrame,
    battle: DataFrame,
    repro: DataFrame,
    *,
    prefix: str = "mart_",
) -> MartLayers:
    """Publish the source, staging, join and rename layers as views."""
    layers = MartLayers()
    for name, df in (("source_base", base), ("source_battle", battle), ("source_repro", repro)):
        layers.views[name] = prefix + name
        layers.frames[name] = materialize_view(df, prefix + name)
    v = layers.views
    stages = {
        "staged_base": ([KEY, *BASE_COLUMNS], "source_base"),
        "staged_battle": ([KEY, *MART_BATTLE_COLUMNS], "source_battle"),
        "staged_repro": ([KEY, *REPRO_COLUMNS], "source_repro"),
    }
    for name, (columns, source) in stages.items():
        _view(spark, layers, prefix, name, STAGE_MODEL.format(columns=_list(columns), source=v[source]))
    joined = skew_join([layers.frames[name] for name in stages], KEY)
    layers.views["joined"] = prefix + "joined"
    layers.frames["joined"] = materialize_view(joined, prefix + "joined")
    renamed_cols = ", ".join(
        f"{quoted(c)} AS {quoted(RENAMES[c])}" if c in RENAMES else quoted(c)
        for c in [KEY, *BASE_COLUMNS, *MART_BATTLE_COLUMNS, *REPRO_COLUMNS]
    )
    _view(spark, layers, prefix, "renamed", RENAME_MODEL.format(columns=renamed_cols, joined=v["joined"]))
    return layers


def build_mart_features(
    spark: SparkSession,
    base: DataFrame,
    battle: DataFrame,
    repro: DataFrame,
    *,
    generation: int | None = 1,
    prefix: str = "mart_",
) -> MartLayers:
    """Publish the layers up to the per-row features and the BMI view."""
    layers = build_mart_source(spark, base, battle, repro, prefix=prefix)
    v = layers.views
    condition = "GEN IS NOT NULL" if generation is None else f"GEN = {int(generation)}"
    _view(spark, layers, prefix, "filtered", FILTER_MODEL.format(renamed=v["renamed"], condition=condition))
    _view(spark, layers, prefix, "features", FEATURES_MODEL.format(filtered=v["filtered"]))
    _view(spark, layers, prefix, "bmi", BMI_MODEL.format(features=v["features"]))
    return layers


def with_bmi_rank(features: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the competition BMI_RANK to rows that have a BMI: highest first, NULL first, ties sharing a rank."""
    # The rows are read by the rank several times: store them once, with a stable row id.
    ranked = competition_rank(with_row_id(features), "BMI", "BMI_RANK", nulls="first", partition_by=partition_by, row_id=ROW_ID)
    return ranked.drop(ROW_ID)


def build_mart(
    spark: SparkSession,
    base: DataFrame,
    battle: DataFrame,
    repro: DataFrame,
    *,
    generation: int | None = 1,
    prefix: str = "mart_",
) -> MartLayers:
    """Publish every layer as a view and return them; ``generation=None`` keeps every
    non-NULL generation and ranks BMI within each."""
    layers = build_mart_features(spark, base, battle, repro, generation=generation, prefix=prefix)
    v = layers.views
    ranked = with_bmi_rank(layers.frames["features"], ["GEN"] if generation is None else [])
    layers.views["bmi_ranked"] = prefix + "bmi_ranked"
    layers.frames["bmi_ranked"] = materialize_view(ranked, prefix + "bmi_ranked")
    _view(spark, layers, prefix, "bmi_rank", BMI_RANK_MODEL.format(ranked=v["bmi_ranked"]))
    _view(spark, layers, prefix, "mart", MART_MODEL.format(columns=_list(MART_COLUMNS), ranked=v["bmi_ranked"]))
    return layers


def publish_mart(
    spark: SparkSession,
    layers: MartLayers,
    namespace: str,
    *,
    run_id: int | None = None,
    run_started_at: datetime | None = None,
) -> DataFrame:
    """Replace the published mart table, then record its row count and column schema."""
    started = run_started_at or datetime.now(timezone.utc)
    rid = next_run_id(spark, namespace) if run_id is None else run_id
    version = write_version(layers.mart, namespace, MART_TABLE, rid)
    published = point_view(spark, namespace, MART_TABLE, version)
    record_run(spark, namespace, MART_TABLE, published, rid, started, row_count(spark, namespace, version))
    return published


def catalog_mart(
    spark: SparkSession, base: DataFrame, battle: DataFrame, repro: DataFrame, generation: int = 1
) -> DataFrame:
    """The 44-column mart of one generation, built through its views (not published)."""
    return build_mart(spark, base, battle, repro, generation=generation).mart


def catalog_bmi_competition_rank(spark: SparkSession, base: DataFrame, battle: DataFrame, repro: DataFrame) -> DataFrame:
    """Competition BMI rank (double precision, NULL first) over every SQL-joined row."""
    layers = build_mart_source(spark, base, battle, repro, prefix="mart_all_")
    rows = sql_view(
        spark,
        "mart_all_bmi_source",
        FEATURES_MODEL.format(filtered=layers.views["renamed"]),
    ).select(KEY, "GEN", "BMI")
    return with_bmi_rank(rows).select(KEY, "GEN", "BMI", "BMI_RANK")


# Jobs over a folder of catalog tables (one ``<name>.parquet`` per table).


def _layers(spark: SparkSession, source_dir: str, generation: int | None = 1) -> MartLayers:
    return build_mart(spark, *read_slices(spark, source_dir), generation=generation)


def _source(spark: SparkSession, source_dir: str) -> MartLayers:
    return build_mart_source(spark, *read_slices(spark, source_dir))


def _features(spark: SparkSession, source_dir: str) -> MartLayers:
    return build_mart_features(spark, *read_slices(spark, source_dir))


def run_staged_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged base slice view (eleven fixed columns)."""
    return _source(spark, source_dir).frames["staged_base"]


def run_staged_battle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged battle slice view (26 columns, no dark or steel weakness)."""
    return _source(spark, source_dir).frames["staged_battle"]


def run_staged_repro(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged reproduction slice view (five fixed columns)."""
    return _source(spark, source_dir).frames["staged_repro"]


def run_joined_catalog_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view joining the three staged slices, 40 named columns."""
    return _source(spark, source_dir).frames["joined"]


def run_generation_one_mart_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The renamed, generation-1 view the mart features read."""
    return _features(spark, source_dir).frames["filtered"]


def run_mart_bmi_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart's double-precision BMI view (ID, BMI)."""
    return _features(spark, source_dir).frames["bmi"]


def run_mart_bmi_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart's competition BMI rank, in ID order: only the key and the BMI are stored on the way."""
    ranked = with_bmi_rank(_features(spark, source_dir).frames["bmi"])
    return spark.sql(BMI_RANK_MODEL.format(ranked="{ranked}"), ranked=ranked)


def run_catalog_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the mart in a new namespace; return the published table."""
    with run_storage(spark, "mart"):
        layers = _layers(spark, source_dir)
        published = publish_mart(spark, layers, fresh_namespace(spark, "catalog_mart"))
    for view in layers.views.values():  # they read what this run stored on its way
        spark.catalog.dropTempView(view)
    return published


def run_catalog_mart_every_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart of every generation, ranked within each (not published)."""
    return _layers(spark, source_dir, generation=None).mart


def run_catalog_bmi_competition_rank_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competition BMI rank over every SQL-joined row of all generations."""
    return catalog_bmi_competition_rank(spark, *read_slices(spark, source_dir))


# Reference SQL (DuckDB, over views named like the tables) stating what each layer returns.

STAGED_BASE_SQL = """
SELECT ID, NAME, HEIGHT_INCHES, HEIGHT_METERS, WEIGHT_POUNDS, WEIGHT_KILOGRAMS,
       CLASSIFICATION_INFO, FORMS, GEN, IS_LEGENDARY, IS_MYTHICAL
FROM creature_base
"""

STAGED_BATTLE_SQL = "SELECT * EXCLUDE (DARK_WEAKNESS, STEEL_WEAKNESS) FROM creature_battle"

STAGED_REPRO_SQL = (
    "SELECT ID, CAPTURING_RATE, GENDER_MALE_RATIO, EGG_STEPS, EGG_CYCLES FROM creature_repro"
)

JOINED_CATALOG_SQL_SQL = f"""
SELECT b.*, t.* EXCLUDE (ID), r.* EXCLUDE (ID)
FROM ({STAGED_BASE_SQL}) b
JOIN ({STAGED_BATTLE_SQL}) t ON b.ID = t.ID
JOIN ({STAGED_REPRO_SQL}) r ON b.ID = r.ID
"""

_MART_RENAMED_SQL = f"""
SELECT * RENAME (TYPE1 AS TYPE_1, TYPE2 AS TYPE_2, SPATTACK AS SP_ATTACK, SPDEFENSE AS SP_DEFENSE)
FROM ({JOINED_CATALOG_SQL_SQL})
"""

GENERATION_ONE_MART_SOURCE_SQL = f"SELECT * FROM ({_MART_RENAMED_SQL}) WHERE GEN = 1"

_MART_FEATURES_SQL = """
SELECT *,
  WEIGHT_KILOGRAMS / (HEIGHT_METERS * HEIGHT_METERS) AS BMI,
  CAST(CEIL(EGG_STEPS / 100) AS BIGINT) AS EGG_HATCH_TIME,
  CAST(HP AS BIGINT) + ATTACK + DEFENSE + SP_ATTACK + SP_DEFENSE + SPEED AS BASE_STATS
FROM ({kept})
"""

MART_BMI_TABLE_SQL = f"""
SELECT ID, BMI FROM ({_MART_FEATURES_SQL.format(kept=GENERATION_ONE_MART_SOURCE_SQL)})
"""

MART_BMI_RANK_SQL = f"""
SELECT ID, BMI, RANK() OVER (ORDER BY BMI DESC NULLS FIRST) AS BMI_RANK
FROM ({MART_BMI_TABLE_SQL})
ORDER BY ID
"""

_MART_SQL = """
SELECT * EXCLUDE (BMI, EGG_HATCH_TIME, BASE_STATS),
  BMI,
  RANK() OVER (PARTITION BY {parts} ORDER BY BMI DESC NULLS FIRST) AS BMI_RANK,
  EGG_HATCH_TIME, BASE_STATS
FROM ({features})
"""

CATALOG_MART_SQL = _MART_SQL.format(
    parts="1", features=_MART_FEATURES_SQL.format(kept=GENERATION_ONE_MART_SOURCE_SQL)
)

CATALOG_MART_EVERY_GENERATION_SQL = _MART_SQL.format(
    parts="GEN",
    features=_MART_FEATURES_SQL.format(
        kept=f"SELECT * FROM ({_MART_RENAMED_SQL}) WHERE GEN IS NOT NULL"
    ),
)

CATALOG_BMI_COMPETITION_RANK_ALL_SQL = f"""
SELECT ID, GEN, BMI, RANK() OVER (ORDER BY BMI DESC NULLS FIRST) AS BMI_RANK
FROM ({_MART_FEATURES_SQL.format(kept=_MART_RENAMED_SQL)})
"""

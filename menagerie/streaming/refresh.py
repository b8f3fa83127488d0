"""Keep the enriched catalog current while slice rows arrive as streams.

Each slice is read as a Structured Streaming file source and landed with the Parquet file sink.
The sink's commit log and the query checkpoint make the landing exactly-once: a restart resumes
after the last committed batch, and readers of the landed folder see each committed file once,
so rows are neither lost nor repeated, whatever the arrival order or batch sizes.

Type counts and BMI ranks are global: one new row can move the rank of every row below it. So
after landing, the enriched catalog is recomputed over everything landed so far (the batch job,
with its distributed rank) and published by version swap. Rows of any batch therefore join rows
of any other, and the published result equals the batch job over the complete slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from menagerie.plans.refresh import publish_generation
from menagerie.schemas import SLICE_SCHEMAS
from menagerie.session import is_directory, new_run_folder
from menagerie.sources.sinks import fresh_namespace
from menagerie.sources.tables import require_columns, table_path


def land_slice_streams(
    spark: SparkSession,
    sources: Mapping[str, str],
    state_root: str,
    *,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Land every new file of each slice source; return the landed slices (declared schemas).

    ``sources`` maps slice names to file or folder paths. ``state_root`` holds the landed rows
    and the stream checkpoints; reuse it across runs to continue where the last run stopped.
    """
    for name, schema in SLICE_SCHEMAS.items():
        require_columns(spark, sources[name], schema)
    root, queries = state_root.rstrip("/"), []
    for name, schema in SLICE_SCHEMAS.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        queries.append(
            reader.parquet(sources[name])
            .writeStream.format("parquet")
            .option("path", f"{root}/landed/{name}")
            .option("checkpointLocation", f"{root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .queryName(f"land_{name}")
            .start()
        )
    for query in queries:  # all three land at the same time
        query.awaitTermination()
    landed = {n: spark.read.schema(s).parquet(f"{root}/landed/{n}") for n, s in SLICE_SCHEMAS.items()}
    return landed


def streaming_catalog_refresh(
    spark: SparkSession,
    sources: Mapping[str, str],
    state_root: str,
    namespace: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land what has arrived on each slice stream, then republish the enriched catalog."""
    landed = land_slice_streams(
        spark, sources, state_root, max_files_per_trigger=max_files_per_trigger
    )
    return publish_generation(spark, *(landed[name] for name in SLICE_SCHEMAS), namespace)


def stream_source(spark: SparkSession, source_dir: str, name: str) -> str:
    """A file-stream path for table ``name``: its folder, or for a single-file table a glob in
    the parent folder that matches only that file (file streams watch folders)."""
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return path
    return f"{source_dir.rstrip('/')}/{name}[.]parquet"


def run_catalog_refresh_streaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the three slice tables of a folder into a new state folder and publish."""
    sources = {name: stream_source(spark, source_dir, name) for name in SLICE_SCHEMAS}
    return streaming_catalog_refresh(
        spark,
        sources,
        new_run_folder(spark, "catalog-stream"),
        fresh_namespace(spark, "streaming"),
    )

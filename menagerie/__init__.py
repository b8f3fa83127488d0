"""menagerie: Spark jobs that turn a creature catalog kept as three slices into enriched, ranked tables.

Subpackages:

- ``sources``: reading slices with declared schemas, CSV load and export, Parquet checkpoints,
  publishing tables and views.
- ``operators``: relational steps (stage, rename, filter, join), per-row group sizes and
  distributed global ranks, data checks.
- ``functions``: column expressions for the derived features and the sink type map.
- ``plans``: the end-to-end jobs (enriched catalog, SQL-style mart, refreshes).
- ``streaming``: the enriched catalog maintained from streams of slice rows.
"""

__all__ = ["schemas", "session"]

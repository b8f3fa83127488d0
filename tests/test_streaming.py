"""The streamed catalog equals the batch job; restarts neither lose nor repeat rows."""

import os

from menagerie.plans.enriched import enriched_catalog
from menagerie.schemas import SLICE_SCHEMAS
from menagerie.sources.sinks import fresh_namespace
from menagerie.streaming.refresh import streaming_catalog_refresh
from tests.helpers import norm_rows

WEAK = [1.0] * 18


def _base(i, gen=1, h=1.0, w=10.0):
    # Made-up catalog entries for the test.
    return (i, f"entry {i}", 40.0, h, 22.0, w, "Moss Sprite", "[]", gen, False, False)


def _battle(i, t="Water"):
    return (i, t, None, "['Calm Veil']", 50, 50, 50, 50, 50, 50 + i, *WEAK)


def _repro(i):
    return (i, 45, 50.0, 5120, 20)


def _write(spark, root, name, rows, part):
    folder = os.path.join(root, name)
    spark.createDataFrame(rows, SLICE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_stream_matches_batch_across_restarts(spark, tmp_path):
    src = str(tmp_path / "incoming")
    state = str(tmp_path / "state")
    ns = fresh_namespace(spark, "t_stream")
    sources = {name: os.path.join(src, name) for name in SLICE_SCHEMAS}
    # First arrivals: battle rows come before some of their base rows.
    _write(spark, src, "creature_base", [_base(1), _base(2, h=2.0, w=40.0)], 0)
    _write(spark, src, "creature_battle", [_battle(1), _battle(2), _battle(3, "Fire")], 0)
    _write(spark, src, "creature_repro", [_repro(1), _repro(2), _repro(3)], 0)
    first = streaming_catalog_refresh(spark, sources, state, ns, max_files_per_trigger=1)
    assert first.count() == 2
    # Later arrivals, in several files, including a repeated row and another generation.
    _write(spark, src, "creature_base", [_base(3, h=0.5), _base(4, gen=2)], 1)
    _write(spark, src, "creature_base", [_base(1)], 2)
    _write(spark, src, "creature_battle", [_battle(4)], 1)
    _write(spark, src, "creature_repro", [_repro(4)], 1)
    streaming_catalog_refresh(spark, sources, state, ns, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    final = streaming_catalog_refresh(spark, sources, state, ns, max_files_per_trigger=1)
    batch = enriched_catalog(*(spark.read.schema(s).parquet(sources[n]) for n, s in SLICE_SCHEMAS.items()))
    assert final.count() == 4
    assert norm_rows(map(tuple, final.collect())) == norm_rows(map(tuple, batch.collect()))

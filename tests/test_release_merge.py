"""Merging a newer download into the slices, and the report of what it would change."""

import math

import pytest

from menagerie.plans import merge
from menagerie.plans.merge import merge_release, merged_catalog, one_row_per_key, release_changes
from menagerie.plans.merge import MERGED_CATALOG_SQL, RELEASE_CHANGES_SQL, run_release_changes
from menagerie.operators.relational import split_table
from menagerie.schemas import KEY, RAW_SCHEMA, SLICE_GROUPS
from menagerie.session import new_run_folder
from menagerie.sources.csv import export_csv, load_raw
from menagerie.sources.sinks import fresh_namespace, qualified
from menagerie.sources.tables import read_raw, read_slices
from tests.helpers import assert_same, duck


def csv_of(spark, rows):
    folder = new_run_folder(spark, "download")
    export_csv(rows, folder)
    return folder


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_merged_slices_match_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    merged = merged_catalog(spark, csv_of(spark, read_raw(spark, source)), *read_slices(spark, source), fresh_namespace(spark, "t_merge"))
    assert_same(merged, duck(source), MERGED_CATALOG_SQL)


def test_merging_again_changes_nothing(spark, odd_dir):
    ns, path = fresh_namespace(spark, "t_again"), csv_of(spark, read_raw(spark, odd_dir))
    first = sorted(map(repr, merged_catalog(spark, path, *read_slices(spark, odd_dir), ns).collect()))
    aside = spark.table(qualified(ns, "creature_quarantine"))
    assert aside.filter("ID IS NULL").count() == read_raw(spark, odd_dir).filter("ID IS NULL").count() > 0
    slices = {n: sorted(map(repr, spark.table(qualified(ns, n)).collect())) for n in SLICE_GROUPS}
    merge_release(spark, path, ns)
    assert {n: sorted(map(repr, spark.table(qualified(ns, n)).collect())) for n in SLICE_GROUPS} == slices
    assert len(first) > 0


def test_a_bad_line_fails_the_merge_and_leaves_the_slices(spark, sf0001, tmp_path):
    ns = fresh_namespace(spark, "t_bad")
    merged_catalog(spark, csv_of(spark, read_raw(spark, sf0001)), *read_slices(spark, sf0001), ns)
    before = spark.table(qualified(ns, "creature_base")).count()
    # A made-up broken download: text where EGG_CYCLES, the last column, has numbers.
    (tmp_path / "part.csv").write_text(",".join(RAW_SCHEMA.names) + "\n1" + "," * 41 + "many\n")
    with pytest.raises(Exception):
        merge_release(spark, str(tmp_path), ns)
    assert spark.table(qualified(ns, "creature_base")).count() == before
    with pytest.raises(Exception):
        load_raw(spark, str(tmp_path), RAW_SCHEMA).count()  # no column is read, and yet it fails


def test_rows_of_a_key_are_one_or_set_aside(spark):
    nan = math.nan
    rows = [(1, "a", nan), (1, "a", nan), (2, None, 1.0), (2, "b", 1.0), (2, "b", 1.0), (3, None, None), (None, "x", 0.0)]
    kept, aside = one_row_per_key(spark.createDataFrame(rows, "k bigint, s string, d double"), "k")
    assert sorted(r.k for r in kept.collect()) == [1, 3]
    assert sorted((r.k or 0 for r in aside.collect())) == [0, 2, 2, 2]
    assert one_row_per_key(kept.limit(0), "k")[0].count() == 0


def test_only_repeated_keys_are_stored(spark, monkeypatch):
    stored, store = [], merge.reliable_checkpoint
    monkeypatch.setattr(merge, "reliable_checkpoint", lambda frame: stored.append(store(frame)) or stored[-1])
    rows = [(k, f"name {k}", None) for k in range(50)] + [(7, "name 7", None), (8, None, "name 8")]
    kept, aside = one_row_per_key(spark.createDataFrame(rows, "k bigint, s string, t string"), "k")
    assert sorted(r.k for r in kept.collect()) == [k for k in range(50) if k != 8]
    assert sorted((r.k, r.s or "", r.t or "") for r in aside.collect()) == [(8, "", "name 8"), (8, "name 8", "")]
    assert [sorted(map(tuple, frame.collect())) for frame in stored] == [[(7, True), (8, False)]]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_changes_match_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_same(run_release_changes(spark, source), duck(source), RELEASE_CHANGES_SQL)


def test_a_download_changes_nothing_in_its_own_slices(spark, odd_dir):
    download = read_raw(spark, odd_dir)
    own = split_table(download, KEY, SLICE_GROUPS)
    found = release_changes(download, *own.values())
    assert found.count() == download.filter("ID IS NOT NULL").select("ID").distinct().count()
    assert found.filter("size(new_in) > 0 OR size(changed_columns) > 0").count() == 0

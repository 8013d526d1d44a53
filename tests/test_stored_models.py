"""The model with checked keys, and erasing accounts from stored tables.

All listens are made up for the tests.
"""

import json
from pathlib import Path

import pytest

from conftest import rows_of
from tunestats.plans import constrained, etl
from tunestats.schemas import DIMENSIONS
from tunestats.sources import tables

SCHEMA = "listened_at long, recording_msid string, user_name string, track_metadata string"


def _row(user, artist=None, artist_id=None, album=None, album_id=None, track=None):
    ids = {"artist_msid": artist_id, "release_msid": album_id}
    metadata = {"artist_name": artist, "release_name": album, "track_name": track, "additional_info": ids}
    return (1, "r", user, json.dumps(metadata))


def test_each_id_has_the_name_of_most_listens(spark, tmp_path):
    rows = [
        *[_row("u", "Bee", "a1")] * 2, *[_row("u", "Ant", "a1")] * 2, _row("u", "Cat", "a1"),
        *[_row("u", None, "a2")] * 3, _row("v", "Dog", "a2"),
        _row(None, None, "a3", "Album", None), _row("v", "Eel", None, "Other", "b1", "T"),
    ]
    stored = constrained.load_constrained_model(
        spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/t", f"{tmp_path}/s"
    )
    assert rows_of(stored["artists"]) == [("a1", "Ant"), ("a2", "Dog"), ("a3", None)]
    assert rows_of(stored["albums"]) == [("b1", "Other")]
    assert rows_of(stored["users"]) == [("u",), ("v",)]
    assert rows_of(stored["tracks"]) == [("T", "b1")]
    named = constrained.with_names(stored)
    assert named.count() == len(rows)
    # A name that came without an id belongs to no key.
    assert rows_of(named.where("artist_msid IS NULL").select("artist_name", "album_name")) == [(None, "Other")]
    assert not (tmp_path / "s").exists()


def test_broken_keys_are_found(spark, tmp_path):
    log = spark.createDataFrame([_row("u", "A", "a1", "B", "b1", "T")], SCHEMA)
    stored = constrained.load_constrained_model(log, f"{tmp_path}/t", f"{tmp_path}/s")
    for name in constrained.KEYS:
        with pytest.raises(constrained.ConstraintError, match=f"^{name} has 2 rows"):
            constrained.check_keys(stored | {name: stored[name].union(stored[name])})
        with pytest.raises(constrained.ConstraintError, match=f"which {name} does not have"):
            constrained.check_keys(stored | {name: stored[name].limit(0)})


def _files(folder) -> dict:
    return {p: p.read_bytes() for p in Path(folder).rglob("*") if p.is_file()}


def test_erasing_leaves_what_a_load_without_the_accounts_gives(spark, tmp_path):
    rows = [
        _row("leaving", "OnlyTheirs", "a1", "OnlyAlbum", "b1", "OnlyTrack"), _row("leaving", "Shared", "a2"),
        _row("leaving ", "Shared", "a2"), _row("Leaving", "Other", "a1"), _row(None, None), _row("stays", "Shared", "a2"),
    ]
    log = spark.createDataFrame(rows, SCHEMA)
    target, staging = f"{tmp_path}/tables", f"{tmp_path}/staging"
    etl.load_log_star_schema(log, target, staging)
    untouched = _files(tmp_path)
    assert etl.erase_users(log, target, staging, ["nobody"]).written == []
    assert _files(tmp_path) == untouched

    fact = etl.erase_users(log, target, staging, ["leaving", "nobody"]).fact
    assert fact.count() == 4
    etl.load_log_star_schema(log.where("user_name IS NULL OR user_name <> 'leaving'"), f"{tmp_path}/clean", staging)
    expected, found = etl.read_model(spark, f"{tmp_path}/clean"), etl.read_model(spark, target)
    for name in ("listens", *DIMENSIONS):
        assert rows_of(found[name]) == rows_of(expected[name]), name
    for path, content in _files(tmp_path).items():
        assert b"OnlyT" not in content and b"OnlyAlbum" not in content, path

    untouched = _files(tmp_path)
    assert etl.erase_users(log, target, staging, ["leaving"]).written == []
    assert _files(tmp_path) == untouched


def test_erasing_repairs_tables_that_a_crash_left_half_written(spark, tmp_path):
    log = spark.createDataFrame([_row("leaving", "A", "a1"), _row("stays", "B", "a2")], SCHEMA)
    target, staging = f"{tmp_path}/tables", f"{tmp_path}/staging"
    etl.load_log_star_schema(log, target, staging)
    for name in ("listens", "artists"):
        (tmp_path / "tables" / name / tables.SUCCESS_MARKER).unlink()
    assert rows_of(etl.erase_users(log, target, staging, ["leaving"]).fact.select("user_name")) == [("stays",)]
    assert rows_of(etl.read_model(spark, target)["artists"]) == [("B", "a2")]

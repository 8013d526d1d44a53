"""Target semantics of the stores and loads."""

import datetime as dt

import pytest

from tunestats.plans import etl, maintenance
from tunestats.schemas import LISTEN_LOG, LISTENS
from tunestats.sources import tables


def _fact(spark, rows):
    return spark.createDataFrame(rows, LISTENS)


ROWS = [
    ("r1", 1551441600, "ann", "alb", "art", "T1"),
    ("r1", 1551441600, "ann", "alb", "art", "T1"),
    ("r2", None, None, None, None, None),
    ("r3", 1551528000, "bob", "alb", "art", "T2"),
]


def test_write_if_absent_keeps_complete_target(spark, tmp_path):
    target = str(tmp_path / "listens")
    assert tables.write_if_absent(_fact(spark, ROWS), target) is True
    assert tables.write_if_absent(_fact(spark, ROWS[:1]), target) is False
    assert spark.read.parquet(target).count() == 4


def test_write_if_absent_fails_on_incomplete_target(spark, tmp_path):
    target = tmp_path / "listens"
    target.mkdir()
    (target / "part-00000.parquet").write_bytes(b"")
    with pytest.raises(tables.IncompleteTargetError):
        tables.write_if_absent(_fact(spark, ROWS), str(target))


def test_write_new_table_fails_if_target_exists(spark, tmp_path):
    target = str(tmp_path / "listens")
    tables.write_new_table(_fact(spark, ROWS), target)
    with pytest.raises(tables.TargetExistsError):
        tables.write_new_table(_fact(spark, ROWS[:1]), target)
    assert spark.read.parquet(target).count() == 4


def _log(spark):
    # Invented log rows, made up for this test.
    meta = '{"artist_name":"A","track_name":"T","release_name":"R","additional_info":{"release_msid":"m1","artist_msid":"a1"}}'
    at = dt.datetime(2019, 3, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
    rows = [
        (1551441600, "r1", "ann", meta, at),
        (1551441600, "r1", "ann", meta, at),
        (None, "r2", None, "[1, 2]", at),
        (1551441700, "r3", "bob", "not json", at),
    ]
    return spark.createDataFrame(rows, LISTEN_LOG)


def test_resume_rebuilds_incomplete_and_keeps_complete(spark, tmp_path):
    target = tmp_path / "tables"
    log = _log(spark)
    # A crash left users with files and no commit marker.
    abandoned = target / "users"
    abandoned.mkdir(parents=True)
    (abandoned / "part-00000.parquet").write_bytes(b"")
    first = etl.resume_log_star_schema(log, str(target), str(tmp_path / "staging-1"))
    assert first.states["users"] == "incomplete" and first.states["listens"] == "absent"
    assert sorted(first.written) == ["albums", "artists", "listens", "tracks", "users"]
    second = etl.resume_log_star_schema(log, str(target), str(tmp_path / "staging-2"))
    assert second.written == []
    assert second.fact.count() == 4
    users = spark.read.parquet(str(target / "users"))
    assert sorted(users.collect(), key=str) == sorted(
        [(u,) for u in ["ann", None, "bob"]], key=str)


def test_log_load_parses_once_and_stores_dimensions(spark, tmp_path):
    result = etl.load_log_star_schema(_log(spark), str(tmp_path / "t"), str(tmp_path / "s"))
    assert result.fact.count() == 4
    model = etl.read_model(spark, str(tmp_path / "t"))
    assert sorted(model) == ["albums", "artists", "listens", "tracks", "users"]
    assert model["users"].count() == 3
    artists = spark.read.parquet(result.tables["artists"]).collect()
    assert sorted(map(tuple, artists), key=str) == sorted([("A", "a1"), (None, None)], key=str)
    again = etl.load_log_star_schema(_log(spark), str(tmp_path / "t"), str(tmp_path / "s2"))
    assert again.written == []


def test_write_fact_by_date_replaces_only_touched_dates(spark, tmp_path):
    target = str(tmp_path / "by_date")
    maintenance.write_fact_by_date(_fact(spark, ROWS), target)
    changed = [("r9", 1551528000, "eve", None, None, "T9")]
    stored = maintenance.write_fact_by_date(_fact(spark, changed), target)
    by_date = {}
    for r in stored.collect():
        by_date.setdefault(r.listen_date, []).append(r.recording_msid)
    assert sorted(by_date[dt.date(2019, 3, 1)]) == ["r1", "r1"]
    assert by_date[dt.date(2019, 3, 2)] == ["r9"]
    assert by_date[None] == ["r2"]


def test_fact_by_date_keeps_every_id_and_shuffles_usual_ones_as_bytes(spark, tmp_path):
    """Made-up ids, some of them only nearly in the usual form."""
    uuid = "0a1b2c3d-0000-4e5f-8a9b-00ffeeddccbb"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid[:-1], uuid.replace("-", ""), "", None, " " + uuid, "é"]
    rows = [(i, 1551441600, "ann", ids[n - 1], ids[n - 2], "T") for n, i in enumerate(ids)]
    stored = maintenance.write_fact_by_date(_fact(spark, rows), str(tmp_path / "ids"))
    assert sorted((tuple(r)[:6] for r in stored.collect()), key=str) == sorted(rows, key=str)
    packed = maintenance._pack_ids(_fact(spark, rows[:1])).first()
    assert packed["recording_msid"] is None and len(packed["_recording_msid"]) == 16


def test_upsert_new_wins_and_last_wins_within_side(spark):
    old = spark.createDataFrame(
        [("r1", 1, "ann", "a-old", "x", "T", 1), ("r1", 1, "ann", "a-later", "x", "T", 2),
         ("r2", 2, None, "keep", "x", "T", 1)],
        "recording_msid string, listened_at long, user_name string, album_msid string, "
        "artist_msid string, track_name string, inserted_at long",
    )
    new = spark.createDataFrame(
        [("r2", 2, None, "new-1", "y", "T", "f", 1), ("r2", 2, None, "new-2", "y", "T", "f", 2)],
        "recording_msid string, listened_at long, user_name string, album_msid string, "
        "artist_msid string, track_name string, file_name string, line_no long",
    )
    got = {(r.user_name, r.recording_msid): r.album_msid for r in maintenance.upsert_listens(
        old, new, ["inserted_at"], ["file_name", "line_no"]).collect()}
    assert got == {("ann", "r1"): "a-later", (None, "r2"): "new-2"}


def test_merge_dimension_flags_new_rows_and_replays_cleanly(spark, tmp_path):
    dim_dir = str(tmp_path / "albums")
    cols = ["album_name", "album_msid"]
    old = spark.createDataFrame([("A", "1"), (None, None)], "album_name string, album_msid string")
    old.write.parquet(dim_dir)
    new = spark.createDataFrame([("A", "1"), ("B", "2"), (None, None)], old.schema)
    merged = maintenance.merge_into_stored_dimension(dim_dir, new, cols)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [("A", "1", False), (None, None, False), ("B", "2", True)], key=str)
    files = sorted(spark.read.parquet(dim_dir).inputFiles())
    replay = maintenance.merge_into_stored_dimension(dim_dir, new, cols)
    assert replay.where("is_new").count() == 0
    assert spark.read.parquet(dim_dir).count() == 3
    assert len(spark.read.parquet(dim_dir).inputFiles()) >= len(files)


def test_upsert_into_fact_by_date_rewrites_only_touched_dates(spark, tmp_path):
    fact_dir = str(tmp_path / "fact")
    schema = ("recording_msid string, listened_at long, user_name string, album_msid string, "
              "artist_msid string, track_name string, file_name string, line_no long")
    day1, day2 = 1551441600, 1551528000
    first = spark.createDataFrame(
        [("r1", day1, "ann", "a", "x", "T", "f", 1), ("r2", day2, None, "b", "y", "T", "f", 2),
         ("r3", None, "cy", "c", "z", "T", "f", 3)], schema)
    maintenance.upsert_into_fact_by_date(fact_dir, first, ["file_name", "line_no"], str(tmp_path / "s1"))
    untouched = {f for f in spark.read.parquet(fact_dir).inputFiles() if "2019-03-01" in f}
    second = spark.createDataFrame(
        [("r2", day2, None, "b-new", "y", "T", "g", 1), ("r4", day2, "dee", "d", "w", "T", "g", 2)], schema)
    stored = maintenance.upsert_into_fact_by_date(
        fact_dir, second, ["file_name", "line_no"], str(tmp_path / "s2"))
    got = {(r.user_name, r.recording_msid): r.album_msid for r in stored.collect()}
    assert got == {("ann", "r1"): "a", (None, "r2"): "b-new", ("cy", "r3"): "c", ("dee", "r4"): "d"}
    assert {f for f in spark.read.parquet(fact_dir).inputFiles() if "2019-03-01" in f} == untouched


def test_sql_over_model_binds_parameters(spark):
    listens = _fact(spark, ROWS)
    got = maintenance.sql_over_model(
        spark, {"listens": listens},
        "SELECT user_name, count(*) AS n FROM listens WHERE listened_at >= :since GROUP BY user_name",
        {"since": 1551441600},
    )
    assert sorted(map(tuple, got.collect()), key=str) == [("ann", 2), ("bob", 1)]
    injected = maintenance.sql_over_model(
        spark, {"listens": listens},
        "SELECT count(*) AS n FROM listens WHERE user_name = :name",
        {"name": "ann' OR '1'='1"},
    )
    assert injected.first()["n"] == 0


def test_rerun_with_same_staging_folder(spark, tmp_path):
    staging = str(tmp_path / "staging")
    first = etl.load_log_star_schema(_log(spark), str(tmp_path / "t1"), staging)
    again = etl.load_log_star_schema(_log(spark), str(tmp_path / "t2"), staging)
    assert first.fact.count() == again.fact.count() == 4

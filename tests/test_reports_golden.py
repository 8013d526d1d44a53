"""The standard reports on a small invented fixture with known answers.

37 listens in 2019, at 12:00:00 UTC unless stated:

- ann: track A once a day, 1-7 March (exactly seven days, all days tie);
- bob: track B on 1, 11, 21, 31 March and 10, 20, 30 April, and once with no
  time (sparse days still qualify; a NULL date in daily active users);
- cy: track C on 1-6 March, 3, 2, 2, 1, 1, 1 times (repeats, rank gaps, one
  day short of qualifying);
- dee: tracks Z and D both at 28 February 23:59:59, track A at 2 March
  00:00:00 (a first-song tie; just outside 1 March on both sides);
- eve: track N with no time, track E at 1 March 00:00:00 (NULL times sort
  last; the start of a day is inclusive);
- no user name: track X once a day, 1-7 March.
"""

import datetime as dt

import pytest

from tunestats.operators import activity
from tunestats.plans import reports
from tunestats.schemas import LISTENS


def _t(day: str, clock: str = "12:00:00") -> int:
    stamp = dt.datetime.fromisoformat(f"{day}T{clock}+00:00")
    return int(stamp.timestamp())


def _listen(user, track, at):
    return (f"rec-{track}", at, user, f"alb-{track}", f"art-{track}", track)


def fixture_rows():
    rows = []
    for d in range(1, 8):
        rows.append(_listen("ann", "A", _t(f"2019-03-0{d}")))
        rows.append(_listen(None, "X", _t(f"2019-03-0{d}")))
    for day in ["2019-03-01", "2019-03-11", "2019-03-21", "2019-03-31",
                "2019-04-10", "2019-04-20", "2019-04-30"]:
        rows.append(_listen("bob", "B", _t(day)))
    rows.append(_listen("bob", "B", None))
    for d, times in zip(range(1, 7), [3, 2, 2, 1, 1, 1]):
        rows += [_listen("cy", "C", _t(f"2019-03-0{d}"))] * times
    rows.append(_listen("dee", "Z", _t("2019-02-28", "23:59:59")))
    rows.append(_listen("dee", "D", _t("2019-02-28", "23:59:59")))
    rows.append(_listen("dee", "A", _t("2019-03-02", "00:00:00")))
    rows.append(_listen("eve", "N", None))
    rows.append(_listen("eve", "E", _t("2019-03-01", "00:00:00")))
    return rows


@pytest.fixture(scope="module")
def listens(spark):
    rows = fixture_rows()
    assert len(rows) == 37
    return spark.createDataFrame(rows, LISTENS)


def test_top_users_in_rank_order(listens):
    got = [tuple(r) for r in reports.top_users(listens).collect()]
    assert got == [("cy", 10), ("bob", 8), ("ann", 7), (None, 7), ("dee", 3), ("eve", 2)]


def test_top_users_cut_at_k(listens):
    got = [tuple(r) for r in reports.top_users(listens, k=3).collect()]
    assert got == [("cy", 10), ("bob", 8), ("ann", 7)]


def test_listeners_on_date(listens):
    assert reports.listeners_on_date(listens, "2019-03-01").collect()[0]["listeners"] == 4
    assert reports.listeners_on_date(listens, "2001-01-01").collect()[0]["listeners"] == 0


def test_first_song(listens):
    got = {r.user_name: r.first_song for r in reports.first_song(listens).collect()}
    assert got == {"ann": "A", "bob": "B", "cy": "C", "dee": "D", "eve": "E", None: "X"}


def test_top_days_per_user_counts_rank_not_rows(listens):
    got = reports.top_days_per_user(listens, k=3).collect()
    assert len(got) == 29
    cy = [(r.listen_date.day, r.number_of_listens) for r in got if r.user_name == "cy"]
    # Counts 3, 2, 2, 1, 1, 1 rank 1, 2, 2, 4, 4, 4: three rows.
    assert sorted(n for _, n in cy) == [2, 2, 3]


def test_top_days_per_user_order(listens):
    got = [(r.user_name, r.number_of_listens) for r in reports.top_days_per_user(listens).collect()]
    users = [u for u, _ in got]
    named = [u for u in users if u is not None]
    assert named == sorted(named) and users[-1] is None
    for user in set(users):
        counts = [n for u, n in got if u == user]
        assert counts == sorted(counts, reverse=True)


def test_daily_active_users(listens):
    got = [tuple(r) for r in reports.daily_active_users(listens).collect()]
    assert len(got) == 14
    assert got[0] == (dt.date(2019, 3, 1), 2, 40.0)
    assert all(n == 1 and p == 20.0 for _, n, p in got[1:])
    assert got[-1][0] is None
    dates = [d for d, _, _ in got[:-1]]
    assert dates == sorted(dates)


def test_daily_active_users_empty(spark):
    empty = spark.createDataFrame([], LISTENS)
    assert reports.daily_active_users(empty).collect() == []
    assert reports.listeners_on_date(empty).collect()[0]["listeners"] == 0
    assert activity.total_users(empty).collect()[0]["total_users_count"] == 0


def test_moving_active_days_rows_not_calendar(listens):
    rows = activity.moving_active_days(listens).where("user_name = 'bob'").collect()
    by_date = {r.listen_date: r.active_in_window for r in rows}
    assert by_date[dt.date(2019, 4, 30)] == 7
    assert by_date[None] == 6


def test_results_do_not_depend_on_partitioning(listens):
    spread = listens.repartition(7)
    for build in (reports.first_song, reports.top_days_per_user, activity.listen_sequence):
        a = sorted(map(tuple, build(listens).collect()), key=str)
        b = sorted(map(tuple, build(spread).collect()), key=str)
        if build is activity.listen_sequence:
            a = sorted(((r[2], r[1], r[5], r[6]) for r in a), key=str)
            b = sorted(((r[2], r[1], r[5], r[6]) for r in b), key=str)
        assert a == b


def test_listen_sequence_with_hot_copies_across_partitions(spark):
    # Invented skewed input: one exact repeat holds a third of the rows, one
    # account most of the rest, plus NULL users, times and titles.
    hot = [("r", 100, "hot", None, None, "T")] * 600
    busy = [("r", t, "busy", None, None, f"T{t % 3}") for t in range(900)]
    odd = [("r", None, None, None, None, None)] * 5 + [("r", 5, None, None, None, "A")]
    odd += [("r", None, "hot", None, None, "Z"), ("r", 100, "hot", None, None, None)]
    df = spark.createDataFrame(hot + busy + odd, LISTENS).repartition(5)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = activity.listen_sequence(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(got) == len(hot + busy + odd)
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_name, []).append(r)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r.seq)
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1)), user
        keys = [(r.listened_at is None, r.listened_at or 0, r.track_name is None, r.track_name or "")
                for r in rows]
        assert keys == sorted(keys), user
    hot_rows = sorted(by_user["hot"], key=lambda r: r.seq)
    assert hot_rows[-2].track_name is None and hot_rows[-1].listened_at is None


def test_join_qualified_users_is_a_semi_join(spark, listens):
    days = activity.user_active_days(listens)
    users = spark.createDataFrame([("ann",), ("ann",), (None,)], "user_name string")
    got = activity.join_qualified_users(days, users).collect()
    assert len(got) == 7 and {r.user_name for r in got} == {"ann"}
    assert activity.join_qualified_users(days, users).columns == days.columns


def _sample_lines():
    # Invented sample-shaped landing lines: ten listens by one user, one
    # artist, three albums with 1, 6 and 3 tracks; nine listens on
    # 2019-04-07 and the last line on 2019-03-01 at 05:00 UTC.
    import json

    albums = [("Album A", "alb-a")] * 1 + [("Album B", "alb-b")] * 6 + [("Album C", "alb-c")] * 3
    lines = []
    for i, (album, album_id) in enumerate(albums):
        at = _t("2019-04-07", f"{10 + i:02d}:00:00") if i < 9 else _t("2019-03-01", "05:00:00")
        lines.append(json.dumps({
            "listened_at": at, "recording_msid": f"rec-{i}", "user_name": "ann",
            "track_metadata": {"artist_name": "Artist", "track_name": f"Track {i}",
                               "release_name": album,
                               "additional_info": {"release_msid": album_id, "artist_msid": "art-1",
                                                   "tags": [], "isrc": None}}}))
    return lines


def test_sample_shaped_load_and_reports(spark, tmp_path):
    from tunestats.plans import etl
    from tunestats.schemas import LANDING_LINES

    rows = [("landing/sample.json", i + 1, line) for i, line in enumerate(_sample_lines())]
    lines = spark.createDataFrame(rows, LANDING_LINES)
    star = etl.load_landing_star_schema(lines, str(tmp_path / "star"), str(tmp_path / "s1"))
    sizes = {name: spark.read.parquet(path).count() for name, path in star.tables.items()}
    assert sizes == {"listens": 10, "users": 1, "artists": 1, "albums": 3, "tracks": 10}
    album = etl.load_landing_album_model(lines, str(tmp_path / "album"), str(tmp_path / "s2"))
    assert spark.read.parquet(album.tables["artists"]).count() == 3

    listens = star.fact
    assert [tuple(r) for r in reports.top_users(listens).collect()] == [("ann", 10)]
    assert reports.listeners_on_date(listens, "2019-03-01").first()["listeners"] == 1
    assert reports.first_song(listens).first()["first_song"] == "Track 9"
    days = [(r.listen_date, r.number_of_listens) for r in reports.top_days_per_user(listens).collect()]
    assert days == [(dt.date(2019, 4, 7), 9), (dt.date(2019, 3, 1), 1)]
    assert reports.daily_active_users(listens).collect() == []

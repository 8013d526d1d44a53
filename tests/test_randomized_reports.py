"""Reports on generated small tables agree with their DuckDB statements.

Tables are drawn from small pools so that ties, repeats, NULL users, NULL
times, NULL titles, names differing only by case or a trailing space, day
boundaries, epoch 0 and far-future times all occur together.
"""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import _norm, _sort_key
from tunestats.operators import activity
from tunestats.plans import reports
from tunestats.schemas import LISTEN_COLUMNS, LISTENS

DAY = 86400
USERS = [None, "ann", "Ann", "ann ", "bob", "1999", "null"]
TIMES = [None, 0, 1551398400 - 1, 1551398400, 1551398400 + DAY - 1, 1551398400 + DAY,
         1551398400 + 3 * DAY + 7, 1551398400 + 9 * DAY, 4102444800]
TITLES = [None, "Intro", "intro", "Intro ", "Zed"]

ROWS = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", None]), st.sampled_from(TIMES),
              st.sampled_from(USERS), st.sampled_from(["a1", None]),
              st.sampled_from(["x1", "x2", None]), st.sampled_from(TITLES)),
    min_size=0, max_size=40,
).flatmap(lambda rows: st.just(rows + rows[: len(rows) // 3]))

CASES = [
    (reports.top_users, lambda: reports.top_users_sql()),
    (lambda df: reports.top_users(df, k=2), lambda: reports.top_users_sql(k=2)),
    (reports.first_song, lambda: reports.FIRST_SONG_SQL),
    (lambda df: reports.top_days_per_user(df, k=1), lambda: reports.top_days_per_user_sql(k=1)),
    (lambda df: reports.daily_active_users(df, min_days=2), lambda: reports.daily_active_users_sql(2)),
    (activity.rank_user_days, lambda: activity.RANK_USER_DAYS_SQL),
    (lambda df: activity.moving_active_days(df, rows=3), lambda: activity.moving_active_days_sql(3)),
    (lambda df: activity.users_per_day(df, min_days=2), lambda: activity.users_per_day_sql(2)),
    (activity.active_days_per_user, lambda: activity.ACTIVE_DAYS_PER_USER_SQL),
    (reports.daily_listeners, lambda: reports.DAILY_LISTENERS_SQL),
    (lambda df: reports.rolling_active_users(df, days=3), lambda: reports.rolling_active_users_sql(3)),
    (reports.user_engagement_summary, lambda: reports.USER_ENGAGEMENT_SUMMARY_SQL),
    (lambda df: reports.top_tracks(df, k=1), lambda: reports.top_tracks_sql(k=1)),
    (activity.total_users, lambda: activity.TOTAL_USERS_SQL),
]


def _duck(rows, sql):
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=LISTEN_COLUMNS).astype(
        {"listened_at": "Int64"} if rows else {})
    if rows:
        con.register("src", frame)
        con.execute("CREATE TABLE listens AS SELECT recording_msid::VARCHAR AS recording_msid, "
                    "listened_at::BIGINT AS listened_at, user_name::VARCHAR AS user_name, "
                    "album_msid::VARCHAR AS album_msid, artist_msid::VARCHAR AS artist_msid, "
                    "track_name::VARCHAR AS track_name FROM src")
    else:
        con.execute("CREATE TABLE listens (recording_msid VARCHAR, listened_at BIGINT, user_name VARCHAR, "
                    "album_msid VARCHAR, artist_msid VARCHAR, track_name VARCHAR)")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_reports_match_sql_on_generated_tables(spark, rows):
    listens = spark.createDataFrame(rows, LISTENS).repartition(3)
    for build, sql in CASES:
        got = [tuple(_norm(v) for v in r) for r in build(listens).collect()]
        expected = _duck(rows, sql())
        assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key), sql()[:80]

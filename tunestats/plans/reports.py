"""The standard reports over the stored fact, plus related engagement reports.

The five standard reports are top users, listeners on a day, first song per
user, top days per user and daily active users.  ``run_reports`` runs them
together and stacks their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestats.functions import percent_of_total
from tunestats.functions.time import listen_date, on_day
from tunestats.operators.activity import (
    DUCKDB_DATE,
    LISTENS_PER_USER_DAY_SQL,
    concat_results,
    listens_per_user,
    listens_per_user_day,
    user_active_days,
)
from tunestats.sources.tables import run_concurrently


def top_users(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most listens, ties by name ascending, NULL last.

    Planned as a partial/final count and a top-k without a full sort.
    """
    return (
        listens_per_user(listens)
        .orderBy(F.desc("number_of_listens"), F.asc_nulls_last("user_name"))
        .limit(k)
    )


def top_users_sql(k: int = 10) -> str:
    return f"""
SELECT user_name, count(*) AS number_of_listens FROM listens GROUP BY user_name
ORDER BY number_of_listens DESC, user_name ASC NULLS LAST LIMIT {int(k)}
"""


def listeners_on_date(listens: DataFrame, day: str | dt.date = "2019-03-01") -> DataFrame:
    """One row: distinct non-NULL users with a listen on ``day`` (UTC); 0 if none."""
    return listens.where(on_day(day)).agg(F.count_distinct("user_name").alias("listeners"))


def listeners_on_date_sql(day: str = "2019-03-01") -> str:
    return f"""
SELECT count(DISTINCT user_name) AS listeners FROM listens WHERE {DUCKDB_DATE} = DATE '{day}'
"""


def first_song(listens: DataFrame) -> DataFrame:
    """Each user's earliest track: smallest time (NULL last), then title (NULL last).

    A minimum over a sortable struct instead of a window: the aggregate is
    combined map-side, so even an account holding a third of all listens
    sends one row per task through the shuffle.
    """
    return listens.groupBy("user_name").agg(F.min(first_song_key())["n"].alias("first_song"))


def first_song_key(time_col: str = "listened_at", title_col: str = "track_name") -> Column:
    """Sortable key of a listen for the first song: time, then title, NULLs last."""
    t, n = F.col(time_col), F.col(title_col)
    return F.struct(
        t.isNull().alias("t_null"), t.alias("t"), n.isNull().alias("n_null"), n.alias("n")
    )


FIRST_SONG_SQL = """
SELECT user_name, first_song FROM (
  SELECT user_name, track_name AS first_song,
         row_number() OVER (PARTITION BY user_name
                            ORDER BY listened_at ASC NULLS LAST, track_name ASC NULLS LAST) AS rn
  FROM listens) WHERE rn = 1
"""


def top_days_per_user(listens: DataFrame, k: int = 3) -> DataFrame:
    """Each user's days with count rank at most ``k`` (ties kept, so maybe more rows).

    Counted per (user, date) first; the rank window then sees one row per
    user-day.  Ordered by user (NULL last), then count descending.
    """
    by_count = Window.partitionBy("user_name").orderBy(F.desc("number_of_listens"))
    return (
        listens_per_user_day(listens)
        .withColumn("_rank", F.rank().over(by_count))
        .where(F.col("_rank") <= F.lit(k))
        .drop("_rank")
        .orderBy(F.asc_nulls_last("user_name"), F.desc("number_of_listens"))
    )


def top_days_per_user_sql(k: int = 3) -> str:
    return f"""
SELECT user_name, listen_date, number_of_listens FROM (
  SELECT *, rank() OVER (PARTITION BY user_name ORDER BY number_of_listens DESC) AS r
  FROM ({LISTENS_PER_USER_DAY_SQL})) WHERE r <= {int(k)}
ORDER BY user_name ASC NULLS LAST, number_of_listens DESC
"""


def daily_active_users(listens: DataFrame, min_days: int = 7) -> DataFrame:
    """Per date, qualified users who listened that day and their share of all users.

    A user qualifies with at least ``min_days`` distinct non-NULL dates over
    the whole history.  A date (NULL included) gets a row when a qualified
    user listened on it; the share is over all distinct non-NULL users.

    Plan: one scan to distinct user-days (map-side combined) and a window on
    those.  Each user is counted as new on one of their days, so the number of
    all users is the sum of a second count over the dates.
    """
    user = Window.partitionBy("user_name")
    every_date = Window.partitionBy()
    days = (
        user_active_days(listens.where(F.col("user_name").isNotNull()))
        .withColumn("_days", F.count("listen_date").over(user))
        .withColumn("_nth", F.row_number().over(user.orderBy("listen_date")))
    )
    return (
        days.groupBy(F.col("listen_date").alias("date"))
        .agg(
            F.count(F.when(F.col("_days") >= F.lit(min_days), 1)).alias("number_active_users"),
            F.count(F.when(F.col("_nth") == 1, 1)).alias("_new"),
        )
        .withColumn("_total", F.sum("_new").over(every_date))
        .where("number_active_users > 0")
        .select(
            "date",
            "number_active_users",
            percent_of_total("number_active_users", "_total").alias("percentage_active_users"),
        )
        .orderBy(F.asc_nulls_last("date"))
    )


def daily_active_users_sql(min_days: int = 7) -> str:
    return f"""
WITH days AS (SELECT DISTINCT user_name, {DUCKDB_DATE} AS d FROM listens WHERE user_name IS NOT NULL),
q AS (SELECT user_name FROM days GROUP BY user_name HAVING count(d) >= {int(min_days)}),
daily AS (SELECT d AS date, count(*) AS number_active_users FROM days WHERE user_name IN (SELECT user_name FROM q) GROUP BY d),
total AS (SELECT count(DISTINCT user_name) AS t FROM listens)
SELECT date, number_active_users, number_active_users * 100.0 / t AS percentage_active_users
FROM daily, total ORDER BY date ASC NULLS LAST
"""


def daily_listeners(listens: DataFrame) -> DataFrame:
    """Distinct non-NULL listeners per non-NULL date; repeats change nothing."""
    return (
        listens.where(F.col("user_name").isNotNull() & F.col("listened_at").isNotNull())
        .select("user_name", listen_date().alias("listen_date"))
        .distinct()
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


DAILY_LISTENERS_SQL = f"""
SELECT {DUCKDB_DATE} AS listen_date, count(DISTINCT user_name) AS listeners
FROM listens WHERE user_name IS NOT NULL AND listened_at IS NOT NULL GROUP BY 1
"""


def _top_by(listens: DataFrame, key: str, k: int, extra: dict | None = None) -> DataFrame:
    """Plays and distinct listeners per non-NULL ``key``; the first ``k`` by plays.

    Two-level aggregation: (key, user) partial counts first, then per key.
    A hot key is spread over its listeners in the first level, and both
    levels combine map-side.
    """
    extra = extra or {}
    first = (
        listens.where(F.col(key).isNotNull())
        .groupBy(key, "user_name")
        .agg(F.count(F.lit(1)).alias("_plays"), *[agg.alias(name) for name, agg in extra.items()])
    )
    second = first.groupBy(key).agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count("user_name").alias("listeners"),
        *[F.max(name).alias(name) for name in extra],
    )
    return second.orderBy(F.desc("plays"), F.asc(key)).limit(k)


def top_tracks(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played recordings with plays, distinct listeners and a title.

    The title is one of the recording's non-NULL spellings (the largest).
    """
    return _top_by(listens, "recording_msid", k, {"track_name": F.max("track_name")})


def top_tracks_sql(k: int = 10) -> str:
    return f"""
SELECT recording_msid, count(*) AS plays, count(DISTINCT user_name) AS listeners, max(track_name) AS track_name
FROM listens WHERE recording_msid IS NOT NULL GROUP BY recording_msid
ORDER BY plays DESC, recording_msid ASC LIMIT {int(k)}
"""


def top_artists(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists (by id) with the most listens and their distinct listeners."""
    return _top_by(listens, "artist_msid", k)


def top_artists_sql(k: int = 10) -> str:
    return f"""
SELECT artist_msid, count(*) AS plays, count(DISTINCT user_name) AS listeners
FROM listens WHERE artist_msid IS NOT NULL GROUP BY artist_msid
ORDER BY plays DESC, artist_msid ASC LIMIT {int(k)}
"""


def user_engagement_summary(listens: DataFrame) -> DataFrame:
    """Per user: listens, active days, first and last time, distinct recordings.

    Listens are first reduced to (user, date, recording) with their counts
    and time bounds, combined map-side; the per-user distinct counts then
    run over that much smaller frame.
    """
    base = listens.groupBy("user_name", listen_date().alias("_d"), "recording_msid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("listened_at").alias("_first"),
        F.max("listened_at").alias("_last"),
    )
    return base.groupBy("user_name").agg(
        F.sum("_n").cast("long").alias("number_of_listens"),
        F.count_distinct("_d").alias("active_days"),
        F.min("_first").alias("first_listened_at"),
        F.max("_last").alias("last_listened_at"),
        F.count_distinct("recording_msid").alias("distinct_recordings"),
    )


USER_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT user_name, count(*) AS number_of_listens, count(DISTINCT {DUCKDB_DATE}) AS active_days,
       min(listened_at) AS first_listened_at, max(listened_at) AS last_listened_at,
       count(DISTINCT recording_msid) AS distinct_recordings
FROM listens GROUP BY user_name
"""


def rolling_active_users(listens: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day active users for every date up to the last date.

    Each distinct user-day is spread over the ``days`` window ends it counts
    toward (capped at the last date); (user, window end) pairs are made
    distinct and counted per window end.  Work is ``days`` times the
    user-days, combined map-side, never a per-date set of users.
    """
    known = listens.where(F.col("user_name").isNotNull() & listen_date().isNotNull())
    active = user_active_days(known)
    last = known.agg(F.max(listen_date()).alias("_last"))
    spread = active.select(
        "user_name",
        F.explode(
            F.sequence(F.col("listen_date"), F.date_add(F.col("listen_date"), days - 1))
        ).alias("window_end"),
    )
    return (
        spread.crossJoin(F.broadcast(last))
        .where(F.col("window_end") <= F.col("_last"))
        .select("user_name", "window_end")
        .distinct()
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def rolling_active_users_sql(days: int = 7) -> str:
    return f"""
WITH a AS (SELECT DISTINCT user_name, {DUCKDB_DATE} AS d FROM listens
           WHERE user_name IS NOT NULL AND listened_at IS NOT NULL),
ends AS (SELECT DISTINCT d + CAST(i AS INTEGER) AS window_end FROM a, range({int(days)}) t(i)
         WHERE d + CAST(i AS INTEGER) <= (SELECT max(d) FROM a))
SELECT window_end, count(DISTINCT user_name) AS active_users
FROM ends JOIN a ON a.d > window_end - {int(days)} AND a.d <= window_end
GROUP BY window_end
"""


def standard_reports(
    listens: DataFrame,
    day: str | dt.date = "2019-03-01",
    top_k: int = 10,
    days_k: int = 3,
    min_days: int = 7,
) -> dict[str, DataFrame]:
    """The five standard reports, keyed by name."""
    return {
        "top_users": top_users(listens, top_k),
        "listeners_on_date": listeners_on_date(listens, day),
        "first_song": first_song(listens),
        "top_days_per_user": top_days_per_user(listens, days_k),
        "daily_active_users": daily_active_users(listens, min_days),
    }


def run_reports(
    listens: DataFrame,
    output_dir: str | None = None,
    day: str | dt.date = "2019-03-01",
    top_k: int = 10,
    days_k: int = 3,
    min_days: int = 7,
) -> DataFrame:
    """Run the five reports, write each to its own output, and stack them.

    With ``output_dir`` each report is stored at ``<output_dir>/<name>`` (the
    five writes run as concurrent Spark jobs) and the stacked result is read
    back from those outputs, so each report is computed once.  Without it the
    stacked result is returned lazily.
    """
    reports = standard_reports(listens, day, top_k, days_k, min_days)
    if output_dir is not None:
        spark = listens.sparkSession
        paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in reports}
        run_concurrently(
            spark,
            {
                name: (lambda df=df, path=paths[name]: df.write.mode("errorifexists").parquet(path))
                for name, df in reports.items()
            }
        )
        reports = {name: spark.read.parquet(path) for name, path in paths.items()}
    return concat_results(*reports.items(), label="report")


RUN_REPORTS_SQL = f"""
SELECT 'top_users' AS report, * FROM ({top_users_sql()})
UNION ALL BY NAME SELECT 'listeners_on_date' AS report, * FROM ({listeners_on_date_sql()})
UNION ALL BY NAME SELECT 'first_song' AS report, * FROM ({FIRST_SONG_SQL})
UNION ALL BY NAME SELECT 'top_days_per_user' AS report, * FROM ({top_days_per_user_sql()})
UNION ALL BY NAME SELECT 'daily_active_users' AS report, * FROM ({daily_active_users_sql()})
"""

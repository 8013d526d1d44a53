"""Listening habits: sessions, what is played next, charts, retention, yearly reviews.

Every function takes the fact ``listens`` and returns a lazy DataFrame.  Rows
without the user, time or recording that a report needs are left out, text is
compared exactly, and days, weeks, months and years are in UTC.

An account with a large share of all listens never lands whole in one task:
what has to see its listens in order works on one day at a time, and only
facts about whole days are ordered by user.

Each ``*_SQL`` constant or function states the same result in DuckDB SQL over
a view named ``listens``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestats.functions import percent_of_total
from tunestats.functions.time import SECONDS_PER_DAY, epoch_day, listen_date
from tunestats.operators.activity import DUCKDB_DATE


def _by_known_users(listens: DataFrame) -> DataFrame:
    return listens.where(F.col("user_name").isNotNull() & F.col("listened_at").isNotNull())


def listening_sessions(listens: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's listens grouped into sessions, which a pause over ``gap`` seconds ends.

    Pauses are found within each day.  Whether a day goes on with the session
    of the day before is worked out on one row per user and day.
    """
    at = F.col("listened_at")
    day = ["user_name", "_day"]
    in_day = Window.partitionBy(*day).orderBy("listened_at")
    plays = (
        _by_known_users(listens)
        .withColumn("_day", at - F.pmod(at, F.lit(SECONDS_PER_DAY)))
        .withColumn("_opens", F.when(at - F.lag(at).over(in_day) > gap, at))
    )
    by_day = Window.partitionBy("user_name").orderBy("_day")
    days = (
        plays.groupBy(*day)
        .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.max("_opens").alias("_opened"))
        .withColumn("_before", F.lag("_last").over(by_day))
        .withColumn(
            "_anew", F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") > gap), F.col("_first"))
        )
        .withColumn(
            "_running",
            F.last(F.coalesce("_opened", "_anew"), ignorenulls=True).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*day, F.coalesce("_anew", "_running").alias("_start"))
    )
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        plays.withColumn("_own", F.max("_opens").over(so_far))
        .join(days, day)
        .groupBy("user_name", F.coalesce("_own", "_start").alias("session_start"), "recording_msid")
        .agg(F.max(at).alias("_end"), F.count(F.lit(1)).alias("_n"))
        .groupBy("user_name", "session_start")
        .agg(
            F.max("_end").alias("session_end"),
            F.sum("_n").alias("number_of_listens"),
            F.count("recording_msid").alias("recordings"),
        )
    )


def listening_sessions_sql(gap: int = 1800) -> str:
    return f"""
WITH marked AS (
  SELECT user_name, listened_at, recording_msid,
         CASE WHEN listened_at - lag(listened_at) OVER (PARTITION BY user_name ORDER BY listened_at) <= {int(gap)}
              THEN 0 ELSE 1 END AS opens
  FROM listens WHERE user_name IS NOT NULL AND listened_at IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY listened_at) AS session FROM marked)
SELECT user_name, min(listened_at) AS session_start, max(listened_at) AS session_end,
       count(*) AS number_of_listens, count(DISTINCT recording_msid) AS recordings
FROM numbered GROUP BY user_name, session
"""


def next_tracks(listens: DataFrame, k: int = 5, gap: int = 1800) -> DataFrame:
    """The ``k`` recordings most often played next after each recording.

    Two listens of a user follow each other if none lies between them and they
    are at most ``gap`` seconds apart; a listen that was sent again counts
    once, and a recording does not follow itself.

    Time is cut into spans.  Listens at the start of a span are also seen at
    the end of the one before, so that each span finds its followers alone.
    """
    span = max(SECONDS_PER_DAY, gap + 1)
    at = F.col("listened_at")
    own = at - F.pmod(at, F.lit(span))
    spans = F.when(at - own <= gap, F.array(own, own - span)).otherwise(F.array(own))
    in_span = Window.partitionBy("user_name", "_span").orderBy("listened_at", "recording_msid")
    follower = F.lead(F.struct("listened_at", "recording_msid")).over(in_span)
    pairs = (
        _by_known_users(listens)
        .where(F.col("recording_msid").isNotNull())
        .select("user_name", "listened_at", "recording_msid")
        .distinct()
        .withColumn("_span", F.explode(spans))
        .withColumn("_next", follower)
        .where((F.col("_span") == own) & (F.col("_next.listened_at") - at <= gap))
        .select("recording_msid", F.col("_next.recording_msid").alias("next_recording_msid"))
        .where("recording_msid != next_recording_msid")
    )
    by_count = Window.partitionBy("recording_msid").orderBy(F.desc("transitions"), "next_recording_msid")
    return (
        pairs.groupBy("recording_msid", "next_recording_msid")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .withColumn("position", F.row_number().over(by_count))
        .where(F.col("position") <= k)
        .select("recording_msid", F.col("position").cast("long"), "next_recording_msid", "transitions")
    )


def next_tracks_sql(k: int = 5, gap: int = 1800) -> str:
    return f"""
WITH heard AS (
  SELECT DISTINCT user_name, listened_at, recording_msid FROM listens
  WHERE user_name IS NOT NULL AND listened_at IS NOT NULL AND recording_msid IS NOT NULL),
followed AS (
  SELECT recording_msid, listened_at, lead(recording_msid) OVER w AS next_recording_msid, lead(listened_at) OVER w AS then_at
  FROM heard WINDOW w AS (PARTITION BY user_name ORDER BY listened_at, recording_msid)),
counted AS (
  SELECT recording_msid, next_recording_msid, count(*) AS transitions FROM followed
  WHERE then_at - listened_at <= {int(gap)} AND recording_msid != next_recording_msid GROUP BY ALL)
SELECT recording_msid,
       row_number() OVER (PARTITION BY recording_msid ORDER BY transitions DESC, next_recording_msid) AS position,
       next_recording_msid, transitions
FROM counted QUALIFY position <= {int(k)}
"""


def weekly_track_chart(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played recordings of each week, with their history in the chart.

    Weeks start on Monday.  Every task cuts a week's recordings to ``k``
    before they meet, and the history is read from the charts alone.
    """
    day = epoch_day("listened_at")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    by_plays = Window.partitionBy("week_start").orderBy(F.desc("plays"), "recording_msid")
    history = Window.partitionBy("recording_msid").orderBy("week_start")
    charts = (
        listens.where(F.col("recording_msid").isNotNull() & day.isNotNull())
        .groupBy(monday.alias("week_start"), "recording_msid")
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("position", F.row_number().over(by_plays))
        .where(F.col("position") <= k)
        .withColumn("position", F.col("position").cast("long"))
    )
    last_week = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start",
        "position",
        "recording_msid",
        "plays",
        F.when(last_week, F.lag("position").over(history)).alias("previous_position"),
        F.row_number().over(history).cast("long").alias("weeks_on_chart"),
    )


def weekly_track_chart_sql(k: int = 10) -> str:
    return f"""
WITH charts AS (
  SELECT CAST(date_trunc('week', {DUCKDB_DATE}) AS DATE) AS week_start, recording_msid, count(*) AS plays,
         row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, recording_msid) AS position
  FROM listens WHERE recording_msid IS NOT NULL AND listened_at IS NOT NULL
  GROUP BY 1, 2 QUALIFY position <= {int(k)})
SELECT c.week_start, c.position, c.recording_msid, c.plays, p.position AS previous_position,
       row_number() OVER (PARTITION BY c.recording_msid ORDER BY c.week_start) AS weeks_on_chart
FROM charts c LEFT JOIN charts p ON p.recording_msid = c.recording_msid AND p.week_start = c.week_start - 7
"""


def user_retention(listens: DataFrame) -> DataFrame:
    """Share of the users who began in a month that listened again in each later one.

    Listens are reduced to one row per user and month before they are
    compared.  All users of a cohort listened in its first month, so its count
    is the cohort's size.
    """
    months = (
        _by_known_users(listens)
        .select("user_name", F.trunc(listen_date(), "month").alias("active_month"))
        .where("active_month IS NOT NULL")
        .distinct()
        .withColumn("first_month", F.min("active_month").over(Window.partitionBy("user_name")))
    )
    cohort = F.first("active_users").over(Window.partitionBy("first_month").orderBy("active_month"))
    return (
        months.groupBy("first_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .withColumn("cohort_users", cohort)
        .where("active_month > first_month")
        .select(
            "first_month",
            "active_month",
            "cohort_users",
            "active_users",
            percent_of_total("active_users", "cohort_users").alias("percentage_active_users"),
        )
    )


USER_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT user_name, CAST(date_trunc('month', {DUCKDB_DATE}) AS DATE) AS active_month
  FROM listens WHERE user_name IS NOT NULL AND listened_at IS NOT NULL),
firsts AS (SELECT user_name, min(active_month) AS first_month FROM months GROUP BY user_name),
cohorts AS (SELECT first_month, count(*) AS cohort_users FROM firsts GROUP BY first_month)
SELECT first_month, active_month, cohort_users, count(*) AS active_users,
       count(*) * 100.0 / cohort_users AS percentage_active_users
FROM months JOIN firsts USING (user_name) JOIN cohorts USING (first_month)
WHERE active_month > first_month GROUP BY first_month, active_month, cohort_users
"""


def _favourite(listens: DataFrame, column: str) -> DataFrame:
    """Per user and year: listens, different ids in ``column``, and the one with most listens."""
    ranked = F.when(F.col(column).isNotNull(), F.struct(-F.col("_n"), F.col(column).alias("id")))
    return (
        listens.groupBy("user_name", "year", column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("user_name", "year")
        .agg(
            F.sum("_n").alias("number_of_listens"),
            F.count(column).alias(f"{column}_count"),
            F.min(ranked)["id"].alias(f"top_{column}"),
        )
    )


def year_in_review(listens: DataFrame) -> DataFrame:
    """Each user's year: listens, artists, favourites, and the longest run of days with a listen.

    A run over New Year is cut there.  Favourites with equally many listens
    are decided by the smallest id.
    """
    day: Column = epoch_day("listened_at")
    dated = _by_known_users(listens).where(day.isNotNull()).withColumn("year", F.year(listen_date()))
    user_year = ["user_name", "year"]
    in_order = Window.partitionBy(*user_year).orderBy("_day")
    streaks = (
        dated.select(*user_year, day.alias("_day"))
        .distinct()
        .withColumn("_run", F.col("_day") - F.row_number().over(in_order))
        .groupBy(*user_year, "_run")
        .agg(F.count(F.lit(1)).alias("_days"))
        .groupBy(*user_year)
        .agg(F.max("_days").alias("longest_streak"))
    )
    return (
        _favourite(dated, "artist_msid")
        .join(_favourite(dated, "recording_msid").drop("number_of_listens"), user_year)
        .join(streaks, user_year)
        .select(
            *user_year,
            "number_of_listens",
            F.col("artist_msid_count").alias("artists"),
            "top_artist_msid",
            "top_recording_msid",
            "longest_streak",
        )
    )


YEAR_IN_REVIEW_SQL = f"""
WITH dated AS (
  SELECT *, {DUCKDB_DATE} AS d, CAST(year(d) AS INTEGER) AS year
  FROM listens WHERE user_name IS NOT NULL AND listened_at IS NOT NULL),
artists AS (SELECT user_name, year, artist_msid FROM dated WHERE artist_msid IS NOT NULL GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY count(*) DESC, artist_msid) = 1),
recordings AS (SELECT user_name, year, recording_msid FROM dated WHERE recording_msid IS NOT NULL GROUP BY 1, 2, 3
               QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY count(*) DESC, recording_msid) = 1),
runs AS (SELECT user_name, year, d - CAST(row_number() OVER (PARTITION BY user_name, year ORDER BY d) AS INTEGER) AS run
         FROM (SELECT DISTINCT user_name, year, d FROM dated)),
streaks AS (SELECT user_name, year, max(n) AS longest_streak
            FROM (SELECT user_name, year, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL),
totals AS (SELECT user_name, year, count(*) AS number_of_listens, count(DISTINCT artist_msid) AS artists
           FROM dated GROUP BY ALL)
SELECT user_name, year, number_of_listens, totals.artists, artists.artist_msid AS top_artist_msid,
       recordings.recording_msid AS top_recording_msid, longest_streak
FROM totals JOIN streaks USING (user_name, year)
LEFT JOIN artists USING (user_name, year) LEFT JOIN recordings USING (user_name, year)
"""

"""Data-quality checks and cleaning of the received log and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestats.functions.time import epoch_day, has_fraction, whole_seconds_between
from tunestats.schemas import IDENTITY_COLUMNS
from tunestats.sources.log import FLATTEN_LOG_SQL, flatten_metadata

# The rules of ``validate_raw_log``, in report order.
LOG_RULES = (
    "null_user",
    "null_time",
    "null_recording",
    "bad_metadata",
    "missing_ids",
    "arrived_before_play",
    "late_arrival",
    "exact_repeat",
)

LATE_SECONDS = 86400


def _arrived_later_than(seconds: int) -> F.Column:
    """Whether a row arrived more than ``seconds`` after its play started.

    The play time is only compared, so one of any size is judged.
    """
    played, arrived = F.col("listened_at"), F.col("inserted_at")
    latest = F.unix_seconds(arrived) - F.lit(seconds)
    return (played < latest) | ((played == latest) & has_fraction(arrived))


def validate_raw_log(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Rows of the received log breaking each rule, one row per rule.

    One pass: the metadata is parsed where it lies and only its digest and
    what the rules ask of it are moved.  Equal rows are grouped (combined
    map-side), so each distinct row comes with its number of copies; every
    rule is then a copy-weighted conditional sum over the distinct rows, and
    exact repeats are the copies beyond the first.
    """
    flat = flatten_metadata(
        log.withColumn("_digest", F.sha2("track_metadata", 256)), object_flag="_is_object"
    )
    no_ids = F.col("album_msid").isNull() | F.col("artist_msid").isNull()
    keys = [c for c in log.columns if c != "track_metadata"]
    distinct = (
        flat.select(*keys, "_digest", "_is_object", (F.col("_is_object") & no_ids).alias("_no_ids"))
        .groupBy(*keys, "_digest", "_is_object", "_no_ids")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    copies = F.col("_copies")

    def weighted(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies).otherwise(F.lit(0))), F.lit(0)).cast("long")

    rules = distinct.agg(
        weighted(F.col("user_name").isNull()).alias("null_user"),
        weighted(F.col("listened_at").isNull()).alias("null_time"),
        weighted(F.col("recording_msid").isNull()).alias("null_recording"),
        weighted(~F.col("_is_object")).alias("bad_metadata"),
        weighted(F.col("_no_ids")).alias("missing_ids"),
        weighted(F.col("listened_at") > F.unix_seconds("inserted_at")).alias("arrived_before_play"),
        weighted(_arrived_later_than(late_seconds)).alias("late_arrival"),
        F.coalesce(F.sum(copies - F.lit(1)), F.lit(0)).cast("long").alias("exact_repeat"),
    )
    return rules.unpivot([], list(LOG_RULES), "rule_name", "violations")


def late_arrivals(log: DataFrame, max_delay_seconds: int = LATE_SECONDS) -> DataFrame:
    """Log rows that arrived more than ``max_delay_seconds`` after the play."""
    return log.where(_arrived_later_than(max_delay_seconds)).select(
        "user_name",
        "recording_msid",
        "listened_at",
        "inserted_at",
        whole_seconds_between(F.col("inserted_at"), F.col("listened_at")).alias("delay_seconds"),
        F.date_from_unix_date(epoch_day(F.unix_seconds(F.col("inserted_at")))).alias(
            "arrival_date"
        ),
    )


def dedupe_listens(listens: DataFrame) -> DataFrame:
    """The fact without exact repeats: all columns compared, NULLs equal."""
    return listens.distinct()


DEDUPE_LISTENS_SQL = "SELECT DISTINCT * FROM listens"


def dedupe_log_resubmissions(log: DataFrame) -> DataFrame:
    """One row per listen identity with its first arrival and number of copies.

    The identity is (user, time, recording) with NULLs equal.  The metadata
    kept is that of a row with the smallest arrival time.  All three
    aggregates combine map-side.
    """
    return log.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("inserted_at").alias("first_inserted_at"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("track_metadata", "inserted_at").alias("track_metadata"),
    )


LATE_ARRIVALS_SQL = """
SELECT user_name, recording_msid, listened_at, inserted_at,
       CAST(trunc((epoch_us(inserted_at) - listened_at * 1000000) / 1000000) AS BIGINT) AS delay_seconds,
       CAST(inserted_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM listen_log
WHERE listened_at IS NOT NULL AND epoch_us(inserted_at) - listened_at * 1000000 > CAST(86400 AS BIGINT) * 1000000
"""

DEDUPE_LOG_RESUBMISSIONS_SQL = """
SELECT user_name, listened_at, recording_msid, min(inserted_at) AS first_inserted_at,
       count(*) AS copies, arg_min(track_metadata, inserted_at) AS track_metadata
FROM listen_log GROUP BY ALL
"""

VALIDATE_RAW_LOG_SQL = f"""
WITH f AS (
  SELECT l.*, fl.album_msid, fl.artist_msid,
         CASE WHEN json_valid(l.track_metadata) THEN json_type(l.track_metadata::JSON) = 'OBJECT'
              ELSE false END AS is_object,
         epoch_us(l.inserted_at) - l.listened_at * 1000000 AS gap
  FROM (SELECT *, row_number() OVER () AS rid FROM listen_log) l
  JOIN (SELECT *, row_number() OVER () AS rid FROM ({FLATTEN_LOG_SQL})) fl USING (rid)
)
SELECT 'null_user' AS rule_name, count(*) FILTER (WHERE user_name IS NULL) AS violations FROM f
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE listened_at IS NULL) FROM f
UNION ALL SELECT 'null_recording', count(*) FILTER (WHERE recording_msid IS NULL) FROM f
UNION ALL SELECT 'bad_metadata', count(*) FILTER (WHERE NOT is_object) FROM f
UNION ALL SELECT 'missing_ids', count(*) FILTER (WHERE is_object AND (album_msid IS NULL OR artist_msid IS NULL)) FROM f
UNION ALL SELECT 'arrived_before_play', count(*) FILTER (WHERE gap < 0) FROM f
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE gap > CAST(86400 AS BIGINT) * 1000000) FROM f
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM listen_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log))
"""

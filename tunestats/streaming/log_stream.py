"""Structured Streaming jobs over the arriving log and over landing files.

Sources are file streams: the received log as Parquet files arriving in a
folder, and landing NDJSON files arriving in a folder.  Each job takes a
streaming DataFrame (or a folder), an output folder and a checkpoint folder,
and starts a query; ``trigger`` defaults to processing everything available
and stopping, which turns a job into a restartable incremental batch.  A
restart with the same checkpoint resumes after the last committed batch.

Two kinds of sink are used:

- append-only results (flattened fact, late arrivals, closed hourly windows,
  incremental landing loads) go to Spark's Parquet file sink, which records
  committed files in its own log, so a replayed batch never duplicates rows;
- running aggregates store what each batch adds up to, one partition of a plain
  Parquet table for each batch, and a read combines them.  A batch that is replayed
  after a crash overwrites its own partition, so nothing counts twice.  The stream
  itself keeps no state, however many users and days it has seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunestats.functions.time import listen_timestamp
from tunestats.operators.activity import listens_per_user, user_active_days
from tunestats.operators.quality import late_arrivals
from tunestats.plans.maintenance import merge_into_stored_dimension
from tunestats.plans.reports import daily_active_users, first_song_key
from tunestats.schemas import DIMENSIONS, IDENTITY_COLUMNS, LISTEN_COLUMNS, LISTEN_LOG
from tunestats.sources.landing import MALFORMED, OK, classify_lines, listen_fields
from tunestats.sources.log import flatten_log
from tunestats.sources.tables import path_exists

BATCH_COLUMN = "_batch"

# Fixed schema of Spark's binary file source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def read_log_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The received log as a stream of Parquet files arriving under ``folder``.

    Files may arrive in sub-folders (for example one per arrival date).
    """
    reader = spark.readStream.schema(LISTEN_LOG).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    return query


def _append_files(df: DataFrame, path: str, checkpoint: str, trigger, partition_by=None):
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, trigger)


def _store_partials(
    stream: DataFrame, partial: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger
) -> StreamingQuery:
    """Store ``partial`` of each batch as the batch's own partition of a table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            partial(batch)
            .withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def _partials(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored partial results of all batches; a stream that has written nothing has none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# Columns of each running aggregate's partial results (keys first, then values).
LISTENS_PER_USER_STATE = T.StructType(
    [T.StructField("user_name", T.StringType()), T.StructField("number_of_listens", T.LongType())]
)
USER_DAYS_STATE = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("listen_date", T.DateType()),
    ]
)
HOURLY_STATE = T.StructType(
    [
        T.StructField("_hour", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("_plays", T.LongType()),
    ]
)
DEDUPE_STATE = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("listened_at", T.LongType()),
        T.StructField("recording_msid", T.StringType()),
        T.StructField("first_inserted_at", T.TimestampType()),
    ]
)
FIRST_SONG_STATE = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField(
            "_first",
            T.StructType(
                [
                    T.StructField("t_null", T.BooleanType()),
                    T.StructField("t", T.LongType()),
                    T.StructField("n_null", T.BooleanType()),
                    T.StructField("n", T.StringType()),
                ]
            ),
        ),
    ]
)


# Append-only jobs.


def flatten_log_to_fact(stream: DataFrame, fact_dir: str, checkpoint: str, trigger=None):
    """Flatten arriving log rows and append them to the fact (six columns)."""
    return _append_files(flatten_log(stream).select(*LISTEN_COLUMNS), fact_dir, checkpoint, trigger)


def late_arrivals_stream(
    stream: DataFrame, out_dir: str, checkpoint: str, max_delay_seconds: int = 86400, trigger=None
):
    """Flag arriving rows that reached the service more than a delay after play.

    The same row-level transformation as the batch report, applied per batch.
    """
    return _append_files(late_arrivals(stream, max_delay_seconds), out_dir, checkpoint, trigger)


def hourly_plays_watermarked(
    stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "1 hour", trigger=None
):
    """Plays and distinct listeners per event-time hour, late rows dropped.

    A listen cannot be played after it arrived, so one from a clock that runs
    ahead counts at its arrival; otherwise it would move the watermark past
    all that follows.  Rows more than ``delay`` behind the latest time seen
    are dropped; an hour is written once the watermark passes its end.
    Listeners are counted exactly: per (hour, user) first, then per hour,
    both stages keyed by the closed window.
    """
    timed = stream.where(F.col("listened_at").isNotNull()).withColumn(
        "_ts", F.least(listen_timestamp("listened_at"), F.col("inserted_at"))
    )
    per_user = (
        timed.withWatermark("_ts", delay)
        .groupBy(F.window("_ts", "1 hour").alias("_w"), "user_name")
        .agg(F.count(F.lit(1)).alias("_plays"))
    )
    per_hour = per_user.groupBy("_w").agg(
        F.sum("_plays").cast("long").alias("plays"), F.count("user_name").alias("listeners")
    )
    out = per_hour.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "plays", "listeners",
    )
    return _append_files(out, out_dir, checkpoint, trigger)


# Running aggregates: partial results by batch, combined on read.


def listens_per_user_stream(stream: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """Listen counts per user of each arriving batch."""
    return _store_partials(stream, listens_per_user, state_dir, checkpoint, trigger)


def listens_per_user_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Listen count per user over all batches so far."""
    counts = _partials(spark, state_dir, LISTENS_PER_USER_STATE)
    return counts.groupBy("user_name").agg(F.sum("number_of_listens").alias("number_of_listens"))


def user_days_stream(stream: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """The days on which each arriving batch has listens of a user, late rows included.

    Feeds daily listeners and daily active users.
    """
    return _store_partials(stream, user_active_days, state_dir, checkpoint, trigger)


def _user_days(spark: SparkSession, state_dir: str) -> DataFrame:
    return _partials(spark, state_dir, USER_DAYS_STATE).distinct()


def daily_listeners_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return (
        _user_days(spark, state_dir)
        .where(F.col("listen_date").isNotNull() & F.col("user_name").isNotNull())
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


def daily_active_users_state(
    spark: SparkSession, state_dir: str, min_days: int = 7
) -> DataFrame:
    """Daily active users over the user-days so far (the batch report).

    One row per user-day, with a time on that day, keeps every date and every
    user, which is all the report reads.
    """
    as_listens = _user_days(spark, state_dir).select(
        "user_name",
        (F.unix_date(F.col("listen_date")).cast("long") * F.lit(86400)).alias("listened_at"),
    )
    return daily_active_users(as_listens, min_days)


def hourly_plays_stream(stream: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """Plays per (UTC hour, user) of each arriving batch by play time, no lateness limit."""
    hour = F.floor(F.col("listened_at") / F.lit(3600)) * F.lit(3600)

    def partial(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("listened_at").isNotNull())
            .groupBy(hour.cast("long").alias("_hour"), "user_name")
            .agg(F.count(F.lit(1)).alias("_plays"))
        )

    return _store_partials(stream, partial, state_dir, checkpoint, trigger)


def hourly_plays_state(spark: SparkSession, state_dir: str) -> DataFrame:
    pairs = _partials(spark, state_dir, HOURLY_STATE).groupBy("_hour", "user_name").agg(F.sum("_plays").alias("_plays"))
    per_hour = pairs.groupBy("_hour").agg(
        F.sum("_plays").cast("long").alias("plays"), F.count("user_name").alias("listeners")
    )
    return per_hour.select(
        listen_timestamp("_hour").alias("window_start"),
        listen_timestamp(F.col("_hour") + F.lit(3600)).alias("window_end"),
        "plays",
        "listeners",
    )


def _first_arrivals(rows: DataFrame, arrival: str) -> DataFrame:
    return rows.groupBy(*IDENTITY_COLUMNS).agg(F.min(arrival).alias("first_inserted_at"))


def dedupe_stream(stream: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """One row per listen identity of each arriving batch, with its first arrival there."""
    return _store_partials(
        stream, lambda batch: _first_arrivals(batch, "inserted_at"), state_dir, checkpoint, trigger
    )


def dedupe_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per listen identity with its first arrival over all batches so far."""
    return _first_arrivals(_partials(spark, state_dir, DEDUPE_STATE), "first_inserted_at")


def first_song_stream(stream: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """Each user's earliest track among the (possibly late) rows of each arriving batch."""

    def partial(batch: DataFrame) -> DataFrame:
        return flatten_log(batch).groupBy("user_name").agg(F.min(first_song_key()).alias("_first"))

    return _store_partials(stream, partial, state_dir, checkpoint, trigger)


def first_song_state(spark: SparkSession, state_dir: str) -> DataFrame:
    firsts = _partials(spark, state_dir, FIRST_SONG_STATE).groupBy("user_name").agg(F.min("_first").alias("_first"))
    return firsts.select("user_name", F.col("_first.n").alias("first_song"))


# Per-batch merge into a stored dimension.


def album_dimension_upsert(stream: DataFrame, albums_dir: str, checkpoint: str, trigger=None):
    """Merge each batch's distinct album pairs into the stored albums table.

    Only unseen pairs are appended; a replayed batch finds its pairs already
    stored and appends nothing.
    """
    columns = DIMENSIONS["albums"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_stored_dimension(albums_dir, batch.select(*columns).distinct(), columns)

    pairs = flatten_log(stream).select(*columns)
    return _start(pairs.writeStream.foreachBatch(merge_batch), checkpoint, trigger)


# Landing files, loaded incrementally.


def read_landing_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger=None
) -> DataFrame:
    """Landing files arriving under ``folder`` as numbered lines.

    Each file arrives once (the source records processed files in the
    checkpoint) and is split into ``(file_name, line_no, line)``.  A landing
    file is read as one record, so files are expected to be collector
    uploads of bounded size (well under the 2 GB record limit).
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    lines = files.select(
        F.col("path").alias("file_name"),
        F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("_i", "line"),
    )
    return lines.select(
        "file_name", (F.col("_i") + F.lit(1)).cast("long").alias("line_no"), "line"
    )


LOADED_KIND = "kind"


def incremental_landing_load(
    lines_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Append listens of newly arrived landing files; quarantine bad lines.

    One Parquet file sink partitioned by ``kind``: 'listen' rows hold the
    fact columns with their file and line, 'quarantine' rows hold malformed
    lines with file, line number, text and reason.  The file source and sink
    together load each file exactly once across stops and restarts.
    """
    classified = classify_lines(lines_stream).where(F.col("status") != F.lit("blank"))
    exploded = classified.select(
        "file_name", "line_no", "status", "reason",
        F.when(F.col("status") == F.lit(MALFORMED), F.col("line")).alias("line"),
        F.explode_outer(F.when(F.col("status") == F.lit(OK), F.col("listens"))).alias("_l"),
    )
    flat = exploded.where(
        (F.col("status") == F.lit(MALFORMED)) | F.col("_l").isNotNull()
    ).select(
        F.when(F.col("status") == F.lit(OK), F.lit("listen")).otherwise(F.lit("quarantine")).alias(
            LOADED_KIND
        ),
        "file_name", "line_no", "line", "reason",
        *listen_fields(F.col("_l")),
    )
    out = flat.select(LOADED_KIND, "file_name", "line_no", "line", "reason", *LISTEN_COLUMNS)
    return _append_files(out, out_dir, checkpoint, trigger, partition_by=[LOADED_KIND])


def loaded_listens(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact rows of an incremental landing load (partition-pruned read)."""
    return spark.read.parquet(out_dir).where(F.col(LOADED_KIND) == F.lit("listen")).select(
        *LISTEN_COLUMNS
    )


def loaded_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col(LOADED_KIND) == F.lit("quarantine")).select(
        "file_name", "line_no", "line", "reason"
    )


# DuckDB statements of the final state of each log stream, over a view named
# ``listen_log`` holding every row that arrived.
_LOG_DATE = "(DATE '1970-01-01' + CAST(floor(listened_at / 86400) AS INTEGER))"

STREAM_LISTENS_PER_USER_SQL = """
SELECT user_name, count(*) AS number_of_listens FROM listen_log GROUP BY user_name
"""

STREAM_DAILY_LISTENERS_SQL = f"""
SELECT {_LOG_DATE} AS listen_date, count(DISTINCT user_name) AS listeners
FROM listen_log WHERE user_name IS NOT NULL AND listened_at IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_ACTIVE_USERS_SQL = f"""
WITH days AS (SELECT DISTINCT user_name, {_LOG_DATE} AS d FROM listen_log WHERE user_name IS NOT NULL),
q AS (SELECT user_name FROM days GROUP BY user_name HAVING count(d) >= 7),
daily AS (SELECT d AS date, count(*) AS number_active_users FROM days
          WHERE user_name IN (SELECT user_name FROM q) GROUP BY d),
total AS (SELECT count(DISTINCT user_name) AS t FROM listen_log)
SELECT date, number_active_users, number_active_users * 100.0 / t AS percentage_active_users
FROM daily, total ORDER BY date ASC NULLS LAST
"""

STREAM_HOURLY_PLAYS_SQL = """
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(*) AS plays, count(DISTINCT user_name) AS listeners
FROM (SELECT *, CAST(floor(listened_at / 3600) AS BIGINT) AS h FROM listen_log
      WHERE listened_at IS NOT NULL)
GROUP BY h
"""

STREAM_DEDUPE_LISTENS_SQL = """
SELECT user_name, listened_at, recording_msid, min(inserted_at) AS first_inserted_at
FROM listen_log GROUP BY ALL
"""

STREAM_FIRST_SONG_SQL = """
SELECT user_name, first_song FROM (
  SELECT user_name,
         CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->>'track_name' END AS first_song,
         row_number() OVER (PARTITION BY user_name ORDER BY listened_at ASC NULLS LAST,
             CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->>'track_name' END ASC NULLS LAST) AS rn
  FROM listen_log) WHERE rn = 1
"""

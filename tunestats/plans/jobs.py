"""Ready-to-run jobs over a dataset folder.

Each job takes a session and a dataset folder holding the tables
``listens.parquet``, ``listen_log.parquet`` and ``listen_lines.parquet``,
runs one operation over the whole tables, and returns the result as a
DataFrame.  Report parameters (``k``, ``day``, ``min_days``, ...) are
keyword-only with the reports' defaults.  Jobs that store tables write them into a
fresh folder under the session's shared work folder (see
``tunestats.sources.tables.work_root``) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.operators import activity, artist_names, dimensions, habits, quality, sketches, taste
from tunestats.plans import constrained, etl, maintenance, reports
from tunestats.schemas import DIMENSIONS, FLAT_COLUMNS, LISTEN_COLUMNS
from tunestats.sources import landing, tables
from tunestats.sources import log as log_source
from tunestats.sources.tables import new_run_dir, read_table, table_path
from tunestats.streaming import log_stream


def _listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listens")


# Fact reports and building blocks.


def listens_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listen count for every user, NULL user as one group."""
    return activity.listens_per_user(_listens(spark, data_dir))


def listens_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listen count for every user and UTC date."""
    return activity.listens_per_user_day(_listens(spark, data_dir))


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, date) pairs: the days each user listened."""
    return activity.user_active_days(_listens(spark, data_dir))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL users in the fact."""
    return activity.total_users(_listens(spark, data_dir))


def active_days_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct active dates per user."""
    return activity.active_days_per_user(_listens(spark, data_dir))


def users_per_day(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Distinct qualified users (at least min_days active days) per date."""
    return activity.users_per_day(_listens(spark, data_dir), min_days)


def users_with_min_days(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Users active on at least min_days distinct dates."""
    return activity.users_with_min_days(_listens(spark, data_dir), min_days)


def qualified_user_days(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """The active days of users with at least min_days active days."""
    return activity.qualified_user_days(_listens(spark, data_dir), min_days)


def listen_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listen numbered within its user by time, then title."""
    return activity.listen_sequence(_listens(spark, data_dir))


def rank_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's days ranked by listen count, ties sharing a rank."""
    return activity.rank_user_days(_listens(spark, data_dir))


def moving_active_days(spark: SparkSession, data_dir: str, *, rows: int = 7) -> DataFrame:
    """Distinct dates among each user-day and its rows - 1 preceding ones."""
    return activity.moving_active_days(_listens(spark, data_dir), rows)


def filter_on_date(spark: SparkSession, data_dir: str, *, day: str = "2019-03-01") -> DataFrame:
    """Listens on one UTC day."""
    return activity.filter_on_date(_listens(spark, data_dir), day)


def listen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listen with its UTC timestamp and date."""
    return activity.listen_dates(_listens(spark, data_dir))


def concat_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user and per-user-day counts stacked by column name."""
    listens = _listens(spark, data_dir)
    return activity.concat_results(
        ("listens_per_user", activity.listens_per_user(listens)),
        ("listens_per_user_day", activity.listens_per_user_day(listens)),
    )


def top_users(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k users with the most listens."""
    return reports.top_users(_listens(spark, data_dir), k)


def listeners_on_date(spark: SparkSession, data_dir: str, *, day: str = "2019-03-01") -> DataFrame:
    """Distinct listeners on one UTC day."""
    return reports.listeners_on_date(_listens(spark, data_dir), day)


def first_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earliest track."""
    return reports.first_song(_listens(spark, data_dir))


def top_days_per_user(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Each user's busiest days (rank at most k, ties kept)."""
    return reports.top_days_per_user(_listens(spark, data_dir), k)


def daily_active_users(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Per date, qualified users who listened and their share of all users."""
    return reports.daily_active_users(_listens(spark, data_dir), min_days)


def daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per date."""
    return reports.daily_listeners(_listens(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k most played recordings with plays and distinct listeners."""
    return reports.top_tracks(_listens(spark, data_dir), k)


def top_artists(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k most played artists with plays and distinct listeners."""
    return reports.top_artists(_listens(spark, data_dir), k)


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: listens, active days, first and last time, recordings."""
    return reports.user_engagement_summary(_listens(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Trailing active users per date over a window of days."""
    return reports.rolling_active_users(_listens(spark, data_dir), days=days)


def monthly_active_users(spark: SparkSession, data_dir: str, *, days: int = 28) -> DataFrame:
    """Trailing active users per date over four weeks."""
    return reports.rolling_active_users(_listens(spark, data_dir), days=days)


# Approximate counts.


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog++)."""
    return sketches.approx_total_users(_listens(spark, data_dir))


def approx_listeners_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per date."""
    return sketches.approx_listeners_per_day(_listens(spark, data_dir))


def approx_active_days_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active dates per user."""
    return sketches.approx_active_days_per_user(_listens(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Daily active users with estimated counts, exact qualification."""
    return sketches.approx_daily_active_users(_listens(spark, data_dir), min_days)


def approx_top_users(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k heaviest users from merged Misra-Gries summaries."""
    return sketches.approx_top_users(_listens(spark, data_dir), k)


def approx_listeners_on_date(spark: SparkSession, data_dir: str, *, day: str = "2019-03-01") -> DataFrame:
    """Estimated distinct listeners on one UTC day."""
    return sketches.approx_listeners_on_date(_listens(spark, data_dir), day)


# Received log.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_lines")


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files that were checked on arrival, for loads that accept no bad line."""
    return read_table(spark, data_dir, "archive_lines")


def flatten_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received log with names and ids lifted out of the metadata JSON."""
    return log_source.flatten_log(_log(spark, data_dir))


def fact_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received log projected onto the six fact columns."""
    return log_source.fact_from_log(_log(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the received log."""
    return dimensions.dim_users(_log(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (artist name, artist id) pairs of the received log."""
    return dimensions.dim_artists(log_source.flatten_log(_log(spark, data_dir)))


def dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (album name, album id) pairs of the received log."""
    return dimensions.dim_albums(log_source.flatten_log(_log(spark, data_dir)))


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (track name, album id) pairs of the received log."""
    return dimensions.dim_tracks(log_source.flatten_log(_log(spark, data_dir)))


def artist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (artist name, album id) pairs: the album-centred artists table."""
    return dimensions.artist_albums(log_source.flatten_log(_log(spark, data_dir)))


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids seen under several names, with listen counts."""
    return dimensions.artist_spelling_variants(log_source.flatten_log(_log(spark, data_dir)))


def unify_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist id with the one id that stands for the artist."""
    return artist_names.unify_artists(log_source.flatten_log(_log(spark, data_dir)))


def similar_artist_names(spark: SparkSession, data_dir: str, *, max_share: float = 0.2) -> DataFrame:
    """Pairs of artist names spelled almost alike, as likely typing errors."""
    return artist_names.similar_artist_names(log_source.flatten_log(_log(spark, data_dir)), max_share)


def validate_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the received log breaking each data-quality rule."""
    return quality.validate_raw_log(_log(spark, data_dir))


def dedupe_log_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listen identity with its first arrival and copies."""
    return quality.dedupe_log_resubmissions(_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, *, max_delay_seconds: int = 86400) -> DataFrame:
    """Log rows that arrived more than max_delay_seconds after the play."""
    return quality.late_arrivals(_log(spark, data_dir), max_delay_seconds)


def dedupe_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact without exact repeats."""
    return quality.dedupe_listens(_listens(spark, data_dir))


# Listening habits.


def listening_sessions(spark: SparkSession, data_dir: str, *, gap: int = 1800) -> DataFrame:
    """Each user's listens grouped into sessions, ended by a pause over gap seconds."""
    return habits.listening_sessions(_listens(spark, data_dir), gap)


def next_tracks(spark: SparkSession, data_dir: str, *, k: int = 5, gap: int = 1800) -> DataFrame:
    """The k recordings most often played next after each recording."""
    return habits.next_tracks(_listens(spark, data_dir), k, gap)


def weekly_track_chart(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k most played recordings of each week, with their history in the chart."""
    return habits.weekly_track_chart(_listens(spark, data_dir), k)


def user_retention_by_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users who began in a month that listened again in later ones."""
    return habits.user_retention(_listens(spark, data_dir))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's year: listens, artists, favourites and longest streak."""
    return habits.year_in_review(_listens(spark, data_dir))


def listener_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 2, min_similarity: float = 0.2
) -> DataFrame:
    """Pairs of artists that share many of their listeners."""
    return taste.listener_overlap(_listens(spark, data_dir), min_shared, min_similarity)


def recommend_artists(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Artists that each user may like, by whom the listeners of theirs also hear."""
    return taste.recommend_artists(_listens(spark, data_dir), k)


def unusual_accounts(spark: SparkSession, data_dir: str, *, limit: float = 5) -> DataFrame:
    """Accounts whose busiest 24 hours point to automated listening."""
    return taste.unusual_accounts(_listens(spark, data_dir), limit)


# Landing lines.


def scan_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines read with the declared raw schema; fails on a malformed line."""
    return landing.scan_ndjson(_archive(spark, data_dir))


def validate_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed landing line with a reason."""
    return landing.validate_ndjson(_lines(spark, data_dir))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bad lines, listens and those already received, for each landing file."""
    return landing.landing_file_report(_lines(spark, data_dir), _log(spark, data_dir))


def export_ndjson(spark: SparkSession, data_dir: str, *, path: str | None = None) -> DataFrame:
    """Write the received log as landing files to a new folder, and return what they hold."""
    return landing.export_ndjson(_log(spark, data_dir), path or new_run_dir(spark, "export_ndjson"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined lines and good listens, return the per-line status."""
    run = new_run_dir(spark, "quarantine_bad_lines")
    staged = etl.stage_landing(_lines(spark, data_dir), f"{run}/staging")
    tables.run_concurrently(
        spark,
        {
            "quarantine": lambda: etl.staged_quarantine(staged).write.parquet(f"{run}/quarantine"),
            "listens": lambda: etl.staged_listens(staged).write.parquet(f"{run}/listens"),
        }
    )
    return etl.staged_status(staged)


def etl_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines into the fact and four dimensions; fails on a malformed line."""
    run = new_run_dir(spark, "etl_star_schema")
    return etl.load_landing_star_schema(
        _archive(spark, data_dir), f"{run}/tables", f"{run}/staging"
    ).fact


def etl_album_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines into the album-centred model; fails on a malformed line."""
    run = new_run_dir(spark, "etl_album_model")
    return etl.load_landing_album_model(
        _archive(spark, data_dir), f"{run}/tables", f"{run}/staging"
    ).fact


def etl_star_schema_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines into the star schema, malformed lines quarantined."""
    run = new_run_dir(spark, "etl_star_schema_quarantine")
    return etl.load_landing_with_quarantine(
        _lines(spark, data_dir), f"{run}/tables", f"{run}/staging"
    ).fact


def etl_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received log into the fact and four dimensions."""
    run = new_run_dir(spark, "etl_from_log")
    return etl.load_log_star_schema(_log(spark, data_dir), f"{run}/tables", f"{run}/staging").fact


def etl_constrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received log as a star schema with checked keys; every listen with its names."""
    run = new_run_dir(spark, "etl_constrained_model")
    stored = constrained.load_constrained_model(_log(spark, data_dir), f"{run}/tables", f"{run}/staging")
    return constrained.with_names(stored)


def erase_users(
    spark: SparkSession, data_dir: str, *, users: tuple[str, ...] = ("loopwell_radio",)
) -> DataFrame:
    """Load the log, then erase accounts from all stored tables, as after a deletion request."""
    run = new_run_dir(spark, "erase_users")
    log = _log(spark, data_dir)
    etl.load_log_star_schema(log, f"{run}/tables", f"{run}/staging")
    return etl.erase_users(log, f"{run}/tables", f"{run}/staging", list(users)).fact


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, then run the load again as a restart would: nothing doubles."""
    run = new_run_dir(spark, "resume_interrupted_load")
    log = _log(spark, data_dir)
    etl.resume_log_star_schema(log, f"{run}/tables", f"{run}/staging-1")
    return etl.resume_log_star_schema(log, f"{run}/tables", f"{run}/staging-2").fact


# Stored tables and their upkeep.


def write_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact once; a second call finds it complete and does nothing."""
    target = f"{new_run_dir(spark, 'write_if_absent')}/listens"
    listens = _listens(spark, data_dir)
    tables.write_if_absent(listens, target)
    tables.write_if_absent(listens, target)
    return spark.read.parquet(target)


def write_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact as a new table and read it back."""
    target = f"{new_run_dir(spark, 'write_new_table')}/listens"
    tables.write_new_table(_listens(spark, data_dir), target)
    return spark.read.parquet(target)


def write_fact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by date twice; the rerun replaces the same partitions."""
    target = f"{new_run_dir(spark, 'write_fact_by_date')}/listens"
    listens = _listens(spark, data_dir)
    maintenance.write_fact_by_date(listens, target)
    return maintenance.write_fact_by_date(listens, target)


def run_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str = "2019-03-01",
    top_k: int = 10,
    days_k: int = 3,
    min_days: int = 7,
) -> DataFrame:
    """The five standard reports, each stored, stacked into one result."""
    out = f"{new_run_dir(spark, 'run_reports')}/reports"
    return reports.run_reports(
        _listens(spark, data_dir), output_dir=out, day=day, top_k=top_k, days_k=days_k,
        min_days=min_days,
    )


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    target: str | None = None,
    day: str = "2019-03-01",
    top_k: int = 10,
    days_k: int = 3,
    min_days: int = 7,
) -> DataFrame:
    """Load landing files into a target folder, then run the five reports on what is stored.

    ``path`` names a file or folder of newline-delimited JSON; without it the
    dataset's ``archive_lines`` are loaded.  ``target`` is a new folder unless
    given; complete tables in it stay as they are and are reported on.
    """
    run = new_run_dir(spark, "load_and_report")
    lines = landing.read_landing_lines(spark, path) if path else _archive(spark, data_dir)
    stored = etl.load_landing_star_schema(lines, target or f"{run}/tables", f"{run}/staging").fact
    return reports.run_reports(
        stored, output_dir=f"{run}/reports", day=day, top_k=top_k, days_k=days_k, min_days=min_days
    )


# Example caller statement for ``sql_over_model``: plays per user and album
# for albums known to the album dimension, at least a bound number of plays.
# The dimension is used as a filter (IN), not joined: one album id can have
# several spellings there, and a join would count its plays once per spelling.
MODEL_EXAMPLE_SQL = """
SELECT user_name, album_msid, count(*) AS plays
FROM listens
WHERE album_msid IN (SELECT album_msid FROM albums)
GROUP BY user_name, album_msid
HAVING count(*) >= :min_plays
"""


def sql_over_model(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = MODEL_EXAMPLE_SQL,
    args: dict | None = None,
    target: str | None = None,
) -> DataFrame:
    """Caller SQL with bound parameters over the fact and the dimensions.

    ``target`` is a folder that a load has stored its tables in; without it the
    model is the dataset's listens and the dimensions of its log.  The example
    statement takes ``min_plays``, 5 unless given.
    """
    args = args if args is not None else {"min_plays": 5} if sql == MODEL_EXAMPLE_SQL else {}
    if target:
        stored = {name: spark.read.parquet(f"{target}/{name}") for name in ("listens", *DIMENSIONS)}
        return maintenance.sql_over_model(spark, stored, sql, args)
    flat = log_source.flatten_log(_log(spark, data_dir))
    model = {
        "listens": _listens(spark, data_dir),
        "users": dimensions.dim_users(flat),
        "artists": dimensions.dim_artists(flat),
        "albums": dimensions.dim_albums(flat),
        "tracks": dimensions.dim_tracks(flat),
    }
    return maintenance.sql_over_model(spark, model, sql, args)


def _staged_inputs(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    """The log and the landing lines, each parsed once and staged under ``run``.

    Returns the flattened log and the flattened landing listens (with file,
    line and position), both read back from staged Parquet so that every
    output built from them reuses one parse.
    """
    old_flat = tables.stage(log_source.flatten_log(_log(spark, data_dir)), f"{run}/staging/log")
    staged = etl.stage_landing(_lines(spark, data_dir), f"{run}/staging")
    new_flat = staged.where(
        (F.col("status") == F.lit(landing.OK)) & F.col("_pos").isNotNull()
    ).select("file_name", "line_no", "_pos", *FLAT_COLUMNS)
    return old_flat, new_flat


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed pairs into the four dimensions built from the log.

    Each dimension is stored from the log, then the unseen landed rows are
    appended; the artist merge is returned with ``is_new``.
    """
    run = new_run_dir(spark, "merge_dimensions")
    old_flat, new_flat = _staged_inputs(spark, data_dir, run)

    def build_and_merge(name: str, columns: list[str]) -> DataFrame:
        dim_dir = f"{run}/{name}"
        tables.write_new_table(dimensions.dimension(old_flat, columns), dim_dir)
        return maintenance.merge_into_stored_dimension(dim_dir, new_flat, columns)

    merged = tables.run_concurrently(
        spark,
        {
            name: (lambda n=name, c=columns: build_and_merge(n, c))
            for name, columns in DIMENSIONS.items()
        }
    )
    return merged["artists"]


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fact rows whose keys are missing from the log's dimensions."""
    old_flat, new_flat = _staged_inputs(spark, data_dir, new_run_dir(spark, "orphan_key_audit"))
    return dimensions.orphan_key_audit(
        new_flat,
        dimensions.dim_albums(old_flat),
        dimensions.dim_artists(old_flat),
        dimensions.dim_tracks(old_flat),
    )


def upsert_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed listens into the log's fact by identity, new values winning.

    The log's listens are stored first (one row per identity, the last
    arrival winning) in a fact partitioned by date; the landed listens are
    then merged in, rewriting only the dates they touch.
    """
    old = log_source.flatten_metadata(
        _log(spark, data_dir).select(
            "listened_at", "recording_msid", "user_name", "track_metadata", "inserted_at"
        )
    )
    new = landing.flat_listens(
        landing.classify_lines(_lines(spark, data_dir)), keep=("file_name", "line_no")
    )
    run = new_run_dir(spark, "upsert_listens")
    fact_dir = f"{run}/listens"
    stored = maintenance.upsert_into_fact_by_date(
        fact_dir, old, ["inserted_at"], f"{run}/staging-log"
    )
    stored = maintenance.upsert_into_fact_by_date(
        fact_dir, new, ["file_name", "line_no", "_pos"], f"{run}/staging-landing"
    )
    return stored.select(*LISTEN_COLUMNS)


# Streams over the received log.  The log table is read as a file stream
# (at scale, a folder where log files keep arriving); each job runs until
# everything available is processed, then reads its result back.


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The table is one file or a folder of files.  File streams take a single file
    # only by a pattern, so the last letter becomes one that matches just itself.
    path = table_path(data_dir, "listen_log")
    return log_stream.read_log_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_flatten_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log into the fact; a restart on the same checkpoint adds nothing."""
    run = new_run_dir(spark, "stream_flatten_log")
    for _ in range(2):
        log_stream.run_to_end(
            log_stream.flatten_log_to_fact(_log_stream(spark, data_dir), f"{run}/fact", f"{run}/ck")
        )
    return spark.read.parquet(f"{run}/fact")


def stream_listens_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per user; a restart on the same checkpoint keeps the state."""
    run = new_run_dir(spark, "stream_listens_per_user")
    for _ in range(2):
        log_stream.run_to_end(
            log_stream.listens_per_user_stream(
                _log_stream(spark, data_dir), f"{run}/state", f"{run}/ck"
            )
        )
    return log_stream.listens_per_user_state(spark, f"{run}/state")


def stream_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per play date over the log read as a stream."""
    run = new_run_dir(spark, "stream_daily_listeners")
    log_stream.run_to_end(
        log_stream.user_days_stream(_log_stream(spark, data_dir), f"{run}/state", f"{run}/ck")
    )
    return log_stream.daily_listeners_state(spark, f"{run}/state")


def stream_daily_active_users(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Daily active users kept current over the log read as a stream."""
    run = new_run_dir(spark, "stream_daily_active_users")
    log_stream.run_to_end(
        log_stream.user_days_stream(_log_stream(spark, data_dir), f"{run}/state", f"{run}/ck")
    )
    return log_stream.daily_active_users_state(spark, f"{run}/state", min_days)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per play hour over the log stream, late rows included."""
    run = new_run_dir(spark, "stream_hourly_plays")
    log_stream.run_to_end(
        log_stream.hourly_plays_stream(_log_stream(spark, data_dir), f"{run}/state", f"{run}/ck")
    )
    return log_stream.hourly_plays_state(spark, f"{run}/state")


def stream_hourly_plays_watermarked(
    spark: SparkSession, data_dir: str, *, delay: str = "1 hour"
) -> DataFrame:
    """Plays and listeners per play hour, rows later than the watermark delay dropped."""
    run = new_run_dir(spark, "stream_hourly_plays_watermarked")
    log_stream.run_to_end(
        log_stream.hourly_plays_watermarked(
            _log_stream(spark, data_dir), f"{run}/out", f"{run}/ck", delay=delay
        )
    )
    return spark.read.parquet(f"{run}/out")


def stream_dedupe_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per listen identity over the log stream."""
    run = new_run_dir(spark, "stream_dedupe_listens")
    log_stream.run_to_end(
        log_stream.dedupe_stream(_log_stream(spark, data_dir), f"{run}/state", f"{run}/ck")
    )
    return log_stream.dedupe_state(spark, f"{run}/state")


def stream_first_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earliest track kept current over the log stream."""
    run = new_run_dir(spark, "stream_first_song")
    log_stream.run_to_end(
        log_stream.first_song_stream(_log_stream(spark, data_dir), f"{run}/state", f"{run}/ck")
    )
    return log_stream.first_song_state(spark, f"{run}/state")


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge album pairs batch by batch; a restart replays nothing twice."""
    run = new_run_dir(spark, "stream_dimension_upsert")
    for _ in range(2):
        log_stream.run_to_end(
            log_stream.album_dimension_upsert(
                _log_stream(spark, data_dir), f"{run}/albums", f"{run}/ck"
            )
        )
    return spark.read.parquet(f"{run}/albums")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows arriving more than a day after play, flagged as they stream in."""
    run = new_run_dir(spark, "stream_late_arrivals")
    log_stream.run_to_end(
        log_stream.late_arrivals_stream(_log_stream(spark, data_dir), f"{run}/out", f"{run}/ck")
    )
    return spark.read.parquet(f"{run}/out")

"""Every job with an exact SQL statement agrees with DuckDB on whole tables.

Run on the sf0.01 tables and on the small copy with NULLs, repeated rows and
repeated keys.
"""

import os

import pytest

from conftest import duck_rows, rows_of
from tunestats.operators import activity, dimensions, habits, quality, taste
from tunestats.plans import constrained, etl, jobs, maintenance, reports
from tunestats.sources import landing
from tunestats.sources import log as log_source
from tunestats.sources import tables
from tunestats.streaming import log_stream

CASES = [
    ("listens_per_user", activity.LISTENS_PER_USER_SQL),
    ("listens_per_user_day", activity.LISTENS_PER_USER_DAY_SQL),
    ("user_active_days", activity.USER_ACTIVE_DAYS_SQL),
    ("total_users", activity.TOTAL_USERS_SQL),
    ("active_days_per_user", activity.ACTIVE_DAYS_PER_USER_SQL),
    ("users_per_day", activity.users_per_day_sql()),
    ("users_with_min_days", activity.users_with_min_days_sql()),
    ("qualified_user_days", activity.qualified_user_days_sql()),
    ("rank_user_days", activity.RANK_USER_DAYS_SQL),
    ("moving_active_days", activity.moving_active_days_sql()),
    ("filter_on_date", activity.filter_on_date_sql()),
    ("listen_dates", activity.LISTEN_DATES_SQL),
    ("top_users", reports.top_users_sql()),
    ("listeners_on_date", reports.listeners_on_date_sql()),
    ("first_song", reports.FIRST_SONG_SQL),
    ("top_days_per_user", reports.top_days_per_user_sql()),
    ("daily_active_users", reports.daily_active_users_sql()),
    ("daily_listeners", reports.DAILY_LISTENERS_SQL),
    ("top_tracks", reports.top_tracks_sql()),
    ("top_artists", reports.top_artists_sql()),
    ("user_engagement_summary", reports.USER_ENGAGEMENT_SUMMARY_SQL),
    ("rolling_7day_active_users", reports.rolling_active_users_sql()),
    ("flatten_listens", log_source.FLATTEN_LOG_SQL),
    ("fact_listens", log_source.FACT_FROM_LOG_SQL),
    ("dim_users", dimensions.DIM_USERS_SQL),
    ("dim_artists", dimensions.DIM_ARTISTS_SQL),
    ("dim_albums", dimensions.DIM_ALBUMS_SQL),
    ("dim_tracks", dimensions.DIM_TRACKS_SQL),
    ("artist_albums", dimensions.ARTIST_ALBUMS_SQL),
    ("artist_spelling_variants", dimensions.ARTIST_SPELLING_VARIANTS_SQL),
    ("late_arrivals", quality.LATE_ARRIVALS_SQL),
    ("dedupe_log_resubmissions", quality.DEDUPE_LOG_RESUBMISSIONS_SQL),
    ("dedupe_listens", quality.DEDUPE_LISTENS_SQL),
    ("quarantine_bad_lines", landing.LANDING_STATUS_SQL),
    ("landing_file_report", landing.LANDING_FILE_REPORT_SQL),
    ("export_ndjson", log_source.FLATTEN_LOG_SQL),
    ("etl_star_schema_quarantine", landing.LANDING_FACT_SQL),
    ("etl_from_log", log_source.FACT_FROM_LOG_SQL),
    ("etl_constrained_model", constrained.CONSTRAINED_LISTENS_SQL),
    ("erase_users", etl.erase_users_sql()),
    ("resume_interrupted_load", log_source.FACT_FROM_LOG_SQL),
    ("write_if_absent", tables.STORED_FACT_SQL),
    ("write_new_table", tables.STORED_FACT_SQL),
    ("stream_flatten_log", log_source.FACT_FROM_LOG_SQL),
    ("stream_listens_per_user", log_stream.STREAM_LISTENS_PER_USER_SQL),
    ("stream_daily_listeners", log_stream.STREAM_DAILY_LISTENERS_SQL),
    ("stream_hourly_plays", log_stream.STREAM_HOURLY_PLAYS_SQL),
    ("stream_dedupe_listens", log_stream.STREAM_DEDUPE_LISTENS_SQL),
    ("stream_first_song", log_stream.STREAM_FIRST_SONG_SQL),
    ("stream_dimension_upsert", dimensions.DIM_ALBUMS_SQL),
    ("stream_late_arrivals", quality.LATE_ARRIVALS_SQL),
    ("stream_daily_active_users", log_stream.STREAM_DAILY_ACTIVE_USERS_SQL),
    ("validate_raw_log", quality.VALIDATE_RAW_LOG_SQL),
    ("orphan_key_audit", dimensions.ORPHAN_KEY_AUDIT_SQL),
    ("merge_dimensions", dimensions.MERGE_ARTISTS_SQL),
    ("upsert_listens", maintenance.UPSERT_LISTENS_SQL),
    ("write_fact_by_date", maintenance.FACT_BY_DATE_SQL),
    ("run_reports", reports.RUN_REPORTS_SQL),
    ("concat_results", activity.CONCAT_RESULTS_SQL),
    ("listening_sessions", habits.listening_sessions_sql()),
    ("next_tracks", habits.next_tracks_sql()),
    ("weekly_track_chart", habits.weekly_track_chart_sql()),
    ("user_retention_by_first_month", habits.USER_RETENTION_SQL),
    ("year_in_review", habits.YEAR_IN_REVIEW_SQL),
    ("listener_overlap", taste.LISTENER_OVERLAP_SQL),
    ("recommend_artists", taste.RECOMMEND_ARTISTS_SQL),
    ("unusual_accounts", taste.UNUSUAL_ACCOUNTS_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, name, sql):
    data_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} tables not present")
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    expected = duck_rows(data_dir, sql)
    assert got == expected


def test_listen_sequence_matches_row_number(spark, sf_small):
    # Rows tied in (user, time, title) may swap numbers, so compare the
    # multiset of (user, time, title, number), which is fixed.
    got = [
        (r.user_name, r.listened_at, r.track_name, r.seq)
        for r in jobs.listen_sequence(spark, sf_small).collect()
    ]
    expected = [(r[2], r[1], r[5], r[6]) for r in duck_rows(sf_small, activity.LISTEN_SEQUENCE_SQL)]

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(got, key=key) == sorted(expected, key=key)

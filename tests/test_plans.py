"""Physical plans have the shape the jobs are designed for."""

import pytest

from tunestats.operators import activity, habits
from tunestats.plans import reports


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def listens(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return spark.read.parquet(f"{sf_small}/listens.parquet")


def test_day_filter_reaches_parquet_as_a_range(listens):
    plan = _plan(activity.filter_on_date(listens, "2023-05-01"))
    assert "GreaterThanOrEqual(listened_at,1682899200)" in plan
    assert "LessThan(listened_at,1682985600)" in plan


def test_counts_read_only_needed_columns(listens):
    plan = _plan(activity.listens_per_user(listens))
    assert "ReadSchema: struct<user_name:string>" in plan


def test_top_users_without_full_sort(listens):
    plan = _plan(reports.top_users(listens))
    assert "TakeOrderedAndProject" in plan


def test_first_song_is_an_aggregate_not_a_window(listens):
    plan = _plan(reports.first_song(listens))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_daily_active_users_scans_once_without_a_join(listens):
    df = reports.daily_active_users(listens)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_expressions_stay_in_generated_code(listens):
    plan = _plan(reports.daily_listeners(listens))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_json_is_parsed_once_per_row_even_under_filters(spark, sf_small):
    from pyspark.sql import functions as F

    from tunestats.sources import landing
    from tunestats.sources import log as log_source

    lines = spark.read.parquet(f"{sf_small}/listen_lines.parquet")
    log = spark.read.parquet(f"{sf_small}/listen_log.parquet")
    validated = landing.validate_ndjson(lines)
    assert _plan(validated).count("from_json(ArrayType") <= 2
    physical = validated._jdf.queryExecution().executedPlan().toString()
    assert physical.count("from_json") == 1
    filtered = log_source.flatten_log(log).where(F.col("artist_msid").isNotNull())
    assert filtered._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


USER_KEYED = [
    activity.listens_per_user, activity.active_days_per_user, activity.users_with_min_days,
    activity.rank_user_days, activity.moving_active_days, activity.users_per_day,
    reports.top_users, reports.first_song, reports.top_days_per_user,
    reports.daily_active_users, reports.user_engagement_summary, reports.daily_listeners,
]


def _user_shuffles_are_aggregated(df) -> int:
    """Count user-keyed exchanges; fail if one moves raw rows."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    checked = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(user_name" not in line:
            continue
        # Walk down the single-child chain below the exchange: sorts, filters,
        # projections and partial window limits may sit in between, but an
        # aggregate must come before the scan.
        for below in lines[i + 1:]:
            node = below.strip().lstrip("+-: ").split(" ")[0].split("(")[0]
            if node in ("HashAggregate", "SortAggregate", "ObjectHashAggregate"):
                break
            assert node in ("Sort", "Filter", "Project", "WindowGroupLimit", "Window"), (line, below)
        checked += 1
    return checked


@pytest.mark.parametrize("build", USER_KEYED, ids=lambda f: f.__name__)
def test_no_raw_listens_are_shuffled_by_user(listens, build):
    # Every exchange keyed on the user must be fed by an aggregate, so one
    # account's listens are combined per task before they move.
    assert _user_shuffles_are_aggregated(build(listens)) >= 1


def test_raw_user_window_is_caught(listens):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = listens.withColumn("n", F.row_number().over(
        Window.partitionBy("user_name").orderBy("listened_at")))
    with pytest.raises(AssertionError):
        _user_shuffles_are_aggregated(raw)


def test_sessions_shuffle_recordings_by_day_and_by_session_alone(listens):
    # Repeats need no shuffle of their own, and days are ordered by times without recordings.
    plan = habits.listening_sessions(listens)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("recording_msid" in line for line in plan if "FileScan" in line) == 1
    assert not any("listened_at" in line for line in plan if "Exchange hashpartitioning" in line)

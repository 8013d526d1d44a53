"""Properties over whole tables: sizes, uniqueness, independence of partitioning."""

import pytest
from pyspark.sql import functions as F

from tunestats.operators import activity, dimensions
from tunestats.plans import reports
from tunestats.sources import log as log_source


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {
        "listens": spark.read.parquet(f"{sf_small}/listens.parquet"),
        "log": spark.read.parquet(f"{sf_small}/listen_log.parquet"),
    }


def test_fact_has_one_row_per_log_row(tables):
    assert log_source.fact_from_log(tables["log"]).count() == tables["log"].count()


@pytest.mark.parametrize("build", [dimensions.dim_users, dimensions.dim_artists,
                                   dimensions.dim_albums, dimensions.dim_tracks,
                                   dimensions.artist_albums])
def test_dimensions_have_no_duplicate_rows(tables, build):
    dim = build(log_source.flatten_log(tables["log"]))
    assert dim.count() == dim.distinct().count()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("build", [activity.listens_per_user_day, activity.user_active_days,
                                   reports.first_song, reports.daily_active_users,
                                   reports.rolling_active_users, reports.user_engagement_summary])
def test_results_do_not_depend_on_input_partitioning(tables, build):
    listens = tables["listens"]
    shuffled = listens.repartition(13, F.rand(3))
    assert _rows(build(listens)) == _rows(build(shuffled))


def test_sequence_numbers_are_a_permutation_per_user(tables):
    got = activity.listen_sequence(tables["listens"].repartition(7))
    per_user = got.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.count_distinct("seq").alias("d"))
    assert per_user.where("lo != 1 OR hi != n OR d != n").count() == 0

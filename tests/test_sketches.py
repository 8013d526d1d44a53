"""Approximate counts stay within their stated error bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunestats.operators import activity, sketches
from tunestats.plans import reports
from tunestats.schemas import LISTENS


def _within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture(scope="module")
def listens(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/listens.parquet")


def test_approx_total_and_per_day(listens):
    exact = activity.total_users(listens).first()[0]
    assert _within(sketches.approx_total_users(listens).first()[0], exact)
    exact_days = {r[0]: r[1] for r in reports.daily_listeners(listens).collect()}
    approx_days = {r[0]: r[1] for r in sketches.approx_listeners_per_day(listens).collect()}
    assert set(approx_days) == set(exact_days)
    assert all(_within(approx_days[d], exact_days[d]) for d in exact_days)


def test_approx_active_days_per_user(listens):
    exact = {r[0]: r[1] for r in activity.active_days_per_user(listens).collect()}
    approx = {r[0]: r[1] for r in sketches.approx_active_days_per_user(listens).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[u], exact[u]) for u in exact)


def test_approx_daily_active_users_keeps_exact_rows(listens):
    exact = reports.daily_active_users(listens).collect()
    approx = sketches.approx_daily_active_users(listens).collect()
    assert [r.date for r in approx] == [r.date for r in exact]
    for a, e in zip(approx, exact):
        assert _within(a.number_active_users, e.number_active_users)
        assert abs(a.percentage_active_users - e.percentage_active_users) <= 0.1 * e.percentage_active_users + 1e-9


def test_approx_listeners_on_date_zero_when_nothing_matches(listens):
    assert sketches.approx_listeners_on_date(listens, "2019-03-01").first()[0] == 0


def _check_top_users(listens, k=10):
    n = listens.count()
    exact = {r[0]: r[1] for r in activity.listens_per_user(listens).collect()}
    got = sketches.approx_top_users(listens, k=k).collect()
    assert len(got) == min(k, len(exact))
    estimates = [r.estimated_listens for r in got]
    assert estimates == sorted(estimates, reverse=True)
    for r in got:
        assert abs(r.estimated_listens - exact[r.user_name]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    must = {u for u, c in exact.items() if c > kth + 0.002 * n}
    assert must <= {r.user_name for r in got}


def test_approx_top_users_on_tables(listens):
    _check_top_users(listens)


def test_approx_top_users_bounded_counters_on_skewed_data(spark):
    # Invented skewed data: one account holds a third of the rows, a NULL
    # user is a key, and 5,000 light users overflow a 200-counter summary.
    at = int(dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [("r", at, "hot", None, None, "t")] * 6000
    rows += [("r", at, None, None, None, "t")] * 1500
    rows += [("r", at, f"u{i}", None, None, "t") for i in range(5000) for _ in range(2)]
    rows += [("r", at, f"mid{i}", None, None, "t") for i in range(5) for _ in range(300)]
    df = spark.createDataFrame(rows, LISTENS).repartition(6)
    n = df.count()
    got = sketches.approx_top_users(df, k=4, counters=200).collect()
    exact = {r[0]: r[1] for r in activity.listens_per_user(df).collect()}
    for r in got:
        assert 0 <= exact[r.user_name] - r.estimated_listens <= n / 201 * 1.0001
    assert {r.user_name for r in got[:2]} == {"hot", None}


def test_misra_gries_never_overcounts(spark, listens):
    n = listens.count()
    got = sketches.approx_top_users(listens.repartition(5, F.rand(7)), k=50, counters=20).collect()
    exact = {r[0]: r[1] for r in activity.listens_per_user(listens).collect()}
    for r in got:
        assert 0 <= exact[r.user_name] - r.estimated_listens <= n / 21 + 1

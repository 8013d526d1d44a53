"""Approximate counts with bounded memory, for very large data.

Distinct counts use Spark's HyperLogLog++ aggregate (``approx_count_distinct``)
with a 1% target relative error: each task keeps a fixed-size register
array per group, partial sketches are merged after the shuffle, and no set
of users or dates is ever materialised.

Heavy hitters use the Misra-Gries frequent-items summary: each task reduces
its rows (in Arrow batches) to at most ``counters`` (user, lower-bound count)
pairs, and the
partial summaries are added up per user after a shuffle.  A merged summary
undercounts any user by at most N / (counters + 1), where N is the number of
rows, so with the default 2,000 counters every estimate is within 0.05% of N.
"""

from __future__ import annotations

import datetime as dt
import heapq
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestats.functions.time import listen_date, on_day
from tunestats.operators.activity import qualified_user_days, with_share_of_total

# Target relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Sketches of one user's days have 2^12 registers at most and stay small, as
# most users have few days.
DAYS_LOG_REGISTERS = 12


def approx_total_users(listens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated number of distinct non-NULL users."""
    return listens.agg(
        F.approx_count_distinct("user_name", rsd).cast("long").alias("total_users_estimate")
    )


def approx_listeners_per_day(listens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listeners per non-NULL date."""
    d = listen_date()
    return (
        listens.where(F.col("user_name").isNotNull() & F.col("listened_at").isNotNull())
        .groupBy(d.alias("listen_date"))
        .agg(F.approx_count_distinct("user_name", rsd).cast("long").alias("listeners_estimate"))
    )


def approx_active_days_per_user(listens: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL active dates per user (NULL user included)."""
    days = F.hll_sketch_agg(F.unix_date(listen_date()), F.lit(DAYS_LOG_REGISTERS))
    return listens.groupBy("user_name").agg(
        F.coalesce(F.hll_sketch_estimate(days), F.lit(0)).cast("long").alias("active_days_estimate")
    )


def approx_listeners_on_date(
    listens: DataFrame, day: str | dt.date = "2019-03-01", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """One row: estimated distinct listeners on one UTC day (0 when none)."""
    return listens.where(on_day(day)).agg(
        F.approx_count_distinct("user_name", rsd).cast("long").alias("listeners_estimate")
    )


def approx_daily_active_users(
    listens: DataFrame, min_days: int = 7, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Daily active users with sketched counts; qualification stays exact.

    Qualification needs exact distinct days per user, so the qualified
    user-days are built exactly (map-side combined, one row per user per
    day).  The per-date count of qualified users is a HyperLogLog++ estimate
    over those rows, and the total is a HyperLogLog++ estimate over all
    listens (one fixed-size sketch per task, no shuffle of user names).
    """
    daily = (
        qualified_user_days(listens, min_days)
        .groupBy(F.col("listen_date").alias("date"))
        .agg(F.approx_count_distinct("user_name", rsd).cast("long").alias("number_active_users"))
    )
    return with_share_of_total(daily, approx_total_users(listens, rsd))


def approx_top_users(listens: DataFrame, k: int = 10, counters: int = 2000) -> DataFrame:
    """The ``k`` heaviest users by a merged Misra-Gries summary.

    Each task keeps at most ``counters`` candidates; summaries are summed per
    user after a shuffle and the top ``k`` taken.  Estimates never exceed the
    true count and undercount by at most N / (counters + 1).  With more than
    ``counters`` users asked for, ``k`` candidates are kept.
    """
    counters = max(counters, k)

    def summarize(batches):
        # One task's Misra-Gries summary.  Each Arrow batch is counted in
        # C++ (value_counts keeps NULL as a key of its own), the counts are
        # added to the running summary, and whenever it holds more than
        # ``counters`` keys the (counters+1)-th largest count is subtracted
        # from all (the mergeable form).  The largest ``counters`` keys stay,
        # at count 0 if need be, so that there are always users to report.
        # Defined here so that it ships with the job: workers need only
        # pyarrow.
        summary: dict = {}
        for batch in batches:
            counted = pc.value_counts(batch.column(0))
            keys = counted.field("values").to_pylist()
            for key, n in zip(keys, counted.field("counts").to_pylist()):
                summary[key] = summary.get(key, 0) + n
            if len(summary) > counters:
                *largest, (_, cut) = heapq.nlargest(counters + 1, summary.items(), key=itemgetter(1))
                summary = {key: n - cut for key, n in largest}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(summary), pa.string()), pa.array(list(summary.values()), pa.int64())],
            names=["key", "count"],
        )

    partial = listens.select(F.col("user_name").alias("key")).mapInArrow(
        summarize, "key string, count long"
    )
    return (
        partial.groupBy("key")
        .agg(F.sum("count").cast("long").alias("estimated_listens"))
        .select(F.col("key").alias("user_name"), "estimated_listens")
        .orderBy(F.desc("estimated_listens"), F.asc_nulls_last("user_name"))
        .limit(k)
    )

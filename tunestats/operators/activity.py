"""Building blocks over the stored fact: counts, user-days, ranks and windows.

Every function takes the fact ``listens`` (or a frame with the columns it
names) and returns a lazy DataFrame.  Grouping keys keep NULL as a value,
text is compared exactly, and dates are UTC days of ``listened_at``.

Skew: one account may hold a large share of all listens.  Aggregations here
all run with a map-side partial aggregate, so a hot user costs one row per
task before the shuffle.  Windows partitioned by user run only on user-days
(at most one row per user per day), except ``listen_sequence``, which
numbers rows over a range-partitioned global sort so no key lands whole in
one task.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``listens``; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.functions import percent_of_total
from tunestats.functions.time import listen_date, listen_timestamp, on_day
from tunestats.schemas import LISTEN_COLUMNS
from tunestats.sources.tables import new_run_dir, stage

# DuckDB form of the UTC date of listened_at, shared by the SQL statements below.
DUCKDB_DATE = "(DATE '1970-01-01' + CAST(floor(listened_at / 86400) AS INTEGER))"


def listen_dates(listens: DataFrame) -> DataFrame:
    """Every listen with its UTC instant and calendar date attached."""
    return listens.select(
        *LISTEN_COLUMNS,
        listen_timestamp("listened_at").alias("listened_ts"),
        listen_date("listened_at").alias("listen_date"),
    )


LISTEN_DATES_SQL = f"""
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name,
       make_timestamp(listened_at * 1000000) AS listened_ts,
       {DUCKDB_DATE} AS listen_date
FROM listens
"""


def listens_per_user(listens: DataFrame) -> DataFrame:
    """Listen count per user, repeats included, NULL user as one group."""
    return listens.groupBy("user_name").agg(F.count(F.lit(1)).alias("number_of_listens"))


LISTENS_PER_USER_SQL = """
SELECT user_name, count(*) AS number_of_listens FROM listens GROUP BY user_name
"""


def listens_per_user_day(listens: DataFrame) -> DataFrame:
    """Listen count per user and UTC date; NULL user and NULL date are values."""
    return listens.groupBy("user_name", listen_date().alias("listen_date")).agg(
        F.count(F.lit(1)).alias("number_of_listens")
    )


LISTENS_PER_USER_DAY_SQL = f"""
SELECT user_name, {DUCKDB_DATE} AS listen_date, count(*) AS number_of_listens
FROM listens GROUP BY 1, 2
"""


def user_active_days(listens: DataFrame) -> DataFrame:
    """Distinct (user, date) pairs, NULL user and NULL date kept."""
    return listens.select("user_name", listen_date().alias("listen_date")).distinct()


USER_ACTIVE_DAYS_SQL = f"""
SELECT DISTINCT user_name, {DUCKDB_DATE} AS listen_date FROM listens
"""


def total_users(listens: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL users (0 on empty input)."""
    return listens.agg(F.count_distinct("user_name").alias("total_users_count"))


TOTAL_USERS_SQL = """
SELECT count(DISTINCT user_name) AS total_users_count FROM listens
"""


def active_days_per_user(listens: DataFrame) -> DataFrame:
    """Distinct non-NULL active dates per user (0 when all times are NULL).

    Reduced to user-days first, so the per-user count is over at most one
    row per day and the hot account's listens are collapsed map-side.
    """
    return (
        user_active_days(listens)
        .groupBy("user_name")
        .agg(F.count("listen_date").alias("active_days"))
    )


ACTIVE_DAYS_PER_USER_SQL = f"""
SELECT user_name, count(DISTINCT {DUCKDB_DATE}) AS active_days FROM listens GROUP BY user_name
"""


def _qualified_days(listens: DataFrame, min_days: int) -> DataFrame:
    """User-days of users with at least ``min_days`` distinct non-NULL dates.

    Non-NULL users only; a NULL date row of a qualified user is kept.  The
    per-user day count is a window over user-days, which are already unique,
    so a plain count of non-NULL dates equals the distinct count.
    """
    per_user = Window.partitionBy("user_name")
    return (
        user_active_days(listens.where(F.col("user_name").isNotNull()))
        .withColumn("_days", F.count("listen_date").over(per_user))
        .where(F.col("_days") >= F.lit(min_days))
        .drop("_days")
    )


def users_with_min_days(listens: DataFrame, min_days: int = 7) -> DataFrame:
    """Non-NULL users active on at least ``min_days`` distinct dates."""
    return (
        user_active_days(listens.where(F.col("user_name").isNotNull()))
        .groupBy("user_name")
        .agg(F.count("listen_date").alias("_days"))
        .where(F.col("_days") >= F.lit(min_days))
        .select("user_name")
    )


def users_with_min_days_sql(min_days: int = 7) -> str:
    return f"""
SELECT user_name FROM listens WHERE user_name IS NOT NULL
GROUP BY user_name HAVING count(DISTINCT {DUCKDB_DATE}) >= {int(min_days)}
"""


def with_share_of_total(daily: DataFrame, total: DataFrame) -> DataFrame:
    """Attach ``percentage_active_users`` from a one-row total; order by date, NULL last.

    The total is one row, so it is attached by a broadcast cross join (its
    size is fixed, whatever the data).  No rows when ``daily`` is empty.
    """
    one = total.select(F.col(total.columns[0]).alias("_total"))
    return (
        daily.crossJoin(F.broadcast(one))
        .select(
            "date",
            "number_active_users",
            percent_of_total("number_active_users", "_total").alias("percentage_active_users"),
        )
        .orderBy(F.asc_nulls_last("date"))
    )


def join_qualified_users(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the user-days of the given users (a semi join: no column is added).

    NULL users never match.  The planner shuffles both sides by user, or
    broadcasts ``users`` when it is measured small.
    """
    return user_days.join(users.select("user_name"), "user_name", "left_semi")


def qualified_user_days(listens: DataFrame, min_days: int = 7) -> DataFrame:
    """The active days (NULL date included) of qualified users only."""
    return join_qualified_users(user_active_days(listens), users_with_min_days(listens, min_days))


def qualified_user_days_sql(min_days: int = 7) -> str:
    return f"""
SELECT DISTINCT user_name, {DUCKDB_DATE} AS listen_date FROM listens
WHERE user_name IN ({users_with_min_days_sql(min_days)})
"""


def users_per_day(listens: DataFrame, min_days: int = 7) -> DataFrame:
    """Distinct qualified users per date value, NULL date included."""
    return (
        _qualified_days(listens, min_days)
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("number_active_users"))
    )


def users_per_day_sql(min_days: int = 7) -> str:
    return f"""
SELECT listen_date, count(*) AS number_active_users
FROM ({qualified_user_days_sql(min_days)}) GROUP BY listen_date
"""


def rank_user_days(listens: DataFrame) -> DataFrame:
    """Each user's days ranked by listen count; ties share a rank, gaps follow."""
    by_count = Window.partitionBy("user_name").orderBy(F.desc("number_of_listens"))
    return listens_per_user_day(listens).withColumn(
        "day_rank", F.rank().over(by_count).cast("long")
    )


RANK_USER_DAYS_SQL = f"""
SELECT user_name, listen_date, number_of_listens,
       rank() OVER (PARTITION BY user_name ORDER BY number_of_listens DESC) AS day_rank
FROM ({LISTENS_PER_USER_DAY_SQL})
"""


def moving_active_days(listens: DataFrame, rows: int = 7) -> DataFrame:
    """Distinct non-NULL dates among each user-day and its ``rows - 1`` predecessors.

    Rows, not calendar days.  User-days are unique, so counting non-NULL
    dates in the frame is the distinct count.
    """
    frame = (
        Window.partitionBy("user_name")
        .orderBy(F.asc_nulls_last("listen_date"))
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return user_active_days(listens).withColumn(
        "active_in_window", F.count("listen_date").over(frame)
    )


def moving_active_days_sql(rows: int = 7) -> str:
    return f"""
SELECT user_name, listen_date,
       count(listen_date) OVER (PARTITION BY user_name ORDER BY listen_date ASC NULLS LAST
                                ROWS BETWEEN {int(rows) - 1} PRECEDING AND CURRENT ROW) AS active_in_window
FROM ({USER_ACTIVE_DAYS_SQL})
"""


def filter_on_date(listens: DataFrame, day: str | dt.date = "2019-03-01") -> DataFrame:
    """Listens on one UTC day, as a half-open epoch range (pushed to Parquet)."""
    return listens.where(on_day(day)).select(*LISTEN_COLUMNS)


def filter_on_date_sql(day: str = "2019-03-01") -> str:
    return f"""
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name
FROM listens WHERE {DUCKDB_DATE} = DATE '{day}'
"""


def listen_sequence(listens: DataFrame, seed: int = 17) -> DataFrame:
    """Number each user's listens 1, 2, ... by time, then title, NULLs last.

    A window over each user would put an account's whole history in one
    task, and any grouping key (user, hour, even an exact repeat of one row)
    may hold a large share of all rows.  So the numbering is a distributed
    prefix count over a global sort instead:

    1. rows are range-partitioned and sorted by (user, time, title, random
       tie-break); the range partitioner samples the full key, so no key
       value, however frequent, forces its rows into one task, and tied rows
       (whose order is open) are spread by the random tie-break;
    2. inside each sorted partition, rows are numbered per user with
       vectorised Arrow code;
    3. only a partition's first user can continue from earlier partitions;
       a table with one row per partition gives that user's carry-in count,
       and is broadcast (its size is bounded by the partition count, not by
       the data).

    The numbered rows are staged once under the session's shared work
    folder (``spark.checkpoint.dir`` when set), so the sort runs once and
    the carry-in table and the final rows read the same rows.
    """
    spark = listens.sparkSession
    user_key = F.when(F.col("user_name").isNull(), F.lit("0")).otherwise(
        F.concat(F.lit("1"), F.col("user_name"))
    )
    order = [
        F.col("_u").asc(),
        F.col("listened_at").asc_nulls_last(),
        F.col("track_name").asc_nulls_last(),
        F.col("_r").asc(),
    ]
    keyed = listens.select(*LISTEN_COLUMNS, user_key.alias("_u"), F.rand(seed).alias("_r"))
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    local_schema = T.StructType(
        [*ordered.schema.fields, T.StructField("_pid", T.IntegerType()),
         T.StructField("_local", T.LongType())]
    )

    def number_runs(batches):
        # Numbers rows 1, 2, ... within runs of equal _u in one sorted
        # partition; a run may cross Arrow batches, so the count carries over.
        # Defined here so that it ships with the job: workers need only numpy
        # and pyarrow, not this package.
        last_user, carried = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column("_local", pa.array([], pa.int64()))
                continue
            users = batch.column("_u")
            change = np.ones(n, dtype=bool)
            if n > 1:
                change[1:] = pc.not_equal(users.slice(1), users.slice(0, n - 1)).to_numpy(
                    zero_copy_only=False
                )
            pos = np.arange(n, dtype=np.int64)
            start = np.maximum.accumulate(np.where(change, pos, 0))
            local = pos - start + 1
            if last_user is not None and users[0].as_py() == last_user:
                local[start == 0] += carried
            last_user, carried = users[n - 1].as_py(), int(local[-1])
            yield batch.append_column("_local", pa.array(local, pa.int64()))

    local = ordered.withColumn("_pid", F.spark_partition_id()).mapInArrow(
        number_runs, local_schema
    )
    # The numbered rows are read twice below (carry-in table, final rows).
    # Writing them once to the shared work folder runs the sort once, cuts
    # the lineage, and fixes each row's partition id and position as data.
    local = stage(local, f"{new_run_dir(spark, 'listen_sequence')}/numbered")
    ends = local.groupBy("_pid").agg(
        F.min("_u").alias("_first"), F.max(F.struct("_u", "_local")).alias("_last")
    )
    # Each partition asks for the count of its first user in all partitions
    # before it; its own end comes after its question.
    asks = ends.select(F.col("_first").alias("_u"), "_pid", F.lit(0).alias("_own"), F.lit(0).alias("_n"))
    tells = ends.select("_last._u", "_pid", F.lit(1).alias("_own"), F.col("_last._local").alias("_n"))
    so_far = Window.partitionBy("_u").orderBy("_pid", "_own").rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        asks.unionByName(tells)
        .withColumn("_carry", F.sum("_n").over(so_far))
        .where("_own = 0")
        .select("_pid", F.col("_u").alias("_first"), "_carry")
    )
    carried = F.when(F.col("_u") == F.col("_first"), F.col("_carry")).otherwise(F.lit(0))
    return local.join(F.broadcast(carry), "_pid").select(
        *LISTEN_COLUMNS, (F.col("_local") + carried).cast("long").alias("seq")
    )


LISTEN_SEQUENCE_SQL = """
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name,
       row_number() OVER (PARTITION BY user_name
                          ORDER BY listened_at ASC NULLS LAST, track_name ASC NULLS LAST) AS seq
FROM listens
"""


CONCAT_RESULTS_SQL = f"""
SELECT 'listens_per_user' AS source, * FROM ({LISTENS_PER_USER_SQL})
UNION ALL BY NAME SELECT 'listens_per_user_day' AS source, * FROM ({LISTENS_PER_USER_DAY_SQL})
"""


def concat_results(*labelled: tuple[str, DataFrame], label: str = "source") -> DataFrame:
    """Stack result sets by column name; missing columns become NULL.

    Each input comes with a label stored in column ``label``.  Repeats stay.
    """
    if not labelled:
        raise ValueError("concat_results needs at least one result")
    frames = [df.select(F.lit(name).alias(label), *df.columns) for name, df in labelled]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

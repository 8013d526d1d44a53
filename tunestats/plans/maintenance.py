"""Keeping stored tables current: partitioned rewrites, upserts and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.functions.time import listen_date
from tunestats.operators.activity import DUCKDB_DATE
from tunestats.operators.dimensions import merge_dimension
from tunestats.schemas import IDENTITY_COLUMNS, LISTEN_COLUMNS, LISTENS
from tunestats.sources.landing import LANDING_FLAT_SQL
from tunestats.sources.log import FLATTEN_LOG_SQL
from tunestats.sources.tables import path_exists, stage

#: The usual form of an id; ids are not validated, so others occur.
UUID = r"^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}\z"
ID_COLUMNS = [c for c in LISTEN_COLUMNS if c.endswith("_msid")]

FACT_BY_DATE = T.StructType([*LISTENS.fields, T.StructField("listen_date", T.DateType())])


def _pack_ids(listens: DataFrame) -> DataFrame:
    """Each id in the usual form as its 16 bytes, in a column of its own; other ids stay text."""
    usual = {c: F.col(c).rlike(UUID) for c in ID_COLUMNS}
    return listens.withColumns(
        {f"_{c}": F.when(usual[c], F.unhex(F.replace(F.col(c), F.lit("-")))) for c in ID_COLUMNS}
        | {c: F.when(~usual[c], F.col(c)) for c in ID_COLUMNS}
    )


def _unpack_ids(packed: DataFrame) -> DataFrame:
    def text(c: str) -> Column:
        digits = F.lower(F.hex(f"_{c}"))
        parts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.coalesce(F.col(c), F.concat(*[x for p in parts for x in (F.lit("-"), p)][1:]))

    return packed.withColumns({c: text(c) for c in ID_COLUMNS}).drop(*[f"_{c}" for c in ID_COLUMNS])


def write_fact_by_date(listens: DataFrame, target: str) -> DataFrame:
    """Store the fact partitioned by UTC listen date; rewrite only touched dates.

    Dynamic partition overwrite replaces exactly the date partitions present
    in ``listens`` (NULL dates have their own partition) and leaves every
    other date as it was, so rerunning a day's load never duplicates rows.
    Rows are rebalanced by date first, so a date is written by one task or, if
    it is busy, by as many as its size asks for: the number of files follows
    the data, not tasks times dates.  Ids, most of a row, travel as bytes.
    Returns the stored table read back.
    """
    spark = listens.sparkSession
    by_date = listens.select(*LISTEN_COLUMNS, listen_date().alias("listen_date"))
    (
        _unpack_ids(_pack_ids(by_date).hint("rebalance", "listen_date"))
        .sortWithinPartitions("listen_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("listen_date")
        .parquet(target)
    )
    return read_fact_by_date(spark, target)


def read_fact_by_date(spark: SparkSession, target: str) -> DataFrame:
    """Read a date-partitioned fact; filters on listen_date prune partitions."""
    return spark.read.schema(FACT_BY_DATE).parquet(target)


def upsert_listens(
    old: DataFrame,
    new: DataFrame,
    old_order: list[str],
    new_order: list[str],
) -> DataFrame:
    """Merge new listens into old ones by identity (user, time, recording).

    One row per identity found in either input.  A new listen wins over an
    old one; within one side the last row wins, by ``old_order`` or
    ``new_order`` columns.  Both sides are stacked with a sort key
    (side, order) and reduced per identity with ``max_by``, one shuffle with
    map-side combining.  NULLs in the identity are values.
    """
    def keyed(df: DataFrame, side: int, order: list[str]) -> DataFrame:
        return df.select(
            *LISTEN_COLUMNS, F.lit(side).alias("_side"), F.struct(*order).alias(f"_o{side}")
        )

    left = keyed(old, 0, old_order)
    right = keyed(new, 1, new_order)
    both = left.unionByName(right, allowMissingColumns=True)
    key = F.struct("_side", "_o0", "_o1")
    values = F.struct(*[c for c in LISTEN_COLUMNS if c not in IDENTITY_COLUMNS])
    merged = both.groupBy(*IDENTITY_COLUMNS).agg(F.max_by(values, key).alias("_v"))
    return merged.select(
        *[
            F.col(c) if c in IDENTITY_COLUMNS else F.col(f"_v.{c}").alias(c)
            for c in LISTEN_COLUMNS
        ]
    )


def upsert_into_fact_by_date(
    fact_dir: str, updates: DataFrame, updates_order: list[str], staging_dir: str
) -> DataFrame:
    """Merge ``updates`` into a date-partitioned stored fact, rewriting only touched dates.

    Stored rows are one per identity.  The updates are staged first, so that
    finding their dates does not compute them twice.  Only the date partitions that the
    updates touch are read (partition pruning on their dates, a list bounded
    by the calendar), merged with the updates by identity (new values win,
    the last update by ``updates_order`` wins among updates), staged, and
    written back with dynamic partition overwrite; every other date stays as
    it was.  Returns the stored fact read back.
    """
    spark = updates.sparkSession
    if path_exists(spark, fact_dir):
        updates = stage(updates, f"{staging_dir.rstrip('/')}/updates-{uuid.uuid4().hex}")
        dates = [r[0] for r in updates.select(listen_date()).distinct().collect()]
        known = [d for d in dates if d is not None]
        touched = F.col("listen_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            touched = touched | F.col("listen_date").isNull()
        existing = read_fact_by_date(spark, fact_dir).where(touched).select(*LISTEN_COLUMNS)
    else:
        existing = spark.createDataFrame([], LISTENS)
    merged = upsert_listens(
        existing.withColumn("_none", F.lit(0)), updates, ["_none"], updates_order
    )
    staged = stage(merged, f"{staging_dir.rstrip('/')}/merged-{uuid.uuid4().hex}")
    return write_fact_by_date(staged, fact_dir)


def merge_into_stored_dimension(
    dim_dir: str, new_rows: DataFrame, columns: list[str]
) -> DataFrame:
    """Append unseen rows to a stored dimension; returns all rows with ``is_new``.

    Only rows not already stored are appended, so the work per merge grows
    with the new rows, not with the dimension, and replaying a batch (after
    a crash, even one that left part of an append behind) appends only what
    is still missing: nothing is stored twice.  The result compares against
    the files present before the append, so it is stable once returned.
    """
    spark = new_rows.sparkSession
    if path_exists(spark, dim_dir):
        files = spark.read.parquet(dim_dir).inputFiles()
        old = spark.read.parquet(*files) if files else None
    else:
        old = None
    if old is None:
        old = spark.createDataFrame([], new_rows.select(*columns).schema)
    merged = merge_dimension(old, new_rows, columns)
    merged.where(F.col("is_new")).select(*columns).write.mode("append").parquet(dim_dir)
    return merged


def register_model(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables as temporary views under their names for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_model(
    spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None
) -> DataFrame:
    """Run caller SQL (Spark SQL) with bound parameters over the model's tables.

    Parameters are bound by name (``:name`` markers), never spliced into the
    text, so values cannot change the statement.
    """
    register_model(spark, tables)
    return spark.sql(sql, args=args or {})


# DuckDB statements over views ``listens``, ``listen_log`` and ``listen_lines``.
FACT_BY_DATE_SQL = f"SELECT *, {DUCKDB_DATE} AS listen_date FROM listens"

UPSERT_LISTENS_SQL = f"""
WITH old AS (
  SELECT l.recording_msid, l.listened_at, l.user_name, f.album_msid, f.artist_msid, f.track_name,
         0 AS side, l.inserted_at, NULL::VARCHAR AS fn, NULL::BIGINT AS ln, NULL::BIGINT AS pos
  FROM (SELECT *, row_number() OVER () AS rid FROM listen_log) l
  JOIN (SELECT *, row_number() OVER () AS rid FROM ({FLATTEN_LOG_SQL})) f USING (rid)),
new AS (
  SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name,
         1 AS side, NULL::TIMESTAMPTZ AS inserted_at, file_name AS fn, line_no AS ln, pos
  FROM ({LANDING_FLAT_SQL})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, listened_at, recording_msid
                               ORDER BY side DESC, inserted_at DESC NULLS LAST,
                                        fn DESC NULLS LAST, ln DESC NULLS LAST, pos DESC NULLS LAST) AS rn
  FROM (SELECT * FROM old UNION ALL SELECT * FROM new))
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name
FROM ranked WHERE rn = 1
"""

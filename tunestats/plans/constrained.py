"""A star schema whose foreign keys hold.

The plain star schema keeps every spelling it has seen, so an id can have
several dimension rows and no foreign key could refer to it.  Here each id has
one row, with the name that most listens give it, and the load checks on the
stored tables that keys are unique and that no listen refers to a missing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestats.schemas import LISTEN_COLUMNS
from tunestats.sources.log import FLATTEN_LOG_SQL, flatten_log
from tunestats.sources.tables import remove_staged, run_concurrently, stage, write_new_table

# The key of each dimension, which is also the foreign key in ``listens``.
KEYS = {
    "users": ["user_name"],
    "artists": ["artist_msid"],
    "albums": ["album_msid"],
    "tracks": ["track_name", "album_msid"],
}


class ConstraintError(ValueError):
    """A stored table breaks a primary or foreign key."""


def majority_names(flat: DataFrame, key: str, name: str) -> DataFrame:
    """One row per non-NULL ``key`` with the ``name`` that most rows give it.

    Ties go to the name that comes first in code-point order, and a key without
    any name has NULL.  Rows are counted per (key, name) before the choice, so a
    key with a large share of all rows is a few rows by then.
    """
    counted = flat.where(F.col(key).isNotNull()).groupBy(key, name).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.when(F.col(name).isNotNull(), F.struct((-F.col("_n")).alias("_n"), F.col(name)))
    return counted.groupBy(key).agg(F.min(rank).alias("_best")).select(key, F.col(f"_best.{name}").alias(name))


def _distinct_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(*keys).dropna().distinct()


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` for a repeated key or one that ``listens`` alone has.

    As in SQL, a foreign key with a NULL part refers to nothing and is not checked.
    """

    def check(name: str) -> None:
        keys = KEYS[name]
        repeated = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").first()
        if repeated:
            raise ConstraintError(f"{name} has {repeated['_n']} rows for {[repeated[k] for k in keys]}")
        orphan = _distinct_keys(tables["listens"], keys).join(tables[name], keys, "left_anti").first()
        if orphan:
            raise ConstraintError(f"listens refer to {list(orphan)}, which {name} does not have")

    spark = tables["listens"].sparkSession
    run_concurrently(spark, {name: (lambda name=name: check(name)) for name in KEYS})


def with_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Every listen with the names of its artist and album, NULL for a NULL id.

    Listens keep their number, as the keys are unique.  Adaptive execution splits
    the listens of an id that has very many.
    """
    return (
        tables["listens"]
        .join(tables["artists"], "artist_msid", "left")
        .join(tables["albums"], "album_msid", "left")
        .select(*LISTEN_COLUMNS, "artist_name", "album_name")
    )


def load_constrained_model(log: DataFrame, target_dir: str, staging_dir: str) -> dict[str, DataFrame]:
    """Store the received log as listens, users, artists, albums and tracks, and check the keys.

    Fails if a target exists.  Returns the stored tables by name.
    """
    spark = log.sparkSession
    flat = stage(flatten_log(log), staging_dir)
    outputs = {
        "listens": flat.select(*LISTEN_COLUMNS),
        "users": _distinct_keys(flat, KEYS["users"]),
        "artists": majority_names(flat, "artist_msid", "artist_name"),
        "albums": majority_names(flat, "album_msid", "album_name"),
        "tracks": _distinct_keys(flat, KEYS["tracks"]),
    }
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in outputs}
    run_concurrently(
        spark,
        {name: (lambda df=df, path=paths[name]: write_new_table(df, path)) for name, df in outputs.items()},
    )
    remove_staged(spark, staging_dir)
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    check_keys(stored)
    return stored


def _majority_sql(key: str, name: str) -> str:
    return f"""
SELECT {key}, {name} FROM (
  SELECT {key}, {name}, row_number() OVER (PARTITION BY {key}
         ORDER BY {name} IS NULL, count(*) DESC, {name}) AS place
  FROM flat WHERE {key} IS NOT NULL GROUP BY {key}, {name}) WHERE place = 1"""


# DuckDB statement of the listens with names over a view named ``listen_log``.
CONSTRAINED_LISTENS_SQL = f"""
WITH flat AS ({FLATTEN_LOG_SQL}),
artists AS ({_majority_sql("artist_msid", "artist_name")}),
albums AS ({_majority_sql("album_msid", "album_name")})
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name,
       artists.artist_name, albums.album_name
FROM flat LEFT JOIN artists USING (artist_msid) LEFT JOIN albums USING (album_msid)
"""

"""Dimension tables, their incremental merge, and key audits.

Dimensions are distinct over the whole row, with NULL kept as a value and
text compared exactly, so one id spelled two ways gives two rows.  Joins that
compare keys use null-safe equality where NULL is a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestats.schemas import ALBUM_MODEL_DIMENSIONS, DIMENSIONS
from tunestats.sources.landing import LANDING_FLAT_SQL
from tunestats.sources.log import FLATTEN_LOG_SQL


def dimension(flat: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``columns`` (combined map-side before the shuffle)."""
    return flat.select(*columns).distinct()


def dim_users(flat: DataFrame) -> DataFrame:
    return dimension(flat, DIMENSIONS["users"])


def dim_artists(flat: DataFrame) -> DataFrame:
    return dimension(flat, DIMENSIONS["artists"])


def dim_albums(flat: DataFrame) -> DataFrame:
    return dimension(flat, DIMENSIONS["albums"])


def dim_tracks(flat: DataFrame) -> DataFrame:
    """Distinct (track title, album id); the recording id plays no part."""
    return dimension(flat, DIMENSIONS["tracks"])


def artist_albums(flat: DataFrame) -> DataFrame:
    """Artist-to-album bridge of the album-centred model."""
    return dimension(flat, ALBUM_MODEL_DIMENSIONS["artists"])


def merge_dimension(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Union of old and new rows without repeats, flagging rows not in ``old``.

    New rows are made distinct and anti-joined (null-safe) against the old
    ones; only the unseen remainder is added.
    """
    old_rows = old.select(*columns).distinct()
    new_rows = new.select(*columns).distinct()
    right = old_rows.select(*[F.col(c).alias(f"_o_{c}") for c in columns])
    cond = reduce(
        lambda a, b: a & b,
        [new_rows[c].eqNullSafe(right[f"_o_{c}"]) for c in columns],
    )
    added = new_rows.join(right, cond, "left_anti").withColumn("is_new", F.lit(True))
    return old_rows.withColumn("is_new", F.lit(False)).unionByName(added)


def artist_spelling_variants(flat: DataFrame) -> DataFrame:
    """Artist ids seen under two or more names, with each name's listen count.

    Counted per (id, name) first, so the window per id sees one row per
    spelling however many listens an artist has.
    """
    pairs = (
        flat.where(F.col("artist_msid").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("artist_msid", "artist_name")
        .agg(F.count(F.lit(1)).alias("listen_count"))
    )
    per_id = Window.partitionBy("artist_msid")
    return pairs.withColumn("spellings", F.count(F.lit(1)).over(per_id)).where(
        F.col("spellings") >= F.lit(2)
    )


def artist_spelling_variants_sql(flat_sql: str) -> str:
    """DuckDB statement of ``artist_spelling_variants`` over a flattening statement."""
    return f"""
WITH p AS (SELECT artist_msid, artist_name, count(*) AS listen_count FROM ({flat_sql})
           WHERE artist_msid IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY artist_msid) AS spellings FROM p) WHERE spellings >= 2
"""


def orphan_key_audit(
    fact: DataFrame, albums: DataFrame, artists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Fact rows whose keys are missing from the dimensions, per key kind.

    Always three rows (album, artist, track).  Rows with a NULL key part are
    skipped; ``orphan_rows`` counts fact rows, ``orphan_keys`` distinct keys.
    The fact is first reduced to (key, row count), combined map-side, so a
    key holding a large share of the rows is one row in the shuffle; the
    distinct keys are then anti-joined against the dimension's distinct keys
    and the counts summed.
    """

    def audit(kind: str, keys: list[str], dim: DataFrame) -> DataFrame:
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        counted = fact.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        known = dim.select(*keys).where(present).distinct()
        missing = counted.join(known, keys, "left_anti")
        return missing.agg(
            F.lit(kind).alias("key_kind"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys"),
        )

    return (
        audit("album", ["album_msid"], albums)
        .unionByName(audit("artist", ["artist_msid"], artists))
        .unionByName(audit("track", ["track_name", "album_msid"], tracks))
    )


def dimension_sql(columns: list[str], flat_sql: str) -> str:
    """DuckDB statement of a dimension over a flattening statement."""
    return f"SELECT DISTINCT {', '.join(columns)} FROM ({flat_sql})"


# DuckDB statements of the dimensions of the received log (views named
# ``listen_log``), built on the log's flattening statement.
DIM_USERS_SQL = "SELECT DISTINCT user_name FROM listen_log"
DIM_ARTISTS_SQL = dimension_sql(DIMENSIONS["artists"], FLATTEN_LOG_SQL)
DIM_ALBUMS_SQL = dimension_sql(DIMENSIONS["albums"], FLATTEN_LOG_SQL)
DIM_TRACKS_SQL = dimension_sql(DIMENSIONS["tracks"], FLATTEN_LOG_SQL)
ARTIST_ALBUMS_SQL = dimension_sql(ALBUM_MODEL_DIMENSIONS["artists"], FLATTEN_LOG_SQL)
ARTIST_SPELLING_VARIANTS_SQL = artist_spelling_variants_sql(FLATTEN_LOG_SQL)

# Orphan keys of the landed listens against the log's dimensions, and the
# artist merge of the two, over views ``listen_log`` and ``listen_lines``.
ORPHAN_KEY_AUDIT_SQL = f"""
WITH old AS ({FLATTEN_LOG_SQL}), new AS ({LANDING_FLAT_SQL}),
albums AS (SELECT n.album_msid FROM new n WHERE n.album_msid IS NOT NULL
           AND n.album_msid NOT IN (SELECT album_msid FROM old WHERE album_msid IS NOT NULL)),
artists AS (SELECT n.artist_msid FROM new n WHERE n.artist_msid IS NOT NULL
            AND n.artist_msid NOT IN (SELECT artist_msid FROM old WHERE artist_msid IS NOT NULL)),
tracks AS (SELECT n.track_name, n.album_msid FROM new n
           WHERE n.track_name IS NOT NULL AND n.album_msid IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM old o WHERE o.track_name = n.track_name
                           AND o.album_msid = n.album_msid))
SELECT 'album' AS key_kind, (SELECT count(*) FROM albums) AS orphan_rows,
       (SELECT count(DISTINCT album_msid) FROM albums) AS orphan_keys
UNION ALL SELECT 'artist', (SELECT count(*) FROM artists), (SELECT count(DISTINCT artist_msid) FROM artists)
UNION ALL SELECT 'track', (SELECT count(*) FROM tracks),
       (SELECT count(*) FROM (SELECT DISTINCT track_name, album_msid FROM tracks))
"""

MERGE_ARTISTS_SQL = f"""
WITH old AS (SELECT DISTINCT artist_name, artist_msid FROM ({FLATTEN_LOG_SQL})),
new AS (SELECT DISTINCT artist_name, artist_msid FROM ({LANDING_FLAT_SQL}))
SELECT artist_name, artist_msid, false AS is_new FROM old
UNION ALL
SELECT n.artist_name, n.artist_msid, true FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.artist_name IS NOT DISTINCT FROM n.artist_name
                  AND o.artist_msid IS NOT DISTINCT FROM n.artist_msid)
"""

"""The received log: listens as they arrived, track metadata still JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestats.functions.json import with_objects
from tunestats.schemas import FLAT_COLUMNS, LISTEN_COLUMNS, TRACK_METADATA


def metadata_fields(metadata: Column) -> list[Column]:
    """The five dimension fields of a parsed metadata struct."""
    return [
        metadata["additional_info"]["release_msid"].alias("album_msid"),
        metadata["additional_info"]["artist_msid"].alias("artist_msid"),
        metadata["artist_name"].alias("artist_name"),
        metadata["track_name"].alias("track_name"),
        metadata["release_name"].alias("album_name"),
    ]


def flatten_metadata(
    df: DataFrame, metadata_col: str = "track_metadata", object_flag: str | None = None
) -> DataFrame:
    """Replace a metadata JSON column by the five dimension fields.

    The metadata document is parsed once per row into a struct, whatever
    number of fields is read or filtered on.  With ``object_flag`` a boolean
    column of that name tells whether the document was a JSON object, from the
    same parse.
    """
    keep = [c for c in df.columns if c != metadata_col]
    parsed = with_objects(df, metadata_col, TRACK_METADATA, "_meta", drop=(metadata_col,))
    flag = [F.col("_meta").isNotNull().alias(object_flag)] if object_flag else []
    return parsed.select(*keep, *flag, *metadata_fields(F.get("_meta", F.lit(0))))


def flatten_log(log: DataFrame) -> DataFrame:
    """One flattened listen per log row, repeats kept (eight columns)."""
    return flatten_metadata(
        log.select("listened_at", "recording_msid", "user_name", "track_metadata")
    ).select(*FLAT_COLUMNS)


def fact_from_flat(flat: DataFrame) -> DataFrame:
    """Project flattened listens onto the six fact columns; no filter, no dedupe."""
    return flat.select(*LISTEN_COLUMNS)


def fact_from_log(log: DataFrame) -> DataFrame:
    return fact_from_flat(flatten_log(log))


# DuckDB statement of ``flatten_log`` over a view named ``listen_log``: the
# same fields by JSON path, NULL for invalid or non-object documents.
FLATTEN_LOG_SQL = """
SELECT listened_at, recording_msid, user_name,
       CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->'additional_info'->>'release_msid' END AS album_msid,
       CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->'additional_info'->>'artist_msid' END AS artist_msid,
       CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->>'artist_name' END AS artist_name,
       CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->>'track_name' END AS track_name,
       CASE WHEN json_valid(track_metadata) THEN track_metadata::JSON->>'release_name' END AS album_name
FROM listen_log
"""

FACT_FROM_LOG_SQL = f"""
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name
FROM ({FLATTEN_LOG_SQL})
"""

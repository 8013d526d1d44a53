"""Declared schemas of the inputs, the stored tables and the intermediate shapes."""

from pyspark.sql import types as T

_S = T.StringType()

# Column order of the stored fact table.
LISTEN_COLUMNS = [
    "recording_msid",
    "listened_at",
    "user_name",
    "album_msid",
    "artist_msid",
    "track_name",
]

# Column order of a flattened listen (fact columns plus the dimension names).
FLAT_COLUMNS = [
    "listened_at",
    "recording_msid",
    "user_name",
    "album_msid",
    "artist_msid",
    "artist_name",
    "track_name",
    "album_name",
]

# Listen identity used by deduplication and upserts.
IDENTITY_COLUMNS = ["user_name", "listened_at", "recording_msid"]

LISTENS = T.StructType(
    [
        T.StructField("recording_msid", _S),
        T.StructField("listened_at", T.LongType()),
        T.StructField("user_name", _S),
        T.StructField("album_msid", _S),
        T.StructField("artist_msid", _S),
        T.StructField("track_name", _S),
    ]
)

LISTEN_LOG = T.StructType(
    [
        T.StructField("listened_at", T.LongType()),
        T.StructField("recording_msid", _S),
        T.StructField("user_name", _S),
        T.StructField("track_metadata", _S),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", _S, False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", _S, False),
    ]
)

ADDITIONAL_INFO = T.StructType(
    [
        T.StructField("release_msid", _S),
        T.StructField("artist_msid", _S),
    ]
)

# The fields read from ``track_metadata``.  An ``additional_info`` that is not
# an object gives NULL ids and leaves the names as they are.
TRACK_METADATA = T.StructType(
    [
        T.StructField("artist_name", _S),
        T.StructField("track_name", _S),
        T.StructField("release_name", _S),
        T.StructField("additional_info", ADDITIONAL_INFO),
    ]
)

# One listen object of a landing line.  Names and times are declared as text:
# the JSON reader then hands numbers over as their literal text, and the type
# rules (integer times, numbers as names) are applied by our own expressions in
# ``tunestats.functions.json``.
RAW_LISTEN = T.StructType(
    [
        T.StructField("listened_at", _S),
        T.StructField("recording_msid", _S),
        T.StructField("user_name", _S),
        T.StructField("track_metadata", TRACK_METADATA),
    ]
)

# The same with the metadata kept as a document: a JSON value of any type.
LISTEN_DOCUMENT = T.StructType(
    [*RAW_LISTEN.fields[:3], T.StructField("track_metadata", T.VariantType())]
)

# Dimension tables by name, with their columns.
DIMENSIONS = {
    "users": ["user_name"],
    "artists": ["artist_name", "artist_msid"],
    "albums": ["album_name", "album_msid"],
    "tracks": ["track_name", "album_msid"],
}

# The album-centred variant model keeps artists by album instead of by id.
ALBUM_MODEL_DIMENSIONS = {
    "artists": ["artist_name", "album_msid"],
    "tracks": ["track_name", "album_msid"],
    "albums": ["album_name", "album_msid"],
}

ALBUM_MODEL_LISTEN_COLUMNS = [c for c in LISTEN_COLUMNS if c != "artist_msid"]

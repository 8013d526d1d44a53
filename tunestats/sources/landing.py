"""Landing files: newline-delimited JSON listens as players send them.

A landing file's content is its lines in order.  Work is done on a frame of
lines ``(file_name, line_no, line)``: ``read_landing_lines`` builds it from
files, and a table of that shape can be passed in directly.

Line rules:

- empty or white-space-only lines are skipped;
- a line is well-formed when it is a JSON object, or an array of objects
  giving one listen each, and every listen's ``listened_at`` is an integer,
  a string holding an integer, or null;
- anything else (truncated or single-quoted JSON, a bare value, trailing
  text, a fractional or textual time) is malformed.

Fields: ``listened_at`` (bigint), ``recording_msid``, ``user_name`` and the
``track_metadata`` document; a number in a text field gives its text; other
keys, top-level names included, are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.functions.json import BLANK, JSON_OPTIONS, json_text, valid_listen_time, with_objects
from tunestats.schemas import FLAT_COLUMNS, IDENTITY_COLUMNS, LISTEN_DOCUMENT, RAW_LISTEN
from tunestats.sources.log import FLATTEN_LOG_SQL, flatten_log, metadata_fields

OK = "ok"
MALFORMED = "malformed"
QUARANTINED = "quarantined"

# How the message about a malformed line begins.
MALFORMED_LINE = "malformed landing line"


class MalformedInputError(ValueError):
    """Raised by fail-fast loads when a landing line is malformed."""


def read_landing_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read landing files under ``path`` into ``(file_name, line_no, line)``.

    Files are split and read in parallel.  Line numbers come from Spark's
    per-row file metadata: within one split, rows arrive in file order with
    consecutive row ids, so a row's number inside its split is its id minus
    the split's first id; splits of one file are then offset by the line
    counts of the splits before them (a running sum over a table with one
    row per split).  ``base``, when given, is removed from the front of each
    file path.  Lines are separated by ``\\n`` only.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = (
        Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file split.  Both sides come from the same scan plan in one
    # query, so their row ids agree; adaptive execution broadcasts the split
    # table when its measured size is small and shuffles the lines otherwise.
    name = F.col("_file")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(
            name
        )
    return raw.join(splits.drop("_n"), ["_file", "_block"]).select(
        name.alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )


def classify_lines(lines: DataFrame, listen: T.StructType = RAW_LISTEN) -> DataFrame:
    """Parse every line once and label it.

    Adds ``status`` ('blank', 'ok' or 'malformed'), ``reason`` (NULL unless
    malformed), ``listens`` (an array of ``listen`` structs, NULL unless ok) and
    ``listen_count``.  The reason's extra validity check runs only on lines
    already found malformed, and the parse runs once per line however the
    result is filtered afterwards.
    """
    parsed = with_objects(lines, "line", listen, "_arr", allow_array=True)
    a = F.col("_arr")
    blank = F.col("line").rlike(BLANK)
    # One pass over the listens of a well-formed line; the finer reason is
    # worked out only for lines that fail it.
    all_valid = F.forall(a, lambda x: x.isNotNull() & valid_listen_time(x["listened_at"]))
    reason = (
        F.when(blank, F.lit(None))
        .when(a.isNull(),
              F.when(F.try_parse_json(F.col("line")).isNull(), F.lit("invalid JSON"))
              .otherwise(F.lit("not a JSON object or array of objects")))
        .when(all_valid, F.lit(None))
        .when(F.exists(a, lambda x: x.isNull()), F.lit("array element is not an object"))
        .otherwise(F.lit("listened_at is not an integer, integer string or null"))
    )
    labelled = parsed.withColumn("reason", reason)
    status = (
        F.when(blank, F.lit("blank"))
        .when(F.col("reason").isNull(), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    ok = status == F.lit(OK)
    return labelled.select(
        *lines.columns,
        status.alias("status"),
        "reason",
        F.when(ok, a).alias("listens"),
        F.when(ok, F.size(a)).otherwise(F.lit(0)).cast("long").alias("listen_count"),
    )


def refuse_malformed(classified: DataFrame) -> DataFrame:
    """Classified lines whose ``listens`` raise for a malformed line.

    The check is part of the array, so it runs wherever the listens are read,
    however the result is filtered or projected later, and the job stops as
    soon as any task meets a bad line, with no separate pass.
    """
    message = F.concat(
        F.lit(f"{MALFORMED_LINE} "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    return classified.withColumn(
        "listens",
        F.when(F.col("status") == F.lit(MALFORMED), F.raise_error(message)).otherwise(
            F.col("listens")
        ),
    )


def listen_fields(listen: Column) -> list[Column]:
    """The eight flat columns of a parsed listen struct."""
    return [
        listen["listened_at"].try_cast("long").alias("listened_at"),
        listen["recording_msid"].alias("recording_msid"),
        listen["user_name"].alias("user_name"),
        *metadata_fields(listen["track_metadata"]),
    ]


def flat_listens(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened listens of the well-formed lines: eight columns.

    With ``keep`` (for example file_name, line_no) these columns come first,
    then ``_pos``, the listen's index in its line.
    """
    ok = classified.where(F.col("status") == F.lit(OK))
    listens = ok.select(*keep, F.posexplode("listens").alias("_pos", "_l"))
    flat = listens.select(*keep, "_pos", *listen_fields(F.col("_l")))
    return flat.select(*([*keep, "_pos"] if keep else []), *FLAT_COLUMNS)


def scan_ndjson(lines: DataFrame) -> DataFrame:
    """Read landing lines with the declared raw schema, failing on any bad line.

    One row per listen: listened_at, recording_msid, user_name and
    track_metadata as JSON text.  Repeats are kept.

    Spark's type for a JSON value of any kind refuses an object that repeats a
    key.  Lines with a listen that seems to have no metadata are therefore read
    again with the metadata as text, in which such an object stays whole.
    """
    checked = refuse_malformed(classify_lines(lines, LISTEN_DOCUMENT))
    missing = F.exists("listens", lambda x: x["track_metadata"].isNull())
    as_text = T.StructType([T.StructField("track_metadata", T.StringType())])
    both = with_objects(
        checked.withColumn("_again", F.when(missing, F.col("line"))),
        "_again", as_text, "_texts", allow_array=True, drop=("line", "_again"),
    )
    exploded = both.select("_texts", F.posexplode("listens").alias("_pos", "_l"))
    return exploded.select(
        F.col("_l.listened_at").try_cast("long").alias("listened_at"),
        F.col("_l.recording_msid").alias("recording_msid"),
        F.col("_l.user_name").alias("user_name"),
        F.coalesce(
            json_text(F.col("_l.track_metadata")), F.get("_texts", F.col("_pos"))["track_metadata"]
        ).alias("track_metadata"),
    )


def read_ndjson(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read landing files under ``path`` with the declared raw schema, failing fast.

    The file form of ``scan_ndjson``: lines are read in parallel with their
    numbers (``read_landing_lines``), and the first malformed line fails the
    job with its file and line number.
    """
    return scan_ndjson(read_landing_lines(spark, path, base))


def ndjson_lines(log: DataFrame) -> DataFrame:
    """Received listens as landing lines, one JSON object each, in a column ``value``.

    The metadata is put in as it was stored, not as a text that holds it, so no
    key of it is lost; text that is not valid JSON gives null.  Line breaks
    between its tokens become spaces (within JSON strings they are escaped).
    """
    text = F.col("track_metadata")
    # The text is one whole JSON value if it is the first of exactly two in a list.
    mark = F.concat(F.lit('{"_end":"'), F.xxhash64(text).cast("string"), F.lit('"}'))
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", JSON_OPTIONS)
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1)) == mark)
    document = F.coalesce(F.when(whole, F.translate(text, "\r\n", "  ")), F.lit("null"))
    rest = F.to_json(F.struct("listened_at", "recording_msid", "user_name"), {"ignoreNullFields": "false"})
    return log.select(
        F.concat(F.lit('{"track_metadata":'), document, F.lit(","), F.substr(rest, F.lit(2))).alias("value")
    )


def export_ndjson(log: DataFrame, path: str) -> DataFrame:
    """Write received listens as landing files to the new folder ``path``; return them read back, flattened."""
    ndjson_lines(log).write.text(path)
    lines = log.sparkSession.read.text(path).select(
        F.input_file_name().alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )
    return flat_listens(refuse_malformed(classify_lines(lines)))


def validate_ndjson(lines: DataFrame) -> DataFrame:
    """Every malformed line with its location, text and a reason."""
    return (
        classify_lines(lines)
        .where(F.col("status") == F.lit(MALFORMED))
        .select("file_name", "line_no", "line", "reason")
    )


def landing_file_report(lines: DataFrame, log: DataFrame) -> DataFrame:
    """What a load of each landing file would bring, compared with the received log.

    Counts lines, blank and malformed ones, listens, ``known_listens`` that the
    log has already, and ``changed_listens``: known ones whose names and ids differ
    from every row that the log has of them.

    Equal listens of a file, and equal rows of the log, become one row before
    they meet, so a listen that is sent over and over costs no more than another.
    """
    lines_and_listens = classify_lines(lines).select(
        "file_name", "status", F.posexplode_outer("listens").alias("_pos", "_l")
    )
    counted = (
        lines_and_listens.select(
            "file_name",
            "status",
            (F.coalesce("_pos", F.lit(0)) == 0).alias("begins_line"),
            F.col("_l").isNotNull().alias("is_listen"),
            *listen_fields(F.col("_l")),
        )
        .groupBy("file_name", "status", "begins_line", "is_listen", *FLAT_COLUMNS)
        .agg(F.count("*").alias("n"))
    )

    def marked(found: DataFrame, received: DataFrame, flag: str) -> DataFrame:
        same = [found[c].eqNullSafe(received[c]) for c in received.columns]
        return found.join(received.withColumn(flag, F.lit(True)), same, "left").select(
            *(found[c] for c in found.columns), flag
        )

    met = marked(counted, log.select(*IDENTITY_COLUMNS).distinct(), "known")
    met = marked(met, flatten_log(log).distinct(), "unchanged")
    known = F.col("is_listen") & F.col("known")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))

    return met.groupBy("file_name").agg(
        total(F.col("begins_line")).alias("lines"),
        total(F.col("status") == "blank").alias("blank_lines"),
        total(F.col("status") == MALFORMED).alias("malformed_lines"),
        total(F.col("is_listen")).alias("listens"),
        total(known).alias("known_listens"),
        total(known & F.col("unchanged").isNull()).alias("changed_listens"),
    )


def quarantine_status(lines: DataFrame) -> DataFrame:
    """Per non-blank line: 'ok' with its listen count, or 'quarantined' with 0."""
    return (
        classify_lines(lines)
        .where(F.col("status") != F.lit("blank"))
        .select(
            "file_name",
            "line_no",
            F.when(F.col("status") == F.lit(OK), F.lit(OK)).otherwise(F.lit(QUARANTINED)).alias(
                "status"
            ),
            "listen_count",
        )
    )


# DuckDB statements of the line rules over a view named ``listen_lines``,
# written independently of Spark's JSON reader: validity, element types and
# time types come from DuckDB's own JSON functions.
LANDING_ELEMENTS_SQL = r"""
WITH l AS (SELECT file_name, line_no, line FROM listen_lines WHERE NOT regexp_full_match(line, '\s*')),
t AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line::JSON) END AS jt FROM l),
e AS (SELECT file_name, line_no, jt, u.e, u.pos FROM t,
        unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(line, '$[*]')
                    WHEN jt = 'OBJECT' THEN [line::JSON] ELSE []::JSON[] END) WITH ORDINALITY AS u(e, pos)),
bad AS (SELECT DISTINCT file_name, line_no FROM e
        WHERE json_type(e) <> 'OBJECT'
           OR NOT (json_type(e, '$.listened_at') IS NULL
                   OR json_type(e, '$.listened_at') IN ('NULL', 'UBIGINT', 'BIGINT')
                   OR (json_type(e, '$.listened_at') = 'VARCHAR'
                       AND regexp_full_match(e->>'$.listened_at', '-?[0-9]+'))))
SELECT t.file_name, t.line_no,
       (t.jt IN ('OBJECT', 'ARRAY') AND bad.line_no IS NULL) AS ok, e.e, e.pos
FROM t LEFT JOIN bad USING (file_name, line_no) LEFT JOIN e USING (file_name, line_no)
"""

LANDING_STATUS_SQL = f"""
SELECT file_name, line_no, CASE WHEN ok THEN 'ok' ELSE 'quarantined' END AS status,
       CASE WHEN ok THEN count(e) ELSE 0 END AS listen_count
FROM ({LANDING_ELEMENTS_SQL}) GROUP BY file_name, line_no, ok
"""

LANDING_FLAT_SQL = f"""
SELECT file_name, line_no, pos,
       CAST(e->>'$.listened_at' AS BIGINT) AS listened_at,
       e->>'$.recording_msid' AS recording_msid,
       e->>'$.user_name' AS user_name,
       e->'$.track_metadata'->'additional_info'->>'release_msid' AS album_msid,
       e->'$.track_metadata'->'additional_info'->>'artist_msid' AS artist_msid,
       e->'$.track_metadata'->>'artist_name' AS artist_name,
       e->'$.track_metadata'->>'track_name' AS track_name,
       e->'$.track_metadata'->>'release_name' AS album_name
FROM ({LANDING_ELEMENTS_SQL}) WHERE ok AND e IS NOT NULL
"""

LANDING_FACT_SQL = f"""
SELECT recording_msid, listened_at, user_name, album_msid, artist_msid, track_name
FROM ({LANDING_FLAT_SQL})
"""

# The same over the lines of checked files, in a view named ``archive_lines``.
ARCHIVE_FACT_SQL = LANDING_FACT_SQL.replace("FROM listen_lines", "FROM archive_lines")

LANDING_FILE_REPORT_SQL = f"""
WITH landed AS (SELECT file_name, listened_at, recording_msid, user_name,
                       row(album_msid, artist_msid, artist_name, track_name, album_name) AS fields
                FROM ({LANDING_FLAT_SQL})),
log_fields AS (SELECT listened_at, recording_msid, user_name,
                      list(row(album_msid, artist_msid, artist_name, track_name, album_name)) AS versions
               FROM ({FLATTEN_LOG_SQL}) GROUP BY ALL),
met AS (SELECT file_name, count(*) AS listens, count(versions) AS known_listens,
               count(*) FILTER (versions IS NOT NULL
                                AND len(list_filter(versions, lambda v: v IS NOT DISTINCT FROM fields)) = 0) AS changed_listens
        FROM landed a LEFT JOIN log_fields b
          ON a.user_name IS NOT DISTINCT FROM b.user_name AND a.listened_at IS NOT DISTINCT FROM b.listened_at
         AND a.recording_msid IS NOT DISTINCT FROM b.recording_msid
        GROUP BY 1)
SELECT file_name, count(*) AS lines, count(*) FILTER (status IS NULL) AS blank_lines,
       count(*) FILTER (status = 'quarantined') AS malformed_lines, coalesce(any_value(listens), 0) AS listens,
       coalesce(any_value(known_listens), 0) AS known_listens, coalesce(any_value(changed_listens), 0) AS changed_listens
FROM listen_lines LEFT JOIN ({LANDING_STATUS_SQL}) USING (file_name, line_no) LEFT JOIN met USING (file_name)
GROUP BY file_name
"""

"""Loads: landing files or the received log into the star schema.

Every load parses the JSON once.  The parsed, flattened rows are written to
a staging folder in the shared work area and read back, so the fact and the
four dimensions (five writes, five Spark jobs) all read staged Parquet: the
parse is not repeated, column pruning applies, and a lost executor re-reads
staged files instead of re-parsing the source.

Target semantics:

- star-schema loads store each table only if it is absent; a complete table
  is left untouched and a table left incomplete by a crash fails the load;
- the album-centred load fails if any target exists;
- the resumable load keeps complete tables and writes absent or incomplete ones
  as a whole, so no row is ever stored twice.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestats.operators.dimensions import dimension
from tunestats.schemas import (
    ALBUM_MODEL_DIMENSIONS,
    ALBUM_MODEL_LISTEN_COLUMNS,
    DIMENSIONS,
    FLAT_COLUMNS,
    LISTEN_COLUMNS,
)
from tunestats.sources.landing import (
    MALFORMED,
    MALFORMED_LINE,
    OK,
    MalformedInputError,
    classify_lines,
    listen_fields,
    refuse_malformed,
)
from tunestats.sources.log import FACT_FROM_LOG_SQL, flatten_log
from tunestats.sources.tables import (
    IncompleteTargetError,
    TargetExistsError,
    remove_staged,
    run_concurrently,
    stage,
    target_state,
    write_if_absent,
    write_new_table,
)


@dataclass
class LoadResult:
    """What a load stored and where."""

    fact: DataFrame
    tables: dict[str, str]
    written: list[str] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)
    states: dict[str, str] = field(default_factory=dict)


def _staging_path(staging_dir: str, kind: str) -> str:
    """A fresh staging folder per call, so a rerun never meets a half-written copy."""
    return f"{staging_dir.rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def _table_paths(target_dir: str, names) -> dict[str, str]:
    return {name: f"{target_dir.rstrip('/')}/{name}" for name in names}


def stage_landing(lines: DataFrame, staging_dir: str, strict: bool = False) -> DataFrame:
    """Classify, explode and flatten landing lines once; store and read back.

    One row per listen of a well-formed line (``_pos`` its index in the
    line), one row per well-formed empty array (``_pos`` NULL), and one row
    per malformed line carrying its text and reason.  With ``strict`` the
    first malformed line stops the write and raises ``MalformedInputError``.
    """
    classified = classify_lines(lines).where(F.col("status") != F.lit("blank"))
    if strict:
        classified = refuse_malformed(classified)
    exploded = classified.select(
        "file_name",
        "line_no",
        "status",
        "reason",
        F.when(F.col("status") == F.lit(MALFORMED), F.col("line")).alias("line"),
        "listen_count",
        F.posexplode_outer("listens").alias("_pos", "_l"),
    )
    flat = exploded.select(
        "file_name", "line_no", "status", "reason", "line", "listen_count", "_pos",
        *listen_fields(F.col("_l")),
    )
    try:
        return stage(flat, _staging_path(staging_dir, "landing"))
    except PySparkException as error:
        found = re.search(f"{MALFORMED_LINE} .*", str(error))
        if found is None:
            raise
        raise MalformedInputError(found.group()) from error


def staged_listens(staged: DataFrame) -> DataFrame:
    """Flattened listens of the well-formed lines in a staged landing frame."""
    return staged.where((F.col("status") == F.lit(OK)) & F.col("_pos").isNotNull()).select(
        *FLAT_COLUMNS
    )


def staged_quarantine(staged: DataFrame) -> DataFrame:
    """Malformed lines of a staged landing frame with their location and reason."""
    return staged.where(F.col("status") == F.lit(MALFORMED)).select(
        "file_name", "line_no", "line", "reason"
    )


def staged_status(staged: DataFrame) -> DataFrame:
    """Per non-blank line: 'ok' with its listen count, or 'quarantined' with 0.

    Read from the staged rows (one row per line has position 0 or none), so
    the lines are not parsed again.
    """
    first_row = F.coalesce(F.col("_pos"), F.lit(0)) == F.lit(0)
    return staged.where(first_row).select(
        "file_name",
        "line_no",
        F.when(F.col("status") == F.lit(OK), F.lit(OK)).otherwise(F.lit("quarantined")).alias(
            "status"
        ),
        "listen_count",
    )


def line_counts(staged: DataFrame) -> DataFrame:
    """One row with the numbers of loaded and quarantined lines."""
    first_row_of_ok_line = (F.col("status") == F.lit(OK)) & (
        F.coalesce(F.col("_pos"), F.lit(0)) == F.lit(0)
    )
    return staged.agg(
        F.count_if(first_row_of_ok_line).alias("loaded_lines"),
        F.count_if(F.col("status") == F.lit(MALFORMED)).alias("quarantined_lines"),
    )


def star_schema_outputs(flat: DataFrame) -> dict[str, DataFrame]:
    """The fact and the four dimensions of flattened listens."""
    outputs = {"listens": flat.select(*LISTEN_COLUMNS)}
    for name, columns in DIMENSIONS.items():
        outputs[name] = dimension(flat, columns)
    return outputs


def album_model_outputs(flat: DataFrame) -> dict[str, DataFrame]:
    """The album-centred variant: fact without artist id, artists by album."""
    outputs = {"listens": flat.select(*ALBUM_MODEL_LISTEN_COLUMNS)}
    for name, columns in ALBUM_MODEL_DIMENSIONS.items():
        outputs[name] = dimension(flat, columns)
    return outputs


def _store_if_absent(outputs: dict[str, DataFrame], target_dir: str) -> tuple[dict, list]:
    paths = _table_paths(target_dir, outputs)
    spark = next(iter(outputs.values())).sparkSession
    incomplete = [n for n, p in paths.items() if target_state(spark, p) == "incomplete"]
    if incomplete:
        raise IncompleteTargetError(f"targets left incomplete by an earlier run: {incomplete}")
    done = run_concurrently(
        spark,
        {
            name: (lambda df=df, path=paths[name]: write_if_absent(df, path))
            for name, df in outputs.items()
        }
    )
    return paths, [name for name in outputs if done[name]]


def _store_new(outputs: dict[str, DataFrame], target_dir: str) -> tuple[dict, list]:
    paths = _table_paths(target_dir, outputs)
    spark = next(iter(outputs.values())).sparkSession
    existing = [n for n, p in paths.items() if target_state(spark, p) != "absent"]
    if existing:
        raise TargetExistsError(f"targets already exist: {existing}")
    run_concurrently(
        spark,
        {
            name: (lambda df=df, path=paths[name]: write_new_table(df, path))
            for name, df in outputs.items()
        }
    )
    return paths, list(outputs)


def _overwrite(outputs: dict[str, DataFrame], paths: dict[str, str]) -> None:
    run_concurrently(
        next(iter(outputs.values())).sparkSession,
        {
            name: (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path))
            for name, df in outputs.items()
        },
    )


def load_landing_star_schema(lines: DataFrame, target_dir: str, staging_dir: str) -> LoadResult:
    """Landing lines to the star schema; any malformed line fails the load.

    Nothing is written to the targets when a line is malformed.
    """
    staged = stage_landing(lines, staging_dir, strict=True)
    paths, written = _store_if_absent(star_schema_outputs(staged_listens(staged)), target_dir)
    spark = lines.sparkSession
    return LoadResult(spark.read.parquet(paths["listens"]), paths, written)


def load_landing_album_model(lines: DataFrame, target_dir: str, staging_dir: str) -> LoadResult:
    """Landing lines to the album-centred model; fails on a malformed line or
    on any existing target."""
    staged = stage_landing(lines, staging_dir, strict=True)
    paths, written = _store_new(album_model_outputs(staged_listens(staged)), target_dir)
    spark = lines.sparkSession
    return LoadResult(spark.read.parquet(paths["listens"]), paths, written)


def load_landing_with_quarantine(
    lines: DataFrame, target_dir: str, staging_dir: str
) -> LoadResult:
    """Landing lines to the star schema, setting malformed lines aside.

    Malformed lines go to the ``quarantine`` table with file, line number,
    text and reason; all others load.  The one-row table ``line_counts``, also
    returned as ``counts``, reports loaded and quarantined lines.
    """
    staged = stage_landing(lines, staging_dir)
    outputs = {"quarantine": staged_quarantine(staged), "line_counts": line_counts(staged)}
    outputs.update(star_schema_outputs(staged_listens(staged)))
    paths, written = _store_if_absent(outputs, target_dir)
    spark = lines.sparkSession
    counts = spark.read.parquet(paths["line_counts"]).first().asDict()
    return LoadResult(spark.read.parquet(paths["listens"]), paths, written, counts=counts)


def load_log_star_schema(log: DataFrame, target_dir: str, staging_dir: str) -> LoadResult:
    """The received log to the star schema, parsing the metadata once.

    The staged copy of the log is removed once the tables are stored.
    """
    staging = _staging_path(staging_dir, "flat")
    paths, written = _store_if_absent(star_schema_outputs(stage(flatten_log(log), staging)), target_dir)
    remove_staged(log.sparkSession, staging)
    return LoadResult(log.sparkSession.read.parquet(paths["listens"]), paths, written)


def erase_users(log: DataFrame, target_dir: str, staging_dir: str, users: list[str]) -> LoadResult:
    """Erase accounts from the tables that ``load_log_star_schema`` stored.

    Names are compared exactly, and listens without a user stay.  Listens and
    users are the stored rows without those of the accounts.  The fact holds no
    artist or album names, so which dimension rows only the accounts had is
    read from the log without their listens.  Every table with something to
    erase is written anew, so its files keep no trace; nothing is written if no
    listed account has a listen.

    A crash can leave a table half written, without Spark's commit marker.
    The next run then builds it from the log.
    """
    spark = log.sparkSession
    paths = _table_paths(target_dir, ["listens", *DIMENSIONS])
    stays = F.coalesce(~F.col("user_name").isin(list(users)), F.lit(True))
    complete = {name for name, path in paths.items() if target_state(spark, path) == "complete"}
    if complete == set(paths):
        stored_users = spark.read.parquet(paths["users"])
        if stored_users.where(~stays).isEmpty() and spark.read.parquet(paths["listens"]).where(~stays).isEmpty():
            return LoadResult(spark.read.parquet(paths["listens"]), paths)
    staging = _staging_path(staging_dir, "kept")
    flat = stage(flatten_log(log.where(stays)), f"{staging}/flat")
    outputs = star_schema_outputs(flat)
    # A table can't be overwritten while it is read, so its kept rows are staged.
    for name in sorted({"listens", "users"} & complete):
        outputs[name] = stage(spark.read.parquet(paths[name]).where(stays), f"{staging}/{name}")
    _overwrite(outputs, paths)
    remove_staged(spark, staging)
    return LoadResult(spark.read.parquet(paths["listens"]), paths, list(outputs))


def resume_log_star_schema(log: DataFrame, target_dir: str, staging_dir: str) -> LoadResult:
    """Run or rerun the log load so every table ends complete, none doubled.

    A complete table is kept as it is.  An absent one, or one that a crash left
    without Spark's commit marker, is written as a whole.  The log is parsed only
    when some table needs building.
    """
    spark = log.sparkSession
    paths = _table_paths(target_dir, ["listens", *DIMENSIONS])
    states = {name: target_state(spark, path) for name, path in paths.items()}
    todo = [name for name, state in states.items() if state != "complete"]
    if todo:
        staging = _staging_path(staging_dir, "flat")
        outputs = star_schema_outputs(stage(flatten_log(log), staging))
        _overwrite({name: outputs[name] for name in todo}, paths)
        remove_staged(spark, staging)
    return LoadResult(spark.read.parquet(paths["listens"]), paths, todo, states=states)


def read_model(spark, target_dir: str, names=("listens", *DIMENSIONS)) -> dict[str, DataFrame]:
    """Read stored tables of a load (plain folders) by name."""
    return {name: spark.read.parquet(path) for name, path in _table_paths(target_dir, names).items()}


def erase_users_sql(users: tuple[str, ...] = ("loopwell_radio",)) -> str:
    """DuckDB statement of the fact that ``erase_users`` leaves of ``listen_log``."""
    names = ", ".join("'" + name.replace("'", "''") + "'" for name in users)
    return f"SELECT * FROM ({FACT_FROM_LOG_SQL}) WHERE user_name IS NULL OR user_name NOT IN ({names})"

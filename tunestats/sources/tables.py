"""Reading and storing tables.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Stored targets are Parquet folders; a folder is complete when Spark's commit
marker ``_SUCCESS`` is present, which the writer adds only after every task
has committed.  A folder without it was left behind by a crashed write.

Scratch and output locations come from the session: the folder named by
``spark.checkpoint.dir`` (shared by all executors on a cluster), else the
SQL warehouse folder.  Nothing here uses a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

SUCCESS_MARKER = "_SUCCESS"


class IncompleteTargetError(RuntimeError):
    """A target folder exists but was not completely written."""


class TargetExistsError(RuntimeError):
    """A target that must be new already exists."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(data_dir, name))


# DuckDB statement of a stored copy of the fact: every row as it was given.
STORED_FACT_SQL = "SELECT * FROM listens"


def work_root(spark: SparkSession) -> str:
    """Shared folder for staging data and job outputs.

    ``spark.checkpoint.dir`` when the cluster names one, else the warehouse.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{work_root(spark)}/tunestats-runs/{job}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """The folder exists and holds the writer's commit marker."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)))


def target_state(spark: SparkSession, path: str) -> str:
    """'absent', 'complete' or 'incomplete'."""
    if not path_exists(spark, path):
        return "absent"
    return "complete" if is_complete(spark, path) else "incomplete"


def write_if_absent(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Store ``df`` at ``path`` unless a complete table is already there.

    An existing complete target is left untouched (no append, no refresh).
    A target left incomplete by a crash raises ``IncompleteTargetError``,
    because skipping it would hide lost rows.  Returns True if it wrote.
    """
    spark = df.sparkSession
    state = target_state(spark, path)
    if state == "complete":
        return False
    if state == "incomplete":
        raise IncompleteTargetError(f"{path} exists but has no {SUCCESS_MARKER} marker")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` at ``path``; fail, changing nothing, if anything is there."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise TargetExistsError(f"{path} already exists")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_concurrently(
    spark: SparkSession, actions: dict[str, Callable[[], object]]
) -> dict[str, object]:
    """Run independent Spark actions at the same time, one thread each.

    Spark schedules jobs from several threads side by side, so independent
    writes (for example a fact and its dimensions) overlap instead of queuing.
    Each thread inherits the caller's Spark local properties and job tags
    (job group, scheduler pool), so cancelling the caller's jobs cancels them
    too.
    The first failure is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {name: pool.submit(inherit(action)) for name, action in actions.items()}
    return {name: future.result() for name, future in futures.items()}


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a shared staging folder and read it back.

    Used where several outputs derive from one expensive input (for example
    parsed JSON): the parse runs once, the lineage is cut, and a lost executor
    re-reads the staged files instead of re-parsing the source.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the same run made with ``stage``."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)

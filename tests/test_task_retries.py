"""Jobs give the same results when tasks fail and are retried.

A lost executor shows up as failed tasks that Spark runs again.  The check
runs in its own process with a session that allows task retries (local mode
allows none by default) and makes the first attempt of some input tasks
fail; every result must equal a run without failures.
"""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    import tempfile

    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F

    data_dir, scratch = sys.argv[1], sys.argv[2]
    spark = (
        SparkSession.builder.master("local[2,4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch + "/checkpoint")

    from tunestats.operators import activity
    from tunestats.plans import etl, reports
    from tunestats.streaming import log_stream

    @F.pandas_udf("boolean")
    def fails_first_attempt(values: pd.Series) -> pd.Series:
        # The first attempt of every even input task dies mid-way.
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 2 == 0:
            raise RuntimeError("injected task failure")
        return pd.Series([True] * len(values))

    def flaky(df, column):
        return df.repartition(4).where(fails_first_attempt(F.col(column)))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    listens = spark.read.parquet(data_dir + "/listens.parquet")
    clean = rows(activity.listen_sequence(listens).select("user_name", "listened_at", "track_name", "seq"))
    retried = rows(activity.listen_sequence(flaky(listens, "user_name"))
                   .select("user_name", "listened_at", "track_name", "seq"))
    assert clean == retried, "listen_sequence"

    log = spark.read.parquet(data_dir + "/listen_log.parquet")
    first = etl.load_log_star_schema(log, scratch + "/t1", scratch + "/s1")
    second = etl.load_log_star_schema(flaky(log, "recording_msid"), scratch + "/t2", scratch + "/s2")
    assert rows(first.fact) == rows(second.fact), "load"
    for name in ("users", "artists", "albums", "tracks"):
        a = rows(spark.read.parquet(first.tables[name]))
        b = rows(spark.read.parquet(second.tables[name]))
        assert a == b, name

    stream = flaky(log_stream.read_log_stream(spark, f"{data_dir}/listen_log.parquet*"), "user_name")
    log_stream.run_to_end(
        log_stream.user_days_stream(stream, scratch + "/state", scratch + "/ck"))
    assert rows(log_stream.daily_listeners_state(spark, scratch + "/state")) == rows(
        reports.daily_listeners(log)), "stream"
    print("RETRIES_OK")
    """
)


def test_results_survive_task_retries(data_root, tmp_path):
    # Without retries the same script fails on the injected error, so the
    # failures do happen; with retries every result must still match.
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{data_root}/sf0.001", str(tmp_path)],
        capture_output=True, text=True, env=env, timeout=900,
    )
    assert "RETRIES_OK" in done.stdout, done.stderr[-3000:]

"""Streaming jobs over several arriving files, with restarts."""

import datetime as dt

import pytest

from tunestats.operators import quality
from tunestats.plans import reports
from tunestats.schemas import LISTEN_LOG
from tunestats.sources import log as log_source
from tunestats.streaming import log_stream


def _write_log_files(spark, rows, folder, files):
    """Write invented log rows as ``files`` separate Parquet files."""
    df = spark.createDataFrame(rows, LISTEN_LOG)
    for i in range(files):
        df.where(f"pmod(hash(recording_msid), {files}) = {i}").coalesce(1).write.parquet(
            f"{folder}/part-{i}")


def _rows():
    # Invented log rows, made up for this test; late and early arrivals included.
    base = dt.datetime(2019, 3, 10, tzinfo=dt.timezone.utc)
    out = []
    for i in range(60):
        user = [None, "ann", "bob", "Bob", "bob "][i % 5]
        at = 1551441600 + (i % 9) * 86400 + (i % 4) * 3600
        meta = f'{{"track_name":"T{i % 7}","release_name":"R{i % 3}","additional_info":{{"release_msid":"m{i % 3}"}}}}'
        arrived = base + dt.timedelta(hours=i * 7)
        out.append((at if i % 11 else None, f"rec-{i}", user, meta, arrived))
    out.append(out[3])
    return out


@pytest.fixture(scope="module")
def log_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    _write_log_files(spark, _rows(), folder, 4)
    return folder


def _stream(spark, folder):
    return log_stream.read_log_stream(spark, folder, max_files_per_trigger=1)


def _batch(spark, folder):
    return spark.read.schema(LISTEN_LOG).option("recursiveFileLookup", "true").parquet(folder)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flatten_stream_restart_neither_loses_nor_repeats(spark, log_folder, tmp_path):
    fact, ck = str(tmp_path / "fact"), str(tmp_path / "ck")
    for _ in range(2):
        log_stream.run_to_end(log_stream.flatten_log_to_fact(_stream(spark, log_folder), fact, ck))
    expected = log_source.fact_from_log(_batch(spark, log_folder))
    assert _sorted(spark.read.parquet(fact)) == _sorted(expected)


def test_running_aggregates_equal_batch_results(spark, log_folder, tmp_path):
    batch = _batch(spark, log_folder)
    days = str(tmp_path / "days")
    log_stream.run_to_end(log_stream.user_days_stream(_stream(spark, log_folder), days, str(tmp_path / "ck1")))
    assert _sorted(log_stream.daily_listeners_state(spark, days)) == _sorted(
        reports.daily_listeners(batch))
    assert _sorted(log_stream.daily_active_users_state(spark, days, min_days=2)) == _sorted(
        reports.daily_active_users(batch, min_days=2))

    counts = str(tmp_path / "counts")
    log_stream.run_to_end(
        log_stream.listens_per_user_stream(_stream(spark, log_folder), counts, str(tmp_path / "ck2")))
    expected = batch.groupBy("user_name").count()
    assert _sorted(log_stream.listens_per_user_state(spark, counts)) == _sorted(expected)

    firsts = str(tmp_path / "firsts")
    log_stream.run_to_end(
        log_stream.first_song_stream(_stream(spark, log_folder), firsts, str(tmp_path / "ck3")))
    assert _sorted(log_stream.first_song_state(spark, firsts)) == _sorted(
        reports.first_song(log_source.flatten_log(batch)))


def test_dedupe_and_late_arrivals_streams(spark, log_folder, tmp_path):
    batch = _batch(spark, log_folder)
    state = str(tmp_path / "dedupe")
    log_stream.run_to_end(log_stream.dedupe_stream(_stream(spark, log_folder), state, str(tmp_path / "ck1")))
    expected = quality.dedupe_log_resubmissions(batch).select(
        "user_name", "listened_at", "recording_msid", "first_inserted_at")
    assert _sorted(log_stream.dedupe_state(spark, state)) == _sorted(expected)
    late = str(tmp_path / "late")
    log_stream.run_to_end(log_stream.late_arrivals_stream(_stream(spark, log_folder), late, str(tmp_path / "ck2")))
    assert _sorted(spark.read.parquet(late)) == _sorted(quality.late_arrivals(batch))


def test_incremental_landing_load_resumes_without_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    out, ck = str(tmp_path / "loaded"), str(tmp_path / "ck")
    # Invented landing files, made up for this test.
    files = {
        "d1/a.json": ['{"listened_at":1,"user_name":"a"}', "", '{"listened_at":"x"}'],
        "d2/b.json": ['[{"listened_at":2},{"listened_at":3}]'],
    }
    for step, (name, lines) in enumerate(files.items()):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
        log_stream.run_to_end(
            log_stream.incremental_landing_load(log_stream.read_landing_stream(spark, str(landing)), out, ck))
        loaded = log_stream.loaded_listens(spark, out)
        assert loaded.count() == [1, 3][step]
    quarantine = log_stream.loaded_quarantine(spark, out).collect()
    assert [(r.line_no, r.line) for r in quarantine] == [(3, '{"listened_at":"x"}')]


def test_watermark_drops_rows_later_than_the_delay(spark, tmp_path):
    # Invented log rows: the second file plays two hours before the first
    # file's latest play, beyond a one-hour watermark, so it is dropped.
    folder = str(tmp_path / "log")
    at = dt.datetime(2019, 3, 10, tzinfo=dt.timezone.utc)
    base = 1551441600
    first = [(base + 5 * 3600 + i, f"r{i}", "ann", "{}", at) for i in range(3)]
    first += [(base + 9 * 3600, "late-maker", "bob", "{}", at)]
    second = [(base + 5 * 3600 + 10, "too-late", "cy", "{}", at)]
    spark.createDataFrame(first, LISTEN_LOG).coalesce(1).write.parquet(f"{folder}/a")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    log_stream.run_to_end(log_stream.hourly_plays_watermarked(_stream(spark, folder), out, ck))
    spark.createDataFrame(second, LISTEN_LOG).coalesce(1).write.parquet(f"{folder}/b")
    log_stream.run_to_end(log_stream.hourly_plays_watermarked(_stream(spark, folder), out, ck))
    rows = {r.window_start: (r.plays, r.listeners) for r in spark.read.parquet(out).collect()}
    # Only the closed 17:00 UTC hour is written; the 21:00 hour is still open.
    assert rows == {dt.datetime(2019, 3, 1, 17, 0): (3, 1)}


def test_running_counts_continue_from_checkpointed_state(spark, tmp_path):
    folder, state, ck = str(tmp_path / "log"), str(tmp_path / "state"), str(tmp_path / "ck")
    rows = _rows()
    df = spark.createDataFrame(rows, LISTEN_LOG)
    df.where("pmod(hash(recording_msid), 2) = 0").coalesce(1).write.parquet(f"{folder}/a")
    log_stream.run_to_end(log_stream.listens_per_user_stream(_stream(spark, folder), state, ck))
    df.where("pmod(hash(recording_msid), 2) = 1").coalesce(1).write.parquet(f"{folder}/b")
    log_stream.run_to_end(log_stream.listens_per_user_stream(_stream(spark, folder), state, ck))
    expected = df.groupBy("user_name").count()
    assert _sorted(log_stream.listens_per_user_state(spark, state)) == _sorted(expected)


def test_incremental_load_in_small_micro_batches(spark, tmp_path):
    # Invented landing files, made up for this test; one file per batch.
    landing = tmp_path / "landing"
    for i in range(3):
        path = landing / f"d{i}" / "f.json"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(f'{{"listened_at":{i * 10 + j},"user_name":"u{j}"}}' for j in range(4)))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    query = log_stream.incremental_landing_load(
        log_stream.read_landing_stream(spark, str(landing), max_files_per_trigger=1), out, ck)
    log_stream.run_to_end(query)
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= 2
    got = sorted(r.listened_at for r in log_stream.loaded_listens(spark, out).collect())
    assert got == sorted(i * 10 + j for i in range(3) for j in range(4))


def test_states_of_an_empty_log_are_empty(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    nothing, empty = str(tmp_path / "nothing"), str(tmp_path / "empty")
    # No file has arrived yet: no batch runs and nothing is written.
    log_stream.run_to_end(log_stream.user_days_stream(_stream(spark, str(folder)), nothing, str(tmp_path / "ck1")))
    assert log_stream.daily_listeners_state(spark, nothing).count() == 0
    assert log_stream.daily_active_users_state(spark, nothing).count() == 0
    # A file with no rows arrives: the batch writes no changed rows.
    spark.createDataFrame([], LISTEN_LOG).write.parquet(str(folder / "a"))
    log_stream.run_to_end(log_stream.listens_per_user_stream(_stream(spark, str(folder)), empty, str(tmp_path / "ck2")))
    assert log_stream.listens_per_user_state(spark, empty).count() == 0
    log_stream.run_to_end(log_stream.first_song_stream(_stream(spark, str(folder)), empty + "-f", str(tmp_path / "ck3")))
    assert log_stream.first_song_state(spark, empty + "-f").count() == 0


def test_listen_from_a_fast_clock_does_not_close_the_stream(spark, tmp_path):
    # Invented log rows: the first claims to be played decades after it arrived.
    day = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    start = int(day.timestamp())
    folder, out, ck = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [
        [(4102444800, "r0", "ann", None, day)],
        [(start + 60 * i, f"r{i}", "bob", None, day + dt.timedelta(minutes=i + 1)) for i in range(1, 5)],
        [(start + 6 * 3600, "r9", "bob", None, day + dt.timedelta(hours=7))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LISTEN_LOG).coalesce(1).write.parquet(f"{folder}/{i}")
        log_stream.run_to_end(log_stream.hourly_plays_watermarked(_stream(spark, folder), out, ck))
    assert [(r.plays, r.listeners) for r in spark.read.parquet(out).collect()] == [(5, 2)]


STATES = {
    "listens_per_user_stream": log_stream.listens_per_user_state,
    "user_days_stream": log_stream.daily_listeners_state,
    "hourly_plays_stream": log_stream.hourly_plays_state,
    "dedupe_stream": log_stream.dedupe_state,
    "first_song_stream": log_stream.first_song_state,
}


@pytest.mark.parametrize("name", sorted(STATES))
def test_a_batch_replayed_after_a_crash_counts_once(spark, log_folder, tmp_path, name):
    state, ck = str(tmp_path / "state"), tmp_path / "ck"
    start = getattr(log_stream, name)
    log_stream.run_to_end(start(_stream(spark, log_folder), state, str(ck)))
    once = _sorted(STATES[name](spark, state))
    assert once
    # Without its commit record, the last batch has to run again.
    commits = [p for p in (ck / "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    assert len(commits) == 4
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    log_stream.run_to_end(start(_stream(spark, log_folder), state, str(ck)))
    assert last.exists() and _sorted(STATES[name](spark, state)) == once


def test_oversized_play_times_have_no_date_and_stop_nothing(spark):
    # Invented rows: one time is in microseconds, one is the largest number.
    day = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    times = [int(day.timestamp()) * 1_000_000, 2**63 - 1, -(2**62), 0]
    log = spark.createDataFrame([(t, "r", "ann", "{}", day) for t in times], LISTEN_LOG)
    assert sorted(r.listened_at for r in quality.late_arrivals(log).collect()) == [-(2**62), 0]
    rules = {r.rule_name: r.violations for r in quality.validate_raw_log(log).collect()}
    assert rules["arrived_before_play"] == 2 and rules["late_arrival"] == 2
    daily = reports.daily_active_users(log, min_days=1).collect()
    assert [(str(r.date), r.number_active_users) for r in daily] == [("1970-01-01", 1), ("None", 1)]

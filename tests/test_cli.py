"""The command line lists every job and runs one into a Parquet folder."""

from tunestats.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_summary():
    found = available_jobs()
    assert len(found) >= 60
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_writes_result(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert main(["run", "top_users", "--data", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_run_with_parameters(spark, sf_small, tmp_path):
    out = str(tmp_path / "top3")
    assert main(["run", "top_users", "--data", sf_small, "--param", "k=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
    day = str(tmp_path / "day")
    assert main(["run", "listeners_on_date", "--data", sf_small, "--param", "day=2023-05-01",
                 "--out", day]) == 0
    assert spark.read.parquet(day).first()["listeners"] > 0

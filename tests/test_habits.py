"""Habit reports on invented listens around midnight agree with their DuckDB statements."""

import random

import duckdb
import pytest

from conftest import _norm, _sort_key
from tunestats.operators import habits
from tunestats.schemas import LISTEN_COLUMNS, LISTENS

DAY = 86400


def _listens(seed: int) -> list[tuple]:
    """Invented listens of four users over a few weeks, in bursts, with repeats and NULLs."""
    draw = random.Random(seed)
    rows = []
    for _ in range(150):
        at = 1672012800 + draw.choice([0, 1, 2, 3, 5, 9, 40]) * DAY + draw.choice([-900, 0, 900, 30000]) + draw.randrange(3) * 600
        rows.append((
            draw.choice(["r1", "r2", "r3", None]), draw.choice([at, at, at, None]),
            draw.choice(["ann", "Ann", "bob", None]), "a1", draw.choice(["x1", "x2", None]), "T",
        ))
    return rows + rows[:20]


CASES = {
    "sessions": (habits.listening_sessions, habits.listening_sessions_sql()),
    "sessions over days": (lambda df: habits.listening_sessions(df, 60000), habits.listening_sessions_sql(60000)),
    "next": (habits.next_tracks, habits.next_tracks_sql()),
    "next after days": (lambda df: habits.next_tracks(df, 1, 3 * DAY), habits.next_tracks_sql(1, 3 * DAY)),
    "chart": (lambda df: habits.weekly_track_chart(df, 2), habits.weekly_track_chart_sql(2)),
    "retention": (habits.user_retention, habits.USER_RETENTION_SQL),
    "year": (habits.year_in_review, habits.YEAR_IN_REVIEW_SQL),
}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("name", CASES)
def test_habits_match_sql(spark, tmp_path, name, seed):
    build, sql = CASES[name]
    path = str(tmp_path / "listens")
    spark.createDataFrame(_listens(seed), LISTENS).select(*LISTEN_COLUMNS).repartition(3).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listens AS SELECT * FROM '{path}/*.parquet'")
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in build(spark.read.parquet(path)).collect()]
    assert expected and sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)


def test_a_repeated_listen_counts_in_its_session_alone(spark):
    """Invented listens over midnight; repeats and NULL recordings change only the number of listens."""
    rows = [(r, DAY + at, "ann", None, None, None) for r, at in [("r1", -60), ("r1", -60), (None, 0), ("r1", 1740), ("r2", 3541)]]
    rows += [("r1", None, "ann", None, None, None), ("r1", DAY, None, None, None, None)]
    found = habits.listening_sessions(spark.createDataFrame(rows, LISTENS))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("ann", DAY - 60, DAY + 1740, 4, 1), ("ann", DAY + 3541, DAY + 3541, 1, 1),
    ]

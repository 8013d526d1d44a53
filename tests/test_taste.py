"""Shared listeners, against comparisons of all pairs of made-up artists."""

import random
from itertools import combinations

import pytest

from tunestats.operators import taste

LISTENS = "user_name string, artist_msid string"


def _listens(seed: int) -> list[tuple]:
    """Made-up listens with popular and rare artists, repeats, NULLs and one user who hears all."""
    draw = random.Random(seed)
    rows = [(f"u{draw.randrange(30)}", f"a{int(40 * draw.random() ** 2)}") for _ in range(400)]
    return rows + [("all", f"a{i}") for i in range(40)] + [(None, "a1"), ("u1", None), ("U1", "a1")]


def _pairs(rows: list[tuple], min_shared: int, min_similarity: float) -> dict[tuple, tuple]:
    fans: dict[str, set] = {}
    for user, artist in rows:
        if user and artist:
            fans.setdefault(artist, set()).add(user)
    both = {(a, b): (len(fans[a] & fans[b]), len(fans[a] | fans[b])) for a, b in combinations(sorted(fans), 2)}
    return {
        k: (n, n / of) for k, (n, of) in both.items() if n >= max(min_shared, 1) and n * 100 >= round(min_similarity * 100) * of
    }


@pytest.mark.parametrize("tiles, min_shared, min_similarity", [(1, 2, 0.2), (4, 2, 0.2), (3, 1, 0), (5, 4, 0.35)])
def test_overlap_is_that_of_all_pairs(spark, monkeypatch, tiles, min_shared, min_similarity):
    monkeypatch.setattr(taste, "_tiles", lambda rows: tiles)
    rows = _listens(tiles)
    found = taste.listener_overlap(spark.createDataFrame(rows, LISTENS).repartition(3), min_shared, min_similarity)
    got = [tuple(r) for r in found.collect()]
    expected = _pairs(rows, min_shared, min_similarity)
    assert expected and sorted(got) == sorted((*k, n, pytest.approx(s)) for k, (n, s) in expected.items())


def test_only_similar_artists_are_shuffled(spark):
    """Artists are never joined by their listeners, which makes a row for each pair and listener."""
    found = taste.listener_overlap(spark.createDataFrame(_listens(1), LISTENS))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("user" in line for line in joins)


@pytest.mark.parametrize("tiles, k", [(1, 3), (3, 5)])
def test_recommendations_are_those_of_all_pairs(spark, monkeypatch, tiles, k):
    monkeypatch.setattr(taste, "_tiles", lambda rows: tiles)
    monkeypatch.setattr(taste, "TILE", 60)
    rows = _listens(tiles)
    heard: dict[str, set] = {}
    for user, artist in rows:
        if user and artist:
            heard.setdefault(user, set()).add(artist)
    scores: dict[tuple, float] = {}
    for (a, b), (_, similarity) in _pairs(rows, 2, 0.2).items():
        for user, own in heard.items():
            for known, new in ((a, b), (b, a)):
                if known in own and new not in own:
                    scores[user, new] = scores.get((user, new), 0) + similarity
    expected = []
    for user in heard:
        best = sorted((-round(s, 9), a) for (u, a), s in scores.items() if u == user)[:k]
        expected += [(user, i, a, pytest.approx(-s)) for i, (s, a) in enumerate(best, 1)]
    found = taste.recommend_artists(spark.createDataFrame(rows, LISTENS).repartition(3), k)
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected, key=lambda r: r[:2])


def test_scores_are_added_up_before_they_are_shuffled(spark):
    """Else there is a row for each user, artist heard and artist related to it."""
    found = taste.recommend_artists(spark.createDataFrame(_listens(2), LISTENS))
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


PLAYS = "user_name string, listened_at long, recording_msid string"


def test_busiest_days_are_those_of_all_listens(spark):
    """Made-up listens around the ends of spans and before 1970, with repeats and NULLs."""
    draw = random.Random(5)
    span, day = 1 << taste.SPAN_BITS, taste.DAY
    rows = [
        (draw.choice(["ann", "Ann", "bob", None]), at, draw.choice(["r1", "r2", None]))
        for at in (
            draw.randrange(-2, 3) * span + draw.choice([-day, 0, day]) + draw.choice([-1, 0, 1, draw.randrange(day)])
            for _ in range(300)
        )
    ]
    rows += rows[:50] + [("ann", None, "r1"), ("old", -(2**63) + 1, "r1"), ("odd", 2**62, None), ("odd", 2**62, None)]
    plays: dict[str, list] = {}
    for user, at, _ in {r for r in rows if r[0] is not None and r[1] is not None}:
        plays.setdefault(user, []).append(at)
    expected = []
    for user, times in plays.items():
        count, start = max((sum(t <= other < t + day for other in times), -t) for t in times)
        expected.append((user, -start, count))
    found = taste._busiest_days(spark.createDataFrame(rows, PLAYS).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_listens_are_shuffled_twice_for_busiest_days(spark):
    """Once to drop repeats and once by account and span; the last shuffle has a row for each account."""
    found = taste._busiest_days(spark.createDataFrame([], PLAYS))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_no_account_is_unusual_without_listens(spark):
    rows = [(None, 5, "r1"), ("ann", None, "r1")]
    assert taste.unusual_accounts(spark.createDataFrame(rows, PLAYS)).collect() == []

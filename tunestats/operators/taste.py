"""Who listens to what else: shared listeners, recommendations, automated accounts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tunestats.sources.tables import new_run_dir, stage

DAY = 86400
#: An account's listens are counted by spans of 2^18 seconds, about three days.
SPAN_BITS = 18


#: Listeners and artists are compared in tiles of up to so many (artist, listener) pairs.
TILE = 4_000_000


def _numbered(names: DataFrame, path: str) -> DataFrame:
    """Distinct names with numbers that are in the order of the names, stored so that they hold."""
    (name,) = names.columns
    return stage(names.distinct().orderBy(name).withColumn("number", F.monotonically_increasing_id()), path)


def _heard(listens: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each artist with each of its listeners once, by numbers, and the names of both."""
    pairs = stage(listens.select("artist_msid", "user_name").dropna().distinct(), f"{run}/pairs")
    artists = _numbered(pairs.select("artist_msid"), f"{run}/artists")
    users = _numbered(pairs.select("user_name"), f"{run}/users")
    heard = (
        pairs.join(artists.withColumnRenamed("number", "artist"), "artist_msid")
        .join(users.withColumnRenamed("number", "user"), "user_name")
        .select("artist", "user")
    )
    return stage(heard, f"{run}/heard"), artists, users


def _tiles(rows: int) -> int:
    """Enough tiles to keep a cluster busy, and more where they would get too large."""
    return max(1, min(12, rows // 50_000), -(-rows // TILE))


def _lookup() -> Callable:
    """A function that finds the rows of many keys at once; made here, so that it ships with the job."""

    def lookup(keys: np.ndarray, step: int = 4_000_000) -> tuple[np.ndarray, Callable]:
        """The order that sorts ``keys``, and a function from wanted keys to places in that order."""
        order = np.argsort(keys, kind="stable")
        known, starts = np.unique(keys[order], return_index=True)
        ends = np.append(starts[1:], len(keys))

        def places(wanted: np.ndarray) -> Iterator[np.ndarray]:
            """Places of all rows with these keys, about ``step`` at a time."""
            at = np.searchsorted(known, wanted)
            at = at[known[np.minimum(at, len(known) - 1)] == wanted]
            counts = ends[at] - starts[at]
            total = np.cumsum(counts)
            cuts = np.searchsorted(total, np.arange(step, total[-1] if len(total) else 0, step))
            for some, n in zip(np.split(at, cuts), np.split(counts, cuts)):
                yield np.repeat(starts[some] - np.cumsum(n) + n, n) + np.arange(n.sum())

        return order, places

    return lookup


def _overlap(heard: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Pairs of artist numbers, the first one smaller, that reach both limits.

    Artists are dealt to tiles, and each two tiles are compared by one task: for an
    artist of the one, the artists of the other are counted over its listeners.  So
    only pairs that qualify leave a task, and each artist is sent once for each tile.
    """
    share = Fraction(str(min_similarity))
    part, whole = float(share.numerator), float(share.denominator + share.numerator)
    tiles = _tiles(heard.count())
    lookup = _lookup()

    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key)
        lists = rows["listeners"].combine_chunks()
        artists, which = np.unique(rows["artist"].to_numpy(), return_inverse=True)
        which = np.repeat(which, lists.value_lengths().to_numpy())
        users = lists.flatten().to_numpy()
        sizes = np.bincount(which, minlength=len(artists))
        there = artists[which] % tiles == second
        order, listened = lookup(users[there])
        others = which[there][order]
        by_artist = np.argsort(which, kind="stable")
        found = [np.empty((3, 0), "int64")]
        ends = np.cumsum(sizes)
        for a in np.flatnonzero((artists % tiles == first) & (sizes >= min_shared)):
            shared = np.zeros(len(artists), "int64")
            for places in listened(users[by_artist[ends[a] - sizes[a] : ends[a]]]):
                shared += np.bincount(others[places], minlength=len(artists))
            if first == second:
                shared[: a + 1] = 0
            b = np.flatnonzero(shared >= max(min_shared, 1))
            b = b[(b != a) & (shared[b] >= np.ceil((sizes[a] + sizes[b]) * part / whole - 1e-9))]
            found.append(np.stack([np.full(len(b), a), b, shared[b]]))
        a, b, shared = np.concatenate(found, axis=1)
        return pa.table({
            "artist": artists[np.minimum(a, b)], "other": artists[np.maximum(a, b)],
            "shared_listeners": shared, "similarity": shared / (sizes[a] + sizes[b] - shared),
        })

    # A list holds up to 2^20 listeners, however popular the artist is.
    lists = heard.groupBy("artist", F.shiftright("user", 20)).agg(F.collect_list("user").alias("listeners"))
    tile = F.col("artist") % tiles
    return (
        lists.select("artist", "listeners", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("with"))
        .groupBy(F.least(tile, "with").alias("first"), F.greatest(tile, "with").alias("second"))
        .applyInArrow(compared, "artist long, other long, shared_listeners long, similarity double")
    )


def listener_overlap(listens: DataFrame, min_shared: int = 2, min_similarity: float = 0.2) -> DataFrame:
    """Pairs of artists with their shared listeners, as a share of the listeners of either.

    Every listener counts, however active, and repeated listens change nothing.
    """
    heard, artists, _ = _heard(listens, new_run_dir(listens.sparkSession, "heard-artists"))
    return (
        _overlap(heard, min_shared, min_similarity)
        .join(artists.withColumnRenamed("number", "artist"), "artist")
        .join(artists.select(F.col("number").alias("other"), F.col("artist_msid").alias("other_artist_msid")), "other")
        .select("artist_msid", "other_artist_msid", "shared_listeners", "similarity")
    )


def recommend_artists(
    listens: DataFrame, k: int = 10, min_shared: int = 2, min_similarity: float = 0.2
) -> DataFrame:
    """Up to ``k`` artists for each user that the user has not heard yet.

    An artist's score is the sum of its similarities (``listener_overlap``) to the
    artists that the user has heard; ties go to the id that comes first.

    Users and related artists are dealt to tiles, and a task adds up the scores of one
    tile of users for one of artists, so that only the best of them are shuffled.
    """
    run = new_run_dir(listens.sparkSession, "related-artists")
    heard, artists, users = _heard(listens, run)
    pairs = stage(_overlap(heard, min_shared, min_similarity), f"{run}/related")
    related = pairs.select("artist", "other", "similarity").unionByName(
        pairs.select(F.col("other").alias("artist"), F.col("artist").alias("other"), "similarity")
    )
    user_tiles, artist_tiles = _tiles(heard.count()) * 4, -(-2 * pairs.count() // TILE) or 1
    lookup = _lookup()

    def scored(heard: pa.Table, related: pa.Table) -> pa.Table:
        found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
        if heard.num_rows and related.num_rows:
            order, relations = lookup(related["artist"].to_numpy())
            others, which = np.unique(related["other"].to_numpy()[order], return_inverse=True)
            similarity = related["similarity"].to_numpy()[order]
            by_user = np.argsort(heard["user"].to_numpy(), kind="stable")
            names, starts = np.unique(heard["user"].to_numpy()[by_user], return_index=True)
            for user, own in zip(names, np.split(heard["artist"].to_numpy()[by_user], starts[1:])):
                scores = np.zeros(len(others))
                for places in relations(own):
                    scores += np.bincount(which[places], similarity[places], len(others))
                scores[np.isin(others, own)] = 0
                best = np.flatnonzero(scores)
                if len(best) > k > 0:
                    # Scores that may be equal once rounded stay, to be ordered by id.
                    best = best[scores[best] >= np.partition(scores[best], -k)[-k] - 2e-9]
                found.append((np.full(len(best), user), others[best], scores[best]))
        return pa.table(dict(zip(("user", "artist", "score"), map(np.concatenate, zip(*found)))))

    def dealt(df: DataFrame, by: str, tiles: int, to: str, copies: int) -> GroupedData:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(to)
        return df.select("*", (F.col(by) % tiles).cast("int").alias(f"{by}_tile"), every).groupBy(
            *sorted([f"{by}_tile", to], reverse=True)
        )

    scores = (
        dealt(heard, "user", user_tiles, "other_tile", artist_tiles)
        .cogroup(dealt(related, "other", artist_tiles, "user_tile", user_tiles))
        .applyInArrow(scored, "user long, artist long, score double")
        .withColumn("score", F.round("score", 9))
    )
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "artist")
    return (
        scores.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= k)
        .join(users.withColumnRenamed("number", "user"), "user")
        .join(artists.withColumnRenamed("number", "artist"), "artist")
        .select("user_name", F.col("position").cast("long").alias("position"), "artist_msid", "score")
    )


def _busiest_days(listens: DataFrame) -> DataFrame:
    """Each account's largest number of different listens within 24 hours, and when they first begin.

    Listens are counted by spans of time, so an account is never ordered as a whole.
    """
    at = F.col("listened_at")
    span = F.shiftright(at, SPAN_BITS)
    # A span also needs the first day of the next one, which starts no count in it.
    near_start = at.bitwiseAND((1 << SPAN_BITS) - 1) < DAY
    spans = F.when(near_start, F.array(span, span - 1)).otherwise(F.array(span))
    in_span = Window.partitionBy("user_name", "span").orderBy("listened_at")
    # Both counts run on from row to row; one over the 24 hours alone starts again at each.
    until = F.count("*").over(in_span.rangeBetween(Window.unboundedPreceding, DAY - 1))
    before = F.count("*").over(in_span.rangeBetween(Window.unboundedPreceding, -1))
    return (
        listens.where("user_name IS NOT NULL AND listened_at IS NOT NULL")
        .select("user_name", "listened_at", "recording_msid")
        .distinct()
        .select("user_name", "listened_at", F.explode(spans).alias("span"))
        .withColumn("count", until - before)
        .where(F.col("span") == span)
        .groupBy("user_name")
        .agg(F.max(F.struct("count", -at)).alias("peak"))
        .select("user_name", (-F.col("peak.col2")).alias("peak_start"), F.col("peak.count").alias("peak_listens"))
    )


def unusual_accounts(listens: DataFrame, limit: float = 5) -> DataFrame:
    """Accounts whose busiest 24 hours hold far more listens than is usual.

    ``typical_listens`` is the median of all accounts' peaks; an account is unusual
    if its own exceeds that by more than ``limit`` times the median distance from it.
    A resent listen counts once.
    """
    run = new_run_dir(listens.sparkSession, "busiest-days")
    peaks = stage(_busiest_days(listens), f"{run}/peaks")
    # Medians add up equal values first, and peaks are small whole numbers.
    typical = peaks.agg(F.median("peak_listens")).first()[0]
    if typical is None:
        return peaks.withColumn("typical_listens", F.lit(0.0))
    spread = peaks.agg(F.median(F.abs(F.col("peak_listens") - F.lit(typical)))).first()[0]
    return peaks.where(F.col("peak_listens") - F.lit(typical) > F.lit(float(limit * spread))).withColumn(
        "typical_listens", F.lit(typical)
    )


# DuckDB statements over a view named ``listens``, with the defaults above.
LISTENER_OVERLAP_SQL = """
WITH heard AS (SELECT DISTINCT artist_msid, user_name FROM listens
               WHERE artist_msid IS NOT NULL AND user_name IS NOT NULL),
sizes AS (SELECT artist_msid, count(*) AS n FROM heard GROUP BY 1),
shared AS (SELECT a.artist_msid, b.artist_msid AS other_artist_msid, count(*) AS s
           FROM heard a JOIN heard b ON a.user_name = b.user_name AND a.artist_msid < b.artist_msid GROUP BY 1, 2)
SELECT x.artist_msid, other_artist_msid, s AS shared_listeners, s / (a.n + b.n - s) AS similarity
FROM shared x JOIN sizes a ON x.artist_msid = a.artist_msid JOIN sizes b ON other_artist_msid = b.artist_msid
WHERE s >= 2 AND 5 * s >= a.n + b.n - s
"""

RECOMMEND_ARTISTS_SQL = f"""
WITH pairs AS ({LISTENER_OVERLAP_SQL}),
related AS (SELECT artist_msid, other_artist_msid AS other, similarity FROM pairs
            UNION ALL SELECT other_artist_msid, artist_msid, similarity FROM pairs),
heard AS (SELECT DISTINCT artist_msid, user_name FROM listens
          WHERE artist_msid IS NOT NULL AND user_name IS NOT NULL),
scored AS (SELECT user_name, other AS artist_msid, round(sum(similarity), 9) AS score
           FROM heard JOIN related USING (artist_msid) GROUP BY 1, 2)
SELECT * FROM (
  SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY score DESC, artist_msid) AS position,
         artist_msid, score
  FROM scored ANTI JOIN heard USING (user_name, artist_msid))
WHERE position <= 10
"""

UNUSUAL_ACCOUNTS_SQL = """
WITH plays AS (SELECT DISTINCT user_name, listened_at, recording_msid FROM listens
               WHERE user_name IS NOT NULL AND listened_at IS NOT NULL),
ahead AS (SELECT user_name, listened_at, count(*) OVER (PARTITION BY user_name ORDER BY listened_at
                 RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS n FROM plays),
peaks AS (SELECT user_name, max(n) AS peak_listens FROM ahead GROUP BY 1),
typical AS (SELECT median(peak_listens) AS m FROM peaks),
spread AS (SELECT median(abs(peak_listens - m)) AS s FROM peaks, typical)
SELECT user_name, min(listened_at) AS peak_start, peak_listens, m AS typical_listens
FROM peaks JOIN ahead USING (user_name), typical, spread
WHERE n = peak_listens AND peak_listens - m > 5 * s
GROUP BY user_name, peak_listens, m
"""

"""Documents that share most of their word n-grams: a set-similarity join.

A document is the set of its shingles (runs of ``shingle_words`` words).  All
documents order shingles alike, rare ones first.  Two sets with a Jaccard
similarity of ``percent`` or more must share a shingle among the first few of each,
its prefix.  So only prefixes are joined, and most pairs that meet are dismissed
without a look at the sets:

- length: neither set may be so much larger that the similarity is out of reach;
- position: from a shared shingle on, each set must hold enough more shingles;
- suffix: what follows the shared shingle is summed up in bits, each telling whether
  a class of shingles is odd in number; every bit that differs is a shingle that only
  one of the sets has.

Each pair that is left is compared on whole sets once.

Counting all shingles of a large corpus would be most of the work, and most documents
resemble no other.  So a screen comes first: of any two similar sets, the shingles with
the lowest hashes have several in common, and a set whose lowest ones are hardly found
elsewhere is left out.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.operators.components import connected_components
from tunestats.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
#: Bits of the suffix filter, in words of 64.
SUFFIX_WORDS = 8
#: Sets that the others with a prefix shingle are compared with first.
HUBS = 4
#: Up to so many screened documents (16 bytes each) are sent to every task that reads texts.
BROADCAST_DOCUMENTS = 1_000_000
#: Shingles that a task hands over at once.
BATCH_SHINGLES = 1 << 18

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending.

    A text with fewer words than a shingle is one shingle; one without words, or
    null, has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return np.empty(0, np.int64)
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles = (shingles ^ hashes[i : len(words) - size + 1 + i]) * _FACTOR
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles.view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    value = xxhash.xxh3_64_intdigest(shingles.tobytes())
    return value - (value >> 63 << 64)


def _least_shared(n: int, percent: int) -> int:
    """How many of its ``n`` shingles a set shares at least with a similar one."""
    return -(-percent * n // 100)


def _screen_shared(n: int) -> int:
    """How many shingles similar sets of ``n`` or more have in common in their screens."""
    return 1 + n // 10


def document_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """id, text_hash, n (distinct shingles), set and screen of each document.

    ``set`` is equal for equal sets and null for an empty one.  ``screen`` holds the
    shingles with the lowest hashes, null for copies that the task has met before.
    """

    def described(batches):
        seen = {None}
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(2)]
            names = [_set_id(s) if len(s) else None for s in sets]
            screens = []
            for name, shingles in zip(names, sets):
                n = len(shingles)
                new = name not in seen
                seen.add(name)
                screens.append(shingles[: n - _least_shared(n, percent) + _screen_shared(n)] if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array(screens, pa.list_(pa.int64())),
                ],
                ["id", "text_hash", "n", "set", "screen"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(
        described, f"id {id_type}, text_hash long, n long, set long, screen array<long>"
    )


def set_shingles(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """shingle, set and n for each shingle of each set.

    A task names a set once, however many copies it meets; several tasks may name it.
    """

    def listed(batches):
        seen, waiting, size = set(), [], 0

        def rows():
            lengths = [len(s) for _, s in waiting]
            columns = [
                np.concatenate([s for _, s in waiting]),
                np.repeat(np.array([i for i, _ in waiting], np.int64), lengths),
                np.repeat(np.array(lengths, np.int32), lengths),
            ]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "set", "n"])

        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), shingle_words)
                name = _set_id(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    waiting.append((name, shingles))
                    size += len(shingles)
                    if size >= BATCH_SHINGLES:
                        yield rows()
                        waiting, size = [], 0
        if waiting:
            yield rows()

    return docs.select(text_col).mapInArrow(listed, "shingle long, set long, n int")


def found_elsewhere(shingles: DataFrame) -> DataFrame:
    """set, n, sets and shingle: the shingles that several ``sets`` have, once for each.

    All rows of a shingle meet in one task; as a set names a shingle once, even one that
    every set has is a small share of all rows.
    """
    of_shingle = Window.partitionBy("shingle")
    by_set = of_shingle.orderBy("set")
    return (
        shingles.withColumn("at", F.dense_rank().over(by_set))
        .withColumn("before", F.lag("set").over(by_set))
        .withColumn("sets", F.max("at").over(of_shingle))
        .where((F.col("sets") > 1) & ~F.col("before").eqNullSafe(F.col("set")))
        .select("set", "n", "sets", "shingle")
    )


def screened(docs: DataFrame, described: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """One document for each set whose screen leaves a similar one possible."""
    screens = described.where("screen IS NOT NULL").select("set", "n", F.explode("screen").alias("shingle"))
    possible = (
        found_elsewhere(screens)
        .groupBy("set", "n")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= F.expr(f"1 + ceil({percent} * n / 100) div 10"))
    )
    chosen = staged(
        described.join(possible.select("set"), "set")
        .groupBy("set")
        .agg(F.min(F.struct("id", "text_hash")).alias("one"))
        .select("one.*"),
        "ngram-screened",
    )
    if chosen.count() <= BROADCAST_DOCUMENTS:
        chosen = F.broadcast(chosen)
    # Beyond that, texts are dealt out by id, which spreads copies of one over all tasks.
    return docs.join(
        chosen, docs[id_col].eqNullSafe(chosen["id"]) & (F.xxhash64(docs[text_col]) == chosen["text_hash"]), "left_semi"
    )


def shared_shingles(shingles: DataFrame, percent: int) -> DataFrame:
    """set, n and shared: the shingles that other sets have too, rare ones first.

    Only sets that share enough of their shingles to be similar to another.
    """
    return (
        found_elsewhere(shingles)
        .withColumn("found", F.count("*").over(Window.partitionBy("set")))
        .where(F.col("found") * 100 >= F.col("n") * percent)
        .groupBy("set", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
        .select("set", "n", F.col("shared.shingle").alias("shared"))
    )


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix of each set: one row for each shingle in it that others have.

    ``later`` is the number of shingles that follow it, ``odd`` tells which classes of
    them are odd in number, and ``band`` grows with the set's size: similar sets are at
    most one apart.
    """

    def listed(batches):
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for name, n, shared in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                shingles = shared.values.to_numpy()
                # The shingles that no other set has come before these.
                size = n - _least_shared(n, percent) + 1 - (n - len(shingles))
                if size <= 0:
                    continue
                bits = np.zeros((len(shingles) + 1, SUFFIX_WORDS), np.int64)
                places = np.arange(len(shingles)), shingles >> 6 & (SUFFIX_WORDS - 1)
                bits[places] = np.left_shift(np.int64(1), shingles & 63)
                odd = np.flip(np.bitwise_xor.accumulate(np.flip(bits, 0), 0), 0)[1 : size + 1]
                band = int(math.log(n) / -math.log(percent / 100 - 0.001))
                later = len(shingles) - 1 - np.arange(size)
                for column, values in zip(columns, (shingles[:size], name, n, later, band, odd)):
                    column.append(values if isinstance(values, np.ndarray) else np.full(size, values))
            if columns[0]:
                flat = [pa.array(np.concatenate(c)) for c in columns[:5]]
                starts = pa.array(np.arange(len(flat[0]) + 1, dtype=np.int32) * SUFFIX_WORDS)
                odd = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(columns[5]).ravel()))
                yield pa.RecordBatch.from_arrays([*flat, odd], ["shingle", "set", "n", "later", "band", "odd"])

    schema = "shingle long, set long, n long, later long, band long, odd array<long>"
    return sets.select("set", F.col("n").cast("long"), "shared").mapInArrow(listed, schema)


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """The length, position and suffix filters for two rows of prefixes.

    They hold for the first shingle that a pair shares, which always is among the
    rows that meet; dismissing the pair at a later one loses nothing.
    """

    def of(name: str) -> tuple[Column, Column]:
        return F.col(f"{x}.{name}"), F.col(f"{y}.{name}")

    least = percent * sum(of("n"))  # of (100 + percent) times the shared shingles
    a, b = of("odd")
    differ = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SUFFIX_WORDS))
    return (
        (F.least(*of("n")) * 100 >= F.greatest(*of("n")) * percent)
        & ((F.least(*of("later")) + 1) * (100 + percent) >= least)
        & ((sum(of("later")) + 2 - differ) * (100 + percent) >= 2 * least)
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar, each compared once."""
    a = sets.select(F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    b = sets.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(a, "a")
        .join(b, "b")
        .where(common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select("a", "b")
    )


def similar_sets(docs: DataFrame, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets that connect all that are similar.

    A family of thousands of near copies has millions of similar pairs.  So each set is
    first compared with a few, drawn by hash, of about its size that it shares a prefix
    shingle with.  Then only pairs between groups that this did not connect are compared.
    """
    sets = staged(shared_shingles(set_shingles(docs, text_col, shingle_words), percent), "ngram-sets")
    rows = staged(prefixes(sets, percent), "ngram-prefixes")

    member = F.struct("n", "set", "later", "odd")
    drawn = F.array_distinct(F.array(*(F.min_by(member, F.xxhash64(F.lit(i), "set")) for i in range(HUBS))))
    hubs = rows.groupBy("shingle", "band").agg(drawn.alias("hubs")).select("shingle", "band", F.explode("hubs").alias("y"))
    near = (
        rows.alias("x")
        .join(hubs.select("shingle", "band", "y.*").alias("y"), ["shingle", "band"])
        .where((F.col("x.set") != F.col("y.set")) & _may_be_similar("x", "y", percent))
        .select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    )
    links = staged(similar_pairs(near, sets, percent), "ngram-links")

    group = connected_components(links).withColumnRenamed("node", "set")
    grouped = rows.join(group, "set", "left").withColumn("component", F.coalesce("component", "set"))
    sizes = grouped.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("shingle").agg(
        F.count("*").alias("groups"), F.max(F.struct("size", "component"))["component"].alias("largest")
    )
    rest = staged(
        grouped.join(mixed.where("groups > 1").drop("groups"), "shingle").withColumn(
            "in_largest", F.col("component") == F.col("largest")
        ),
        "ngram-rest",
    )
    # Members of a shingle's largest group are not paired with each other.
    others = rest.where("NOT in_largest").withColumn(
        "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
    )
    between = (
        others.alias("x")
        .join(
            rest.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.band") == F.col("y.band"))
            & (F.col("x.component") != F.col("y.component"))
            & (F.col("y.in_largest") | (F.col("x.set") < F.col("y.set")))
            & _may_be_similar("x", "y", percent),
        )
        .select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    )
    return links.unionByName(similar_pairs(between, sets, percent))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Each document with the group of documents that similar shingle sets connect.

    Returns one row for each row of ``docs``: doc_id, n_shingles (distinct ones) and
    component_id, the smallest id that can be reached over documents of which
    ``percent`` of a hundred shingles in either are in both.  A to Z count as lower
    case, and texts that differ only in white space are equal.

    Null texts and those without words have no shingles and are linked with nothing, not
    with each other either.  A null id is ignored in component_id, which is null only
    where a group has no other id.  Repeated rows stay repeated.  Other columns are not
    read; an empty table gives no rows.
    """
    described = staged(document_sets(docs, id_col, text_col, shingle_words, percent), "ngram-documents")
    classes = described.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("least"))
    chosen = screened(docs, described, id_col, text_col, percent)
    linked = connected_components(similar_sets(chosen, text_col, shingle_words, percent))
    members = staged(
        classes.join(linked, classes["set"] == linked["node"], "left").select(
            "set", F.coalesce("component", "set").alias("component"), "least"
        ),
        "ngram-classes",
    )
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    of = members.join(least, "component").select("set", "component_id")
    return described.join(of, "set", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by four-word shingles and a similarity of 0.85."""
    return similar_documents(read_table(spark, data_dir, "documents"))

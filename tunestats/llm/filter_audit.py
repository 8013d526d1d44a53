"""How filters of documents interact: what each removes in every order.

Each document's failures are a mask with one bit for each filter.  A part of the
corpus is a decision diagram over these bits whose leaves hold document counts;
equal branches are stored once.  Exchanging two neighbouring levels gives the
diagram of the next order without another look at the documents, and the path on
which every filter passes tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: Filters by letter, in the order of their bits in a mask of failures.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3% of the characters are capital letters A to Z",
    "D": "a character of #$%&*|",
    "E": "the text of a document with a smaller id",
}
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failures(text: str | None) -> int:
    """The mask of filters A to D that a text fails; null is an empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS * len(text),
        len(raw) != len(raw.translate(None, SYMBOLS)),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


class Diagram:
    """A decision diagram with one level for each filter and weights at its leaves.

    A node is a number; ``children`` maps it to the nodes of the documents that
    pass and fail its level's filter.  ``weights`` holds the sums below a node.
    """

    def __init__(self, filters: str, leaves: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self.children: dict[int, tuple[int, int]] = {}
        self.weights: list[tuple[int, ...]] = []
        self._known: dict[tuple, int] = {}
        none = (0,) * len(next(iter(leaves.values())))
        level = [self._node(leaves.get(mask, none)) for mask in range(1 << len(filters))]
        while len(level) > 1:  # masks that differ in their highest bit only become one node
            half = len(level) // 2
            level = [self._node(pair, split=True) for pair in zip(level[:half], level[half:])]
        self.top = level[0]

    def _node(self, value: tuple[int, ...], split: bool = False) -> int:
        key = (split, value)
        if key not in self._known:
            self._known[key] = len(self.weights)
            if split:
                self.children[len(self.weights)] = value
                value = tuple(map(sum, zip(*(self.weights[child] for child in value))))
            self.weights.append(value)
        return self._known[key]

    def swap(self, level: int) -> None:
        """Exchange a level, counted from 0 at the top, with the one below it."""
        done: dict[int, int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.children[node]
                if depth < level:
                    pair = rebuilt(passed, depth + 1), rebuilt(failed, depth + 1)
                else:
                    pair = tuple(self._node(p, split=True) for p in zip(self.children[passed], self.children[failed]))
                done[node] = self._node(pair, split=True)
            return done[node]

        self.top = rebuilt(self.top, 0)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the weights that it keeps and removes."""
        node = self.top
        for name in self.order:
            node, failed = self.children[node]
            yield name, self.weights[node], self.weights[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next, one after another, to pass through all orders of ``n``.

    The last of the levels wanders through each order of the others, back and forth.
    """
    if n < 2:
        return
    down = True
    others = neighbour_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        other = next(others, None)
        if other is None:
            return
        yield other + down
        down = not down


def audit_part(part: str, masks: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """Every step of every order for one part, as rows of ``STEPS``.

    ``masks`` holds documents, good ones and toxic ones for each mask of failures.
    """
    diagram = Diagram(filters, masks)
    swaps = neighbour_swaps(len(filters))
    orders = []
    while True:
        orders.append(("".join(diagram.order), list(diagram.steps())))
        level = next(swaps, None)
        if level is None:
            break
        diagram.swap(level)
    fails = {f: sum(w[0] for mask, w in masks.items() if mask >> bit & 1) for bit, f in enumerate(filters)}
    alone = {f: masks.get(1 << bit, (0,))[0] for bit, f in enumerate(filters)}
    shapley = dict.fromkeys(filters, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            shapley[name] += removed[0]
    return [
        (part, order, step, kept[0], lost[0], fails[name] - lost[0], alone[name], lost[1], lost[2], shapley[name])
        for order, steps in orders
        for step, (name, kept, lost) in enumerate(steps, 1)
    ]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and mask of failures.

    A text that many documents share is never gathered: its smallest id is an
    aggregate, and it meets the documents again by text and id.
    """

    def masks(texts: pd.Series) -> pd.Series:
        return pd.Series([failures(text) for text in texts], dtype="int32")

    text = F.coalesce("text", F.lit(""))
    judged = staged(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.sha2(text, 256).alias("digest"),
            F.pandas_udf(masks, "int")(F.col("text")).alias("mask"),
        ),
        "filter-failures",
    )
    known = labels.groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).cast("long").alias("good"), F.max(F.expr("toxic <=> 1")).cast("long").alias("bad")
    )
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        judged.join(first, ["digest", "doc_id"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("mask") + F.when(copy, 1 << 4).otherwise(0)).alias("mask"))
        .agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("bad"), F.lit(0)).alias("toxic"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter of ``FILTERS`` keeps and removes at each step of every order.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other
    columns are not read.  One row for each part (a language; null and empty are the
    part ''), each of the 120 orders and each step: documents ``kept`` after it and
    ``removed`` by it, ``redundant`` ones that fail its filter but went before,
    ``unique_fails`` that fail no other filter, good and toxic documents removed, and
    the filter's removals summed over all orders.

    Null texts are empty.  Documents that share id and text do not count as copies of
    each other, nor does one without an id.  Several labels of one id count as good or
    toxic if any is.  An empty table gives no rows.
    """
    filters = "".join(FILTERS)

    def audited(counts: pd.DataFrame) -> pd.DataFrame:
        masks = {int(m): (int(d), int(g), int(t)) for m, d, g, t in zip(counts["mask"], counts["documents"], counts["good"], counts["toxic"])}
        columns = [c.split()[0] for c in STEPS.split(", ")]
        return pd.DataFrame(audit_part(counts["part"].iloc[0], masks, filters), columns=columns)

    # A part has at most one row for each of the 32 masks.
    return failure_masks(docs, labels).groupBy("part").applyInPandas(audited, STEPS)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

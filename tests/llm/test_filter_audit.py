"""The audit of filters against filtering the documents anew in every order.

All documents are made up for the tests.
"""

import collections
import itertools
import re

from tunestats.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, mask string, first string"
LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

LONG = " ".join(f"word{i}" for i in range(200))
TEXTS = [
    LONG, LONG, LONG, LONG + " #tag", LONG.upper(), "same " * 250, "SHOUT " * 250, "short", "short", "", None, " \n",
    " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200)), "É" * 50 + "AB", "A" + "b" * 32,
    "A" + "b" * 33, LONG + "\xa0$", "a|b " * 300, LONG * 400,
]


def _rows():
    rows = [(i, text, ["en", "de", None, ""][i % 4], "x", "y", "z") for i, text in enumerate(TEXTS)]
    again = (3, TEXTS[3], "en", "x", "y", "z")
    return [*rows, again, (100, LONG, "en", "x", "y", "z"), (None, LONG, "en", "x", "y", "z"), (None, None, None, None, None, None)]


def _fails(row, rows) -> set:
    text, words = row[1] or "", WORD.findall(row[1] or "")
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows),
    }
    return {name for name, failed in checks.items() if failed}


def test_every_order_matches_filtering_anew(spark):
    rows = _rows()
    labels = [(0, 1, 0), (1, 1, 0), (3, 0, 1), (3, 1, None), (4, None, 1), (8, 1, 1), (13, 0, 0), (500, 1, 1), (None, 1, 1)]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    fails = [(row[2] or "", row[0], _fails(row, rows)) for row in rows]
    expected, shapley = {}, collections.Counter()
    for part in {f[0] for f in fails}:
        for order in itertools.permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[2]]
                left = [f for f in left if name not in f[2]]
                shapley[part, name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed),
                    sum(f[0] == part and name in f[2] for f in fails) - len(removed),
                    sum(f[0] == part and f[2] == {name} for f in fails),
                    sum(f[1] in good for f in removed), sum(f[1] in toxic for f in removed),
                ]
    found = filter_audit.audit_filters(
        spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, LABELS)
    ).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for r in found:
        part, order, step, *counts, total = r
        assert counts == expected[part, order, step], (part, order, step)
        assert total == shapley[part, order[step - 1]]


def test_swaps_pass_through_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for level in filter_audit.neighbour_swaps(n):
            order[level : level + 2] = order[level + 1], order[level]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n)))


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], LABELS)).collect() == []

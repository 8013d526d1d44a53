"""Similar documents against a comparison of all pairs.

All texts are made up for the tests.
"""

import re

import numpy as np
import pytest

from tunestats.llm import ngram_join

SCHEMA = "doc_id long, text string, set string, n string, band string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(rows, size, percent) -> dict:
    sets = {i: _shingles(text, size) for i, text in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def _corpus(seed):
    """Families of copies with more and more words changed, a passage that many share, and odd texts."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([f"w{i}" for i in range(300)])
    passage = " ".join(rng.choice(vocabulary, 25))
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(40)]
    texts += [f"{passage} {' '.join(rng.choice(vocabulary, rng.integers(0, 12)))}" for _ in range(60)]
    for _ in range(4):
        words = rng.choice(vocabulary, rng.integers(40, 160))
        for _ in range(40):
            changed = words.copy()
            changed[rng.integers(0, len(words), rng.integers(0, 5))] = rng.choice(vocabulary)
            texts.append(" ".join(changed[rng.integers(0, 4) : len(words) - rng.integers(0, 4)]))
            if rng.random() < 0.2:
                words = changed  # the family drifts
    texts += ["", None, " \n", "one", "ONE", "two words", "two  words", texts[0].upper(), texts[0].replace(" ", "\n"), "x " * 3000, "x " * 3001]
    order = rng.permutation(len(texts))
    return [(int(i), texts[j]) for i, j in enumerate(order)]


@pytest.mark.parametrize("seed,size,percent", [(1, 4, 85), (2, 4, 85), (3, 2, 60), (4, 5, 80), (5, 1, 95)])
def test_groups_match_a_comparison_of_all_pairs(spark, seed, size, percent):
    rows = _corpus(seed)
    docs = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA).repartition(5)
    found = ngram_join.similar_documents(docs, shingle_words=size, percent=percent).collect()
    expected = _groups(rows, size, percent)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert 20 < len({root for _, root in expected.values()}) < len(rows) - 20


def test_null_ids_and_repeated_rows(spark):
    text = "a b c d e f g"
    rows = [(5, text), (5, text), (None, text), (3, text.upper()), (None, "alone at last"), (None, None), (7, None), (8, None)]
    docs = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA)
    found = sorted(((r["doc_id"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()), key=str)
    assert found == sorted([(5, 3), (5, 3), (None, 3), (3, 3), (None, None), (None, None), (7, 7), (8, 8)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []

"""The stages of the corpus pipeline on small made-up tables with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, rejected string"
ENGLISH = "the river runs past old mills and quiet farms where people mend their nets each morning".split()
GERMAN = "der alte fluss fliesst langsam durch das tal und die leute gehen jeden morgen zur arbeit".split()


def _rows():
    rng = np.random.default_rng(8)
    rows = []
    for i in range(120):
        lang, words = ("en", ENGLISH) if i % 2 else ("de", GERMAN)
        rows.append((i, " ".join(rng.choice(words, 60)), lang, f"s{i % 3}", None, "a", "b"))
    long = " ".join(rng.choice(ENGLISH, 400))
    rows += [
        (200, rows[5][1], "en", "s0", None, "a", "b"), (201, long, "en", None, None, "a", "b"),
        (202, long + " nets", None, "s1", None, "a", "b"), (203, None, "en", "s0", None, "a", "b"),
        (204, "", "en", "s0", None, "a", "b"), (205, "12 34 ½", "en", "s0", None, "a", "b"), rows[7], rows[7],
        (None, " ".join(rng.choice(ENGLISH, 50)), "en", "s0", None, "a", "b"),
    ]
    return rows


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4)


def test_documents_without_letters_go(spark, docs):
    kept = _stage("language ID")(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert not {203, 204, 205} & set(ids)
    assert len(set(ids) & set(range(120))) >= 114 and None in ids


def test_one_document_of_each_text_stays(spark, docs):
    kept = _stage("exact dedup")(spark, docs, "").collect()
    texts = [r["text"] or "" for r in kept]
    assert sorted(texts) == sorted({row[1] or "" for row in _rows()})
    assert {r["doc_id"] for r in kept if r["text"] == _rows()[5][1]} == {200}


def test_one_document_of_each_near_copy_group_stays(spark, docs):
    kept = _stage("SimHash near-dedup")(spark, docs, "")
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert 201 in ids and 202 not in ids and 5 in ids and 200 not in ids and None in ids
    assert len(ids & set(range(120))) == 120


def test_near_copies_are_told_apart_where_ids_repeat(spark):
    text, other = (" ".join(np.random.default_rng(seed).choice(ENGLISH, 900)) for seed in (1, 2))
    rows = [(1, text), (2, text + " "), (2, other), (2, text), (None, text), (None, other + "  "), (None, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = _stage("SimHash near-dedup")(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (2, other), (None, "a b c d")], key=str)


def test_mixed_sources_get_their_shares(spark, docs):
    mixed = _stage("mixing sources")(spark, docs, "").collect()
    assert all(r["n_chars"] == len(r["text"]) for r in mixed if r["text"] is not None)
    words = {s: sum(len((r["text"] or "").split()) for r in mixed if r["source"] == s) for s in ("s0", "s1", "s2", None)}
    assert words["s0"] > words["s1"] > words["s2"] > 0
    without = _stage("mixing sources")(spark, docs.drop("n_chars"), "")
    assert "n_chars" not in without.columns and without.count() > 0


def test_encodings_give_the_texts_back(spark, docs):
    from tunestats.llm import segmentation

    encoded = _stage("SentencePiece encoding")(spark, docs, "").collect()
    model = corpus_pipeline.os.path.join(corpus_pipeline.os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE)
    vocabulary = segmentation.load_vocabulary(model)
    texts = {row[0]: row[1] for row in _rows()}
    assert len(encoded) == len(_rows())
    for r in encoded:
        if texts[r["doc_id"]] is None:
            assert r["samples"] is None
        else:
            assert {segmentation.decode_pieces(s["pieces"], vocabulary) for s in r["samples"]} == {texts[r["doc_id"]]}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, docs, name):
    assert _stage(name)(spark, spark.createDataFrame([], SCHEMA), "").collect() == []

"""Corpus operators against brute force and exact round trips, on small invented rows.

Every table holds odd rows: null and empty texts, repeated rows, ties, null ids
and sources, a very long text, and extra columns with names that operators use.
"""

import base64
import collections
import itertools
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestats.llm import (
    content_sort,
    elias_fano,
    language,
    lines,
    mixing,
    ngram_model,
    outliers,
    segmentation,
    simhash,
    toxicity,
    urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run string, row string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the river runs past old mills and quiet farms where people mend their nets each morning "
GERMAN = "der alte fluss fliesst langsam durch das tal und die leute gehen jeden morgen zur arbeit "


def _rows():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(60)]
    texts += ["same text"] * 15 + ["", " \n ", None, None, "x", "Ä!", texts[0] + " extra", ENGLISH * 400]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "a", "b", "c") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "same text", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for row in _rows():
        groups[row[1] or ""].append(row[0])
    for largest in (True, False):
        found = content_sort.duplicate_groups(docs, keep_largest=largest).collect()
        assert len(found) == len(_rows())
        best = max if largest else min
        expected = {t: best((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
        of = {row[0]: row[1] or "" for row in _rows() if row[0] is not None}
        for r in found:
            if r["doc_id"] is not None:
                assert (r["keep_id"], r["group_size"]) == (expected[of[r["doc_id"]]], len(groups[of[r["doc_id"]]]))
        assert sum(r["kept"] for r in found) == len(groups)
        kept = content_sort.drop_duplicates(docs, keep_largest=largest)
        assert kept.columns == docs.columns
        assert sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)
    assert content_sort.duplicate_groups(empty).count() == 0


def test_fingerprint_bits():
    import xxhash

    words = "A b C d e f g".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint("A b  C\td e f\ng") % 2**64 == expected
    assert simhash.fingerprint("Only two") % 2**64 == sum(
        1 << b for b in range(64) if xxhash.xxh64_intdigest("only two", 42) >> b & 1
    )
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_close_fingerprints_connect_exactly(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = {0, -1}
    for centre in rng.integers(-(2**63), 2**63 - 1, 12):
        values.add(int(centre))
        for _ in range(150 if centre % 3 == 0 else 8):  # crowded cells and others
            flipped = int(centre) % 2**64
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                flipped ^= 1 << int(bit)
            values.add(flipped - (flipped >> 63 << 64))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in simhash.connected_components(simhash.close_fingerprints(table, max_bits)).collect()}
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in itertools.combinations(sorted(values), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_bits:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    assert {v: found.get(v, v) for v in values} == {v: root(v) for v in values}


def test_near_duplicates_of_odd_rows(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(_rows())
    same = {r["component_id"] for r in found if r["doc_id"] is not None and 60 <= r["doc_id"] < 75}
    assert same == {60}
    assert {r["component_id"] for r in found if r["fingerprint"] == "0" * 16} == {75}
    assert simhash.near_duplicates(empty).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(5)
    labelled = []
    for lang, text in (("en", ENGLISH), ("de", GERMAN)):
        labelled += [(" ".join(rng.permutation(text.split())[:9]), lang) for _ in range(60)]
    table = spark.createDataFrame([*labelled, (None, "en"), ("text", None), ("123", "xx")], "text string, lang string")
    model = language.fit_centroids(table)
    new = spark.createDataFrame([("people mend nets in the morning", "en"), ("die leute gehen durch das tal", "de")], "text string, want string")
    assert all(r["lang_pred"] == r["want"] and not r["rejected"] for r in language.identify(new, model).collect())
    odd = language.identify(docs, model).where("text IS NULL OR trim(text) = ''").collect()
    assert odd and all(r["lang_pred"] == "und" and r["rejected"] and r["score"] == 0 for r in odd)
    assert language.identify(empty, model).count() == 0
    assert language.fit_centroids(empty).languages == []


def test_unknown_languages_and_encoded_texts_are_rejected(spark):
    rng = np.random.default_rng(6)
    labelled = [("of", "en")]
    for lang, text in (("en", ENGLISH), ("de", GERMAN)):
        labelled += [(" ".join(rng.choice(text.split(), rng.integers(8, 90))), lang) for _ in range(150)]
    model = language.fit_centroids(spark.createDataFrame(labelled, "text string, lang string"))
    # Made-up texts: Finnish, and random bytes in base64 and as hex digits.
    finnish = "kaikki ihmiset kulkevat aamulla vanhan joen yli ja palaavat illalla kotiin hiljaisen kylän läpi "
    strange = [finnish, finnish * 5, base64.b64encode(rng.bytes(300)).decode(), rng.bytes(300).hex()]
    rows = [(text, True) for text in strange] + [(ENGLISH, False), (GERMAN * 3, False)]
    for r in language.identify(spark.createDataFrame(rows, "text string, odd boolean"), model).collect():
        assert r["rejected"] == r["odd"], r


@pytest.mark.parametrize("block", [7, 1024])
def test_mix_meets_its_targets(docs, empty, block):
    found = mixing.mix_report(docs, block_words=block).collect()
    assert len(found) == len(_rows())
    taken = collections.Counter()
    for r in found:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(words == math.floor(target + 0.5) and target <= 3 * size for (size, target), words in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(sum(r["size"] for r in found))
    again = mixing.mix_report(docs.repartition(3), block_words=block).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    mixed = mixing.mix_documents(docs, block_words=block)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_report(empty).count() == 0


def test_sources_are_drawn_for_every_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    rows = [(i, " ".join(["word"] * (5 + i % 7)), f"s{i % 3}") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_report(table, block_words=4).collect()
    drawn = collections.Counter()
    for r in found:
        assert sum(s["words"] for s in r["shards"] or []) == r["taken"]
        for shard in r["shards"] or []:
            drawn[rows[r["doc_id"]][2], shard["shard"]] += shard["words"]
    shards = math.ceil(sum(r["size"] for r in found) / 400)
    targets = {rows[r["doc_id"]][2]: r["target"] for r in found}
    assert len(drawn) == 3 * shards
    # Blocks fall on shards independently: counts spread around their mean like a multinomial draw.
    spread = sum((n / 4 - targets[s] / 4 / shards) ** 2 / (targets[s] / 4 / shards) for (s, _), n in drawn.items())
    assert 0.3 < spread / (3 * (shards - 1)) < 2
    more = table.withColumn("shard", F.create_map(F.lit("a"), F.rand()))
    assert sorted(map(str, mixing.mix_report(more, block_words=4).collect())) == sorted(map(str, found))
    mixed = mixing.mix_documents(more.drop("shard"), block_words=4, shard_col="shard")
    first = {r["doc_id"]: {s["shard"] for s in r["shards"] or []} for r in found}
    assert all(r["shard"] in first[r["doc_id"]] for r in mixed.collect())


def test_block_order_is_a_permutation(spark):
    for size in (1, 2, 9, 100):
        order = spark.range(size).select(mixing._permuted(F.col("id"), F.lit(size), F.lit(5)).alias("at")).collect()
        assert sorted(r["at"] for r in order) == list(range(size))


def test_text_statistics(docs, empty):
    for r in outliers.judge_documents(docs).where("doc_id IS NOT NULL").collect():
        text = next(row[1] for row in _rows() if row[0] == r["doc_id"]) or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert outliers.judge_documents(empty).count() == 0


def test_outliers_are_rejected_within_their_kind(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"{'v' * rng.integers(2, 9)}{rng.integers(9999)}" for _ in range(80)), "en", "s") for i in range(200)]
    rows += [(1000 + i, " ".join(f"##$${rng.integers(9999)}%%" for _ in range(80)), "en", "s") for i in range(8)]
    found = outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.where("NOT kept").collect()} == set(range(1000, 1008))


def test_moderate_outliers_are_rejected_too(spark):
    # Made-up texts: symbols behind four of five words, or two fifths of the words repeated.
    rng = np.random.default_rng(4)
    plain = [[f"{'v' * rng.integers(2, 9)}{rng.integers(9999)}" for _ in range(100)] for _ in range(200)]
    texts = plain + [[w + "#" * (i % 5 < 4) for i, w in enumerate(words)] for words in plain[:6]]
    texts += [words[:80] + words[:20] for words in plain[6:12]]
    rows = [(i, " ".join(words), "en", "s") for i, words in enumerate(texts)]
    found = outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.where("base_failed").count() == 0
    assert {r["doc_id"] for r in found.where("NOT kept").collect()} == set(range(200, 212))


def test_repeated_lines_are_cut_once(spark, docs, empty):
    long = " ".join(f"word{i}" for i in range(25))
    other = " ".join(f"other{i}" for i in range(25))
    rows = [(1, f"head\n{long}\ntail"), (2, f"{long.upper()}\nö mine\n{other}"), (3, f"{other}\n{long}"), (4, None), (5, ""), (5, f"{other}")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r["doc_id"], r["text"] or "", r["n_removed"]) for r in found)
    assert texts == [(1, rows[0][1], 0), (2, f"ö mine\n{other}", 1), (3, "", 2), (4, "", 0), (5, "", 0), (5, "", 1)]
    cut = next(r for r in found if r["doc_id"] == 2)["removed"][0]
    assert rows[1][1][cut["start"] : cut["end"]] == f"{long.upper()}\n" and cut["first_doc_id"] == 1
    assert lines.remove_repeated_lines(docs).count() == len(_rows())
    assert lines.remove_repeated_lines(empty).count() == 0


def test_repeats_inside_lines_and_over_short_lines_are_cut(spark):
    passage = " ".join(f"Part {i} of it has six words." for i in range(8))
    verse = "".join(f"verse {i} is short\n" for i in range(7))
    notice = "All rights stay with us. Thank you."
    rows = [(1, f"One begins. {passage} One ends."), (2, f"Two begins here. {passage} Two ends."), (3, f"three\n{verse}end"), (4, f"four\n{verse}last")]
    rows += [(10 + i, f"own{i}\n{notice}\nmore{i}") for i in range(10)] + [(30, "Again. " * 50), (31, "Rare but short line here."), (32, "Rare but short line here.")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    changed = {2: "Two begins here. Two ends.", 4: "four\nlast", 30: "Again. " * 20}
    changed |= {10 + i: f"own{i}\nmore{i}" for i in range(1, 10)}
    assert texts == dict(rows) | changed


def test_classifier_chain_on_held_out_rows(spark, docs, empty):
    # Made-up labels: "zork" marks bad texts, and "grumf" toxic ones among them.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        bad, toxic = i % 3 == 0, i % 6 == 0
        words = [*rng.choice(ENGLISH.split(), 12), *["zork"] * bad, *["Grumf!"] * toxic]
        rows.append((i, " ".join(rng.permutation(words)), int(bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int, toxic int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 400").drop("text"), ("bad", "toxic"))
    for r in toxicity.classify(table.where("doc_id >= 400"), chain).collect():
        assert (r["p_bad"] > 0.5, r["p_toxic"] > 0.5) == (r["doc_id"] % 3 == 0, r["doc_id"] % 6 == 0)
    assert toxicity.classify(docs, chain).count() == len(_rows())
    assert toxicity.classify(empty, chain).count() == 0


def test_url_rules_and_model(spark):
    rows = [
        (1, "https://A.Example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "http://example.net", "example.net", "", None, None),
        (3, "http://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
        (4, "http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        (5, "http://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
        (6, "no host", "", "", None, None),
        (7, None, "", "", None, None),
        (8, "x://net/?a://b", "net", "/", "net/", "block"),
    ]
    known = [(100 + i, f"http://good{i}.org/fr/{i}", None, None, None, None) for i in range(60)]
    known += [(200 + i, f"http://junk-pills{i}.net/{i}", None, None, None, None) for i in range(60)]
    known += [(300, "http://junk-pills.com/7", None, None, None, None), (301, "http://good.org/7", None, None, None, None)]
    table = spark.createDataFrame(rows + known, "page_id long, url string, h string, p string, r string, v string")
    found = {r["page_id"]: r for r in urls.filter_urls(table).collect()}
    for i, _, host, path, rule, verdict in rows:
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert verdict in (None, found[i]["verdict"]) and found[i]["verdict"] in ("allow", "block")
    assert found[300]["verdict"] == "block" and found[301]["verdict"] == "allow"
    assert urls.filter_urls(table.limit(0)).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(4)
    for values in ([], [0], [5], [0, 0, 7, 7, 7, 9], np.sort(rng.integers(0, 10**6, 3000)), np.arange(50), np.sort(rng.integers(0, 10**9, 70_000))):
        values = np.asarray(values, dtype=np.int64)
        coded = elias_fano.EliasFano.code(values)
        assert coded.get(np.arange(len(values))).tolist() == values.tolist()
        if len(values):
            asked = np.unique(np.concatenate([values, rng.integers(0, values[-1] + 1, 200)]))
            at, equal = coded.successor(asked)
            assert at.tolist() == np.searchsorted(values, asked).tolist()
            assert equal.tolist() == np.isin(asked, values).tolist()


def test_text_scores(docs, empty):
    training = F.col("doc_id") % 3 != 1
    found = ngram_model.score_texts(docs, training).collect()
    counts = collections.Counter()
    for row in _rows():
        if row[0] is None or row[0] % 3 != 1:
            counts.update(WORD.findall((row[1] or "").translate(str.maketrans("ABC", "abc"))))
            counts[""] += 1
    total, distinct = sum(counts.values()), len(counts)
    texts = {row[0]: row[1] or "" for row in _rows() if row[0] is not None}
    assert len(found) == len(_rows())
    for r in found:
        assert r["train_tokens"] == total and r["score"] < 0
        if r["doc_id"] is not None:
            own = [*WORD.findall(texts[r["doc_id"]]), ""]
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
            assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
            assert r["base_score"] == pytest.approx(base)
    assert ngram_model.score_texts(empty, training).count() == 0


def test_next_word_chances_add_up_to_one(docs):
    rows = docs.select(F.lit(0).cast("long").alias("block"), F.lit(False).alias("held_out"), "text")
    vocabulary = ngram_model.fit_vocabulary(rows, common_words=30)
    asked = rows.union(rows.withColumn("held_out", F.lit(True))).coalesce(1)
    ngrams = ngram_model.block_ngrams(asked, vocabulary).toPandas().sort_values("key")
    model = ngram_model.NgramModel.build(ngrams["key"].to_numpy(), ngrams["n"].to_numpy(), vocabulary)
    every = np.arange(len(vocabulary.counts))
    for before in every:
        number = np.array([[before, word] for word in every]).ravel()
        chance = 10 ** model.next_words(number, np.zeros(len(number) - 1))[::2]
        assert 0.97 < chance.sum() < 1.03


def test_pair_scores_match_their_formula(docs):
    training = F.col("doc_id") % 3 != 1
    found = ngram_model.score_texts(docs, training, common_words=20).collect()
    single, pairs = collections.Counter(), collections.Counter()
    texts = [(row[0], ["", *WORD.findall((row[1] or "").lower()), ""]) for row in _rows()]
    for doc_id, words in texts:
        if doc_id is None or doc_id % 3 != 1:
            single.update(words[1:])
    common = {w for w, _ in sorted(((w, n) for w, n in single.items() if w), key=lambda x: (-x[1], x[0]))[:20]} | {""}
    group = lambda w: w if w in common else None
    for doc_id, words in texts:
        if doc_id is None or doc_id % 3 != 1:
            pairs.update((group(a), group(b)) for a, b in zip(words, words[1:]))
    unit = sum(single.values()) + 0.5 * (len(single) + 1)
    chance = {w: (single[w] + 0.5) / unit for w in common}
    chance[None] = 1 - sum(chance.values())
    before = collections.Counter()
    for (a, _), n in pairs.items():
        before[a] += n

    def after(a, b):
        k = ngram_model.SMOOTHING
        return (pairs[a, b] + k * chance[b]) / (before[a] + k)

    for a in chance:
        assert sum(after(a, b) for b in chance) == pytest.approx(1)
    expected = {}
    for doc_id, words in texts:
        expected[doc_id] = sum(
            math.log10(after(group(a), group(b)) * (1 if b in common else (single[b] + 0.5) / unit / chance[None]))
            for a, b in zip(words, words[1:])
        )
    for r in found:
        if r["doc_id"] is not None:
            # Scores are held in one byte each.
            assert r["score"] == pytest.approx(expected[r["doc_id"]], abs=0.02 * r["n_tokens"])


def test_segmentations_round_trip(docs, empty, vocabulary):
    found = segmentation.encode(docs, vocabulary, k=3)
    texts = collections.Counter((row[0], row[1]) for row in _rows())
    back = collections.Counter()
    for r in found.collect():
        samples = r["samples"]
        if samples is None:
            back[r["doc_id"], None] += 1
            continue
        decoded = {segmentation.decode_pieces(s["pieces"], vocabulary) for s in samples}
        assert len(decoded) == 1 and len({tuple(s["pieces"]) for s in samples}) == len(samples)
        assert [s["score"] for s in samples] == sorted((s["score"] for s in samples), reverse=True)
        back[r["doc_id"], decoded.pop()] += 1
    assert back == texts
    assert segmentation.encode(empty, vocabulary).count() == 0


def test_samples_follow_their_probabilities(vocabulary):
    n = 4000
    found = segmentation.sample_segmentations(["thin"] * n, np.arange(n, dtype=np.uint64), vocabulary, k=2)
    first = collections.Counter(tuple(samples[0][0].tolist()) for samples in found)
    chance = {tuple(s[0].tolist()): (math.exp(s[1]), s[3]) for samples in found for s in samples}
    for pieces, (p, _) in chance.items():
        assert abs(first[pieces] / n - p) < 4 * math.sqrt(p * (1 - p) / n) + 1e-3


def test_number_signs_are_no_letters(spark):
    texts = ["½ ²", "٣ 12 _", None, "½ a", "ß", "日"]
    assert [language.has_letter(t) for t in texts] == [False, False, False, True, True, True]


def _without_repeats(rows, min_words):
    """Texts as ``remove_repeated_lines`` leaves them, by comparing normalised passages one by one."""
    places = collections.defaultdict(list)
    for doc_id, text in rows:
        for start, end, kind, *_ in lines.hashed_passages(text, min_words):
            places[" ".join(text[start:end].lower().split())].append((doc_id, start, end, kind))
    gone = collections.defaultdict(set)
    for found in places.values():
        documents = {p[0] for p in found}
        if len(found) > 1 and (found[0][3] == 0 or len(documents) >= lines.COMMON_DOCUMENTS):
            first = min(found)
            for doc_id, start, end, _ in found:
                if (doc_id, start, end) != first[:3]:
                    gone[doc_id].update(range(max(start, first[2]) if doc_id == first[0] else start, end))
    return {doc_id: "".join(c for i, c in enumerate(text) if i not in gone[doc_id]) for doc_id, text in rows}


@pytest.mark.parametrize("most", [0, lines.BROADCAST_CUTS])
def test_repeats_equal_those_found_one_by_one(spark, monkeypatch, most):
    monkeypatch.setattr(lines, "BROADCAST_CUTS", most)
    rng = np.random.default_rng(11)
    sentences = [" ".join(rng.choice(ENGLISH.split(), rng.integers(1, 9))) + "." for _ in range(40)]
    rows = []
    for i in range(60):
        start = rng.integers(0, 30)
        own = [f"Own {i} {j}." for j in range(3)]
        parts = [*own[:1], *sentences[start : start + rng.integers(1, 10)], *own[1:], *rng.choice(sentences, 2)]
        rows.append((i, "".join(p + rng.choice([" ", "\n", " \n\n"]) for p in parts)))
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=12).collect()
    assert {r["doc_id"]: r["text"] for r in found} == _without_repeats(rows, 12)
    assert sum(r["n_removed"] for r in found) > 20

"""Language identification by nearest centroids.

A text is a normalised TF-IDF vector of its character n-grams.  Each language
has several centroids, found by spherical k-means over a bounded sample of
labelled documents, so that its different kinds of text each have one near.
A text takes the language of the centroid with the largest cosine, and is
rejected if that cosine is unusually small for texts of this language that have
about as many letters: short texts are less like their language than long ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 4096
NGRAMS = (1, 2, 3)
#: Labelled documents that a model is fitted on, shared out over the languages.
SAMPLE_DOCUMENTS = 3000
CENTROIDS = 4
#: Share of a language's sample that a centroid stands for at least; odd texts get none.
LEAST_CLUSTER = 0.01
#: Texts are compared with the similarity that this share of their language's
#: sample stays below, among texts and beginnings of texts of about their size.
REJECT_QUANTILE = 0.01
#: What is left of that similarity as the limit: texts outside a sample are less like it.
OUTSIDE_SHARE = 0.8
#: Sample texts are also cut to 1, 2, 4, ... characters, up to this power of two.
LONGEST_CUT = 12
SIZE_CLASSES = LONGEST_CUT + 1

#: Letters, and numbers such as ½ that are no decimal digits.
_LETTERS = re.compile(r"[^\W\d_]+")
_BLOCK = 256
#: Bytes of lower-case text: ASCII letters and all bytes of other characters
#: stay, the rest becomes a blank.
_LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class CentroidModel:
    """Centroids (unit rows) of ``languages`` over hashed n-grams.

    ``least_similarity`` has a row for each centroid and a column for each size
    of text, as ``_size_class`` numbers them.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_similarity: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(any(map(str.isalpha, found.group())) for found in _LETTERS.finditer(text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed letter n-grams; runs of other characters are one blank."""
    raw = _LETTER_BYTES[np.frombuffer(text.lower().encode(), dtype=np.uint8)]
    blank = raw == 32
    kept = np.ones(len(raw), dtype=bool)
    kept[1:] = ~(blank[1:] & blank[:-1])
    letters = raw[kept].astype(np.uint32)
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    gram = np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        if len(letters) < n:
            break
        gram = gram[: len(letters) - n + 1] * np.uint32(257) + letters[n - 1 :] + np.uint32(n)
        if n in NGRAMS:
            counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of rows of n-gram counts."""
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _size_class(counts: np.ndarray) -> np.ndarray:
    """The binary logarithm of each row's number of n-grams, rounded down."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, SIZE_CLASSES - 1)


def _nearest(texts: list[str], model: CentroidModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each text, the cosine to it, and the text's size class."""
    counts = np.array([ngram_counts(text) for text in texts], dtype=np.float32).reshape(-1, DIMENSIONS)
    cosines = _vectors(counts, model.idf) @ model.centroids.T
    best = cosines.argmax(axis=1)
    return best, cosines[np.arange(len(best)), best].astype(float).clip(0, 1), _size_class(counts)


def _spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most k unit centroids, started from vectors far from each other."""
    centroids = [vectors.mean(axis=0)]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[np.argmin((vectors @ np.array(centroids).T).max(axis=1))])
    found = np.array(centroids)
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(axis=1)
        found = np.array([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((vectors @ found.T).argmax(axis=1), minlength=len(found))
    return found[sizes >= LEAST_CLUSTER * len(vectors)]


def _least_similarities(sample: DataFrame, model: CentroidModel) -> np.ndarray:
    """The model's ``least_similarity``, from the whole texts of ``sample`` and their beginnings.

    A size that a language has no text of takes the limit of the next smaller one.
    """

    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), _BLOCK):
                some = texts.iloc[at : at + _BLOCK]
                _, score, size = _nearest(some.tolist(), model)
                readable = [has_letter(text) for text in some]
                yield pd.DataFrame({"score": score, "size": np.where(readable, size, -1)})

    lengths = F.array(*(F.lit(1 << k) for k in range(LONGEST_CUT + 1)), F.length("text"))
    cuts = F.array_distinct(F.transform(lengths, lambda n: F.substring(F.col("text"), F.lit(1), n)))
    limits = (
        sample.select("lang", F.explode(cuts).alias("text"))
        .select("lang", F.pandas_udf(measured, "score double, size int")("text").alias("m"))
        .where("m.size >= 0")
        .groupBy("lang", "m.size")
        .agg(F.percentile_approx("m.score", F.lit(REJECT_QUANTILE)).alias("least"))
        .collect()
    )
    least = {(row["lang"], row["size"]): OUTSIDE_SHARE * row["least"] for row in limits}
    table = np.zeros((len(model.languages), SIZE_CLASSES))
    for i, lang in enumerate(model.languages):
        for size in range(SIZE_CLASSES):
            table[i, size] = least.get((lang, size), table[i, size - 1] if size else 0.0)
    return table


def fit_centroids(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CentroidModel:
    """Fit centroids on about ``SAMPLE_DOCUMENTS`` labelled documents.

    The sample is the same on every run: it is drawn by a hash of the text,
    with an equal number for each language.  Copies of a text count once, or
    one with very many could fill the sample.  Rows without a language or
    without a letter in their text are not learned from.  Without any other
    row the model has no language and rejects every text.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = max(1, SAMPLE_DOCUMENTS // max(1, len(sizes)))
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(drawn < share[F.col("lang")]).distinct() if sizes else rows.limit(0)

    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_counts(t).astype("<u4").tobytes() if has_letter(t) else None for t in texts])

    found = (
        sample.select("lang", F.pandas_udf(counted, "binary")("text").alias("counts"))
        .dropna()
        .toPandas()
        .sort_values(["lang", "counts"])
    )
    if found.empty:
        return CentroidModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros((0, SIZE_CLASSES)))
    counts = np.frombuffer(b"".join(found["counts"]), dtype="<u4").reshape(-1, DIMENSIONS).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _vectors(counts, idf)
    languages: list[str] = []
    centroids = []
    for lang in found["lang"].unique():
        own = _spherical_kmeans(vectors[(found["lang"] == lang).to_numpy()], CENTROIDS)
        languages += [lang] * len(own)
        centroids.append(own)
    every = np.concatenate(centroids).astype(np.float32)
    model = CentroidModel(languages, every, idf, np.zeros((len(every), SIZE_CLASSES)))
    return replace(model, least_similarity=_least_similarities(sample, model))


def identify(docs: DataFrame, model: CentroidModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred, score and rejected added.

    lang_pred is the language of the nearest centroid and score the cosine to
    it.  rejected is true if that cosine is below the model's least similarity for
    the language and the size of the text.
    A text that is null, empty or without a letter is ``und`` with score 0 and
    rejected, and so is every text if the model has no language.  Columns of
    ``docs`` with the added names are replaced.
    """

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            readable = np.array([has_letter(t) for t in texts], dtype=bool)
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=texts.index)
            rows = np.flatnonzero(readable) if model.languages else np.array([], dtype=int)
            for at in range(0, len(rows), _BLOCK):
                block = rows[at : at + _BLOCK]
                best, score, size = _nearest([texts.iat[i] for i in block], model)
                out.iloc[block, 0] = [model.languages[i] for i in best]
                out.iloc[block, 1] = score
                out.iloc[block, 2] = score < model.least_similarity[best, size]
            yield out

    found = F.pandas_udf(nearest, "lang string, score double, rejected boolean")(F.col(text_col))
    added = {"lang_pred": "lang", "score": "score", "rejected": "rejected"}
    kept = [docs[c] for c in docs.columns if c not in added]
    return docs.select(*kept, found.alias("_found")).select(
        *(c for c in docs.columns if c not in added), *(F.col(f"_found.{v}").alias(k) for k, v in added.items())
    )


def _held_out() -> Column:
    """A third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out())
    model = fit_centroids(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")

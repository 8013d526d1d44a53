"""Toxicity by a chain of linear classifiers.

Labels are predicted in turn, and each model after the first also sees the
probabilities of the labels before it (Read et al., "Classifier Chains for
Multi-label Classification", 2011).  What a model learns from are out-of-fold
probabilities: each comes from a model that has not seen the document, as it
will be for the documents to judge.

The chain is fitted on a bounded sample of labelled documents; every document
is then judged where it lies.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.sources.tables import read_table

#: Labelled documents that a chain is fitted on, about.
SAMPLE_DOCUMENTS = 10_000
#: Words that a model weighs: those most related to its label, each in several documents.
MODEL_WORDS = 300
MIN_DOCUMENTS = 5
STEM_LETTERS = 5
FOLDS = 3
RIDGE = 1.0

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LinearModel:
    """Log odds: ``base``, plus a weight for each word in the text and each earlier probability."""

    words: dict[str, float]
    earlier: np.ndarray
    base: float


@dataclass(frozen=True)
class ClassifierChain:
    """A model for each label, in order."""

    labels: tuple[str, ...]
    models: tuple[LinearModel, ...]


def different_words(text: str | None) -> set[str]:
    """The words of a text in lower case, without digits and punctuation.

    The starts of longer words are added, marked by a hyphen, so that an insult
    is known in its compounds and inflected forms.
    """
    words = {word for word in _NOT_LETTERS.split((text or "").lower()) if word}
    return words | {f"{word[:STEM_LETTERS]}-" for word in words if len(word) > STEM_LETTERS}


class _Sample:
    """Labelled texts as numbers of their words, all in one array."""

    def __init__(self, texts: pd.Series):
        numbers: dict[str, int] = defaultdict(count().__next__)
        own = [np.fromiter(map(numbers.__getitem__, text.split()), np.int32) for text in texts]
        self.word = np.concatenate([np.zeros(0, dtype=np.int32), *own])
        self.text = np.repeat(np.arange(len(own)), [len(x) for x in own])
        self.names = list(numbers)

    def related_words(self, used: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """The words whose presence in the ``used`` texts says most about the label, by chi-squared."""
        here = used[self.text]
        word, label = self.word[here], truth[self.text[here]]
        size, true = used.sum(), truth[used].sum()
        has = np.bincount(word, minlength=len(self.names)).astype(float)
        both = np.bincount(word, weights=label, minlength=len(self.names))
        spread = has * (size - has) * true * (size - true)
        related = np.where((has >= MIN_DOCUMENTS) & (spread > 0), (size * both - has * true) ** 2 / np.maximum(spread, 1), 0)
        best = np.argsort(-related, kind="stable")[:MODEL_WORDS]
        return best[related[best] > 0]

    def fit(self, used: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        """Ridge logistic regression on the ``used`` texts by Newton's method; also every text's probability."""
        chosen = self.related_words(used, truth)
        column = np.full(len(self.names), -1)
        column[chosen] = np.arange(len(chosen))
        here = np.flatnonzero(column[self.word] >= 0)
        rows = np.zeros((len(truth), len(chosen) + earlier.shape[1] + 1))
        rows[self.text[here], column[self.word[here]]] = 1
        rows[:, len(chosen) : -1], rows[:, -1] = earlier, 1
        known, weights, ridge = rows[used], np.zeros(rows.shape[1]), np.full(rows.shape[1], RIDGE)
        ridge[-1] = 1e-3
        for _ in range(12):
            chance = 1 / (1 + np.exp(-known @ weights))
            slope = known.T @ (truth[used] - chance) - ridge * weights
            curve = (known * (chance * (1 - chance))[:, None]).T @ known + np.diag(ridge)
            weights = weights + np.linalg.solve(curve, slope)
        words = {self.names[i]: float(weight) for i, weight in zip(chosen, weights)}
        model = LinearModel(words, weights[len(chosen) : -1], float(weights[-1]))
        return model, 1 / (1 + np.exp(-rows @ weights))


def _probability(model: LinearModel, texts: list[set[str]], earlier: np.ndarray) -> np.ndarray:
    odds = [sum(model.words[word] for word in sorted(model.words.keys() & text)) for text in texts]
    return 1 / (1 + np.exp(-(np.array(odds, dtype=float) + model.base + earlier @ model.earlier)))


def fit_chain(docs: DataFrame, labels: DataFrame, order: tuple[str, ...]) -> ClassifierChain:
    """Fit a chain for the 0/1 columns ``order`` of ``labels``.

    ``docs`` and ``labels`` share ``doc_id``.  The sample is drawn by a hash of
    the id, so reruns agree.  Rows with a null id or label are left out;
    without any row, every probability is one half.
    """
    known = labels.select("doc_id", *(F.col(x).cast("double").alias(f"is_{x}") for x in order)).dropna()
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def worded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(sorted(different_words(text))))

    words = F.pandas_udf(worded, "string")(docs["text"]).alias("words")
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", words, *drawn.columns[1:])
    rows = sample.toPandas().sort_values(["doc_id", "words"])
    known = _Sample(rows["words"])
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    models = []
    for label in order:
        truth = rows[f"is_{label}"].to_numpy()
        models.append(known.fit(fold >= 0, earlier, truth)[0])
        unseen = np.zeros(len(rows))
        for k in range(FOLDS if label != order[-1] else 0):
            unseen[fold == k] = known.fit(fold != k, earlier, truth)[1][fold == k]
        earlier = np.column_stack([earlier, unseen])
    return ClassifierChain(order, tuple(models))


def classify(docs: DataFrame, chain: ClassifierChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the chain's probability p_<label> for each label, from whole texts.

    A null or empty text is judged as one without words.  Null ids and
    repeated rows are judged like any other.  Other columns are not read; an
    empty table gives none.
    """
    weighed = frozenset().union(*(model.words for model in chain.models))
    names = [f"p_{label}" for label in chain.labels]

    def judged(texts: pd.Series) -> pd.DataFrame:
        found = [different_words(text) & weighed for text in texts]
        earlier = np.zeros((len(found), 0))
        for model in chain.models:
            earlier = np.column_stack([earlier, _probability(model, found, earlier)])
        return pd.DataFrame(earlier, columns=names)

    schema = ", ".join(f"`{name}` double" for name in names)
    return docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(judged, schema)(F.col(text_col)).alias("p")).select(
        "doc_id", "p.*"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be toxic, and the verdict.

    The chain goes from general quality to toxicity.
    """
    docs = read_table(spark, data_dir, "documents")
    chain = fit_chain(docs, read_table(spark, data_dir, "labels"), ("quality", "toxic"))
    return classify(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)

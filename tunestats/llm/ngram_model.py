"""Scoring texts by an n-gram language model in compact tries.

Every pair of neighbouring words is counted over all training documents, so the
model grows with them.  No task holds it whole: documents are taken in blocks,
each block asks for the n-grams that its texts hold, and a trie of just these is
built where the block is scored.  The trie is made of Elias-Fano sequences:
pointers to where the successors of each word begin, and the successors,
numbered relative to their context so that all of them rise.  Probabilities are
smoothed by those of single words and quantised to one byte; tasks map the
sequences into memory from files of their own.

In pairs, the words outside the most common ones stand as one class; each of them
then has its share of the class by its own exact count.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.llm.elias_fano import EliasFano
from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: Words with a number of their own in pairs; every task knows their counts.
COMMON_WORDS = 1 << 16
#: Weight of single words' chances, in words seen after the context.
SMOOTHING = 20.0
#: Documents of a block, as a power of two.
_BLOCK_BITS = 14
_HASH_SEED = 42
#: Stands for the end of a text among its words, none of which is empty.
_END = b""
_BATCH_TEXTS = 256
#: Tokens after which a block's n-grams are added up.
_PENDING_TOKENS = 1 << 20
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().translate(_LOWER).split()


@dataclass(frozen=True)
class Level:
    """Successors of numbered contexts, with their scores and the contexts' backoffs.

    ``starts`` points to each context's first successor.  A successor is coded as
    its number plus one more than the last code of the contexts before.
    """

    starts: EliasFano
    successors: EliasFano
    scores: np.ndarray
    score_values: np.ndarray
    backoffs: np.ndarray
    backoff_values: np.ndarray

    @classmethod
    def build(cls, context: np.ndarray, word: np.ndarray, score: np.ndarray, backoff: np.ndarray) -> Level:
        """A level from n-grams in the order of context and word, with log10 values."""
        counts = np.bincount(context, minlength=len(backoff))
        starts = np.concatenate([[0], np.cumsum(counts)])
        largest = np.zeros(len(backoff), dtype=np.int64)
        full = counts > 0
        largest[full] = word[starts[1:][full] - 1] + 1
        bases = np.cumsum(largest) - largest
        return cls(
            EliasFano.code(starts), EliasFano.code(bases[context] + word), *_quantised(score), *_quantised(backoff)
        )

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the n-grams are there, their scores if so, and the contexts' backoffs."""
        start, stop = self.starts.get(context), self.starts.get(context + 1)
        code = np.where(start > 0, self.successors.get(np.maximum(start - 1, 0)) + 1, 0) + word
        inside = np.flatnonzero((start < stop) & (code <= self.successors.get(np.maximum(stop - 1, 0))))
        at, equal = self.successors.successor(code[inside])
        seen, score = np.zeros(len(context), dtype=bool), np.zeros(len(context))
        seen[inside] = equal
        score[seen] = self.score_values[self.scores[at[equal]]]
        return seen, score, self.backoff_values[self.backoffs[context]]

    def mapped(self) -> Level:
        """The level with its arrays in memory-mapped files, which go when they do."""

        def on_disk(value):
            if isinstance(value, EliasFano):
                return EliasFano(value.low_bits, *(on_disk(getattr(value, f.name)) for f in fields(EliasFano)[1:]))
            with tempfile.TemporaryFile() as file:
                file.write(value.tobytes())
                file.flush()
                # As a plain array over the mapped file, which is quicker to index.
                return np.asarray(np.memmap(file, dtype=value.dtype, mode="r", shape=value.shape))

        return Level(*(on_disk(getattr(self, f.name)) for f in fields(Level)))


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values as bytes and what the bytes stand for: 256 steps with as many values each."""
    if not len(values):
        return np.zeros(1, dtype=np.uint8), np.zeros(1)
    steps = np.unique(np.quantile(values, np.linspace(0, 1, 256)))
    return np.searchsorted((steps[1:] + steps[:-1]) / 2, values).astype(np.uint8), steps


@dataclass(frozen=True)
class Vocabulary:
    """Numbers and counts of the common words.

    Word 0 is the end of a text, as an empty word, and the last number the class of all other words.
    ``unit`` is what smoothed counts are divided by.
    """

    numbers: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    unit: float

    def chances(self) -> np.ndarray:
        """Smoothed share of each number; the class has what the others leave."""
        single = (self.counts + 0.5) / self.unit
        single[-1] = max(1 - single[:-1].sum(), 0.5 / self.unit)
        return single


def count_words(docs: DataFrame) -> DataFrame:
    """word (bytes) and n over all whole texts, each task adding up before the shuffle."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), _BATCH_TEXTS):
                found = Counter()
                for text in rows["text"].iloc[at : at + _BATCH_TEXTS]:
                    found.update(split_words(text))
                yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"n": "int64"})

    return docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_vocabulary(training: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """Count the words of all ``training`` texts, and number the ``common_words`` most common."""
    counts = staged(count_words(training), "word-counts")
    ends = training.count()
    total = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    # The counts that common words have, highest first; each stands for a word at least.
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(common_words).toPandas()
    last = levels["n"][levels["words"].cumsum() >= common_words].max()
    able = counts if np.isnan(last) else counts.where(F.col("n") >= int(last))
    # Stored first, so that the driver gets these words alone and not those of every task.
    common = staged(able.orderBy(F.desc("n"), "word").limit(common_words), "common-words").toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    own = common["n"].to_numpy(dtype=np.int64)
    return Vocabulary(
        {_END: 0} | {bytes(word): i + 1 for i, word in enumerate(common["word"])},
        np.concatenate([[ends], own, [total["n"] - own.sum()]]).astype(np.int64),
        int(total["n"] + ends),
        float(total["n"] + ends + 0.5 * (total["words"] + (ends > 0) + 1)),
    )


def _numbered(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts, with an end before and after each; sizes; keys of the words in the class."""
    other = len(vocabulary.counts) - 1
    flat, sizes = [_END], []
    for text in texts:
        words = split_words(text)
        flat += words
        flat.append(_END)
        sizes.append(len(words) + 1)
    number = np.fromiter(map(vocabulary.numbers.get, flat, repeat(other)), dtype=np.int64, count=len(flat))
    others = [xxhash.xxh64_intdigest(flat[at], _HASH_SEED) for at in np.flatnonzero(number == other).tolist()]
    # Keys of words are below zero, those of pairs are not.
    keys = (np.array(others, dtype=np.uint64) | np.uint64(1 << 63)).view(np.int64)
    return number, np.array(sizes, dtype=np.int64), keys


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of the columns beside them."""
    keys, *columns = zip(*parts)
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, *(np.bincount(at, weights=np.concatenate(n), minlength=len(key)).astype(np.int32) for n in columns)


def block_ngrams(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """block, key and n: each n-gram of a block's texts, and its count in all training texts.

    Each block adds up its own first, so an n-gram has one row a block at most,
    however common it is.  Counts that go without saying are left out: 0, and 1
    where only training texts of the block hold the n-gram.
    """
    words = len(vocabulary.counts)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, pending, size = None, [], [], 0

        def whole() -> pd.DataFrame:
            key, n, held = _added_up([*parts, *pending])
            return pd.DataFrame({"block": np.full(len(key), block), "key": key, "n": n, "held": held > 0})

        for batch in batches:
            for own, texts in batch.groupby("block"):
                if block is not None and own != block:
                    yield whole()
                    parts, pending, size = [], [], 0
                block = own
                for at in range(0, len(texts), _BATCH_TEXTS):
                    some = texts.iloc[at : at + _BATCH_TEXTS]
                    learned = ~some["held_out"].to_numpy(dtype=bool)
                    number, sizes, others = _numbered(some["text"].tolist(), vocabulary)
                    counts = np.repeat(learned, sizes)
                    pending.append((number[:-1] * words + number[1:], counts, ~counts))
                    counts = counts[number[1:] == words - 1]
                    pending.append((others, counts, ~counts))
                    size += len(number)
                    if size > _PENDING_TOKENS:
                        parts.append(_added_up(pending))
                        pending, size = [], 0
        if block is not None:
            yield whole()

    asked = rows.select("block", "held_out", "text").mapInPandas(counted, "block long, key long, n int, held boolean")
    everywhere = F.sum("n").over(Window.partitionBy("key"))
    found = asked.select("block", "key", everywhere.alias("n"), "held")
    return found.where("n > 1 OR (held AND n > 0)").drop("held")


@dataclass(frozen=True)
class NgramModel:
    """What is known of the n-grams of some texts: counts of their words in the class, and the trie of pairs."""

    vocabulary: Vocabulary
    chances: np.ndarray
    other_keys: np.ndarray
    other_counts: np.ndarray
    pairs: Level

    @classmethod
    def build(cls, key: np.ndarray, n: np.ndarray, vocabulary: Vocabulary) -> NgramModel:
        """A model from n-grams in the order of their keys."""
        first = np.searchsorted(key, 0)
        context, word = np.divmod(key[first:], len(vocabulary.counts))
        chances, after = vocabulary.chances(), vocabulary.counts + SMOOTHING
        score = np.log10((n[first:] + SMOOTHING * chances[word]) / after[context])
        pairs = Level.build(context, word, score, np.log10(SMOOTHING / after))
        return cls(vocabulary, chances, key[:first].copy(), n[:first].copy(), pairs.mapped())

    def next_words(self, number: np.ndarray, least: np.ndarray) -> np.ndarray:
        """log10 probability of each number after the first, given the one before it.

        ``least`` has the counts of pairs that the trie does not hold.
        """
        words = len(self.vocabulary.counts)
        pairs, at = np.unique(number[:-1] * words + number[1:], return_inverse=True)
        seen, score, backoff = (found[at] for found in self.pairs.find(*np.divmod(pairs, words)))
        return np.where(seen, score, np.log10(self.chances[number[1:]] + least / SMOOTHING) + backoff)

    def score(self, texts: list[str | None], learned: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and log10 probabilities by single words and by pairs, of each text.

        What a ``learned`` text holds was seen once at least.
        """
        number, sizes, others = _numbered(texts, self.vocabulary)
        now = number[1:]
        count = self.vocabulary.counts[now]
        least = np.repeat(learned, sizes).astype(np.int64)
        in_class = now == len(self.vocabulary.counts) - 1
        count[in_class] = least[in_class]
        if len(self.other_keys):
            at = np.minimum(np.searchsorted(self.other_keys, others), len(self.other_keys) - 1)
            found = self.other_keys[at] == others
            count[np.flatnonzero(in_class)[found]] = self.other_counts[at[found]]
        base = np.log10((count + 0.5) / self.vocabulary.unit)
        score = self.next_words(number, least) + np.where(in_class, base - np.log10(self.chances[-1]), 0.0)
        first = np.cumsum(sizes) - sizes
        return {
            "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(score, first),
        }


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score whole texts by a model learned from those where ``training`` is true.

    Returns one row for each row of ``docs``: doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score (by the words' own counts) and score (by
    the model).  Scores are log10 probabilities; the end of a text is a token.

    ``docs`` is read more than once and its blocks follow the order of its rows,
    so it has to be a stored table, or columns and filters over one.

    A null text counts as empty.  A null ``training`` counts as true.  Null ids
    and repeated rows are scored like any other.  Other columns are not read;
    an empty table gives none.
    """
    rows = docs.select(
        F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS).alias("block"),
        F.col(id_col).alias("doc_id"),
        (~F.coalesce(training, F.lit(True))).alias("held_out"),
        F.col(text_col).alias("text"),
    )
    vocabulary = fit_vocabulary(rows.where("NOT held_out").select("text"), common_words)
    id_type = rows.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("doc_id", id_type), T.StructField("held_out", T.BooleanType())]
        + [T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known")]
        + [T.StructField(name, T.DoubleType()) for name in ("base_score", "score")]
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, counts, model = None, [], [], None
        for batch in batches:
            own, is_text = batch["block"].to_numpy(), batch["key"].is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((own[1:] != own[:-1]) | (is_text[1:] != is_text[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(own)]):
                if start == stop:
                    continue
                if own[start] != block:
                    block, keys, counts, model = own[start], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], None
                part = batch.slice(start, stop - start)
                if not is_text[start]:
                    keys.append(part["key"].to_numpy().copy())
                    counts.append(part["n"].to_numpy().copy())
                    continue
                if model is None:
                    model = NgramModel.build(np.concatenate(keys), np.concatenate(counts), vocabulary)
                    keys, counts = [], []
                for at in range(0, len(part), _BATCH_TEXTS):
                    some = part.slice(at, _BATCH_TEXTS)
                    learned = ~some["held_out"].to_numpy(zero_copy_only=False)
                    found = model.score(some["text"].to_pylist(), learned)
                    columns = {"doc_id": some["doc_id"], "held_out": some["held_out"]} | found
                    yield pa.RecordBatch.from_pydict(columns)

    # A block's n-grams come before its texts.
    known = block_ngrams(rows, vocabulary)
    return (
        known.unionByName(rows, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.asc_nulls_last("key"))
        .mapInArrow(scored, schema)
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            "base_score", "score",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_table(spark, data_dir, "documents"), training)

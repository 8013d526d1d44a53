"""Sampled SentencePiece encodings, and their exact decoding.

A text can be cut into pieces of a vocabulary in many ways, the paths through
a lattice.  Training on several of them makes a model robust to segmentation.
Here each text gets its k best segmentations under Gumbel-perturbed log
probabilities, which is a sample without replacement (Kool et al., "Stochastic
Beams and Where to Find Them", 2019).

The search is best-first (Maddison et al., "A* Sampling", 2014): lattice nodes
know the probability of all paths behind them, so the largest perturbed score
in a set of paths can be drawn before the set is opened.  Opening a set gives
its best path and, for each piece on it, the set of paths that leave there.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 7
#: The mark that stands for a blank in a vocabulary's pieces.
BLANK = "▁"
#: Bytes of characters that the vocabulary lacks are private characters from here on.
FIRST_BYTE = 0xF0000
#: Paths with less than this share of a node's probability are never followed.
NEVER = 1e-12

#: Characters of the texts that are segmented together; memory grows with them.
BLOCK_CHARS = 1_500_000
#: Prefixes are hashed by this odd factor, and found by their first 20 bits.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOT_SHIFT = np.uint64(44)
SAMPLE_TYPE = "array<struct<pieces:array<int>,log_prob:double,score:double,inclusion:double>>"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a model, as what the samplers and the decoder look up."""

    surfaces: list[bytes]
    slots: np.ndarray
    prefixes: np.ndarray
    prefix_piece: np.ndarray
    log_probs: np.ndarray
    longest: int
    missing: re.Pattern

    def find(self, value: np.ndarray) -> np.ndarray:
        """The numbers of hashed prefixes, -1 for those that no piece has."""
        slot = (value >> _SLOT_SHIFT).astype(np.int64)
        found = self.slots[slot]
        wrong = np.flatnonzero((found >= 0) & (self.prefixes[found] != value))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % len(self.slots)
            found[wrong] = self.slots[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.prefixes[found[wrong]] != value[wrong])]
        return found


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has a piece for every byte.

    Scores of a unigram model are log probabilities.  Those of a BPE model are
    ranks and count as frequencies by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    scores = np.array([model.get_score(i) for i in range(len(names))])
    by_rank = bool((scores == np.round(scores)).all())
    log_probs = -np.log(np.maximum(-scores, 0) + 2) if by_rank else scores
    surfaces, symbols = [], {}
    for i, name in enumerate(names):
        if model.is_byte(i):
            value = int(name[3:5], 16)
            surfaces.append(bytes([value]))
            symbols[chr(FIRST_BYTE + value)] = i
        elif model.is_control(i) or model.is_unknown(i):
            surfaces.append(b"")
        else:
            surfaces.append(name.replace(BLANK, " ").encode())
            symbols[name] = i
    if sum(map(model.is_byte, range(len(names)))) != 256:
        raise ValueError("the model has no piece for every byte, so texts could not be decoded exactly")
    pieces = {}
    for symbol, i in symbols.items():
        value = 0
        for at, char in enumerate(symbol):
            value = (value + ord(char) + 1) * int(_FACTOR) % 2**64
            pieces.setdefault(value, -1)
        pieces[value] = i
    slots = np.full(1 << 20, -1, dtype=np.int32)
    for number, value in enumerate(pieces):
        slot = value >> int(_SLOT_SHIFT)
        while slots[slot] >= 0:
            slot = (slot + 1) % len(slots)
        slots[slot] = number
    single = "".join(re.escape(s) for s in symbols if len(s) == 1 and s != BLANK and ord(s) < FIRST_BYTE)
    return Vocabulary(
        surfaces,
        slots,
        np.array(list(pieces), dtype=np.uint64),
        np.array(list(pieces.values()), dtype=np.int32),
        log_probs,
        max(map(len, symbols)),
        re.compile(f"[^ {single}]"),
    )


#: Parts that no piece reaches over: a byte, or blanks and what follows up to the next blank.
_PARTS = re.compile(f"[\U000f0000-\U000f00ff]|{BLANK}*[^{BLANK}\U000f0000-\U000f00ff]+|{BLANK}+")


def _parts(text: str, vocabulary: Vocabulary) -> list[str]:
    """The text's parts, with a blank before it, blanks marked and missing characters as bytes."""
    def as_bytes(found: re.Match) -> str:
        return "".join(chr(FIRST_BYTE + b) for b in found[0].encode())

    if not text:
        return []
    return _PARTS.findall(vocabulary.missing.sub(as_bytes, f" {text}").replace(" ", BLANK))


class Lattice:
    """The lattices of many different parts, one after the other.

    A node is a character; its edges are the pieces that begin there, longest
    first, and lie next to each other from ``first[node]`` on.  ``share`` of an
    edge is its part of the probability of all paths from the node, and
    ``upto`` the sum over the node's edges so far.
    """

    def __init__(self, parts: list[str], vocabulary: Vocabulary):
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        self.start = ends - sizes
        self.end = np.repeat(ends, sizes)
        at, value = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
        matches = []
        for n in range(vocabulary.longest):
            inside = at + n < self.end[at]
            at = at[inside]
            value = (value[inside] + chars[at + n] + np.uint64(1)) * _FACTOR
            found = vocabulary.find(value)
            known = found >= 0
            at, value = at[known], value[known]
            piece = vocabulary.prefix_piece[found[known]]
            matches.append((at[piece >= 0], piece[piece >= 0], n + 1))

        # Edges in the order of their distance from the part's end, so that
        # the paths behind them are known when they are reached.
        self.degree = np.bincount(np.concatenate([at for at, _, _ in matches]), minlength=len(chars))
        distance = self.end - np.arange(len(chars))
        order = np.argsort(distance, kind="stable")
        offsets = np.cumsum(self.degree[order]) - self.degree[order]
        self.first = np.empty(len(chars), dtype=np.int64)
        self.first[order] = offsets
        edges = int(self.degree.sum())
        self.piece, self.source, self.target = (np.empty(edges, dtype=np.int32) for _ in range(3))
        free = self.first.copy()
        for at, piece, size in reversed(matches):
            edge = free[at]
            free[at] += 1
            self.piece[edge], self.source[edge], self.target[edge] = piece, at, at + size
        weight = vocabulary.log_probs[self.piece]
        behind = np.zeros(len(chars) + 1)
        self.share = np.empty(edges)
        stops = np.cumsum(np.bincount(distance, minlength=1))
        for start, stop in zip(stops[:-1], stops[1:]):
            if start == stop:
                continue
            node, first = order[start:stop], offsets[start:stop]
            last = int(first[-1] + self.degree[node[-1]])
            own = slice(int(first[0]), last)
            to = self.target[own]
            paths = weight[own] + np.where(to < self.end[self.source[own]], behind[to], 0)
            local = first - first[0]
            top = np.maximum.reduceat(paths, local)
            share = np.exp(paths - np.repeat(top, self.degree[node]))
            total = np.add.reduceat(share, local)
            behind[node] = top + np.log(total)
            self.share[own] = share / np.repeat(total, self.degree[node])
        running = np.cumsum(self.share)
        self.upto = running - (running - self.share)[self.first[self.source]]
        self.upto[self.first + self.degree - 1] = 2.0
        self.log_share = np.log(self.share)
        left = 1 - self.share
        self.log_left = np.where(left < NEVER, -np.inf, np.log(np.maximum(left, NEVER)))


def _mixed(value: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of numbers (SplitMix64)."""
    value = value + np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _walk(lattice: Lattice, node: np.ndarray, end: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random path from each node to its end: all edges in order, and their number for each path."""
    count = np.zeros(len(node), dtype=np.int64)
    active = np.flatnonzero(node < end)
    at, stop, key, steps = node[active], end[active], key[active], []
    while len(active):
        key = _mixed(key)
        draw = (key >> np.uint64(11)) * 2.0**-53
        edge = lattice.first[at]
        beyond = np.flatnonzero(lattice.upto[edge] <= draw)
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[lattice.upto[edge[beyond]] <= draw[beyond]]
        steps.append((active, edge))
        count[active] += 1
        at = lattice.target[edge]
        more = at < stop
        active, at, stop, key = active[more], at[more], stop[more], key[more]
    first = np.cumsum(count) - count
    edges = np.empty(int(count.sum()), dtype=np.int64)
    for n, (who, edge) in enumerate(steps):
        edges[first[who] + n] = edge
    return edges, count


@dataclass
class _Path:
    """A segmentation of one text: lattice edges, and the parts of the text that they lie in.

    ``best`` has, for each edge, the best perturbed score among the paths that
    leave this one there.  Those over a ``closed`` edge at ``branch`` are found
    already.
    """

    edges: np.ndarray
    parts: np.ndarray
    score: float
    branch: int = 0
    closed: tuple[int, ...] = ()
    log_prob: float = 0.0
    best: np.ndarray | None = None

    def open(self, lattice: Lattice, random: np.random.Generator) -> None:
        """Draw ``best``: Gumbel maxima of the sets' probabilities, cut off at the path's own score."""
        taken = lattice.log_share[self.edges]
        behind = np.cumsum(taken)
        self.log_prob = float(behind[-1]) if len(behind) else 0.0
        mass = behind - taken + lattice.log_left[self.edges]
        if self.closed:
            left = 1 - lattice.share[[self.edges[self.branch], *self.closed]].sum()
            before = behind[self.branch] - taken[self.branch]
            mass[self.branch] = before + np.log(left) if left >= NEVER else -np.inf
        mass = mass[self.branch :]
        self.best = np.full(len(taken), -np.inf)
        self.best[self.branch :] = mass - np.log(np.exp(mass - self.score) + random.standard_exponential(len(mass)))

    def leave(self, at: int, lattice: Lattice, random: np.random.Generator) -> _Path:
        """The start, up to the edge at ``at``, of the best path that leaves there."""
        closed = (*(self.closed if at == self.branch else ()), int(self.edges[at]))
        node = lattice.source[self.edges[at]]
        others = np.arange(lattice.first[node], lattice.first[node] + lattice.degree[node])
        others = others[~np.isin(others, closed)]
        upto = np.cumsum(lattice.share[others])
        edge = others[np.searchsorted(upto, random.random() * upto[-1], side="right")]
        found = _Path(np.append(self.edges[:at], edge), self.parts[: at + 1], float(self.best[at]), at, closed)
        self.best[at] = -np.inf
        return found


def _sampled(texts: list[np.ndarray], keys: np.ndarray, lattice: Lattice, k: int) -> list[list[tuple]]:
    """k different segmentations of each text, or all if there are fewer.

    A text is given by the numbers of its parts in the lattice.  Each result
    has the pieces, their log probability, the perturbed score and the
    probability of being among the k.
    """
    randoms = [np.random.Generator(np.random.PCG64(int(key))) for key in keys]
    none = np.zeros(0, dtype=np.int64)
    found: list[list[_Path]] = [[] for _ in texts]
    bounds = np.full(len(texts), -np.inf)
    begun = {i: _Path(none, none, -np.log(random.standard_exponential())) for i, random in enumerate(randoms)}
    for turn in range(k):
        nodes, ends, seeds = [none], [none], [none.astype(np.uint64)]
        for i, path in begun.items():
            done = int(path.parts[-1]) if len(path.parts) else 0
            starts = lattice.start[texts[i][done:]]
            ends.append(lattice.end[starts])
            if len(path.parts):
                starts[0] = lattice.target[path.edges[-1]]
            nodes.append(starts)
            seeds.append(keys[i] + np.arange(len(starts), dtype=np.uint64) * np.uint64(k) + np.uint64(turn))
        walked, counts = _walk(lattice, np.concatenate(nodes), np.concatenate(ends), _mixed(np.concatenate(seeds)))
        part = token = 0
        following = {}
        for (i, path), starts in zip(begun.items(), nodes[1:]):
            own = counts[part : part + len(starts)]
            part, until = part + len(starts), token + int(own.sum())
            done = int(path.parts[-1]) if len(path.parts) else 0
            path.edges = np.concatenate([path.edges, walked[token:until]])
            path.parts = np.concatenate([path.parts, np.repeat(np.arange(done, done + len(own)), own)])
            token = until
            path.open(lattice, randoms[i])
            found[i].append(path)
            best = max(found[i], key=lambda p: p.best.max(initial=-np.inf))
            bounds[i] = best.best.max(initial=-np.inf)
            if bounds[i] > -np.inf and turn < k - 1:
                following[i] = best.leave(int(best.best.argmax()), lattice, randoms[i])
        begun = following
    return [
        [
            (lattice.piece[p.edges], p.log_prob, p.score, -np.expm1(-np.exp(min(p.log_prob - bound, 700.0))))
            for p in paths
        ]
        for paths, bound in zip(found, bounds)
    ]


def sample_segmentations(
    texts: list[str | None], keys: np.ndarray, vocabulary: Vocabulary, k: int = SAMPLES
) -> list[list[tuple] | None]:
    """Samples for each text, seeded by its 64-bit key; None for a null text."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    found = [_parts(text or "", vocabulary) for text in texts]
    parts = [np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) for own in found]
    with np.errstate(divide="ignore", over="ignore"):
        samples = _sampled(parts, keys.astype(np.uint64), Lattice(list(numbers), vocabulary), k)
    return [None if text is None else found for text, found in zip(texts, samples)]


def _arrow_samples(samples: list[list[tuple] | None]) -> pa.Array:
    """``SAMPLE_TYPE`` values built from flat arrays."""
    every = [sample for found in samples for sample in found or ()]
    ids = np.concatenate([np.zeros(0, dtype=np.int32), *(sample[0] for sample in every)])
    offsets = np.concatenate([[0], np.cumsum([len(sample[0]) for sample in every])]).astype(np.int32)
    numbers = np.array([sample[1:] for sample in every], dtype=np.float64).reshape(-1, 3)
    values = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, ids), *(pa.array(column) for column in numbers.T)],
        names=["pieces", "log_prob", "score", "inclusion"],
    )
    ends = np.cumsum([0, *(len(found or ()) for found in samples)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values, mask=pa.array([found is None for found in samples]))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = SAMPLES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """doc_id and ``samples``, the k sampled segmentations of each whole text.

    Samples come in falling order of their perturbed score.  Each has its
    pieces' ids, its log probability among all segmentations of the text, the
    score, and the probability with which it gets into such a sample.  They
    depend on the row's id and text alone, so reruns agree.

    A text with fewer than k segmentations gives all of them; an empty text has
    one, without pieces, and a null text has null samples.  Rows with a null id
    share a seed.  Other columns are not read; an empty table gives none.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.lit(SEED), F.col(id_col)).alias("key"), F.col(text_col).alias("text")
    )

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            keys = batch.column(1).to_numpy().view(np.uint64)
            blocks = np.cumsum([len(text or "") for text in texts]) // block_chars
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for start, stop in zip(edges, edges[1:]):
                found = _arrow_samples(sample_segmentations(texts[start:stop], keys[start:stop], vocabulary, k))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], found], names=["doc_id", "samples"])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("samples", T._parse_datatype_string(SAMPLE_TYPE))])
    return rows.mapInArrow(sampled, schema)


def decode_pieces(pieces: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that a segmentation was made from."""
    return b"".join(vocabulary.surfaces[i] for i in pieces).decode()[1:]


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The texts of an array column of piece ids; null for null."""

    def decoded(rows):
        return rows.map(lambda ids: None if ids is None else decode_pieces(ids, vocabulary))

    return F.pandas_udf(decoded, "string", F.PandasUDFType.SCALAR)(pieces)


def document_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of every document.

    The model is ``MODEL_FILE`` in the folder that TOKENIZER_DIR names, unless given.
    """
    vocabulary = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode(read_table(spark, data_dir, "documents"), vocabulary)

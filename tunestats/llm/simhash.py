"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of bits in which
the fingerprints differ, so fingerprints that differ in ``max_bits`` bits or
fewer lie that close in the embedding too.  A grid range join finds them: the
segments form ``max_bits + 3`` axes, and as each differing bit changes one
count, any close pair agrees on at least three whole axes and meets in the
cell which those fix.  Pairs from the cells are verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.operators.components import connected_components
from tunestats.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Cells with more fingerprints than this are linked through shared neighbours
#: instead of pair by pair.
PAIRWISE_CELL = 32

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ODD_BITS = 0x5555555555555555
#: No change, and a change of each one bit, as signed integers.
_CHANGES = [0, *(1 << i for i in range(63)), -(1 << 63)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if more than half of the shingles' hashes have it.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # sums of single bytes
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """id and fingerprint of each document."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(hashed, "long")(F.col(text_col)).alias("fingerprint"))


def _segment_counts(bits: Column) -> Column:
    """The two-bit segments' bit counts in unary: 00, 01 or 11.

    The Manhattan distance of two such embeddings is the number of differing
    bits between them.
    """
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_ODD_BITS))
    both = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_ODD_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _cells(counts: Column, max_bits: int) -> Column:
    """The cells of an embedding: one for each choice of three axes."""
    axes = [int(i) for i in np.linspace(0, 32, max_bits + 4)]
    masks = [((1 << 2 * (stop - start)) - 1) << 2 * start for start, stop in zip(axes, axes[1:])]
    cells = []
    for i, chosen in enumerate(combinations(masks, 3)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        cells.append(F.struct(F.lit(i).alias("axes"), counts.bitwiseAND(F.lit(mask)).alias("counts")))
    return F.array(*cells)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in ``max_bits`` bits or fewer.

    ``distinct`` holds one column, ``fingerprint``, without repeats.  Every
    link joins fingerprints that close or, in crowded cells, ones joined by a
    chain of such; so components are exact, while a family of thousands of
    near copies gives links in proportion to its size.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    celled = distinct.select(
        "fingerprint", F.explode(_cells(_segment_counts(F.col("fingerprint")), max_bits)).alias("cell")
    )
    sized = celled.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    cells = staged(celled.join(sized, "cell"), "simhash-cells")

    few = cells.where(F.col("n") <= PAIRWISE_CELL).select("cell", "fingerprint")
    a, b = few.alias("a"), few.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    lower_bound = F.bit_count(_segment_counts(x).bitwiseXOR(_segment_counts(y)))
    pairs = a.join(
        b,
        (F.col("a.cell") == F.col("b.cell"))
        & (x < y)
        & (lower_bound <= max_bits)
        & (F.bit_count(x.bitwiseXOR(y)) <= max_bits),
    ).select(x.alias("a"), y.alias("b"))

    # In crowded cells each fingerprint hangs on one beside it: for one bit, on
    # any that is a one-bit change of it; for two bits, on the least of those
    # that have a one-bit change in common with it (or are that change).
    crowded = cells.where(F.col("n") > PAIRWISE_CELL).select("fingerprint").distinct()
    near = crowded.select(
        "fingerprint",
        F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in _CHANGES))).alias("value"),
    )
    if max_bits == 1:
        hubs = crowded.select(F.col("fingerprint").alias("value"), F.col("fingerprint").alias("least"))
    else:
        hubs = near.groupBy("value").agg(F.min("fingerprint").alias("least"))
    hung = near.join(hubs, "value").where("fingerprint != least").select("least", "fingerprint")
    return pairs.unionByName(hung.toDF("a", "b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest id that can be reached over
    fingerprints differing in at most ``max_bits`` bits.

    Null texts and texts without words have fingerprint 0 and link like any
    other.  A null id is ignored in component_id, which is null only where a
    group has no other id.  Repeated rows stay repeated.  Other columns are
    not read; an empty table gives none.
    """
    marked = staged(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    classes = staged(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-classes")
    linked = connected_components(close_fingerprints(classes.select("fingerprint"), max_bits))
    members = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least"
    )
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    of = members.join(least, "component").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

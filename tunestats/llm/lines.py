"""Removal of passages that repeat across documents.

Texts are split into sentences, which end with their line at the latest.  Runs of
sentences just long enough not to be equal by chance are normalised and hashed,
digests are grouped over all documents, and the occurrence in the earliest
document stays.  The others are cut out; their offsets in the original text are
kept, so that a cut can be reviewed.

Runs begin and end at every sentence, so that together they cover a repeated
passage wherever it stands: a line, a part of one, or a paragraph of short lines.
"""

from __future__ import annotations

import hashlib
import re
import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: Shorter passages may be equal by chance, and stay unless they are common.
MIN_WORDS = 20
#: A single sentence or line of this many words is cut if it stands in ``COMMON_DOCUMENTS``.
MIN_COMMON_WORDS = 5
COMMON_DOCUMENTS = 10
#: Up to so many cuts (about 40 bytes each) are sent to every task that reads texts.
BROADCAST_CUTS = 1_000_000

_BREAK = re.compile(r"(?<=[.!?])\s+|\n")


def hashed_passages(text: str | None, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int, int]]:
    """Start, end and kind of the text's passages, with their digest as a key and a check.

    Kind 0 is a shortest run of sentences with at least ``min_words`` words from
    its first sentence on, or back from its last.  Kind 1 is a shorter single
    sentence or line, and kind 2 the same once more.  Passages that differ only in letter
    case or white space have the same digest.  The end lies behind the white
    space or line break that follows.
    """
    text = text or ""
    words, sentences, start = [], [], 0
    units, line = set(), 0
    breaks = [(found.end(), "\n" in found.group()) for found in _BREAK.finditer(text)]
    for end, ends_line in [*breaks, (len(text), True)]:
        own = text[start:end].lower().split()
        if own:
            sentences.append((start, end, len(words), len(words) + len(own)))
            words += own
            units.add((len(sentences) - 1, len(sentences) - 1))
        if ends_line and line < len(sentences):
            units.add((line, len(sentences) - 1))
            line = len(sentences)
        start = end
    runs, last = set(), 0
    for first in range(len(sentences)):
        while last < len(sentences) and sentences[last][3] - sentences[first][2] < min_words:
            last += 1
        if last == len(sentences):
            break
        runs.add((first, last))
    first = 0
    for last in range(len(sentences)):
        while first < last and sentences[last][3] - sentences[first + 1][2] >= min_words:
            first += 1
        if sentences[last][3] - sentences[first][2] >= min_words:
            runs.add((first, last))

    def digest(first: int, last: int) -> tuple[int, int]:
        passage = " ".join(words[sentences[first][2] : sentences[last][3]])
        return struct.unpack("<qi", hashlib.blake2b(passage.encode(), digest_size=12).digest())

    found = [(sentences[i][0], sentences[j][1], 0, *digest(i, j)) for i, j in sorted(runs)]
    seen = set()
    for i, j in sorted(units):
        if MIN_COMMON_WORDS <= sentences[j][3] - sentences[i][2] < min_words:
            hashed = digest(i, j)
            found.append((sentences[i][0], sentences[j][1], 2 if hashed in seen else 1, *hashed))
            seen.add(hashed)
    return found


def _repeated(passages: DataFrame, keys: tuple[str, ...], *more: Column) -> DataFrame:
    """The digests that occur twice, or in enough documents if the passage is short."""
    counted = passages.groupBy(*keys).agg(
        F.count_if(F.col("kind") == 0).alias("n_long"), F.count_if(F.col("kind") == 1).alias("n_docs"), *more
    )
    return counted.where((F.col("n_long") > 1) | (F.col("n_docs") >= COMMON_DOCUMENTS)).drop("n_long", "n_docs")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Texts without the lines and passages that an earlier document, or the same one, has already.

    Returns one row for each row of ``docs``: doc_id, text, n_removed, and
    ``removed`` with start and end of each cut, in characters of the original
    text, and first_doc_id, the earliest document that has some of it.
    Documents are ordered by id.

    A null text stays null and nothing is removed from it.  A null id comes
    before others.  Rows with the same id and text count as one document, and
    each of them keeps what it keeps.  Other columns are not read; an empty
    table gives none.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row")
    )

    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hashed_passages(text, min_words))

    fields = "array<struct<start:int,end:int,kind:tinyint,key:bigint,check:int>>"
    passages = staged(rows.select("doc_id", "row", F.inline(F.pandas_udf(hashed, fields)("text"))), "passages")
    # Most passages occur once.  Keys alone tell which, so that only the others are
    # grouped with their places.
    again = staged(passages.join(_repeated(passages, ("key",)), "key", "left_semi"), "repeated-passages")
    place = F.struct("doc_id", "row", "start", "end")
    first = _repeated(again, ("key", "check"), F.min(place).alias("first"))
    # A run that overlaps its own first occurrence is cut from the end of that on.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row"))
    repeats = (
        again.join(first, ["key", "check"])
        .where(~place.eqNullSafe(F.col("first")))
        .select(
            "row",
            F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"),
            "end",
            F.col("first.doc_id").alias("first_doc_id"),
        )
        .where("start < end")
    )
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    cuts = staged(
        repeats.withColumn("apart", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
        .withColumn("cut", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("removed")),
        "cuts",
    )
    if (cuts.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_CUTS:
        cuts = F.broadcast(cuts)
    begins = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length("text")))
    left = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    return rows.join(cuts, "row", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        "removed",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines and passages that earlier ones have."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))

"""Mixing the documents of several sources to target weights.

The words of each source form one stream, which is packed into blocks of a
fixed length.  A source is due a number of words; its slots in the mix take
blocks until that number is reached, each pass over the source in the order
of another pseudorandom permutation of its block indexes.  Every slot falls on
one of the output shards at random, so the source counts of a shard are a
multinomial draw, while the totals over all shards meet the targets.

All of it is DataFrame operations.  After one pass over the texts only word
counts are moved, and a source that holds a third of all rows is numbered in
``BUCKETS`` parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Sources in the order of their names take these weights in turn.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SEED = 7

BUCKETS = 4096
_ROUNDS = 20
_SLOT_CHUNK = 10_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words due from each source, with its number and size.

    ``sized`` has ``source`` and ``size``.  All sources together are due as
    many words as there are.  A source is due ``MAX_REPEATS`` times its size at
    most; what is above goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int") + 1)
    sources = staged(
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn.cast("double")),
        "mix-sources",
    )
    most = F.col("source_size") * float(MAX_REPEATS)
    level, above = 0.0, None
    while True:
        full = F.col("weight") * level > most if above is not None else F.lit(False)
        found = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.count(F.when(full, 1)).alias("above"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if found["above"] == above or not found["weight"]:
            break
        above, level = found["above"], (found["words"] - found["held"]) / found["weight"]
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def _permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1 sends ``index``.

    Swap-or-not (Hoang, Morris and Rogaway, 2012): in each round an index and
    its partner, the round's key minus the index, change places or stay, as a
    hash of the larger one says.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, partner), turn, *key) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.array(*(F.lit(SEED * 1000 + i) for i in range(_ROUNDS))), index, swap)


def block_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: number, block, copy, shard and the words taken.

    Each pass over a source takes its full blocks in permuted order, then the
    short one at the end of its stream.  The last slot of a source takes only
    as many words as are still due.
    """
    # A fixed number of parts, and below a merge join: the few rows here say
    # nothing of how many slots they give.
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words, blocks = F.col("source_size"), F.floor(F.col("source_size") / block_words)
    passes = (
        targets.withColumn("due", F.round("target").cast("long"))
        .where("due > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("due") - 1) / words).cast("int"))))
        .withColumn("due", F.least(words, F.col("due") - F.col("copy") * words))
        .withColumn("last", F.floor((F.col("due") - 1) / block_words))
    )
    chunks = passes.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"), F.lit(_SLOT_CHUNK).cast("long")))
    ).repartition(parts, "number", "copy", "chunk")
    slots = chunks.withColumn(
        "slot", F.explode(F.sequence("chunk", F.least("last", F.col("chunk") + _SLOT_CHUNK - 1)))
    )
    shards = targets.agg(F.greatest(F.lit(1), F.ceil(F.sum("target") / (block_words * SHARD_BLOCKS))).alias("shards"))
    own = [F.col("number"), F.col("copy")]
    return slots.join(F.broadcast(shards)).select(
        "number",
        F.when(F.col("slot") < blocks, _permuted(F.col("slot"), blocks, *own)).otherwise(F.col("slot")).alias("block"),
        "copy",
        F.pmod(F.xxhash64(F.lit(SEED), *own, F.col("slot")), F.col("shards")).alias("shard"),
        F.least(F.lit(block_words), F.col("due") - F.col("slot") * block_words).alias("words"),
    )


def _placed(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with its sources' columns and ``start``, the words before it in its source."""
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["number", "bucket"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .drop("bucket", "offset", "inside")
    )


def _taken(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The words of each row that the mix takes: row, copy, and the range from .. upto.

    A range lies in one block; words count from 0 within the row.
    """
    begin, end = F.col("start"), F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select(
        "row",
        "number",
        "start",
        "size",
        F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    at = F.col("block") * block_words
    return (
        pieces.join(slots.hint("merge"), ["number", "block"])
        .select(
            "row",
            "copy",
            "shard",
            (F.greatest(at, begin) - begin).alias("from"),
            (F.least(at + F.col("words"), end) - begin).alias("upto"),
        )
        .where("upto > from")
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    """A number, hash, source and word count for each row, stored so that later steps see the same.

    Sources are put in the order of the hashes of id and text, which depend neither
    on how the rows are dealt out nor on other columns.
    """
    return staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(id_col, text_col).alias("order"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            *more,
        ),
        "mix-rows",
    )


def mix_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row for each row of ``docs``: doc_id, size, source_size,
    target, taken, and ``shards`` with the words that each output shard takes of it.
    The taken words of a source add up to its target, rounded.

    A null text has no words and nothing is taken of it.  Documents without a
    source form one, ordered last.  Repeated rows and null ids are rows of
    their own.  Other columns are not read; an empty table gives none.
    """
    rows = _sized(docs, id_col, text_col, source_col, F.col(id_col).alias("doc_id"))
    targets = staged(source_targets(rows, weights), "mix-targets")
    placed = staged(_placed(rows, targets), "mix-placed")
    taken = _taken(placed, block_slots(targets, block_words), block_words)
    words = (
        taken.groupBy("row", "shard")
        .agg(F.sum(F.col("upto") - F.col("from")).alias("words"))
        .groupBy("row")
        .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
    )
    return placed.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shards"
    )


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_col: str | None = None,
) -> DataFrame:
    """The mix itself: rows with the columns of ``docs`` and the words taken as text.

    With ``shard_col``, a column of that name tells which output shard each row
    belongs to, that of the first block that takes words of it; write the mix
    partitioned by it to get the shards as folders.

    A document that the mix takes several times gives a row for each, one that
    it leaves out gives none.  Of a document that is taken in part, the words
    and the white space after them are kept in order; whole texts stay as they
    are.  Odd rows are treated as in ``mix_report``; a document without words
    gives no row.
    """
    rows = _sized(docs, id_col, text_col, source_col, F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    targets = staged(source_targets(rows, weights), "mix-targets")
    placed = _placed(rows.drop("doc"), targets)
    taken = _taken(placed, block_slots(targets, block_words), block_words)
    ranges = taken.groupBy("row", "copy").agg(
        F.sum(F.col("upto") - F.col("from")).alias("words"),
        F.sort_array(F.collect_list(F.struct("from", "upto", "shard"))).alias("ranges"),
    )
    text = F.col(f"doc.`{text_col}`")
    blank = r"[\x20\x09-\x0D]"
    units = F.split(F.regexp_replace(text, f"^{blank}+", ""), f"(?<={blank})(?=[^\\x20\\x09-\\x0D])")
    parts = F.transform(
        F.array(units),
        lambda unit: F.array_join(
            F.transform(
                "ranges",
                lambda r: F.array_join(
                    F.slice(unit, (r["from"] + 1).cast("int"), (r["upto"] - r["from"]).cast("int")), ""
                ),
            ),
            "",
        ),
    )[0]
    mixed = F.when(F.col("words") == F.col("size"), text).otherwise(parts)
    return rows.join(ranges, "row").select(
        *(mixed.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns),
        *([F.col("ranges")[0]["shard"].alias(shard_col)] if shard_col else []),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document in a mix of all sources, weighted 5, 2, 1 in turn."""
    return mix_report(read_table(spark, data_dir, "documents"))

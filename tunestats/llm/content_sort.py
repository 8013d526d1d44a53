"""Exact deduplication by sorting documents on their content.

Sampled splitters deal the texts out over the partitions in sorted order, an
external sort puts equal texts next to each other, and each text is compared
in full with its neighbour.  The splitters include the row's id, so a text
that holds a third of all rows is spread over many partitions; groups that
reach over a partition's edge are joined up by comparing the texts at the
edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: Splitters hold this much of a text, so that their size is bounded; a hash
#: of the whole text keeps longer texts with an equal start apart.
HEAD_CHARS = 64

# Rows, their runs and the rows kept, stated in SQL (largest id stays).
KEEP_LARGEST_ID_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted column ``text`` by the number of its run of equal texts.

    After its rows, each partition adds one row for its first and one for its
    last run, which carry the run's text in ``edge``.
    """
    run = start = (TaskContext.get().partitionId() << 40) - 1
    before = first = schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index("text")
        text = batch.column(at)
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = run == start or text[0].as_py() != before
        runs = run + np.cumsum(new)
        if run == start:
            first = text[0].as_py()
        run, before = int(runs[-1]), text[len(text) - 1].as_py()
        kept = [i for i in range(batch.num_columns) if i != at]
        columns = [batch.column(i) for i in kept]
        fields = [batch.schema.field(i).with_nullable(True) for i in kept]
        schema = pa.schema([*fields, ("run", pa.int64()), ("first", pa.bool_()), ("edge", text.type)])
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(runs), pa.array(new), pa.nulls(len(text), text.type)], schema=schema
        )
    if schema is not None:
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.nulls(2, field.type) for field in fields),
                pa.array([start + 1, run]),
                pa.nulls(2, pa.bool_()),
                pa.array([first, before], schema.field("edge").type),
            ],
            schema=schema,
        )


def _sorted_runs(rows: DataFrame, keep_largest: bool) -> DataFrame:
    """``rows`` (id, text and more) with ``run``, equal for equal texts, and ``first``.

    ``first`` marks the one row of each run that stays.
    """
    order: Column = F.desc_nulls_last("id") if keep_largest else F.asc_nulls_last("id")
    keys = [F.substring("text", 1, HEAD_CHARS).alias("head"), F.xxhash64("text").alias("hash")]
    dealt = (
        rows.select("*", *keys)
        .repartitionByRange("head", "hash", order)
        .sortWithinPartitions("head", "hash", "text", order)
        .drop("head", "hash")
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    fields = [T.StructField(f.name, f.dataType) for f in dealt.schema if f.name != "text"]
    out = [*fields, T.StructField("run", T.LongType()), T.StructField("first", T.BooleanType())]
    schema = T.StructType([*out, T.StructField("edge", T.StringType())])
    runs = staged(dealt.mapInArrow(_number_runs, schema), "content-sort")

    # Runs that reach over an edge: at most two rows a partition.
    edges = runs.where("edge IS NOT NULL").select("run", "edge").distinct()
    whole = edges.groupBy("edge").agg(F.min("run").alias("whole"))
    moved = edges.join(whole, "edge").where("run != whole").select("run", "whole")
    return (
        runs.where("edge IS NULL")
        .drop("edge")
        .join(moved, "run", "left")
        .withColumn("first", F.col("first") & F.col("whole").isNull())
        .withColumn("run", F.coalesce("whole", "run"))
        .drop("whole")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False
) -> DataFrame:
    """Each document with the row that stays of its group of equal texts.

    Returns one row for each row of ``docs``: doc_id, keep_id, group_size,
    kept, text_sha256.  The smallest id of a group stays, or the largest.

    A null text counts as empty.  Null ids come last: one stays only in a
    group without other ids.  Of rows repeated with the same id and text one
    has kept true.  Other columns are not read; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = _sorted_runs(rows, keep_largest)
    best = F.max("id") if keep_largest else F.min("id")
    groups = runs.groupBy("run").agg(best.alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    return runs.join(groups, "run", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("first").alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns as they were.

    The rules are those of ``duplicate_groups``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
    )
    return _sorted_runs(rows, keep_largest).where("first").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), keep_largest=True)

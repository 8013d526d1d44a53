"""Intermediate tables in the session's shared folder.

Writing a step's rows and reading them back cuts the lineage, so an executor
that is lost later costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunestats.sources.tables import new_run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Python gets at once, and bytes of a stored row group, for whole texts.
TEXT_BATCH_ROWS = 1000
TEXT_GROUP_BYTES = 16 << 20


def staged(df: DataFrame, name: str, whole_texts: bool = False) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back from there.

    With ``whole_texts``, rows go to Python and to the files in smaller portions, so
    that tasks that handle long texts need less memory.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    if not whole_texts:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(before), TEXT_BATCH_ROWS) if int(before) > 0 else TEXT_BATCH_ROWS))
    try:
        df.write.option("parquet.block.size", TEXT_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)

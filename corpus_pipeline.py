"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept and returns those
that stay, with their columns as they were; the last one returns encodings.
Results are written after every stage, so a lost executor costs a re-read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm import content_sort, language, mixing, segmentation, simhash
from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those unlike any known language."""
    whole = docs.select("text", F.struct(*docs.columns).alias("doc"))
    judged = language.identify(whole, language.fit_centroids(docs))
    return staged(judged.where("NOT rejected").select("doc.*"), "known-languages", whole_texts=True)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return content_sort.drop_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows are told apart by id and text, so ids may repeat or be null (those come last).
    Rows equal in both stay or go together; the stage before leaves none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("digest"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    return rows.join(dropped, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources get their weights.

    ``n_chars``, where the table has it, follows the text.
    """
    mixed = mixing.mix_documents(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text by sampled segmentations into SentencePiece ids."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE)
    vocabulary = segmentation.load_vocabulary(model_file)
    return segmentation.encode(docs, vocabulary, block_chars=400_000)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training sequences, stage by stage.

Each stage works on all rows that the stage before it kept, and its result is
stored before the next one starts, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import near_duplicates, packing, passages, quality
from lakegate.llm.common import ROW, join_texts, saved, with_row
from lakegate.llm.tokens import tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and are no outliers in their language and source."""
    rows = with_row(docs.select(*COLUMNS))
    kept = saved(quality.judge(rows, keep=(ROW,)).where("kept").select(ROW), "kept")
    return join_texts(rows, kept).select(*COLUMNS)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = docs.select(*COLUMNS)
    kept = saved(near_duplicates.near_duplicates(docs).where("first").select(ROW), "kept")
    return join_texts(with_row(docs), kept).select(*COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later copies of passages of 200 bytes or more; a document left without text goes."""
    cut = passages.remove_repeats(docs.select(*COLUMNS), keep_first=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.try_validate_utf8(F.col("kept_bytes").cast("string")))
    # A cut can halve a character; what is left of it is dropped.
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "�", ""))
    whole = cut.withColumn("text", text).where((F.length("text") > 0) | (F.col("n_removed") == 0))
    return whole.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

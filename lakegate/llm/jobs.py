"""The corpus operators over the lake's tables, one function of (spark, tables_dir) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import alignment, bpe, language_model, near_duplicates, packing, passages, personal, quality, token_files, vectors, warc
from lakegate.llm.tokens import tokenizer_path
from lakegate.session import fresh_dir
from lakegate.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and list their records."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"), fresh_dir(spark, "warc"))
    return warc.read_archives(spark, archives, with_html=False)


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of token ids, read them back and sum up each document."""
    files = token_files.write_tokens(
        table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), fresh_dir(spark, "tokens"), end_id=2
    )
    ids = F.col("ids")
    return token_files.read_tokens(spark, files).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the many-language ranks, decode them and fingerprint both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(table(spark, tables_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    judged = quality.judge(table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id is kept."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur twice or more."""
    kept = passages.remove_repeats(table(spark, tables_dir, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding; the one with the smallest id is kept."""
    linked = vectors.near_vectors(table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with models learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score(table(spark, tables_dir, "documents"), held_out)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of the byte-level and the piece tokenizer over all documents."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return alignment.align(table(spark, tables_dir, "documents"), *files)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the certain spans, their digest, and all spans."""
    found = personal.find(table(spark, tables_dir, "documents"))
    counts = [personal.count("base", kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.written(F.col("base")), 256).alias("base_sha256"), personal.written(F.col("spans")).alias("spans"))

"""Corpus jobs: each applies one operator to a table of the data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.divergence import source_divergence
from dimforge.llm.mixing import mix_to_targets
from dimforge.llm.neighbours import nearest
from dimforge.llm.ngram_join import group_similar
from dimforge.llm.packing import pack_documents
from dimforge.llm.quality_rules import apply_quality_rules
from dimforge.llm.secret_scan import KINDS, scan_secrets
from dimforge.llm.substring_dedup import remove_repeated_passages
from dimforge.llm.suffix_dedup import remove_repeated_bytes
from dimforge.llm.token_files import read_token_files, with_starts, write_token_files
from dimforge.llm.warc import read_records, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    """Tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    judged = apply_quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(direct, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("direct")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _word_tokenizer(), capacity=4096)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back and describe it."""
    records = read_records(write_archives(_table(spark, data_dir, "pages")))
    return records.select(
        "page_id", F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to", "url",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to reach its target mixture."""
    return mix_to_targets(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document by shared runs of four words, at a similarity of 0.85."""
    return group_similar(_table(spark, data_dir, "documents"), size=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier one holds."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"), length=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_factors")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one holds."""
    left = remove_repeated_bytes(_table(spark, data_dir, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files and describe each one as read back."""
    index = write_token_files(_table(spark, data_dir, "documents"), _word_tokenizer())
    return read_token_files(with_starts(index), with_ids=False)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and by which words."""
    return source_divergence(_table(spark, data_dir, "documents"), min_docs=3, top_terms=200)

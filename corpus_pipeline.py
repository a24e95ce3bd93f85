"""Turn raw documents into packed training sequences.

Five stages run one after the other: quality rules, near-duplicate removal,
removal of secrets, mixing to target shares, and packing. Each stage but the
last returns the columns of ``documents``. Between stages the rows are written
to the shared folder and read back, so a lost executor costs one stage at most.

All stages accept empty tables, nulls in any column and further columns of any
name. A document without a doc_id can't be told apart from others like it, so
the stages that compare or weigh documents by their id pass it on as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.batches import stored
from dimforge.llm.mixing import mix_to_targets
from dimforge.llm.ngram_join import group_similar
from dimforge.llm.packing import pack_documents
from dimforge.llm.quality_rules import apply_quality_rules
from dimforge.llm.secret_scan import scan_secrets


def _with_others_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that their names can't clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _as_before(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``_with_others_aside``."""
    return docs.select("doc_id", "text", "others.*").select(*(F.col(f"`{c}`") for c in columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Null and empty texts have too few words and go."""
    return _as_before(apply_quality_rules(_with_others_aside(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Of equal rows with one doc_id, one stays. Documents without words are like no other and stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    groups = group_similar(known).where("doc_id = component_id")
    kept = stored(groups.groupBy("doc_id").agg(F.count("*").alias("rows")), "kept-documents")
    once = known.join(kept.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    again = known.join(kept.where("rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates()
    return once.unionByName(again).unionByName(docs.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; n_chars follows the text. A null text stays null."""
    found = scan_secrets(_with_others_aside(docs))
    length = F.when(F.expr("size(spans) > 0"), F.length("redacted").cast("long")).otherwise(F.col("others.n_chars"))
    return _as_before(found.select("doc_id", F.col("redacted").alias("text"), F.col("others").withField("n_chars", length).alias("others")), docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the corpus reaches its target mixture.

    Rows with one doc_id are repeated or dropped alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = docs.where("doc_id IS NOT NULL")
    copies = mix_to_targets(known, labels).where("copies > 0").select("doc_id", F.expr("sequence(1, copies)").alias("copies")).dropDuplicates(["doc_id"])
    mixed = known.alias("docs").join(copies.alias("mix"), F.col("docs.doc_id") == F.col("mix.doc_id"))
    row = F.struct("docs.*").alias("row")
    return mixed.select(row, F.explode("mix.copies")).select("row.*").unionByName(docs.where("doc_id IS NULL"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs

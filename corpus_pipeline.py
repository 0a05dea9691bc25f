"""Cleaning and packing a text corpus in stages; each works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import exact_dedup, language, packing, repeats, similar_texts
from runledger.llm.storage import BATCH_ROWS, read_documents
from runledger.session import fresh_location


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts that resemble one of the labelled languages; all with letters if no text is labelled."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    whole = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return language.identify(whole, language.fit(docs)).where("NOT rejected").select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, fresh_location(spark, "digest-index"), exact_dedup.bucket_count(spark))
    found = index.add(docs.select("doc_id", "text")).where("kept")
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    first = similar_texts.similar_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half and documents cut to nothing go."""
    kept = repeats.remove_repeats(docs.select("doc_id", "text")).where("octet_length(kept) > 0 OR n_bytes = 0")
    valid = F.is_valid_utf8(F.col("kept").cast("string"))
    texts = kept.select("doc_id", F.when(valid, F.col("kept").cast("string")).otherwise(
        repeats.whole_characters(F.when(~valid, F.col("kept")))).alias("text"))
    others = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return others.join(texts, "doc_id").select(*[new.get(c, F.col(f"document.`{c}`")) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training windows with the tokens of what is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, path))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_copies),
    ("similar texts", without_similar),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

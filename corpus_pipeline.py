"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder of tables). Its result is written as Parquet
and read again as the next one's ``docs``; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm import byte_bpe, decontaminate, language_id, secret_scan, simhash
from strideline.llm.queries import RANKS_FILE, tokenizer_file
from strideline.llm.store import stored

#: Fewer than the encoder's own default: its workers stay, and the other stages need the memory.
REMEMBERED_PIECES = 200_000


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and fills in the language of those that lack it."""
    return language_id.label_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; every document stays, with its new length."""
    names = docs.columns
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    if "n_chars" in names:
        clean = clean.withColumn("n_chars", F.length("text").cast("bigint"))
    return clean.select(*names)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, ids): what a training run reads."""
    encode = byte_bpe.encoder(spark, tokenizer_file(RANKS_FILE), remembered=REMEMBERED_PIECES)
    return docs.select("doc_id", "lang", "source", encode("text").alias("ids"))


STAGES = [
    ("language", label_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

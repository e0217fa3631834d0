"""One function of (spark, folder of tables) for each operator, applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm import byte_bpe, decontaminate, language_id, periodic_runs, prefix_trie, quality, secret_scan, shards, simhash, surrogates, token_counts, top_k, url_filter

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
MOST_TOKENS = 1024
SHARDS = 24
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Decides the surrogates where the caller names no secret of their own.
SURROGATE_SECRET = "strideline"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the bytes they decode to."""
    coded = byte_bpe.round_trip(spark, tokenizer_file(RANKS_FILE))
    docs = _table(spark, base, "documents").select("doc_id", coded("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(byte_bpe.ids_text(F.col("coded.ids")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items that each document holds, with their similarity and first word."""
    return decontaminate.find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark")).drop("row_key")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each page's host, path, longest fitting rule and verdict."""
    pages = url_filter.judge(_table(spark, base, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents, by id, is held out of the training."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    predict = language_id.predictor(language_id.train(docs.where(fold != 0)), docs)
    found = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds the context of a model."""
    count = token_counts.token_counter(spark, tokenizer_file(TOKENIZER_FILE))
    docs = _table(spark, base, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shard and place in it; every shard has the corpus's mixture of sources."""
    docs = _table(spark, base, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    dealt = shards.interleave(docs, "source", ["doc_id", "text_crc32", "size"], SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicate_components(_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Each document's secrets: how many of each known form, where they are, and a digest of that."""
    docs = _table(spark, base, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    known = F.filter("spans", lambda span: span["kind"] != "novel")
    return docs.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = top_k.to_integers(_table(spark, base, "embeddings"), "vec_id", "embedding")
    return top_k.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Each document with surrogates for its personal data, and how many mentions were replaced."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_SECRET)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the most repetitive one, and digests of all runs and of the text without repeats.

    ``docs`` has doc_id and text.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    # runs come by start and period, and the first of equals stays
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    found = found.withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def prefix_report(conversations: DataFrame, width: int = prefix_trie.TABLE_WIDTH) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turns), each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(conversations, width)
    together = prefix_trie.digest_of_ends(ends.where("NOT alone")).withColumnRenamed("ends", "together")
    own = F.when((F.col("n_convs") == 1) & (F.col("n_children") == 0), F.col("conv_id").cast("string")).otherwise("")
    digest = F.coalesce("together", F.sha2(own.cast("binary"), 256))
    return nodes.join(together, "node", "left").withColumn("ends_sha256", digest).drop("node", "together")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's counts of words, symbols and repeats, and whether it is worth keeping."""
    found = quality.judge(_table(spark, base, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "good_probability")

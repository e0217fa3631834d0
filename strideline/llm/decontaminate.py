"""Benchmark passages in documents, by SimHash fingerprints of item-sized windows.

A window of a document as long as a benchmark item is compared with the item in
three steps: fingerprints of their words that differ in at most ``RADIUS`` bits,
found through blocks of the fingerprint; then the similarity of their shingles of
five words, each weighted by how often it occurs.

Windows are only laid where they can matter. A window that is similar enough has so
few shingles of its own that any few in a row include a shared one, so looking up
every fourth shingle of a document finds every item that it may hold. Of these items
all shingles are looked up. A most similar window can be moved until it starts with a
shared shingle, or ends with the document, and at least four fifths of the item's
shingles lie in it, in whatever order; all such windows are compared.

An item of fewer than five words is looked up whole, as one shingle of its own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.store import NumberedRows, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles of a document from one that is looked up to the next, at most. Of m shingles at most m/9 are
#: not shared at a similarity of 0.8, which is always fewer than the m/4 that are looked up.
STRIDE = 4
#: Fingerprint blocks. Prints that differ in 19 bits or fewer differ in at most 4 bits of one of 4 blocks. Copies
#: that lack a ninth of their words at one end differ in more than 11 bits now and then.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: A character of a script that is written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Lower-cased words: runs of letters, marks and digits, or single characters where a script has no spaces. A null text has none."""
    low = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(low.rlike(UNSPACED), F.regexp_replace(low, rf"({UNSPACED}\p{{M}}*)", " $1 ")).otherwise(low)
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(tokens: Column, step: int = 1) -> Column:
    """Hashes of every ``step``-th shingle; fewer words than a shingle has give none."""
    last = F.size(tokens) - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(SHINGLE_WORDS)]))


def with_fingerprints(rows: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, print): SimHash of each row's words, counted as often as they occur."""
    hashes = rows.select(key, F.explode(tokens).alias("word")).select(key, F.xxhash64("word").alias("hash"))
    ones = [F.sum(F.getbit("hash", F.lit(bit)).cast("int")).alias(f"bit{bit}") for bit in range(64)]
    counted = hashes.groupBy(key).agg(F.count("*").alias("n"), *ones)
    bits = [F.when(F.col(f"bit{bit}") * 2 > F.col("n"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0)) for bit in range(64)]
    return counted.select(key, reduce(Column.bitwiseOR, bits).alias("print"))


def blocks(fingerprint: Column) -> Column:
    """(block, bits) of each block of a fingerprint."""
    low = F.lit((1 << BLOCK_BITS) - 1)
    return F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(low).alias("bits"))
        for k in range(BLOCKS)
    ])


def near_prints(prints: DataFrame, items: DataFrame) -> DataFrame:
    """(print, item): the pairs of ``prints`` (print, item) that are within ``RADIUS`` bits of the item's own print in ``items`` (item, print)."""
    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda flip: F.bit_count(flip) <= BLOCK_RADIUS)
    of_items = items.select("item", F.col("print").alias("item_print"), F.inline(blocks(F.col("print"))))
    of_items = of_items.withColumn("flip", F.explode(flips)).withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip").cast("bigint")))
    # merged, as the flipped blocks are thousands for each item and too many to broadcast
    met = prints.select("print", "item", F.inline(blocks(F.col("print")))).join(of_items.hint("merge"), ["item", "block", "bits"])
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return met.where(close).select("print", "item").distinct()


def numbered_by_key(docs: DataFrame) -> NumberedRows:
    return NumberedRows(docs.withColumn("__key", row_key()), "keyed-documents")


def marked(docs: NumberedRows, keys: DataFrame, keep: bool) -> DataFrame:
    """The rows of ``docs`` that ``keys`` (row_key) names, or all others if ``keep`` is false."""
    named = keys.select(F.col("row_key").alias("__key"), F.lit(keep).alias("keep")).distinct()
    flags = docs.rows.select("__key", "__row").join(named, "__key", "left")
    return docs.keep(flags.select("__row", F.coalesce("keep", F.lit(not keep)).alias("keep")))


def lay_windows(docs: NumberedRows, items: DataFrame, stride: int) -> tuple[DataFrame, DataFrame]:
    """The item-sized windows of ``docs`` with four fifths of the item's shingles, and the words of documents that may have some.

    ``items`` has (item, words, shingles). Gives (row_key, item, start, length) and
    (row_key, doc_id, words). Only these documents' texts are moved.
    """
    of_items = stored(items.select("item", F.size("words").alias("length"), F.size("shingles").alias("most"), F.explode(F.array_distinct("shingles")).alias("hash")), "benchmark-shingles")
    split = docs.rows.select(F.col("__key").alias("row_key"), words(F.col("text")).alias("words"))
    some = split.select("row_key", F.explode(shingles(F.col("words"), stride)).alias("hash"))
    held = stored(some.join(of_items.select("item", "hash"), "hash").select("row_key", "item").distinct(), "items-of-documents")

    texts = marked(docs, held, keep=True).select(F.col("__key").alias("row_key"), "doc_id", "text").dropDuplicates(["row_key"])
    texts = stored(texts.select("row_key", "doc_id", words(F.col("text")).alias("words")), "words-of-documents")
    every = texts.select("row_key", F.size("words").alias("size"), F.posexplode(shingles(F.col("words"))).alias("at", "hash"))
    shared = every.join(of_items, "hash").join(held, ["row_key", "item"], "left_semi")
    last = F.greatest(F.lit(0), F.col("size") - F.col("length"))  # where the document's last window starts
    pairs = shared.groupBy("row_key", "item", "length", "most", last.alias("last")).agg(F.sort_array(F.collect_list("at")).alias("at"))
    # so many shared shingles lie in a window if the one that completes them does
    enough = F.ceil(F.col("most") * SIMILARITY).cast("int")
    pairs = pairs.where(F.size("at") >= enough).withColumn("enough", enough)
    starts = F.filter("at", lambda start, k: (start <= F.col("last")) & (F.get("at", k + F.col("enough") - 1) < start + F.col("most")))
    at_end = F.filter(F.array("last"), lambda start: F.get("at", F.size("at") - F.col("enough")) >= start)
    return pairs.select("row_key", "item", F.explode(F.array_union(starts, at_end)).alias("start"), "length"), texts


def similarity(left: Column, right: Column) -> Column:
    """Shared shingles over all shingles of two lists, each as often as it occurs."""

    def times(hashes: Column, one: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == one))

    def unlike(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) == F.size(hashes)

    both = F.array_intersect(left, right)
    repeated = F.aggregate(F.transform(both, lambda h: F.least(times(left, h), times(right, h))), F.lit(0), lambda total, n: total + n)
    # one list without repeats is enough for each shared shingle to count once
    shared = F.when(unlike(left) | unlike(right), F.size(both)).otherwise(repeated)
    return shared / F.nullif(F.size(left) + F.size(right) - shared, F.lit(0))


def row_key() -> Column:
    """Names a document by its id and text, so that rows with a repeated id are told apart."""
    return F.xxhash64("doc_id", "text")


def find_short(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """What ``find_leaks`` gives for the items (item_id, words) of fewer than five words, or None if there are none."""
    short = items.where(F.size("words") < SHINGLE_WORDS)
    lengths = [row[0] for row in short.select(F.size("words")).distinct().collect()]
    if not lengths:
        return None
    split = docs.select(row_key().alias("row_key"), "doc_id", words(F.col("text")).alias("words"))

    def runs(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("words", i + 1, length)).alias("hash")))

    places = split.select("row_key", "doc_id", F.inline(F.concat(*[runs(length) for length in lengths])))
    met = places.join(short.select("item_id", F.xxhash64("words").alias("hash")), "hash")
    first = met.groupBy("row_key", "doc_id", "item_id").agg(F.min("start").alias("first_word"))
    return first.select("row_key", "doc_id", "item_id", F.lit(1.0).alias("similarity"), "first_word")


def find_leaks(docs: DataFrame | NumberedRows, benchmark: DataFrame) -> DataFrame:
    """(row_key, doc_id, item_id, similarity, first_word): the benchmark items that documents hold.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Each document and
    item comes once, with its most similar window, the first of equals; first_word
    counts from 0. Case and punctuation don't matter. Items of fewer than five words
    are found where a document has exactly these words in a row; null texts and those
    without a word are never found. Repeated rows give one result; a repeated item_id
    stands for each of its texts.
    """
    if isinstance(docs, DataFrame):
        docs = numbered_by_key(docs.select("doc_id", "text"))
    all_items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    all_items = stored(all_items, "benchmark-words")
    short = find_short(docs.rows, all_items)
    items = all_items.withColumn("shingles", shingles(F.col("words"))).where(F.size("shingles") > 0)
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")), "benchmark-items")
    fewest = items.agg(F.min(F.size("shingles"))).first()[0] or STRIDE
    stride = min(STRIDE, fewest)

    windows, texts = lay_windows(docs, items, stride)
    starts = windows.groupBy("row_key").agg(F.collect_set(F.struct("start", "length", "item")).alias("windows"))
    cut = texts.join(starts, "row_key").select("row_key", "doc_id", F.col("words").alias("tokens"), F.explode("windows").alias("at")).select("row_key", "doc_id", "tokens", "at.*")
    cut = cut.select("row_key", "doc_id", "item", "start", F.slice("tokens", F.col("start") + 1, F.col("length")).alias("words"))
    cut = stored(cut.withColumn("window", F.xxhash64("words")), "window-words")
    prints = stored(with_fingerprints(cut.dropDuplicates(["window"]), "window", "words"), "window-prints")
    asked = cut.select("window", "item").distinct().join(prints, "window")
    near = near_prints(asked.select("print", "item").distinct(), with_fingerprints(items, "item", "words"))

    pairs = asked.join(near, ["print", "item"]).select("window", "item")
    # a passage that many documents share is compared once
    compared = cut.select("window", "item", "words").dropDuplicates(["window", "item"]).join(pairs, ["window", "item"])
    compared = compared.withColumn("own", shingles(F.col("words"))).join(items.select("item", "item_id", "shingles"), "item")
    alike = compared.select("window", "item", "item_id", similarity(F.col("own"), F.col("shingles")).alias("similarity"))
    found = cut.drop("words").join(alike.where(F.col("similarity") >= SIMILARITY), ["window", "item"])
    best = F.max_by(F.struct("similarity", F.col("start").alias("first_word")), F.struct("similarity", -F.col("start"))).alias("best")
    if short is not None:  # a repeated item_id can have short and long texts
        found = found.select("row_key", "doc_id", "item_id", "similarity", F.col("start")).union(short)
    found = found.groupBy("row_key", "doc_id", "item_id").agg(best)
    return found.select("row_key", "doc_id", "item_id", "best.similarity", "best.first_word")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    numbered = numbered_by_key(docs)
    leaks = stored(find_leaks(numbered, benchmark).select("row_key"), "leaking-documents")
    return marked(numbered, leaks, keep=False).select(*docs.columns)

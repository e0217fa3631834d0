"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits are linked. Cut into eight
blocks, two such fingerprints agree in all blocks but ``radius``, so both are in the
shard of one choice of agreeing blocks. A shard's members differ only in the bits
left open, which bounds their number. Its tree is built where the shard lies: the
children of a node are keyed by their distance to it, and a search follows only the
edges within the radius of its own distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.components import connected_components
from strideline.llm.store import NumberedRows, stored

BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without a word."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens])
    starts = np.append(0, ends[:-1])
    last = min(words, len(tokens)) - 1
    spans = list(zip(starts.tolist(), (ends[last:] - 1).tolist(), strict=False))
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(spans), COUNTED):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[k : k + COUNTED]], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int) -> Column:
    """Fingerprint of each text, with shingles of ``words`` words; a null text counts as empty."""

    @F.pandas_udf(T.LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(value or "", words) for value in texts], dtype="int64")

    return hashed(text)


class BKTree:
    """Numbers arranged by Hamming distance."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := ((node[0] ^ value) & ALL_BITS).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        found, waiting = [], [self.root]
        while waiting:
            member, children = waiting.pop()
            distance = ((member ^ value) & ALL_BITS).bit_count()
            if distance <= radius:
                found.append(member)
            waiting += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(members: list[int], radius: int) -> list[dict[str, int]]:
    """Links from each member to the smallest that it reaches within the shard."""
    root = {members[0]: members[0]}

    def find(value: int) -> int:
        while root[value] != value:
            root[value] = value = root[root[value]]
        return value

    tree = BKTree(members[0])
    for value in members[1:]:
        groups = {find(near) for near in tree.within(value, radius)} | {value}
        root[value] = value
        for group in groups:
            root[group] = min(groups)
        tree.add(value)
    return [{"a": value, "b": find(value)} for value in members if find(value) != value]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect the distinct fingerprints of ``prints`` (print) just as all links within ``radius`` do."""
    masks = []
    for open_blocks in combinations(range(BLOCKS), radius):
        mask = ALL_BITS
        for block in open_blocks:
            mask ^= ((1 << BLOCK_BITS) - 1) << (block * BLOCK_BITS)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)])

    @F.pandas_udf(T.ArrayType(T.StructType().add("a", "long").add("b", "long")))
    def linked(shards: pd.Series) -> pd.Series:
        return pd.Series([shard_links(members.tolist(), radius) for members in shards], dtype=object)

    shards = prints.select("print", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_list("print").alias("members"))
    return shards.where(F.size("members") > 1).select(F.inline(linked("members")))


def group_near_duplicates(prints: DataFrame, radius: int, order: Column) -> DataFrame:
    """(print, first): for each distinct fingerprint the smallest ``order`` of all rows that it reaches by links.

    ``prints`` has the fingerprint of each row as ``print``.
    """
    nodes = stored(prints.groupBy("print").agg(F.min(order).alias("first")), "fingerprints")
    roots = connected_components(near_links(nodes, radius))
    rooted = nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    return rooted.select("print", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").drop("root")


def near_duplicate_components(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, print, component_id) of each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that the row reaches by links. Texts without a
    word share fingerprint 0. Null ids count only where a component has no other.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("print")), "document-prints")
    groups = group_near_duplicates(rows, radius, F.col("doc_id"))
    return rows.join(groups, "print").select("doc_id", "print", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each component of ``docs``: that with the smallest doc_id, null ids last; of repeated ids, the first met."""
    printed = NumberedRows(docs.withColumn("__print", fingerprints(F.col("text"), words)), "printed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("__row").alias("row"))
    prints = printed.rows.select("doc_id", "__row", F.col("__print").alias("print"))
    kept = stored(group_near_duplicates(prints, radius, order).select(F.col("first.row").alias("__row")).distinct(), "kept-rows")
    flags = kept.withColumn("keep", F.lit(True)).unionByName(prints.select("__row", F.lit(False).alias("keep")))
    return printed.keep(flags.groupBy("__row").agg(F.max("keep").alias("keep"))).select(*docs.columns)

"""The trie of conversation prefixes: which turns conversations have in common, and how far.

Each prefix has a digest. A count-min table of all digests never counts too few, so
where it has one, a single conversation holds that prefix and all longer ones: this
tail of the trie is made where the conversation lies. Only prefixes that may be
shared are shuffled and grouped exactly.

Sums over a subtree need no walk through its levels. Every node is counted by the
smallest conversation that holds it, which adds it to all prefixes of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.llm.store import stored

#: Rows of the count-min table, and counters in each; what is broadcast has one byte for each counter.
TABLE_ROWS, TABLE_WIDTH = 4, 1 << 20
#: The digest of the root, which every conversation starts with.
ROOT = bytes(16)
LONGS = T.ArrayType(T.LongType())


def turn_mark(turn: Column) -> Column:
    """Names a turn (role, text); a null role or text counts as empty."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), values)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def prefix_digests(marks: pa.Array) -> pa.Array:
    """For each turn the digest of all turns up to it."""
    found = []
    for turns in marks.to_pylist():
        digest = ROOT
        for mark in turns:
            digest = blake2b(digest + mark.encode(), digest_size=len(ROOT)).digest()
            found.append(digest)
    return _lists(pa.array(found, pa.binary()), marks.value_lengths().to_numpy(zero_copy_only=False))


def _counters(paths: pa.Array, width: int) -> np.ndarray:
    """The counters of each digest, one in each row of the table."""
    parts = np.frombuffer(b"".join(paths.flatten().to_pylist()), np.uint32).reshape(-1, TABLE_ROWS)
    return parts % width + np.arange(TABLE_ROWS) * width


def _counted(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    table = np.zeros(TABLE_ROWS * width, dtype=np.int64)
    for batch in batches:
        np.add.at(table, _counters(batch.column(0), width).ravel(), 1)
    used = np.flatnonzero(table)
    for start in range(0, len(used), 1 << 16):
        part = used[start : start + (1 << 16)]
        yield pa.RecordBatch.from_pydict({"counter": part.astype(np.int32), "n": table[part]})


def shared_turns(paths: DataFrame, width: int):
    """A function from the prefix digests of a conversation to how many of them others may hold.

    What reaches the driver is at most one number for each counter of the table.
    """
    counts = paths.select("path").mapInArrow(lambda batches: _counted(batches, width), "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    several = np.zeros(TABLE_ROWS * width, dtype=np.bool_)
    several[counts.where("n > 1").select("counter").toArrow().column("counter").to_numpy()] = True
    table = paths.sparkSession.sparkContext.broadcast(several)

    @F.arrow_udf(T.LongType())
    def leading(batch: pa.Array) -> pa.Array:
        alone = np.append(np.flatnonzero(~table.value[_counters(batch, width)].all(axis=1)), np.iinfo(np.int64).max)
        lengths = batch.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        return pa.array(np.minimum(alone[np.searchsorted(alone, starts)] - starts, lengths), pa.int64())

    return leading


@F.arrow_udf(LONGS)
def sums_from(numbers: pa.Array) -> pa.Array:
    """For each number of a list the sum of it and all that follow."""
    lengths = numbers.value_lengths().to_numpy(zero_copy_only=False)
    total = np.append(0, np.cumsum(numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)))
    return _lists(pa.array(np.repeat(total[np.cumsum(lengths)], lengths) - total[:-1], pa.int64()), lengths)


def prefix_trie(conversations: DataFrame, width: int = TABLE_WIDTH) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``conversations`` has conv_id and turns, an array of (role, text) in their order.
    Each distinct sequence of first turns is a node, from the root without any; the
    conversations that start with it are its members. Nodes are (node, conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens): a digest, the smallest
    member, the turns, the parent's smallest member, the members, the child nodes, the
    childless nodes in the subtree (itself included), and the characters of text that
    members share with the smallest one, summed over the subtree. Ends are (node, conv_id, alone): alone tells that no other
    conversation can end there.

    ``width`` is the number of counters in a row of the count-min table; it only decides
    how many prefixes are shuffled. Null turns count as none. Rows without an id are left out; an id should come once.
    Without any conversation there is no node.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    chars = F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0)).cast("bigint"))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), prefix_digests(F.transform(turns, turn_mark)).alias("path"), chars.alias("chars")
    )
    paths = stored(paths, "conversation-prefixes")
    paths = stored(paths.withColumns({"shared": shared_turns(paths, width)("path").cast("int"), "turns": F.size("path")}), "screened-prefixes")
    root = F.array(F.lit(ROOT))
    held = F.concat(root, F.slice("path", 1, F.col("shared")))  # the prefixes to be grouped, from the root on

    parents = F.concat(F.array(F.lit(None).cast("binary")), F.slice(held, 1, F.col("shared")))
    steps = F.arrays_zip(held.alias("node"), parents.alias("parent"), F.concat(F.array(F.lit(0).cast("bigint")), F.slice("chars", 1, F.col("shared"))).alias("chars"))
    steps = paths.select("conv_id", "turns", F.posexplode(steps).alias("depth", "step")).select("conv_id", "turns", "depth", "step.*")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").cast("bigint").alias("depth"),
        F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"),
        F.count_if(F.col("depth") == F.col("turns")).alias("n_ends"),
        F.max("chars").alias("chars"),
    )
    nodes = stored(nodes, "shared-nodes")

    # a conversation is the smallest member of all nodes from some depth on, if of any
    own = nodes.groupBy(F.col("conv_id").alias("owner")).agg(
        F.array_sort(F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).alias("leaf")))).alias("own")
    )
    own = own.withColumn("saved", sums_from(F.transform("own", lambda node: node["saved"])))
    counted = paths.join(own, F.col("conv_id") == F.col("owner"), "left")
    tail = F.col("shared") < F.col("turns")
    first = F.coalesce(F.get("own", F.lit(0))["depth"], F.col("shared") + F.lit(1)).cast("int")
    saved = F.concat(F.array_repeat(F.coalesce(F.get("saved", F.lit(0)), F.lit(0)), first), F.coalesce("saved", F.array().cast(LONGS)))
    leaves = (tail | F.coalesce(F.element_at("own", -1)["leaf"], F.lit(False))).cast("bigint")
    adds = counted.where(tail | F.col("own").isNotNull()).select(
        "shared", tail.alias("tail"), first.alias("first"), leaves.alias("leaves"), F.posexplode(F.arrays_zip(held.alias("node"), saved.alias("saved"))).alias("depth", "step")
    )
    child = F.when(F.col("depth") < F.col("shared"), F.col("depth") + 1 >= F.col("first")).otherwise(F.col("tail"))
    sums = adds.groupBy(F.col("step.node").alias("node")).agg(
        F.count_if(child).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("step.saved").alias("saved_tokens")
    )
    grouped = nodes.join(sums, "node").select("node", "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens")

    # of a tail only the first node has a parent that others may hold
    depth = F.explode(F.sequence(F.col("shared") + 1, F.col("turns"))).alias("depth")
    tails = paths.where(tail).select("conv_id", "path", "shared", "turns", depth).select(
        F.get("path", F.col("depth") - 1).alias("node"),
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        F.when(F.col("depth") == F.col("shared") + 1, F.get(held, F.col("shared"))).alias("parent"),
        F.lit(1).cast("bigint").alias("n_convs"),
        (F.col("depth") < F.col("turns")).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
    )
    of_parent = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    every = grouped.unionByName(tails).join(of_parent, "parent", "left")
    parent_conv = F.coalesce("of_parent", F.when(F.col("depth") > 0, F.col("conv_id")))
    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id", tail.alias("alone"))
    return every.select("node", "conv_id", "depth", parent_conv.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for now, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if now != node:
                done += [(node, digest.hexdigest())] * (node is not None)
                node, digest = now, sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([row[0] for row in done], pa.binary()), "ends": pa.array([row[1] for row in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends": [digest.hexdigest()]})


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """(node, ends): SHA-256 of the ids that end at each node, ascending and joined by commas.

    A digest has to be made in one go, so the ids of a node pass through one task; they
    are sorted by Spark and never held together.
    """
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digested, "node binary, ends string")

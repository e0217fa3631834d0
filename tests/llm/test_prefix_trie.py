"""The conversation trie against one built in plain Python. All turns are made up for these tests."""

import random
from hashlib import sha256

import pytest

from strideline.llm import queries

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>"


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations:
        said = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append((conv_id, depth == len(said)))
    rows = set()
    for path, held in members.items():
        below = [other for other in members if other[: len(path)] == path]
        leaves = [other for other in below if not any(len(deeper) > len(other) and deeper[: len(other)] == other for deeper in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(map(str, sorted(conv_id for conv_id, ended in held if ended)))
        parent = min(conv_id for conv_id, _ in members[path[:-1]]) if path else None
        children = sum(len(other) == len(path) + 1 for other in below)
        smallest = min(conv_id for conv_id, _ in held)
        rows.add((smallest, len(path), parent, len(held), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def branching(seed, count):
    mixed = random.Random(seed)
    made = []
    for conv_id in range(count):
        start = list(mixed.choice(made)[1]) if made and mixed.random() < 0.7 else []
        start = start[: mixed.randrange(len(start) + 1)]
        turns = start + [(mixed.choice(["user", None, ""]), mixed.choice(["hi", "é" * 9, None, "", "u:1"])) for _ in range(mixed.randrange(4))]
        made.append((conv_id * 7 % 101 - 5, turns))
    return made


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_nodes_whatever_the_table_lets_through(spark, width):
    rows = branching(width, 90) + [(500 + k, [("user", "same"), ("bot", "copy")]) for k in range(30)] + [(900, []), (901, None)]
    rows += [(902, [("user", str(k)) for k in range(300)])]
    found = queries.prefix_report(spark.createDataFrame(rows, SCHEMA).repartition(5), width).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_trie(rows)


def test_no_conversation_has_no_node(spark):
    assert queries.prefix_report(spark.createDataFrame([(None, [("user", "hi")])], SCHEMA)).count() == 0
    assert queries.prefix_report(spark.createDataFrame([], SCHEMA)).count() == 0

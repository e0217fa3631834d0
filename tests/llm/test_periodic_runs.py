"""Periodic runs against a loop over all periods."""

import random

import numpy as np
import pytest

from strideline.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(24, 3 * period):
                    found.setdefault((start, k), period)
                start = k - period + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def plain_collapsed(words):
    dropped = {k for start, end, period in plain_runs(words) for k in range(start + period, end)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def thue_morse(levels):
    words = ["a"]
    for _ in range(levels):
        words += ["b" if word == "a" else "a" for word in words]
    return words


def odd_texts(seed, count):
    mixed = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < mixed.choice([5, 40, 150, 600]):
            letters = "ab" if mixed.random() < 0.5 else "abcdefghijklmnop"
            part = [mixed.choice(letters) for _ in range(mixed.choice([1, 2, 3, 5, 8, 9, 13, 40]))]
            part *= mixed.choice([1, 1, 2, 3, 4, 9])
            words += part[: len(part) - mixed.randrange(3)]
            if mixed.random() < 0.2:
                words += words[-60:] * mixed.choice([1, 2, 3])  # runs of runs
        yield words


@pytest.mark.parametrize("seed", range(6))
def test_texts_of_a_block_share_a_grammar(seed, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TRIED", 500)
    texts = [*odd_texts(seed, 60), [], ["a"], ["a"] * 500, ["a"] * 23, ["a"] * 24, thue_morse(9), thue_morse(7) * 3]
    ids = {word: k for k, word in enumerate(sorted({word for text in texts for word in text}))}
    bounds = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.find_runs(np.array([ids[word] for text in texts for word in text]), bounds)
    want = [(a + int(bounds[k]), b + int(bounds[k]), q) for k, text in enumerate(texts) for a, b, q in plain_runs(text)]
    assert sorted(map(tuple, found.tolist())) == sorted(want)


def test_wrongly_equal_hashes_are_cut_at_the_different_words():
    words = np.array([*[1, 2] * 30, 3, *[1, 2] * 20, 3, 1])
    assert periodic_runs.checked(words, np.array([[0, len(words), 2]])).tolist() == [[0, 60, 2], [61, 101, 2]]


def test_texts_of_any_kind(spark, monkeypatch):
    texts = [" ".join(words) for words in odd_texts(9, 40)]
    texts += [None, "", " \n", " a\x1cb\u0085 " * 30, "É\t" * 25, "x\r\ny\x0bz " * 9, "long " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    for row in docs.select("text", periodic_runs.periodic_runs("text").alias("found")).collect():
        words = [word.decode() for word in (row["text"] or "").encode().split()]
        if len(words) > 100_000:
            assert [tuple(run) for run in row["found"]["runs"]] == [(0, 200_000, 1)] and row["found"]["collapsed"] == "long"
        else:
            assert row["found"]["collapsed"] == plain_collapsed(words)
            runs = [(run["start"], run["start"] + run["length"], run["period"]) for run in row["found"]["runs"]]
            assert runs == sorted(plain_runs(words), key=lambda run: (run[0], run[2]))
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).collect() == []

"""Counts of the quality rules against plain loops, and the model against known labels. All texts are made up for these tests."""

import random
import re
from collections import Counter

from strideline.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + n for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for n in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def odd_texts():
    mixed = random.Random(5)
    for size in [0, 1, 4, 5, 6, 9, 10, 11, 40, 200, 800]:
        for letters in (["a"], ["a", "b"], ["a", "é$", "c|", "日本"], [str(k) for k in range(300)]):
            yield "".join(mixed.choice(letters) + mixed.choice([" ", " ", "\n", "\t ", "\r\n", "\x0b", "\n\n"]) for _ in range(size))
    passage = " ".join(f"w{k}" for k in range(9))
    yield from [None, "", " ", "\n \n", f"{passage} x {passage}", f"{passage}\n{passage}\n {passage}\n", "a b\x1cc", "x" * 300_000, "a " * 100_000]


def test_counts(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id int, text string")
    found = {row["doc_id"]: row for row in quality.judge(docs).collect()}
    for doc_id, text in enumerate(odd_texts()):
        row, want = found[doc_id], plain_counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_no_text_gives_no_row(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id int, text string, n_words int")).count() == 0


def test_accuracies_are_found_from_votes_alone():
    mixed = random.Random(2)
    rates = [(0.02, 0.8), (0.05, 0.7), (0.01, 0.6), (0.1, 0.75)]  # how often each rule says bad of good and of bad texts
    texts = [mixed.random() < 0.2 for _ in range(30_000)]
    votes = [tuple(None if mixed.random() < 0.2 else int(mixed.random() > rate[bad]) for rate in rates) for bad in texts]
    model = quality.fit(list(Counter(votes).items()))
    assert abs(model.bad_share - 0.2) < 0.03
    for rule, (of_good, of_bad) in enumerate(rates):
        assert abs(model.of_good[rule] - of_good) < 0.03 and abs(model.of_bad[rule] - of_bad) < 0.06


def test_a_corpus_of_good_texts_is_kept(spark):
    mixed = random.Random(4)
    text = lambda: " ".join("".join(mixed.choice("abcdefghij") for _ in range(mixed.randrange(2, 9))) for _ in range(60))
    assert quality.judge(spark.createDataFrame([(k, text()) for k in range(200)], "doc_id int, text string")).where("NOT kept").count() == 0


def test_labelled_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    found = quality.judge(spark.read.parquet(f"{base}/documents.parquet")).where("n_words >= 10")
    judged = found.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").groupBy("quality", "kept").count().collect()
    right = sum(row["count"] for row in judged if row["kept"] == (row["quality"] == 1))
    assert right / sum(row["count"] for row in judged) > 0.97

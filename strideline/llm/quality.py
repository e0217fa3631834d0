"""Text quality by rules that vote, weighed by how right they turn out to be.

Each rule looks at one property of a text and votes good or bad, or abstains. No text
has to pass all rules. Expectation-maximisation estimates from the votes alone how
often each rule is right about good and about bad texts; a text is kept by the
probability that all its votes together give. Only the number of texts with each
combination of votes, at most 3 to the power of the number of rules, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.store import stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it is found again.
WINDOW = 5
#: A text fails outright with fewer words, or with a larger percentage of them in repeated windows.
FEWEST_WORDS, MOST_REPEATED = 10, 20
ROUNDS = 100


@dataclass(frozen=True)
class Rule:
    """Votes good up to one share of ``part`` in ``whole``, bad above another, and abstains between them."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        """1 for good, 0 for bad, null for an abstention."""
        share = F.col(self.part) / F.nullif(F.col(self.whole), F.lit(0))
        return F.when(share <= self.good, 1).when(share > self.bad, 0)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("bare_words", "n_bare_words", "n_words", 0.05, 0.2),
    Rule("capitals", "n_capitals", "n_letters", 0.15, 0.4),
    Rule("other_characters", "n_others", "word_chars", 0.12, 0.25),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.03, 0.12),
    Rule("word_length", "word_chars", "n_words", 9.0, 14.0),
)


def _next(values: str) -> Column:
    """The array without its first value, to be set beside itself."""
    return F.slice(values, 2, F.size(values))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: how many words lie in windows of ``WINDOW`` words that the text has twice or more.

    ``__words`` has the words. Each array that is set beside itself is a column of its
    own, or it would be made anew for every element.
    """
    rows = rows.withColumn("__hash", F.transform("__words", lambda word: F.xxhash64(word)))
    window = F.transform(
        F.slice("__hash", WINDOW, F.size("__hash")),
        lambda last, i: F.xxhash64(*[F.get("__hash", i + k) for k in range(WINDOW - 1)], last),
    )
    rows = rows.withColumn("__window", window).withColumn("__sorted", F.sort_array("__window"))
    again = F.exists(F.zip_with("__sorted", _next("__sorted"), lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same)
    placed = F.sort_array(F.transform("__window", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("__placed", F.when(again, placed))
    same = F.zip_with("__placed", _next("__placed"), lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    rows = rows.withColumn("__same", same)
    repeated = F.zip_with("__same", F.concat(F.array(F.lit(False)), F.slice("__same", 1, F.size("__same") - 1)), lambda a, b: a | b)
    at = F.zip_with("__placed", repeated, lambda one, is_repeated: F.when(is_repeated, one["at"]))
    rows = rows.withColumn("__at", F.sort_array(F.filter(at, lambda start: start.isNotNull())))
    new = F.zip_with("__at", _next("__at"), lambda start, after: F.least(F.lit(WINDOW), F.coalesce(after - start, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.coalesce(F.reduce(new, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("bigint"))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id and counts) of each row of ``docs`` (doc_id, text), over the whole text.

    Words are what stands between ASCII white space. n_dup_lines counts the lines with a
    word that equal an earlier one. A null text counts as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("__text"))
    text = F.col("__text")
    rows = rows.withColumns({
        "__words": F.array_remove(F.split(text, r"[ \t-\r]+"), ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
    })
    chars = F.length(F.translate(text, SPACE, ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": chars,
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_letters": letters,
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "n_bare_words": F.size(F.filter("__words", lambda word: ~word.rlike(r"[\p{L}\p{N}]"))),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
    }
    rows = with_repeated_words(rows).select("doc_id", *[n.cast("bigint").alias(name) for name, n in counts.items()], "n_repeat_words")
    return rows.withColumn("n_others", F.col("word_chars") - F.col("n_letters"))


@dataclass(frozen=True)
class VoteModel:
    """The share of bad texts, and how often each rule that votes says bad about good and about bad texts."""

    bad_share: float
    of_good: list[float]
    of_bad: list[float]

    def evidence(self) -> list[tuple[float, float]]:
        """What a bad and a good vote of each rule add to the log odds that a text is bad."""
        return [(math.log(b / g), math.log((1 - b) / (1 - g))) for g, b in zip(self.of_good, self.of_bad, strict=True)]


def fit(patterns: Sequence[tuple[Sequence[int | None], int]]) -> VoteModel:
    """The model under which the votes are most likely; ``patterns`` has each combination of votes and its number of texts.

    It starts from texts with any bad vote as probably bad. Half a text is added to each
    count, so that no vote is ever certain.
    """
    bad = [0.9 if 0 in votes else 0.05 for votes, _ in patterns]
    rules = range(len(patterns[0][0]) if patterns else 0)
    for _ in range(ROUNDS):
        share = (sum(p * n for p, (_, n) in zip(bad, patterns, strict=True)) + 0.5) / (sum(n for _, n in patterns) + 1)
        said = []
        for weights in ([1 - p for p in bad], bad):
            of_rule = []
            for rule in rules:
                voted = [(w * n, votes[rule]) for w, (votes, n) in zip(weights, patterns, strict=True) if votes[rule] is not None]
                of_rule.append((sum(w for w, vote in voted if vote == 0) + 0.5) / (sum(w for w, _ in voted) + 1))
            said.append(of_rule)
        model = VoteModel(share, *said)
        evidence, bad = model.evidence(), []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(evidence[rule][vote] for rule, vote in enumerate(votes) if vote is not None)
            bad.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
    return model


def good_probability(model: VoteModel, rules: Sequence[Rule]) -> Column:
    """The probability that a text with these votes is good."""
    odds = F.lit(math.log(model.bad_share / (1 - model.bad_share)))
    for rule, (bad, good) in zip(rules, model.evidence(), strict=True):
        vote = rule.vote()
        odds = odds + F.when(vote == 0, bad).when(vote == 1, good).otherwise(0.0)
    return 1 / (1 + F.exp(odds))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, least: float = 0.5) -> DataFrame:
    """(doc_id, counts, base_failed, good_probability, kept) of each row of ``docs`` (doc_id, text).

    A text with fewer than ten words, or over a fifth of them in repeated windows, fails
    outright. The others are kept if they are good with a probability of ``least``. Null
    texts count as empty; repeated rows are judged alike; an empty table gives none.
    """
    rows = stored(measured(docs), "text-measures")
    few, repeated = F.col("n_words") < FEWEST_WORDS, F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED
    rows = rows.withColumn("base_failed", few | repeated)
    votes = rows.select(*[rule.vote().alias(f"vote_{k}") for k, rule in enumerate(rules)])
    patterns = [(tuple(row)[:-1], row["count"]) for row in votes.groupBy(*votes.columns).count().collect()]
    if not patterns:
        patterns = [((None,) * len(rules), 0)]
    rows = rows.withColumn("good_probability", good_probability(fit(patterns), rules))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least))

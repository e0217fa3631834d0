"""Language of a text: multinomial naive Bayes over hashed character n-grams.

The features of a text are the two- and three-character grams around each of its
letters, lower-cased, hashed to ``BUCKETS`` numbers. Executors count them for each
language over all labelled rows; the table of their log probabilities, one row for
each bucket and one column for each language, is broadcast and texts are scored in
numpy, a block of grams at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that grams are hashed to. The broadcast table has this many rows.
BUCKETS = 1 << 16
#: More languages than this are refused, which bounds the table to 512 MB.
MOST_LANGUAGES = 1000
#: Characters scored at a time; bounds a worker's memory for texts of any length.
BLOCK_CHARS = 1 << 19
#: Added to each count, so that a gram unseen in a language doesn't rule it out.
SMOOTHING = 0.5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_grams: np.ndarray  # by bucket and language
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)


def gram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (hashed grams, index of their text), in the order of the texts."""
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        low = f" {text.lower()} "
        for start in range(0, len(low) - 2, BLOCK_CHARS):
            part = low[start : start + BLOCK_CHARS + 2]  # each letter once, with both neighbours
            parts.append(part)
            owners.append(i)
            size += len(part)
            if size >= BLOCK_CHARS:
                yield _grams(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _grams(parts, owners)


def _grams(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(part) for part in parts])
    inner = np.ones(len(chars), dtype=np.bool_)
    ends = np.cumsum(lengths)
    inner[ends - 1] = inner[ends - lengths] = False
    at = np.flatnonzero(inner & _letters()[chars])
    owner = np.repeat(np.array(owners), lengths)[at]
    two = chars[at - 1] * np.uint32(0x9E3779B1) + chars[at] * np.uint32(0x85EBCA77)
    three = (two ^ two >> 15) * np.uint32(0xC2B2AE3D) + chars[at + 1] * np.uint32(0x27D4EB2F)
    both = np.stack([two, three], axis=1).ravel()
    return (both * np.uint32(0x165667B1) >> 16).astype(np.int64) % BUCKETS, np.repeat(owner, 2)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        code, names = languages.indices.to_numpy(zero_copy_only=False), languages.dictionary.to_pylist()
        for grams, owner in gram_blocks([text or "" for text in batch.column("text").to_pylist()]):
            found, n = np.unique(code[owner].astype(np.int64) * BUCKETS + grams, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([names[k] for k in (found // BUCKETS).tolist()], pa.string()),
                "bucket": pa.array(found % BUCKETS, pa.int64()),
                "n": pa.array(n, pa.int64()),
            })


def train(labelled: DataFrame) -> LanguageModel:
    """A model of all rows of ``labelled`` (text, lang) whose lang isn't null.

    What reaches the driver is one number for each bucket and language. Without any
    labelled row the model knows no language, and every text is undetermined.
    """
    rows = labelled.where("lang IS NOT NULL").select("text", "lang")
    documents = rows.groupBy("lang").count().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    if len(documents) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = [row["lang"] for row in documents]
    grams = rows.mapInArrow(_counted, "lang string, bucket bigint, n bigint")
    found = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    column = {language: k for k, language in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    at = np.array([column[x] for x in found.column("lang").to_pylist()], dtype=np.int64)
    counts[found.column("bucket").to_numpy(), at] += found.column("n").to_numpy()
    prior = np.array([row["count"] for row in documents], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior / max(1, prior.sum())))


def score(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text and its probability."""
    total = np.tile(model.log_prior, (len(texts), 1))
    known = np.zeros(len(texts), dtype=np.bool_)
    for grams, owner in gram_blocks(texts) if model.languages else ():
        if len(owner):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            total[owner[first]] += np.add.reduceat(model.log_grams[grams], first, axis=0)
            known[owner[first]] = True
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    best = total.argmax(axis=1)
    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)], np.where(known, sure, 0.0)


def predictor(model: LanguageModel, df: DataFrame):
    """A function from a text column to ``struct<lang string, score double>``.

    A text that is null or has no letter is ``und`` with a score of 0. Of equally
    likely languages the first by name is taken.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, sure = score(shared.value, [text or "" for text in texts])
            yield pd.DataFrame({"lang": languages, "score": sure})

    return predict


def label_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang) without the texts that have no letter, and with the predicted language where ``lang`` is null.

    The model learns from the rows that have a language. Without any, none can be
    predicted: such rows stay as they are.
    """
    # not to be repeated where its result is filtered and where it is used
    predict = predictor(train(docs), docs).asNondeterministic()
    found = docs.withColumn("__found", predict("text")["lang"])
    known = F.nullif("__found", F.lit(UNDETERMINED))
    kept = found.where(known.isNotNull() | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return kept.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)

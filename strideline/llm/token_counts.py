"""Token counts of whole texts, huge ones included.

The tokenizer keeps about a hundred bytes for each token, so a huge document is
encoded in overlapping chunks. Two chunks are joined at a character where both end
a word. Words are cut from left to right without looking back, so from such a
place on both chunks must go on alike, and the joined count is the whole text's.

Shorter texts are only counted, which ``tiktoken`` does several times faster than
``tokenizers`` wherever the definition can be stated as merge ranks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strideline.llm.byte_bpe import SPLIT_PATTERN

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
#: Characters encoded in one call; bounds the memory that the encodings take.
BATCH_CHARS = 1 << 20
#: The split pattern looks this far past a word's end at most.
LOOK_AHEAD = 3


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def can_join(definition: str) -> bool:
    """Whether chunks can be joined: words cut by the byte-level pattern, nothing added or rewritten."""
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    plain_added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])
    return (
        cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        and parts.get("normalizer") is None and plain_added
    )


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


@lru_cache(maxsize=2)
def rank_encoding(definition: str) -> tiktoken.Encoding | None:
    """The same tokenizer by merge ranks, or None where ranks can't state it.

    They can if ids follow the order of the merges and no setting changes how words merge.
    """
    parts = json.loads(definition)
    model, added = parts["model"], parts["added_tokens"]
    rewrites = any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not can_join(definition) or model.get("type") != "BPE" or rewrites or len(added) > 1:
        return None
    if parts.get("truncation") or parts.get("padding"):
        return None
    special = {token["content"]: token["id"] for token in added}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    letters = byte_of_letter()
    plain = model["vocab"].keys() - special.keys()
    if ids != sorted(set(ids)) or plain != letters.keys() | set(merged) or min(ids, default=256) < 256:
        return None
    ranks = {bytes(letters[letter] for letter in token): model["vocab"][token] for token in plain}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def word_ends(tokenizer: Tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text[start:end]`` end, and the tokens up to there; first the start with none."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    words = np.array(found.word_ids, dtype=np.int64)
    last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else np.array([], dtype=np.int64)
    ends = np.array([offset[1] for offset in found.offsets], dtype=np.int64)[last]
    return np.append(start, ends + start), np.append(0, last + 1)


def count_joined(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, from overlapping chunks.

    Where two chunks share no word end, the overlap doubles; once it reaches back to
    the last joint, the chunk itself doubles and starts there. A word of any length
    so ends up inside one chunk.
    """
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    margin = max([LOOK_AHEAD, *map(len, added)])
    total, joint, size, end = 0, 0, chunk, min(chunk, len(text))
    ends, tokens = word_ends(tokenizer, text, 0, end)
    while end < len(text):
        certain = ends[(ends > joint) & (ends <= end - margin)]
        width, common = overlap, certain[:0]
        while not len(common) and end - width > joint:
            start = end - width
            next_end = min(start + width + chunk, len(text))
            next_ends, next_tokens = word_ends(tokenizer, text, start, next_end)
            common = np.intersect1d(certain, next_ends)
            width *= 2
        if len(common):
            total += int(tokens[ends == common[-1]][-1] - tokens[ends == joint][-1])
            joint, end, ends, tokens, size = int(common[-1]), next_end, next_ends, next_tokens, chunk
        else:
            size *= 2
            end = min(joint + size, len(text))
            ends, tokens = word_ends(tokenizer, text, joint, end)
    return total + int(tokens[-1] - tokens[ends == joint][-1])


def count_batch(definition: str, texts: list[str]) -> list[int]:
    """Tokens of each text."""
    tokenizer, ranks, join = load_tokenizer(definition), rank_encoding(definition), can_join(definition)
    counts, waiting, chars = [0] * len(texts), [], 0
    for i, text in enumerate(texts):
        if join and len(text) > CHUNK_CHARS:
            counts[i] = count_joined(tokenizer, text)
        elif ranks is not None:
            counts[i] = len(ranks.encode_to_numpy(text, allowed_special="all"))
        else:
            waiting.append(i)
            chars += len(text)
            if chars >= BATCH_CHARS:
                _count_waiting(tokenizer, texts, waiting, counts)
                waiting, chars = [], 0
    _count_waiting(tokenizer, texts, waiting, counts)
    return counts


def _count_waiting(tokenizer: Tokenizer, texts: list[str], waiting: list[int], counts: list[int]) -> None:
    found = tokenizer.encode_batch_fast([texts[i] for i in waiting], add_special_tokens=False)
    for i, encoding in zip(waiting, found, strict=True):
        counts[i] = len(encoding)


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function from a text column to its number of tokens (``bigint``); null counts as empty.

    The strings of special tokens count as the tokenizer's own default has them.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_batch(shared.value, [text or "" for text in texts]), dtype="int64")

    return count

"""Token ids and counts against the tokenizer libraries."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from strideline.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
DEFINITION = os.path.join(FOLDER, "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    mixed = random.Random(4)
    texts = ["", " ", "a" * 9000, " " * 5000 + "x", "\n \t \x85\x1c  a", "'re'S's 's", "\U0001f600" * 300, "<|endoftext|>" * 3, "ab'll" * 2000]
    return texts + ["".join(mixed.choice("abc é'\n 1९ñ中\u0301!😀<|") for _ in range(mixed.randrange(2500))) for _ in range(150)]


def test_ids_are_those_of_the_library_and_decode_to_the_text():
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBpe(ranks)
    for text in odd_texts():
        assert list(own.encode(text)) == library.encode_ordinary(text)


def test_forgetting_pieces_changes_nothing():
    ranks = byte_bpe.read_ranks(RANKS)
    text = "unheard words again and again unheard wordings reheard"
    few = byte_bpe.ByteBpe(ranks, remembered=3)
    assert b"".join({rank: token for token, rank in ranks.items()}[i] for i in few.encode(text)) == text.encode()
    assert len(few) <= 3


def test_columns_of_ids_and_bytes(spark):
    texts = ["one  two", "", None, "one  two", "ñ" * 3000]
    df = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    ids = df.select("doc_id", byte_bpe.encoder(spark, RANKS)("text").alias("ids"))
    rows = ids.select("doc_id", "ids", byte_bpe.decoder(spark, RANKS)("ids").alias("back")).orderBy("doc_id").collect()
    assert [bytes(row["back"]).decode() for row in rows] == [text or "" for text in texts]
    assert rows[1]["ids"] == rows[2]["ids"] == []
    assert ids.limit(0).select(byte_bpe.decoder(spark, RANKS)("ids")).count() == 0
    both = df.select("doc_id", byte_bpe.round_trip(spark, RANKS)("text").alias("coded")).orderBy("doc_id").collect()
    assert [(row["coded"]["ids"], row["coded"]["decoded"]) for row in both] == [(row["ids"], row["back"]) for row in rows]


@pytest.mark.parametrize(("chunk", "overlap"), [(64, 16), (100, 20), (1000, 50)])
def test_joined_chunks_count_as_the_whole(chunk, overlap):
    tokenizer = Tokenizer.from_file(DEFINITION)
    for text in odd_texts():
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_joined(tokenizer, text, chunk, overlap) == whole


def test_merge_ranks_give_the_same_ids():
    with open(DEFINITION, encoding="utf-8") as source:
        definition = source.read()
    tokenizer, ranks = Tokenizer.from_str(definition), token_counts.rank_encoding(definition)
    every_letter = [f"a{chr(c)}a 1{chr(c)}1 !{chr(c)}! {chr(c)}  {chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0)]
    texts = odd_texts() + every_letter
    for text, found in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert ranks.encode(text, allowed_special="all") == found.ids


def test_other_tokenizers_are_not_stated_as_ranks():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    assert token_counts.rank_encoding(definition) is None
    texts = ["Many words, many  tokens", "", "x" * 500]
    tokenizer = Tokenizer.from_str(definition)
    assert token_counts.count_batch(definition, texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_counts_of_a_column(spark, monkeypatch):
    texts = [*odd_texts()[:9], None, "many words " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select("doc_id", token_counts.token_counter(spark, DEFINITION)("text").alias("n")).collect()
    tokenizer = Tokenizer.from_file(DEFINITION)
    assert {row["doc_id"]: row["n"] for row in rows} == {k: len(tokenizer.encode(t or "", add_special_tokens=False)) for k, t in enumerate(texts)}


def test_chunks_are_joined_only_where_words_are_cut_without_looking_back():
    with open(DEFINITION, encoding="utf-8") as source:
        assert token_counts.can_join(source.read())
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as source:
        assert not token_counts.can_join(source.read())


def test_rank_files_hold_base64_tokens(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"\xff ") + b" 1\n")
    assert byte_bpe.read_ranks(str(path)) == {b"a": 0, b"\xff ": 1}

"""All stages of the corpus pipeline on small, odd tables. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline
from strideline.llm.store import NumberedRows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "seven green boats left the quiet harbour before the morning fog had lifted from the bay"


def folder(spark, path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def prose(seed, words=60):
    mixed = random.Random(seed)
    return " ".join("".join(mixed.choice("abcdefghij") for _ in range(mixed.randrange(2, 9))) for _ in range(words))


@pytest.mark.parametrize("lang", ["en", None])
def test_every_stage_takes_effect_with_and_without_labels(spark, tmp_path, lang):
    rows = [
        (1, prose(1), lang, "a", None),
        (2, prose(2), None, "a", 3),
        (3, prose(1), lang, "hot", 5),  # copy of 1
        (3, prose(1), lang, "hot", 5),  # repeated row
        (4, f"{prose(4)} {ITEM} {prose(5)}", lang, None, 5),
        (5, "12 34 .", lang, "a", 7),
        (6, None, lang, "a", None),
        (7, "", None, None, None),
        (8, f"{prose(8)} password = 'made0up1for2test'", lang, "b", 9),
    ]
    base = folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labelled = corpus_pipeline.label_languages(spark, docs, base)
    assert {r["doc_id"]: r["lang"] for r in labelled.collect()} == dict.fromkeys([1, 2, 3, 4, 8], lang)
    found = corpus_pipeline.run(spark, base)
    assert found.columns == ["doc_id", "lang", "source", "ids"]
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 8]
    redacted = corpus_pipeline.redact_secrets(spark, docs, base).where("doc_id = 8").first()
    assert "made0up1for2test" not in redacted["text"] and redacted["n_chars"] == len(redacted["text"])


def test_empty_table_and_columns_of_other_names(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "empty", [])).count() == 0
    schema = f"{SCHEMA}, print long, keep boolean, row_key string, item_id int, found string"
    rows = [(k, prose(k % 3), "en", None, 1, 5, False, "x", 2, None) for k in range(6)]
    base = folder(spark, tmp_path / "wide", rows, schema)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == [part.split()[0] for part in schema.split(", ")]
    assert sorted(r["doc_id"] for r in docs.collect()) == [0, 1, 2]


def test_kept_rows_are_not_shuffled(spark):
    numbered = NumberedRows(spark.range(1000, numPartitions=7).selectExpr("id", "repeat('x', 100) AS text"), "numbers")
    flags = numbered.rows.selectExpr("__row", "id % 3 = 0 AS keep")
    kept = numbered.keep(flags)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert sorted(r["id"] for r in kept.collect()) == list(range(0, 1000, 3))

"""The corpus pipeline on small tables written for the test: what each stage drops, changes and keeps."""

import zlib

import corpus_pipeline
import numpy as np
import pytest

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, component_id string"
ITEM = "Which river crosses the old town before it reaches the northern harbour of the island?"
# A made-up access key.
KEY = "AKIA" + "Q2" * 8


def story(name, words=60):
    return " ".join(f"{name}{i * 7 % 23} and the {name}{i}" for i in range(words))


@pytest.fixture
def tables(spark, scratch):
    texts = [story("oak"), story("elm"), story("oak"), story("ash") + " " + ITEM, story("fir") + f" key {KEY} end", None, "", "12 34"]
    rows = [(i, t, "en", len(t or ""), "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        left.append((name, sorted(r.doc_id for r in docs.collect())))
    assert left == [("language", [0, 1, 2, 3, 4]), ("near_duplicates", [0, 1, 3, 4]), ("decontamination", [0, 1, 4]),
                    ("secrets", [0, 1, 4])]
    clean = {r.doc_id: r for r in docs.collect()}
    assert clean[4].text == story("fir") + " key <access> end" and clean[4].n_chars == len(clean[4].text)


def test_whole_run(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in pieces} == {0, 1, 4} and all(zlib.crc32(p.ids) for p in pieces)
    assert all(np.frombuffer(p.ids, "<u4")[-1] == 1 for p in pieces if p.start + len(p.ids) // 4 == p.doc_tokens)


def test_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0

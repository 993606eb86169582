"""Each stage of the corpus pipeline on a small table that is made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def rows():
    random.seed(8)
    say = lambda n: " ".join("".join(random.choices("abcdefgh", k=random.randrange(2, 8))) for _ in range(n))
    clean, passage = [say(80) for _ in range(12)], say(40)
    near = clean[2].rsplit(" ", 3)[0] + " one two three"
    texts = [*clean, clean[0], clean[1].replace(" ", "\n"), near, f"{say(60)} {passage}", f"{say(60)} {passage}", passage, None, "", "# $ % " * 30]
    return [(i, t, "en", "web", len(t or ""), "x", i, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # With columns named like those that the operators work with.
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars long, _id string, kept long, bucket string")


def ids(frame) -> set[int]:
    return {r.doc_id for r in frame.collect()}


def test_quality_keeps_clean_documents(spark, docs):
    kept = pipeline.quality_rules(spark, docs, "")
    assert kept.schema == docs.schema and ids(kept) == set(range(18))


def test_exact_copies_leave_one_document(spark, docs):
    kept = pipeline.exact_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == set(range(21)) - {12, 13, 19}


def test_near_copies_leave_the_smallest_document(spark, docs):
    assert ids(pipeline.near_dedup(spark, docs.where("doc_id < 18"), "")) == set(range(18)) - {12, 13, 14}


def test_passages_go_from_later_documents_only(spark, docs, rows):
    kept = pipeline.passage_dedup(spark, docs, "")
    assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
    found = {r.doc_id: r for r in kept.collect()}
    assert set(found) == set(range(21)) - {12, 17}
    passage = rows[17][1]
    assert passage in found[15].text and passage not in found[16].text and found[16].n_chars == len(found[16].text)
    assert found[18].text is None and found[19].text == ""
    assert all(tuple(found[i]) == rows[i] for i in (*range(12), 15, 18))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of vocabularies")
def test_all_stages_follow_each_other(spark, docs):
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert ids(docs) == set(range(12)) | {15, 16}

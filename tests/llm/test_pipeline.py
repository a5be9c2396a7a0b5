"""Stages of the corpus pipeline on repeated rows and rows without an id. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from cdmforge.llm import tokens


def test_one_row_of_each_text_stays(spark):
    """Ids with two texts, whole rows repeated, and copies without an id."""
    rows = [(1, "first"), (1, "second"), (2, "First"), (3, "third"), (3, "third"), (None, "third"), (None, "fourth"), (None, "fourth")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)
    assert left(corpus_pipeline.drop_exact_copies) == [(1, "second"), (2, "First"), (3, "third"), (None, "fourth")]
    assert left(corpus_pipeline.drop_near_copies) == [(1, "first"), (1, "second"), (3, "third"), (None, "fourth")]


def test_last_stage_returns_the_tokens(spark, repeated_docs):
    got = corpus_pipeline.encode_texts(spark, repeated_docs, "").collect()
    texts = sorted(r.text or "" for r in repeated_docs.collect())
    assert sorted(bytes(r.decoded).decode() for r in got) == texts
    plain = tokens.encoding(tokens.rank_file())
    assert all(r.ids == plain.encode_ordinary(bytes(r.decoded).decode()) for r in got)

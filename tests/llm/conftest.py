"""Rows that the corpus tests share. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "extra string, doc_id long, text string, lang string, source string, keep string, digest int, target string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty, blank and very long texts, copies, and columns named like the operators' own."""
    rng = random.Random(3)
    words = ["the", "of", "and", "river", "Stone", "é", "日本", "x1", "don't", "walked", "\x0b", "house,", "...", "🙂"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = prose(60)
    texts = [None, "", " ", "\n\n", "\t", "one", "One", "two words", " ", "123 456", base, base.upper(), base, base + " end"]
    texts += [f"{prose(12)}\nShared line \n{prose(5)}\n" for _ in range(14)] + ["a" * 70_000, " " * 70_000, prose(40_000)]
    sources = ["web", None, "books", "é", "Web"]
    rows = [("x", i, t, None if i % 7 == 0 else "en", sources[i % 5], "k", i, "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def repeated_docs(odd_docs, spark):
    """The odd documents with some rows twice and some without an id."""
    nameless = spark.createDataFrame([("x", None, t, "en", "web", "k", 1, "t") for t in (None, "one", "only here")], DOCS)
    return odd_docs.union(odd_docs.where("doc_id % 3 = 0")).union(nameless)

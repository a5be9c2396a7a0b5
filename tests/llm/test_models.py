"""The trained classifiers, judged on texts they have not seen, and URL rules against written-out cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmforge.llm import language, queries, samples, toxicity, urls

# Made-up words stand in for insults.
INSULTS = ["grumbol", "snarfwit", "blorghead"]


def chatter(rng, n, insult=None):
    words = [rng.choice("the of and to is that with for river stone bread window garden".split()) + rng.choice(["", "s"]) for _ in range(n)]
    if insult:
        words[rng.randrange(n)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def toxic_model():
    rng = random.Random(2)
    made = [(chatter(rng, 80, rng.choice(INSULTS) if i % 3 == 0 else None), int(i % 3 == 0)) for i in range(450)]
    return toxicity.fit(made)


def test_toxicity_on_unseen_texts(spark, toxic_model):
    rng = random.Random(9)
    rows = [(i, chatter(rng, rng.randint(5, 400), rng.choice(INSULTS).upper() + "," if i % 2 else None)) for i in range(200)]
    rows += [(1001, chatter(rng, 60_000, "grumbol")), (1000, chatter(rng, 60_000))]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), toxic_model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in got]) > 0.97
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in got if r.doc_id >= 1000)


def test_table_lookup_equals_convolution(toxic_model):
    """Summed lookups give the filters' responses of a plain convolution with max pooling."""
    text = chatter(random.Random(4), 30, "snarfwit")
    rows = [toxicity.word_buckets(w) for w in text.split()]
    vectors = np.concatenate([toxic_model.embedding[np.array(rows)].sum(1), np.zeros((toxicity.PAD, toxicity.EMBEDDING))])
    pooled, column = [], 0
    for width in toxicity.WIDTHS:
        for f in range(toxicity.FILTERS):
            taps = [toxic_model.filters[:, column + o * toxicity.FILTERS + f] for o in range(width)]
            pooled.append(max(0, *(sum(v @ t for v, t in zip(vectors[i:], taps)) for i in range(len(rows)))))
        column += width * toxicity.FILTERS
    logit, _ = toxic_model.logits([text], toxic_model.vocabulary())
    assert logit[0] == pytest.approx(np.array(pooled) @ toxic_model.weights + toxic_model.bias, abs=1e-3)


def test_toxicity_odd_rows(repeated_docs, no_docs, toxic_model):
    got = toxicity.score(repeated_docs, toxic_model)
    assert got.count() == repeated_docs.count() and got.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert toxicity.score(no_docs, toxic_model).count() == 0
    insulting = repeated_docs.where("text = 'one'").withColumn("text", F.lit("snarfwit"))
    kept = toxicity.without_toxic(repeated_docs.union(insulting), toxic_model)
    clean = repeated_docs.join(got.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(repeated_docs.columns)
    assert kept.schema == repeated_docs.schema and kept.exceptAll(clean).count() == clean.exceptAll(kept).count() == 0
    assert toxicity.without_toxic(no_docs, toxic_model).count() == 0


def test_one_label_is_enough_to_run():
    assert toxicity.fit([("fine words", 0)] * 7).logits([None], toxicity.Vocabulary(np.zeros((toxicity.BUCKETS, toxicity.COLUMNS), np.float32)))[0].shape == (1,)


def test_language_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = queries.read(spark, folder, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    got = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, total = got.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right / total > 0.95


def test_language_odd_rows(repeated_docs, no_docs):
    model = language.fit([("the river and the stone walked", "en"), ("der Fluss und das Haus", "de"), ("12", "xx")])
    got = {(r.doc_id, r.lang_pred, r.rejected) for r in language.identify(repeated_docs, model).collect() if r.doc_id is not None}
    by_id = {i: (name, rejected) for i, name, rejected in got}
    assert all(by_id[i] == ("und", True) for i in (0, 1, 2, 3, 4, 9))
    assert by_id[10][0] == "en" and set(n for n, _ in by_id.values()) <= {"en", "de", "und"}
    assert language.identify(no_docs, model).count() == 0


def test_sample_is_bounded_per_label(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 5 else None) for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 7 == 0 else i % 2) for i in range(200)], "doc_id long, label int")
    sample = samples.labelled_sample(docs, labels, 10)
    assert sample == samples.labelled_sample(docs.repartition(7), labels.repartition(3), 10)
    assert all(sum(label == k for _, label in sample) <= 10 for k in (0, 1)) and sample


CASES = [
    # url, host, path, rule
    ("https://a.example.net/en/1?x#y", "a.example.net", "/en/1", "example.net/en/"),
    ("http://EXAMPLE.net/en/", "example.net", "/en/", "example.net/en/"),
    ("http://other.net/en/", "other.net", "/en/", "net/"),
    ("http://net/x", "net", "/x", "net/"),
    ("http://subnet/x", "subnet", "/x", None),
    ("http://a.net", "a.net", "", None),
    ("http://a.net?q=/", "a.net", "", None),
    ("http://b.org/fr/2#top", "b.org", "/fr/2", "org/fr/"),
    ("http://b.org/FR/2", "b.org", "/FR/2", None),
    ("http://www.example.com/de/x://y", "www.example.com", "/de/x://y", "example.com/de/"),
    ("http://É.Net/\n/a", "É.net", "/\n/a", "net/"),
    ("no-scheme.net/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_urls(spark):
    rows = spark.createDataFrame([(i, c[0], "x", 1) for i, c in enumerate(CASES)], "page_id long, url string, host string, rule int")
    model = urls.fit(urls.labelled_urls(spark))
    got = {r.page_id: r for r in urls.judge(rows.union(rows), model, queries.BLOCKED, queries.ALLOWED).collect()}
    for i, (_, host, path, rule) in enumerate(CASES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        if rule:
            assert got[i].verdict == ("allow" if rule in queries.ALLOWED else "block")
    unseen = ["http://www.big-casino.test/en/3", "http://track-ads.test/x", "http://blog.rivers.test/en/3", "http://www.bakery.test/de/9"]
    judged = urls.judge(spark.createDataFrame(list(enumerate(unseen)), "page_id long, url string"), model).orderBy("page_id")
    assert [r.verdict for r in judged.collect()] == ["block", "block", "allow", "allow"]
    assert urls.judge(rows.limit(0), model).count() == 0


def test_toxicity_learns_from_1500_texts_a_label(spark, tmp_path, monkeypatch):
    """The texts are made up for the test."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(queries.toxicity, "fit", lambda sample: sample)
    sample = queries.toxicity_model(spark, docs, str(tmp_path))
    assert [sum(label == wanted for _, label in sample) for wanted in (0, 1)] == [1500, 1500]


def test_nothing_to_learn_a_language_from(odd_docs):
    model = language.fit([("123", "en")])
    found = language.identify(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and {(r.lang_pred, r.score, r.rejected) for r in found} == {("und", 0.0, True)}

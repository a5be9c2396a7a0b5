"""Mixing, tokens, neighbours and tool calls against brute force, exact round trips and written-out cases."""

from __future__ import annotations

import json
import os
import random
import re

import numpy as np
import pytest
import regex

from cdmforge.llm import mixing, neighbours, tokens, toolcalls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_share_out_the_excess():
    # Weights 1, 2, 3, 1 for a, b, c, null; c stops at three times its size and frees 24 words for the others.
    got = mixing.source_targets({None: 40, "b": 40, "a": 36, "c": 8}, (1, 2, 3), 3)
    assert got == {"a": 25.0, "b": 50.0, "c": 24.0, None: 25.0}
    assert mixing.source_targets({}, (1,), 3) == {}
    assert mixing.source_targets({"a": 0}, (1,), 3) == {"a": 0.0}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    share = ["big"] * 6 + ["b", "c", None]
    rows = [(i, "w " * min(int(rng.paretovariate(1.2) * 10), 900), rng.choice(share)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    size = {i: len(WORD.findall(t)) for i, t, _ in rows}
    assert {r.doc_id: r.size for r in got} == size and len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    for name in set(source.values()):
        own = [r for r in got if source[r.doc_id] == name]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 900
    assert all(r.taken == r.times * r.size and r.times <= 3 for r in got)
    again = mixing.mix(docs.repartition(11)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}
    assert mixing.mixed_documents(docs).count() == sum(r.times for r in got)


def test_mix_odd_rows(repeated_docs, no_docs):
    got = mixing.mix(repeated_docs)
    assert got.count() == repeated_docs.count()
    assert got.where("size = 0 AND taken > 0 OR target > 3 * source_size OR taken IS NULL").count() == 0
    assert mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(repeated_docs).columns == repeated_docs.columns


def test_mix_takes_documents_without_an_id(spark):
    """Half of the rows have no id, and some ids have several texts."""
    rows = [(None if i % 2 else i // 6, "w " * (i % 23) + str(i), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times = mixing.mix(docs).groupBy("doc_id").sum("times").collect()
    taken = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r[0]: r[1] for r in taken} == {r[0]: r[1] for r in times if r[1]}
    assert any(r[0] is None and r[1] > 100 for r in taken)


@pytest.fixture(scope="module")
def ranks():
    return tokens.rank_file()


def test_tokens_equal_the_library(odd_docs, repeated_docs, no_docs, ranks):
    plain = tokens.encoding(ranks)
    for chunk in (32_768, 50):
        got = tokens.decode(tokens.encode(odd_docs, ranks, chunk=chunk), ranks).collect()
        texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
        assert {r.doc_id: r.ids for r in got} == {i: plain.encode_ordinary(t) for i, t in texts.items()}
        assert {r.doc_id: bytes(r.decoded) for r in got} == {i: t.encode() for i, t in texts.items()}
    assert tokens.encode(repeated_docs, ranks, chunk=50).count() == repeated_docs.count()
    assert tokens.encode(no_docs, ranks).count() == 0


def test_stitch_points_are_pretoken_boundaries():
    rng = random.Random(6)
    parts = ["a", "Z", "é", "1", " ", "  ", "\n", "\t", "'s", "'", "'ll", "!", "日", "🙂", "\u00a0", "\u0301", "abc" * 40, " " * 90]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 120)))
        boundaries = {m.start() for m in regex.finditer(tokens.SPLIT, text)}
        assert set(tokens.stitch_points(text, rng.choice([5, 40]), rng.choice([4, 64]))) <= boundaries | {0}


def test_pieces_have_the_tokens_of_the_whole_text():
    """The rank file has a token for two newlines."""
    plain = tokens.encoding(tokens.rank_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choice(["word", " two", "\n\n", "\n", "\t", "  ", "1", "."]) for _ in range(60))
        points = tokens.stitch_points(text, 20, 8)
        pieces = [text[a:b] for a, b in zip(points, [*points[1:], len(text)])]
        assert [i for p in pieces for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)


def brute_neighbours(vectors: dict[int, list], queries: list[int], k: int) -> dict[int, list]:
    usable = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)}
    cosine = lambda a, b: float((a * b).sum() / (np.sqrt((a**2).sum()) * np.sqrt((b**2).sum())))
    return {q: sorted((-cosine(usable[q], v), i) for i, v in usable.items() if i != q)[:k] for q in queries if q in usable}


def test_neighbours_with_all_lists_probed(spark):
    """Every list probed: equal to brute force, with many equal vectors and ones that take no part."""
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(400, 24)).astype(np.float32))}
    vectors |= {i: vectors[0] for i in range(500, 640)}
    vectors |= {700: None, 701: [], 702: [0.0] * 24, 703: [None] * 24, 704: [float("nan")] * 24, 705: [float("inf")] * 24, 706: [1.0]}
    rows = spark.createDataFrame([("x", i, v, 0.5) for i, v in vectors.items()], "list string, vec_id long, embedding array<float>, score double")
    asked = rows.where("vec_id % 20 = 0")
    got = {}
    for r in neighbours.nearest_neighbours(rows, asked, k=5, probe_share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_neighbours({i: v for i, v in vectors.items() if i != 706}, [i for i in vectors if i % 20 == 0], 5)
    assert got.keys() == want.keys()
    same = sum([i for i, _ in got[q]] == [i for _, i in want[q]] for q in want)
    assert same >= 0.95 * len(want)
    assert [i for i, _ in got[0]] == [500, 501, 502, 503, 504] and [i for i, _ in got[620]] == [0, 500, 501, 502, 503]
    few = rows.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few, k=5).count() == 6
    assert neighbours.nearest_neighbours(rows.limit(0), asked.limit(0)).count() == 0


def test_every_query_gets_k_neighbours(spark):
    """With some lists left out, next-best vectors replace the neighbours in them; two vectors find each other."""
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 32)))]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 5 = 0"), k=5, probe_share=0.5)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {5} and found.count() == 5 * 180
    two = rows.where("vec_id < 2")
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(two, two).collect()} == {(0, 1), (1, 0)}


def test_neighbours_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    got = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_neighbours(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert np.mean([len(got[q] & {i for _, i in want[q]}) / len(want[q]) for q in want]) >= 0.9


SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}, "b": {"type": "integer", "maximum": 9}}, "required": ["a"], "additionalProperties": False}}


def test_tool_calls(spark):
    """Made-up calls: a chain, a circle, bad arguments, a reused id, a lost result and null ids."""
    calls = [
        (1, "x", 1, "add", '{"b": 2, "a": 1}'), (1, "y", 2, "add", '{"a": "$x"}'), (1, "z", 3, "add", '{"a": "$y", "b": "$x"}'),
        (1, "x", 9, "add", '{"a": 5}'), (2, "p", 1, "add", '{"a": "$q"}'), (2, "q", 2, "add", '{"a": "$p"}'),
        (3, "a", 1, "add", '{"a": true, "c": 1}'), (3, "b", 1, "add", "{oops"), (3, "c", 1, "sub", None), (3, "d", 1, "add", '{"a": 1, "b": 10}'),
        (4, "x", 1, "add", '{"a": 1}'), (None, "x", 1, "add", '{"a": 1}'), (4, None, 1, "add", '{"a": 1}'), (4, "x", 1, "add", '{"a": 1}'),
    ]
    results = [(1, i, 5, i * 2) for i in "xyz"] + [(1, "x", 6, "late"), (2, "p", 3, "r"), (4, "lost", 2, "é\n"), (None, "x", 2, "r")]
    got = toolcalls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        SCHEMAS,
    ).collect()
    again = [r for r in got if r.nth == 2]
    assert [(r.call_id, r.status, r.json) for r in again] == [("x", "linked", '{"arguments":{"a":5},"id":"x","name":"add","result":"late"}')]
    got = [r for r in got if r.nth == 1]
    found = {(r.conv_id, r.call_id): (r.status, r.level) for r in got if r.conv_id and r.call_id}
    assert found == {
        (1, "x"): ("linked", 0), (1, "y"): ("linked", 1), (1, "z"): ("linked", 2), (2, "p"): ("circular", None), (2, "q"): ("circular", None),
        (3, "a"): ("invalid", 0), (3, "b"): ("invalid", 0), (3, "c"): ("invalid", 0), (3, "d"): ("invalid", 0),
        (4, "x"): ("unanswered", 0), (4, "lost"): ("orphan", None),
    }
    assert sorted(r.status for r in got if not (r.conv_id and r.call_id)) == ["orphan", "unanswered", "unanswered"]
    by_id = {(r.conv_id, r.call_id): r for r in got}
    assert by_id[1, "x"].json == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":"xx"}'
    assert by_id[3, "a"].errors == ["$.a: not integer", "$.c: unknown"] and by_id[3, "d"].errors == ["$.b: out of range"]
    assert json.loads(by_id[4, "lost"].json)["result"] == "é\n"


def test_bad_arguments_stop_no_job(spark):
    """Arguments without canonical JSON, texts that only look like references, and references to no call."""
    schemas = {"say": {"type": "object", "properties": {"text": {"enum": ["x", "y"]}, "to": {"type": ["string", "null"]}, "n": {"type": "integer"}}}}
    arguments = {
        "huge": '{"n": 1e999}', "half": '{"to": "\\ud800"}', "deep": "[" * 2000 + "]" * 2000, "deeper": "[" * 200_000, "price": '{"text": "$5 a month"}',
        "lost": '{"to": "$nobody"}', "count": '{"n": "$nobody"}', "found": '{"n": "$none"}', "none": '{"to": null}', "list": '{"to": 1}',
    }
    calls = spark.createDataFrame([(1, i, 1, "say", a) for i, a in arguments.items()], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, i, 2, "ok") for i in arguments], "conv_id long, call_id string, turn long, content string")
    got = {r.call_id: (r.status, r.errors) for r in toolcalls.link_calls(calls, results, schemas).collect()}
    bad = ("invalid", ["$: not JSON"])
    assert got["deep"][0] == "invalid"
    assert {i: found for i, found in got.items() if i != "deep"} == {
        "huge": bad, "half": bad, "deeper": bad, "price": ("invalid", ["$.text: not in enum"]), "lost": ("dangling", []),
        "count": ("invalid", ["$.n: not integer"]), "found": ("linked", []), "none": ("linked", []), "list": ("invalid", ["$.to: not string or null"]),
    }


def test_very_long_white_space_is_encoded(spark):
    """Two million spaces, tabs or line ends, alone and between words."""
    ranks = tokens.rank_file("byte_bpe_50k.tiktoken")
    texts = [c * 2_000_000 for c in " \n\t"] + ["a" + " " * 2_000_000 + "b", "a" + " \n" * 15_000 + " b"]
    got = {r.doc_id: r for r in tokens.decode(tokens.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks), ranks).collect()}
    assert [bytes(got[i].decoded).decode() for i in range(len(texts))] == texts
    assert got[4].ids == tokens.encoding(ranks).encode_ordinary(texts[4])

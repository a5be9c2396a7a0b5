"""Token alignment against plain loops over both tokenizers' own output. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cdmforge.llm import alignment, tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both(files):
    with open(files[1], "rb") as f:
        return alignment.ranks_of_json(files[0]), f.read()


def groups_of(text, bpe, pieces, byte_of):
    """Groups of ids that cover the same bytes, found by walking along both sequences."""
    if not text:
        return []
    first = bpe.encode(" " + text, add_special_tokens=False)
    a = [(i, len(bytes(byte_of[c] for c in t))) for i, t in zip(first.ids, first.tokens)]
    second = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
    raw = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in second]
    if b"".join(raw) != (" " + text).encode():
        return []
    b, out = [(i, len(r)) for (i, _), r in zip(second, raw)], []
    while a:
        left, right = [a.pop(0)], [b.pop(0)]
        while (gap := sum(n for _, n in left) - sum(n for _, n in right)) != 0:
            (right if gap > 0 else left).append((b if gap > 0 else a).pop(0))
        out.append(([i for i, _ in left], [i for i, _ in right]))
    return out


def expected(texts, files):
    bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    found = [groups_of(text, bpe, pieces, byte_of) for text in texts]
    links = [[(a, b) for left, right in groups for a in left for b in right] for groups in found]
    docs = Counter(pair for some in links for pair in set(some))
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    written = lambda groups: ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
    return [
        (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(some), sum(docs[p] == best[p[0]] for p in some), sum(docs[p] for p in some), written(g))
        for g, some in zip(found, links)
    ]


@pytest.mark.parametrize("part_bytes", [256 << 20, 2000])
def test_links_and_counts_match_plain_loops(spark, both, files, part_bytes):
    texts = [None, "", " ", "a", "  two  spaces", "tab\tand\n\nlines", "naïve café 日本語 🙂", "old ▁ mark", "<|endoftext|> <s> <0x41>", "12345 + 67", "The river, the river.", "The river, the river."]
    texts += ["x" * 3000, "the end of the road " * 200]
    rows = [(None if i % 5 == 4 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups int").repartition(3)
    got = sorted((r.doc_id is None, r.doc_id or 0, *(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))) for r in alignment.align(docs, *both, part_bytes=part_bytes).collect())
    assert got == sorted((i is None, i or 0, *want) for (i, _, _), want in zip(rows, expected(texts, files)))


def test_all_odd_texts_come_back(odd_docs, no_docs, both):
    found = {r.doc_id: r for r in alignment.align(odd_docs, *both).collect()}
    assert len(found) == odd_docs.count()
    encoder = tokens.encoding(both[0])
    for row in odd_docs.collect():
        if found[row.doc_id].n_a:
            assert found[row.doc_id].n_a == len(tokens.encode_text(encoder, " " + row.text))
    assert alignment.align(no_docs, *both).count() == 0


def test_perfect_hash_gives_each_key_a_place():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5000):
        keys = np.unique(rng.integers(0, 1 << 40, n))
        places = alignment.PerfectHash.unpacked(alignment.PerfectHash.of(keys).packed())
        assert sorted(places(keys)) == list(range(len(keys)))


def test_links_are_the_same_in_any_portions(both, monkeypatch):
    both = alignment.tokenizers(*both)
    a, b = zip(*(both.encode(text) for text in ("some words 2024-01-01", "", "naïve " * 50)))
    whole = [np.concatenate(side) for side in zip(*alignment.Aligned(a, b, both).links())]
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 7)
    portions = list(alignment.Aligned(a, b, both).links())
    assert len(portions) > 5
    assert all((x == np.concatenate(y)).all() for x, y in zip(whole, zip(*portions)))

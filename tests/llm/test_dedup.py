"""Exact, line and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cdmforge.llm import exact, lines, simhash
from cdmforge.llm.components import connected_components
from cdmforge.session import new_run_root

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_keeps_largest_id(odd_docs):
    texts = texts_of(odd_docs)
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower(t)].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact.deduplicate(odd_docs).collect()}
    want = {
        i: (max(groups[lower(t)]), len(groups[lower(t)]), i == max(groups[lower(t)]), hashlib.sha256(lower(t).encode()).digest())
        for i, t in texts.items()
    }
    assert got == want


def test_exact_repeats_nulls_and_no_rows(repeated_docs, no_docs):
    found = exact.deduplicate(repeated_docs).collect()
    assert len(found) == repeated_docs.count()
    lone = [r for r in found if r.doc_id is None and r.keep_id is None]
    assert len(lone) == 1 and lone[0].kept and lone[0].group_size == 1
    assert exact.deduplicate(no_docs).count() == 0


def test_index_remembers_earlier_batches(spark):
    path = new_run_root(spark, "test-index")
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    exact.DigestIndex(spark, path, 4).add(batch((1, "a"), (2, "A"), (3, "b"))).collect()
    reopened = exact.DigestIndex(spark, path, 4)
    later = {r.doc_id: (r.keep_id, r.kept) for r in reopened.add(batch((9, "a"), (8, "c"), (7, "B"))).collect()}
    assert later == {9: (2, False), 8: (8, True), 7: (3, False)}
    assert reopened.rows().count() == 3


def brute_line_drops(texts: dict[int, str], min_docs: int, keep_first: bool) -> dict[int, set[int]]:
    found = defaultdict(list)
    for i in sorted(texts):
        for at, line in enumerate(texts[i].split("\n")):
            if key := lower(line.strip(SPACE)):
                found[key].append((i, at))
    drops = defaultdict(set)
    for places in found.values():
        if len({i for i, _ in places}) >= min_docs:
            for i, at in places[keep_first:]:
                drops[i].add(at)
    return drops


@pytest.mark.parametrize("min_docs,keep_first", [(10, False), (2, True), (2, False)])
@pytest.mark.parametrize("partitions", [1, 23])
def test_lines_match_brute_force(spark, odd_docs, min_docs, keep_first, partitions):
    rng = random.Random(min_docs)
    pool = [f"line {n}" for n in range(40)] + ["hot", "HOT ", ""]
    made = {1000 + i: "\n".join(rng.choice(pool) if rng.random() < 0.6 else "hot" for _ in range(rng.randint(1, 12))) for i in range(150)}
    texts = texts_of(odd_docs) | made
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r for r in lines.drop_lines(docs, lines.keep_bitmaps(docs, min_docs, keep_first)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    drops = brute_line_drops(texts, min_docs, keep_first)
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own = text.split("\n")
        kept = "\n".join(line for at, line in enumerate(own) if at not in drops[i])
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(own), len(drops[i]), kept), i


def test_sorted_lines_in_any_batches():
    """The stream gives the same rows however the sorted rows are cut into batches."""
    import pyarrow as pa

    rng = random.Random(8)
    rows = sorted({(rng.randint(0, 9), 0, rng.randint(0, 12), rng.randint(0, 3)) for _ in range(250)})
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(("hash", "hash2", "doc_id", "position"))})
    seen = []
    for size in (1, 3, 50, 1000):
        out = [r for b in lines.scan_sorted_lines(iter(table.to_batches(size)), 5) for r in b.to_pylist()]
        seen.append(Counter(tuple(r.values()) for r in out))
    assert all(s == seen[0] for s in seen) and seen[0]


def test_lines_repeats_nulls_and_no_rows(repeated_docs, no_docs):
    left = lines.drop_lines(repeated_docs, lines.keep_bitmaps(repeated_docs, 10, False))
    assert left.count() == repeated_docs.count()
    assert {r.n_dropped for r in left.where("doc_id IS NULL").collect()} == {0}
    assert lines.drop_lines(no_docs, lines.keep_bitmaps(no_docs)).count() == 0


def brute_fingerprint(text: str, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    part = {i: i for i in prints}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                part[b] = a
    return {i: root(i) for i in ids}


def test_near_duplicates_match_brute_force(odd_docs):
    texts = texts_of(odd_docs)
    prints = {i: brute_fingerprint(t, 3) for i, t in texts.items()}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    groups = brute_components(prints, 3)
    assert got == {i: (prints[i], groups[i]) for i in texts}


@pytest.mark.parametrize("cell_rows", [100_000, 7])
def test_links_connect_all_near_fingerprints(spark, cell_rows):
    """Chains, dense groups and single fingerprints, with cells held whole and dealt into parts."""
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([2, 10, 40])):
            values.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
            at = at if rng.random() < 0.5 else rng.choice(sorted(values))
    values = sorted(values)
    rng.shuffle(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v, i) for i, v in enumerate(signed)], "fingerprint long, node long")
    links = simhash.near_links(table, 3, cell_rows)
    assert all((values[r.a] ^ values[r.b]).bit_count() <= 3 for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(dict(enumerate(values)), 3)
    assert {i: got.get(i, i) for i in want} == want


def test_bit_counts_bound_the_distance():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 63, (2, 2000), np.uint64)
    segment = lambda x, s: np.bitwise_count(x >> np.uint64(2 * s) & np.uint64(3)).astype(int)
    manhattan = sum(abs(segment(a, s) - segment(b, s)) for s in range(32))
    assert (np.bitwise_count(simhash.bit_counts(a) ^ simhash.bit_counts(b)) == manhattan).all()
    assert (manhattan <= np.bitwise_count(a ^ b)).all()


def test_near_duplicates_repeats_nulls_and_no_rows(repeated_docs, no_docs):
    found = simhash.near_duplicates(repeated_docs)
    assert found.count() == repeated_docs.count()
    lone = {r.fingerprint: r.component_id for r in found.where("doc_id IS NULL").collect()}
    assert lone[0] == 0 and None in lone.values()
    assert simhash.near_duplicates(no_docs).count() == 0

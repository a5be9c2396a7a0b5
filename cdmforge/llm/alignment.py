"""Alignment of two tokenizers over a corpus: which token ids of one stand for which ids of the other.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends, and every token of the first in a group
is linked to every token of the second there. A first pass over the documents finds the distinct pairs of linked ids.
A minimal perfect hash gives each pair its own place in a dense vector of counts; the tasks' vectors are summed in
two steps. A second pass aligns the documents again and looks their pairs up, checking the pair kept at each place.
Pairs, hashes and vectors are dealt into buckets, so no task ever holds all of them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm import tokens
from cdmforge.llm.text import small_batches, sorted_groups
from cdmforge.session import store

#: Vocabularies of 50,000 and 32,000 ids allow 1.6 billion pairs, so one of these buckets holds 6 million at most.
BUCKETS = 256
#: Groups of tasks whose vectors are summed first.
FIRST_STEP = 16
#: Documents aligned together, links looked at together, and pairs counted before they are handed on.
DOCS_AT_ONCE, LINKS_AT_ONCE, PAIRS_AT_ONCE = 250, 1 << 22, 1 << 21


# -- the two tokenizers ---------------------------------------------------------------------------


def ranks_of_json(path: str) -> bytes:
    """Rank file of a byte-level BPE tokenizer saved as JSON, without its special tokens.

    Its vocabulary writes each byte as one printable character: bytes without one of their own follow from 256 on.
    """
    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in saved.get("added_tokens", [])}
    ranks = {entry: rank for entry, rank in saved["model"]["vocab"].items() if entry not in special}
    return b"\n".join(base64.b64encode(bytes(map(byte_of.get, entry))) + b" %d" % rank for entry, rank in ranks.items())


class Tokenizers:
    """A byte-level BPE and a piece tokenizer, with the bytes that their tokens stand for."""

    def __init__(self, ranks: bytes, model: bytes):
        self.first = tokens.encoding(ranks)
        entries = [line.split() for line in ranks.splitlines()]
        self.first_sizes = np.zeros(self.first.n_vocab, np.int64)
        for entry, rank in entries:
            self.first_sizes[int(rank)] = len(base64.b64decode(entry))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.second_sizes = np.array([len(piece) for piece in self.pieces])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both of a space and the text; none if it is null or empty or the pieces don't keep its bytes."""
        second = self.second.encode(text, num_threads=1) if text else []
        if not text or b"".join(map(self.pieces.__getitem__, second)) != b" " + text.encode():
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return np.array(tokens.encode_text(self.first, " " + text), np.int32), np.array(second, np.int32)


@lru_cache(maxsize=2)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


# -- groups and links -----------------------------------------------------------------------------


class Aligned:
    """The token ids ``a`` and ``b`` of some documents, one after the other, and the group of each token."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], both: Tokenizers):
        self.a_counts, self.b_counts = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (a, b))
        self.a_vocabulary, self.b_vocabulary = len(both.first_sizes), len(both.second_sizes)
        # Every document has as many bytes on both sides, so ends can be counted over all documents.
        a_ends, b_ends = both.first_sizes[self.a].cumsum(), both.second_sizes[self.b].cumsum()
        ends = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        ends[a_ends] += 1
        ends[b_ends] += 1
        self.a_closes, self.b_closes = ends[a_ends] == 2, ends[b_ends] == 2
        self.a_group, self.b_group = self.a_closes.cumsum() - self.a_closes, self.b_closes.cumsum() - self.b_closes
        self.group_size = np.bincount(self.b_group)
        self.doc = np.repeat(np.arange(len(a)), self.a_counts)

    def per_doc(self, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of whole-number weights over tokens of ``a``, per document."""
        return np.bincount(self.doc[at], weights, len(self.a_counts)).astype(np.int64)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All links, a bounded number at a time: the position of the token in ``a`` and the pair as one number."""
        n = self.group_size[self.a_group] if len(self.a) else self.a
        done, first = n.cumsum(), self.group_size.cumsum() - self.group_size
        cuts = np.searchsorted(done, np.arange(LINKS_AT_ONCE, done.max(initial=0), LINKS_AT_ONCE)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(n)]):
            some = n[low:high]
            at = np.repeat(np.arange(low, high), some)
            start = first[self.a_group[low:high]] - (some.cumsum() - some)
            yield at, self.a[at] * self.b_vocabulary + self.b[np.arange(len(at)) + np.repeat(start, some)]

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs, and how many of the documents hold each."""
        pairs = self.a_vocabulary * self.b_vocabulary
        held = [pd.unique(self.doc[at] * pairs + pair) for at, pair in self.links()]
        return np.unique(np.unique(np.concatenate(held)) % pairs, return_counts=True)

    def texts(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``; empty for one without tokens."""
        # The tokens of a group stand together, those of the first tokenizer before those of the second.
        order = np.argsort(np.r_[self.a_group * 2, self.b_group * 2 + 1], kind="stable")
        codes = np.r_[self.a * 4 + self.a_closes, self.b * 4 + self.b_closes + 2][order].tolist()
        names, at, out = _names(max(self.a_vocabulary, self.b_vocabulary)), 0, []
        for n in (self.a_counts + self.b_counts).tolist():
            out.append("".join(map(names.__getitem__, codes[at : at + n]))[:-1])
            at += n
        return out


@lru_cache(maxsize=1)
def _names(n: int) -> list[str]:
    """Each id with what may follow it: a comma or bar in the first tokenizer, a comma or semicolon in the second."""
    return [f"{i}{end}" for i in range(n) for end in ",|,;"]


# -- minimal perfect hash -------------------------------------------------------------------------


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of whole numbers, another for each seed: two rounds of multiplying and folding."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def slots_of(keys: np.ndarray, seed: int, slots: int) -> np.ndarray:
    return (mixed(keys, seed) % np.uint64(slots)).astype(np.int64)


class PerfectHash:
    """Gives n distinct keys the places 0 to n - 1.

    On each level, the keys that are left are hashed into at least twice as many slots. A key alone in its slot stays
    there, and its place is the number of occupied slots before that one.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, before = levels, np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.places = [start + level.cumsum() - 1 for start, level in zip(before, levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-len(keys) // 4) * 8  # whole bytes when packed
            slots = slots_of(keys, len(levels) + 1, size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~levels[-1][slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key. Another key gets -1 or the place of one of the n, so places must be verified."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for seed, (level, places) in enumerate(zip(self.levels, self.places), 1):
            slots = slots_of(keys[left], seed, len(level))
            there = level[slots]
            found[left[there]] = places[slots[there]]
            left = left[~there]
        return found

    def packed(self) -> list[bytes]:
        return [np.packbits(level).tobytes() for level in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for bits in levels])


# -- passes over the corpus -----------------------------------------------------------------------


def _numbers(values: bytes) -> np.ndarray:
    return np.frombuffer(values, np.int64)


def _batch(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), schema)], [name for name, _ in schema])


IDS = pa.list_(pa.int32())
FOUND = [("row", pa.int64()), ("doc_id", pa.int64()), ("a", IDS), ("b", IDS), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
HASHES = [("bucket", pa.int32()), ("levels", pa.list_(pa.binary())), ("keys", pa.binary())]


def _dealt(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Counted pairs, one row per bucket."""
    buckets = slots_of(keys, 0, BUCKETS)
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    parts = zip(found.tolist(), np.split(keys[order], starts[1:]), np.split(counts[order], starts[1:]))
    return _batch(FOUND, [(None, None, None, None, bucket, k.tobytes(), c.tobytes()) for bucket, k, c in parts])


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([c for _, c in held])).astype(np.int64)


def first_pass(docs: DataFrame, shared) -> DataFrame:
    """Stored rows of two kinds: each document's ids by both tokenizers, and each task's pairs with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, held = tokenizers(*shared.value), []
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                a, b = zip(*(both.encode(text.as_py()) for text in some.column(2)))
                none = pa.nulls(len(a), pa.binary())
                columns = [*some.columns[:2], pa.array(a, IDS), pa.array(b, IDS), pa.nulls(len(a), pa.int32()), none, none]
                yield pa.record_batch(columns, [name for name, _ in FOUND])
                held.append(Aligned(a, b, both).document_counts())
                if sum(len(keys) for keys, _ in held) > PAIRS_AT_ONCE:
                    held = [_summed(held)]
                    if len(held[0][0]) > PAIRS_AT_ONCE // 2:
                        yield _dealt(*held.pop())
        if held and len(held := [_summed(held)]) and len(held[0][0]):
            yield _dealt(*held[0])

    return store(docs.mapInArrow(run, "row long, doc_id long, a array<int>, b array<int>, bucket int, keys binary, counts binary"), "aligned-texts")


def perfect_hashes(counted: DataFrame) -> DataFrame:
    """``bucket, levels, keys``: the hash of each bucket's distinct pairs, and the pairs by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket,), rows in sorted_groups(batches, 1):
            keys = np.zeros(0, np.int64)
            for _, more in rows:
                keys = np.union1d(keys, _numbers(more))
            places = PerfectHash.of(keys)
            by_place = np.empty_like(keys)
            by_place[places(keys)] = keys
            yield _batch(HASHES, [(bucket, places.packed(), by_place.tobytes())])

    dealt = counted.select("bucket", "keys").repartition("bucket").sortWithinPartitions("bucket")
    return store(dealt.mapInArrow(run, "bucket int, levels array<binary>, keys binary"), "pair-hashes")


def count_vectors(counted: DataFrame, hashes: DataFrame) -> DataFrame:
    """``bucket, counts``: for each place of a bucket's hash, how many documents hold its pair.

    The tasks' counts are added to one dense vector per bucket and group of tasks, then these vectors are added.
    """
    vector = [("bucket", pa.int32()), ("counts", pa.binary())]

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, _), rows in sorted_groups(batches, 2):
            _, _, _, levels, keys, _ = next(rows)  # the hash comes before the counts
            places, total = PerfectHash.unpacked(levels), np.zeros(len(keys) // 8, np.int64)
            for *_, keys, counts in rows:
                total[places(_numbers(keys))] += _numbers(counts)
            if total.any():
                yield _batch(vector, [(bucket, total.tobytes())])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket,), rows in sorted_groups(batches, 1):
            total = _numbers(next(rows)[1]).copy()
            for _, counts in rows:
                total += _numbers(counts)
            yield _batch(vector, [(bucket, total.tobytes())])

    order = ["bucket", "step", "kind"]
    steps = F.explode(F.sequence(F.lit(0), F.lit(FIRST_STEP - 1)))
    first = hashes.select("bucket", steps.alias("step"), F.lit(0).alias("kind"), "levels", "keys", F.lit(None).cast("binary").alias("counts"))
    step = F.pmod(F.xxhash64("counts", "keys"), F.lit(FIRST_STEP)).cast("int")
    rest = counted.select("bucket", step.alias("step"), F.lit(1).alias("kind"), F.lit(None).cast("array<binary>").alias("levels"), "keys", "counts")
    dealt = first.union(rest).repartition("bucket", "step").sortWithinPartitions(*order)
    vectors = dealt.mapInArrow(add_counts, "bucket int, counts binary")
    return vectors.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_vectors, "bucket int, counts binary")


def highest_counts(table: DataFrame, a_vocabulary: int, b_vocabulary: int) -> np.ndarray:
    """For each id of the first tokenizer, the count of its most frequent pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(a_vocabulary, np.int64)
        for batch in batches:
            for keys, counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "counts"))):
                np.maximum.at(best, _numbers(keys) // b_vocabulary, _numbers(counts))
        ids = np.flatnonzero(best)
        yield pa.record_batch([pa.array(ids), pa.array(best[ids])], ["a", "best"])

    best = np.zeros(a_vocabulary, np.int64)
    # One row per id at most.
    for a, n in table.select("keys", "counts").mapInArrow(run, "a long, best long").groupBy("a").agg(F.max("best")).collect():
        best[a] = n
    return best


OUT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def second_pass(found: DataFrame, part: dict[int, tuple], best: np.ndarray, shared, with_groups: bool) -> DataFrame:
    """Each document aligned again, with the counts of those of its links whose bucket is in ``part``."""
    spark = found.sparkSession
    looked_up = spark.sparkContext.broadcast((part, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, (part, best) = tokenizers(*shared.value), looked_up.value
        hashes = {bucket: (PerfectHash.unpacked(levels), _numbers(keys), _numbers(counts)) for bucket, (levels, keys, counts) in part.items()}

        def counts_of(pairs: np.ndarray) -> np.ndarray:
            buckets, counts = slots_of(pairs, 0, BUCKETS), np.zeros(len(pairs), np.int64)
            order = np.argsort(buckets, kind="stable")
            present, starts = np.unique(buckets[order], return_index=True)
            for bucket, own in zip(present.tolist(), np.split(order, starts[1:])):
                if bucket in hashes:
                    places, keys, known = hashes[bucket]
                    at = places(pairs[own])
                    if not np.array_equal(keys[at], pairs[own]):
                        raise ValueError("a document holds a pair that the first pass did not find")
                    counts[own] = known[at]
            return counts

        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                aligned = Aligned(*([ids.values.to_numpy() for ids in some.column(c)] for c in (2, 3)), both)
                sums = np.zeros((3, some.num_rows), np.int64)
                for at, pairs in aligned.links():
                    which, distinct = pd.factorize(pairs)
                    counts = counts_of(distinct)[which]
                    sums += [aligned.per_doc(at), aligned.per_doc(at, counts == best[aligned.a[at]]), aligned.per_doc(at, counts)]
                groups = aligned.per_doc(np.flatnonzero(aligned.a_closes))
                numbers = [aligned.a_counts, aligned.b_counts, groups, *sums]
                texts = pa.array(aligned.texts(), pa.string()) if with_groups else pa.nulls(some.num_rows, pa.string())
                names = [column.split()[0] for column in OUT.split(", ")]
                yield pa.record_batch([*some.columns[:2], *map(pa.array, numbers), texts], names)

    return found.mapInArrow(run, OUT)


def align(
    docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = 256 << 20
) -> DataFrame:
    """How the tokens of each text by two tokenizers correspond, one row per row of ``docs``.

    ``ranks`` is the rank file of a byte-level BPE (see :func:`ranks_of_json`), which encodes a space and the text;
    ``model`` is a piece model, which adds that space itself. Returns ``doc_id``; the numbers of tokens, ``n_a`` and
    ``n_b``, of groups and of links; ``n_best``, the links whose pair is in as many documents as any pair of its first
    id; ``count_sum``, the documents that hold each link's pair, summed over the links; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose bytes the piece model changes, have no tokens: zeros and an empty ``groups``.
    Repeated rows come back repeated and count as documents of their own, rows without an id too. Other columns are
    ignored. Counts are sent to the tasks ``part_bytes`` at a time, with one pass over the aligned texts for each part.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast((ranks, model))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    passed = first_pass(rows, shared)
    found, counted = passed.where("row IS NOT NULL").select("row", "doc_id", "a", "b"), passed.where("row IS NULL")
    hashes = perfect_hashes(counted)
    table = store(hashes.join(count_vectors(counted, hashes), "bucket"), "pair-counts")
    both = tokenizers(ranks, model)
    best = highest_counts(table, len(both.first_sizes), len(both.second_sizes))

    parts, size = [[]], 0
    for bucket, n in table.select("bucket", F.octet_length("keys") * 3).orderBy("bucket").collect():
        if size + n > part_bytes and parts[-1]:
            parts, size = [*parts, []], 0
        parts[-1].append(bucket)
        size += n
    passes = []
    for part in parts:
        looked_up = {r.bucket: (r.levels, r.keys, r.counts) for r in table.where(F.col("bucket").isin(part)).collect()}
        passes.append(second_pass(found, looked_up, best, shared, with_groups=not passes))
    if len(passes) == 1:
        return passes[0].drop("row")
    merged = passes[0]
    for more in passes[1:]:
        merged = merged.union(more)
    same, added = ["n_a", "n_b", "n_groups", "n_links"], ["n_best", "count_sum"]
    columns = [F.max(c).alias(c) for c in same] + [F.sum(c).alias(c) for c in added] + [F.max("groups").alias("groups")]
    return merged.groupBy("row", "doc_id").agg(*columns).drop("row")

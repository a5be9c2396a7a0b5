"""Near-duplicates by SimHash fingerprints that differ in few bits.

The fingerprint's 64 bits are cut into 32 segments of two bits, and the fingerprint is embedded as the vector of
its segments' bit counts (0 to 2 each). The Manhattan distance of two such vectors never exceeds the number of
differing bits, so fingerprints within ``bits`` lie within that distance. The vectors' coordinates form
``bits + 3`` blocks; of two vectors that near, at least three blocks agree. Each choice of three blocks is one
grid, and only fingerprints that share a grid cell are compared: first by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.components import connected_components
from cdmforge.llm.text import small_batches
from cdmforge.session import store

LOW_BITS = 0x5555555555555555
#: Cells up to this size are compared row against row in bulk, larger ones by a search that grows from a member.
BULK_CELL = 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, lower-cased in A-Z; 0 for a text without words.

    Bit i is 1 if it is set in more than half of the shingles' XXH64 hashes (seed 42), repeats included. A text
    with fewer words than a shingle has one shingle of all its words.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i : i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def bit_counts(x):
    """The segments' bit counts, each written as that many ones, so that the Manhattan distance of two such
    vectors is the number of differing bits. Takes a numpy array of unsigned 64-bit integers."""
    low = np.uint64(LOW_BITS)
    upper = (x >> np.uint64(1)) & low
    return ((x & low) | upper) | ((x & upper) << np.uint64(1))


def _bit_counts_column(x):
    upper = F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW_BITS))
    both = F.shiftleft(x.bitwiseAND(upper), 1)
    return x.bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(upper).bitwiseOR(both)


def grid_masks(bits: int) -> list[int]:
    """For each choice of three of ``bits + 3`` blocks of segments, the mask of those blocks, as signed longs."""
    edges = np.linspace(0, 32, bits + 4).round().astype(int).tolist()
    blocks = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near(fp: np.ndarray, counts: np.ndarray, i, j, bits: int) -> np.ndarray:
    """Which pairs (i, j) differ in at most ``bits`` bits: the lower bound first, then exactly."""
    close = np.bitwise_count(counts[i] ^ counts[j]) <= bits
    return close & (np.bitwise_count(fp[i] ^ fp[j]) <= bits)


def cell_links(cell: np.ndarray, fp: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every pair of near fingerprints of the same cell, directly or through others.

    ``cell`` numbers the cells in ascending order. At most one link per member of a large cell comes back.
    """
    counts = bit_counts(fp)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    bulk = np.repeat(sizes <= BULK_CELL, sizes)
    left, right = [], []
    for step in range(1, min(BULK_CELL, int(sizes.max()))):
        i = np.flatnonzero(bulk[:-step] & (cell[:-step] == cell[step:]))
        i = i[near(fp, counts, i, i + step, bits)]
        left.append(i)
        right.append(i + step)
    for start, size in zip(starts[sizes > BULK_CELL].tolist(), sizes[sizes > BULK_CELL].tolist()):
        waiting = np.arange(start, start + size)
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                hit = near(fp, counts, at, waiting, bits)
                found, waiting = waiting[hit], waiting[~hit]
                left.append(np.full(len(found), at))
                right.append(found)
                reached.extend(found.tolist())
    if not left:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, bits: int, cell_rows: int = 100_000) -> DataFrame:
    """Links ``a, b`` between the ``node`` ids of distinct fingerprints, connecting all that are near.

    A cell with more than ``cell_rows`` fingerprints is dealt into parts of about that size, and every pair of
    parts is searched as a cell of its own, so no task has to hold a whole large cell.
    """
    counts = _bit_counts_column(F.col("fingerprint"))
    cells = F.explode(
        F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(grid_masks(bits))])
    )
    rows = distinct.select("fingerprint", "node", cells.alias("at")).select("fingerprint", "node", "at.*")
    large = rows.groupBy("grid", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.hash("fingerprint"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(i, part) * F.col("parts") + F.greatest(i, part)
    )
    # At most one row per ``cell_rows`` rows, so Spark broadcasts it while it is small.
    dealt = rows.join(large, ["grid", "cell"], "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs))
    )
    keys = ["grid", "cell", "part"]
    ordered = dealt.select(*keys, "fingerprint", "node").repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows = np.concatenate(parts)
            new = np.r_[False, (rows[1:, :3] != rows[:-1, :3]).any(1)]
            i, j = cell_links(np.cumsum(new), np.ascontiguousarray(rows[:, 3]).view(np.uint64), bits)
            return pa.record_batch([pa.array(rows[i, 4]), pa.array(rows[j, 4])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not len(rows):
                continue
            # The last cell may go on in the next batch; everything before it is complete.
            same = (rows[:, :3] == rows[-1, :3]).all(1)
            cut = int(np.argmax(same))
            if held and (cut or (held[-1][-1, :3] != rows[-1, :3]).any()):
                yield links([*held, rows[:cut]])
                held = []
            elif cut:
                yield links([rows[:cut]])
            held.append(rows[cut:])
        if held:
            yield links(held)

    return ordered.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``bits`` bits; a component is everything
    reachable over links, named by its smallest id. Texts that are null or have no word have fingerprint 0 and
    are linked like others. Repeated rows come back repeated. A row with a null id links nothing: it gets the component
    of the ids with the same fingerprint, null if there is none. Number the rows first (see ``text.numbered``) where
    such rows should link others. Other columns are ignored.
    """
    prints = store(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct-prints")
    components = connected_components(near_links(distinct, bits))
    named = store(
        distinct.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "named-prints",
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

"""Line deduplication over a whole corpus, returning keep bitmaps instead of text.

The hashes of all lines are range-partitioned and sorted by hash, document and position, so each task streams
over equal lines in order and sees their first occurrence first. The ranges also cut by document and position,
so a line that is everywhere is spread over many tasks; what a task can't decide alone about the first and last
line of its range is settled from one summary row per task and line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.llm.text import ASCII_SPACE, ascii_lower, small_batches
from cdmforge.session import store

FOUND = "kind int, hash long, hash2 int, doc_id long, position int, last_doc long, docs long"
#: Kinds of rows that a task returns: a repeated line; one whose document count is still open; the summary of a
#: line at an edge of the task's range, with its first occurrence there, its last document and document count.
REPEATED, OPEN, SUMMARY = 0, 1, 2


def _row_batch(kind: int, key: np.ndarray, places: np.ndarray, last_doc: int = 0, docs: int = 0) -> pa.RecordBatch:
    n = len(places)
    columns = [np.full(n, kind), *np.broadcast_to(key, (n, 2)).T, places[:, 0], places[:, 1], np.full(n, last_doc), np.full(n, docs)]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = ["kind", "hash", "hash2", "doc_id", "position", "last_doc", "docs"]
    return pa.record_batch([pa.array(np.asarray(c, np.int64)).cast(t) for c, t in zip(columns, types)], names)


class _Run:
    """Equal lines at an edge of a batch, followed until the next line begins."""

    def __init__(self, key: np.ndarray, first_of_task: bool):
        self.key, self.open, self.docs, self.last_doc = key, first_of_task, 0, None
        self.first: np.ndarray | None = None
        self.held: list[np.ndarray] = []

    def add(self, places: np.ndarray, min_docs: int) -> Iterator[pa.RecordBatch]:
        """Take more occurrences; hold them back only while the line is in too few documents."""
        if self.first is None:
            self.first = places[:1]
        self.docs += int((np.diff(places[:, 0]) != 0).sum()) + (places[0, 0] != self.last_doc)
        self.last_doc = int(places[-1, 0])
        self.held.append(places)
        if self.open or self.docs >= min_docs:
            yield from (_row_batch(OPEN if self.open else REPEATED, self.key, p) for p in self.held)
            self.held = []

    def end(self, last_of_task: bool) -> Iterator[pa.RecordBatch]:
        if self.open or last_of_task:
            yield from (_row_batch(OPEN, self.key, p) for p in self.held)
            yield _row_batch(SUMMARY, self.key, self.first, self.last_doc, self.docs)


def scan_sorted_lines(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Repeated lines among sorted rows of (hash, hash2, doc_id, position)."""
    run: _Run | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)])
        ends = np.r_[starts[1:], len(rows)]
        first = 0
        if run is not None and (run.key == rows[0, :2]).all():
            yield from run.add(rows[: ends[0], 2:], min_docs)
            first = 1
        if first == len(starts):
            continue
        if run is None:
            run = _Run(rows[0, :2], True)
            yield from run.add(rows[: ends[0], 2:], min_docs)
            first = 1
            if first == len(starts):
                continue
        yield from run.end(False)
        a, b = starts[first], starts[-1]
        if a < b:
            inner = rows[a:b]
            begins = starts[first:-1] - a
            new_doc = np.r_[True, (inner[1:, :3] != inner[:-1, :3]).any(1)]
            often = np.add.reduceat(new_doc.astype(np.int64), begins) >= min_docs
            kept = inner[np.repeat(often, np.diff(np.r_[begins, len(inner)]))]
            if len(kept):
                yield _row_batch(REPEATED, kept[:, :2], kept[:, 2:])
        run = _Run(rows[b, :2], False)
        yield from run.add(rows[b:, 2:], min_docs)
    if run is not None:
        yield from run.end(True)


def pack_drops(positions: list[int]) -> bytes:
    """Compressed keep bitmap: bit i is 0 if line i goes; lines beyond the last bit stay."""
    bits = np.ones(max(positions) + 1, np.uint8)
    bits[positions] = 0
    return zlib.compress(np.packbits(np.r_[bits, np.ones(-len(bits) % 8, np.uint8)]).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    lines = text.split("\n")
    return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])


def keep_bitmaps(
    docs: DataFrame,
    min_docs: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_dropped, keep`` for each document that loses lines.

    Lines are compared without white space at both ends and without the case of A-Z. Lines of at least
    ``min_chars`` characters that are found in at least ``min_docs`` documents go, all of them or, with
    ``keep_first``, all but the first occurrence by document id and position. Rows with the same id count as one
    document and share its bitmap, so number the rows first (see ``text.numbered``) where an id may have several texts.
    Rows with a null id have no say and lose nothing. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("position", "line")
    )
    lines = lines.select("doc_id", "position", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))).alias("line"))
    order = ["hash", "hash2", "doc_id", "position"]
    hashed = lines.where(F.length("line") >= min_chars).select(
        F.xxhash64("line").alias("hash"), F.hash("line").alias("hash2"), "doc_id", "position"
    )
    sorted_lines = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = store(sorted_lines.mapInArrow(lambda batches: scan_sorted_lines(batches, min_docs), FOUND), "repeated-lines")

    line = Window.partitionBy("hash", "hash2")
    before = F.lag("last_doc").over(line.orderBy("doc_id", "position"))
    summaries = found.where(F.col("kind") == SUMMARY).withColumn(
        "again", F.when(before == F.col("doc_id"), 1).otherwise(0)
    )
    often = summaries.groupBy("hash", "hash2").agg(F.sum(F.col("docs") - F.col("again")).alias("n")).where(F.col("n") >= min_docs)
    # Two rows per task at most.
    opened = found.where(F.col("kind") == OPEN).join(F.broadcast(often), ["hash", "hash2"], "left_semi")
    columns = ["hash", "hash2", "doc_id", "position"]
    gone = found.where(F.col("kind") == REPEATED).select(*columns).union(opened.select(*columns))
    if keep_first:
        firsts = gone.groupBy("hash", "hash2").agg(F.min(F.struct("doc_id", "position")).alias("at")).select("at.*")
        gone = gone.join(firsts, ["doc_id", "position"], "left_anti")

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        return pa.array([pack_drops(p) for p in positions.to_pylist()], pa.binary())

    marked = gone.groupBy("doc_id").agg(F.collect_set("position").alias("positions"))
    return marked.select("doc_id", F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("keep"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of every row, with the text's remaining lines; null counts as empty."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def apply(texts: pa.Array, bitmap: pa.Array) -> pa.Array:
        both = zip(texts.to_pylist(), bitmap.to_pylist())
        return pa.array([None if bits is None else kept_lines(text, bits) for text, bits in both], pa.string())

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The bitmaps grow with the corpus, so they are never broadcast: the plan is the same at every size.
    joined = rows.join(bitmaps.hint("merge"), "doc_id", "left")
    # Only texts that lose lines go through Python.
    changed = apply(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep"))
    return joined.select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.coalesce(changed, F.col("text")).alias("text"),
    )

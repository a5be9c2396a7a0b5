"""Byte-level BPE encoding and decoding of whole texts, long ones in pieces on several tasks.

A long text is read as overlapping chunks. In each overlap, pre-tokens are matched from several starting
points; where all these sequences stand at the same boundary, the sequence of the whole text stands there too, so
the chunks can be stitched at that point. The pieces between such points are encoded independently, and the
token ids of a text are its pieces' ids in order. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.text import small_batches

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = regex.compile(r"\s")
#: White space too long for the split pattern, which the tokenizer library matches by recursion.
LONG_SPACE = regex.compile(r"\p{White_Space}{20000,}")


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a token in base64 and its rank."""
    lines = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, the same as the library's ``encode_ordinary`` gives, also for very long white space.

    The pattern takes a run of white space as one pre-token, but for the last character if more text follows.
    """
    if len(text) < 20_000:
        return encoder.encode_ordinary(text)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoder.encode_ordinary(text[at : run.start()])
        ids += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def stitch_points(text: str, chunk: int, overlap: int = 64) -> list[int]:
    """Offsets at which a text may be cut without changing its pre-tokens, about ``chunk`` characters apart.

    From every position in the ``overlap`` characters before a chunk's edge, pre-tokens are matched on, always
    for the sequence that is furthest behind, until all sequences have met at or after the edge. White space at the end
    of a piece would be split differently without the character behind it, so no piece ends with it.
    """
    match, points, edge = regex.compile(SPLIT).match, [0], chunk
    while edge < len(text):
        heads = set(range(max(points[-1], edge - overlap), edge + 1))
        while len(heads) > 1:
            behind = min(heads)
            heads.remove(behind)
            heads.add(match(text, behind).end())
        at = heads.pop()
        while at < len(text) and SPACE.match(text, at - 1):
            at = match(text, at).end()
        if at < len(text):
            points.append(at)
        edge = at + chunk
    return points


def encode(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = 32_768
) -> DataFrame:
    """``doc_id, ids`` (array of token ids) of every row, without special tokens.

    Null and empty texts have no ids. Repeated rows come back repeated, null ids as null. Other columns are
    ignored. Texts of more than ``chunk`` characters are encoded in pieces.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ranks)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, value in zip(*(c.to_pylist() for c in batch.columns)):
                points = stitch_points(value, chunk)
                cuts = [value[a:b] for a, b in zip(points, [*points[1:], len(value)])]
                n = len(cuts)
                yield pa.record_batch(
                    [pa.array([row] * n, pa.int64()), pa.array([doc_id] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(cuts, pa.string())],
                    ["row", "doc_id", "piece", "text"],
                )

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                # Arrays of four-byte ids: lists of Python numbers would take nine times the memory.
                found = [np.array(encode_text(encoder, value.as_py()), np.int32) for value in part.column(part.num_columns - 1)]
                yield pa.record_batch(
                    [*part.columns[:-1], pa.array(found, pa.list_(pa.int32()))], [*part.schema.names[:-1], "ids"]
                )

    short = rows.where(F.length("text") <= chunk).mapInArrow(to_ids, "doc_id long, ids array<int>")
    long = rows.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cut = long.mapInArrow(pieces, "row long, doc_id long, piece int, text string").repartition("row", "piece")
    encoded = cut.mapInArrow(to_ids, "row long, doc_id long, piece int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    whole = encoded.groupBy("row", "doc_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))
    return short.unionByName(whole.select("doc_id", "ids"))


def decode(tokens: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes of each row's token ids, null for null ids."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        decode_one = encoding(shared.value).decode_bytes
        return pa.array([decode_one(row.as_py()) if row.is_valid else None for row in ids], pa.binary())

    return tokens.withColumn("decoded", to_bytes(F.col(ids_col)))

"""Secrets in texts: known forms by pattern, others by how little a compressor can make of them.

Passwords and keys are random, so they don't compress, while names and words repeat what surrounds them. Each string
near a word such as "key" or "password" is appended to its surroundings and compressed with a zstandard dictionary of
identifiers that many documents share. The bytes that it adds, per character, are its novelty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.text import small_batches

#: Known forms: kind, pattern, the group that holds the secret, and the fewest characters it has.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Runs are maximal either way, but most texts are full of shorter ones.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
NOVEL = "novel"
KINDS = (*(kind for kind, *_ in FORMS), NOVEL)

#: A string of at least 12 characters on the same line as, and soon after, a word that announces a secret.
SENSITIVE = re.compile(
    r"(?:pass|pwd|secret|token|key|auth|credential|private|bearer|signature)[^\n]{0,40}?(?<![A-Za-z0-9+/_=~-])([A-Za-z0-9+/_=~-]{12,})", re.I | re.A
)
#: Names of the kind that source code and logs are full of.
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{7,39}"

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))


def shared_identifiers(docs: DataFrame, min_docs: int = 5, size: int = 16_384, text_col: str = "text") -> list[str]:
    """The identifiers that most documents hold, ``size`` characters of them at most, the most frequent first.

    All texts are counted. An identifier in fewer than ``min_docs`` documents doesn't count as shared: it may be a
    secret itself. Ties go by the identifier.
    """
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(text_col, F.lit(IDENTIFIER), F.lit(0)))).alias("name"))
    counts = found.groupBy("name").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs)
    names, left = [], size
    # Each has at least 8 characters, so no more than these are needed.
    for row in counts.orderBy(F.desc("docs"), "name").limit(size // 8).collect():
        left -= len(row.name) + 1
        if left < 0:
            break
        names.append(row.name)
    return names


class Novelty:
    """Marginal compressed bytes of a string in its surroundings, per byte of it."""

    def __init__(self, identifiers: list[str], around: int = 500):
        self.around = around
        # Half of the names can be copied from the dictionary; some of the others show how names are spelt.
        primed = zstandard.ZstdCompressionDict(" ".join(identifiers[::2]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.spelling = " ".join(identifiers[1::2])[:around]
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        around = " ".join((self.spelling, text[max(0, start - self.around) : start], text[end : end + self.around], "")).encode()
        value = text[start:end].encode()
        return (len(self.compressor.compress(around + value)) - len(self.compressor.compress(around))) / len(value)


def spans_of(text: str, novelty: Novelty, threshold: float) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and novelty of each secret, by start and then in the order of ``KINDS``."""
    found = []
    for kind, pattern, group, least in FORMS:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((kind, *match.span(), novelty(text, *match.span(group))))
    known = [(start, end) for _, start, end, _ in found]
    for match in SENSITIVE.finditer(text):
        start, end = match.span(1)
        if not any(start < b and a < end for a, b in known) and (new := novelty(text, start, end)) >= threshold:
            found.append((NOVEL, start, end, new))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(
    docs: DataFrame, identifiers: list[str], threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, spans`` of every row: the secrets in its text.

    A span has its ``kind``, ``start`` and ``end`` in code points, end exclusive, and ``novelty``. Strings of a known
    form always count; spans of different forms may overlap. Other strings in sensitive places count from a novelty
    of ``threshold`` bytes per byte, if no known form covers any of them. Null and empty texts have no spans.
    Repeated rows come back repeated, null ids as null. Other columns are ignored.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        for batch in batches:
            spans = [spans_of(text.as_py() or "", novelty, threshold) for text in batch.column(1)]
            rows = [[dict(zip(("kind", "start", "end", "novelty"), span)) for span in some] for some in spans]
            yield pa.record_batch([batch.column(0), pa.array(rows, SPANS)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, novelty: double>>")

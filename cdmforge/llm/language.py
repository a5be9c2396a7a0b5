"""Language identification by nearest centroid over character n-grams.

A text is a TF-IDF vector of hashed two- and three-letter sequences, scaled to length one. Each language has
several centroids, found by clustering its sample, so that different kinds of text in one language don't blur
into one average. The nearest centroid by cosine names the language; a text far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.text import small_batches

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
#: Characters of text that are counted at a time.
BLOCK = 1 << 20
_letter, _other = regex.compile(r"\p{L}"), regex.compile(r"[^\p{L}\p{M}]+")


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased words of a text, a space at each word's ends."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(text), BLOCK):
        part = _other.sub(" ", f" {text[start : start + BLOCK + 2].lower()} ")
        codes = np.frombuffer(part.encode("utf-32-le"), "<u4").astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        for hashes in (pairs, triples):
            counts += np.bincount((hashes ^ hashes >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class CentroidModel:
    """IDF weights, centroids of length one with the language of each, and the cosine below which a text is far."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reject_below: float

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        counts = np.stack([ngram_counts(t) for t in texts]).astype(np.float32)
        return _scaled(np.log1p(counts) * self.idf)

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Nearest language and its cosine."""
        near = self.vectors(texts) @ self.centroids.T
        best = near.argmax(1)
        return [self.languages[i] for i in best], np.clip(near[np.arange(len(best)), best], 0, 1)


def fit(sample: Sequence[tuple[str, str]], clusters: int = 4, rounds: int = 10, reject_share: float = 0.001, seed: int = 7) -> CentroidModel:
    """Fit to (text, language) pairs. ``reject_share`` of the sample lies farther out than the rejection distance.

    Without any text that has a letter, the model knows no language and rejects every text.
    """
    sample = [(t, label) for t, label in sample if _letter.search(t)]
    if not sample:
        return CentroidModel(np.zeros(0, np.float32), np.zeros((0, 0), np.float32), [], 1.0)
    counts = np.stack([ngram_counts(t) for t, _ in sample]).astype(np.float32)
    idf = (np.log((1 + len(sample)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows, labels = _scaled(np.log1p(counts) * idf), np.array([label for _, label in sample])
    rng, centroids, languages = np.random.default_rng(seed), [], []
    for language in sorted(set(labels.tolist())):
        own = rows[labels == language]
        centres = own[rng.choice(len(own), min(clusters, len(own)), replace=False)]
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(1)
            centres = _scaled(np.stack([own[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
        centroids.append(centres)
        languages += [language] * len(centres)
    model = CentroidModel(idf, np.concatenate(centroids).astype(np.float32), languages, 0.0)
    model.reject_below = float(np.quantile((rows @ model.centroids.T).max(1), reject_share))
    return model


def identify(docs: DataFrame, model: CentroidModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every row, from its whole text.

    ``score`` is the cosine to the nearest centroid, 0 to 1; ``rejected`` says that it is farther than the model
    accepts, and callers decide what to do with such texts. A null text or one without a letter is ``und``
    with score 0 and rejected. Repeated rows come back repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts = part.column(1).to_pylist()
                known = [i for i, t in enumerate(texts) if t and _letter.search(t)]
                names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                if known and fitted.languages:
                    names[known], scores[known] = fitted.predict([texts[i] for i in known])
                far = (names == UNDETERMINED) | (scores < fitted.reject_below)
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(far)], ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")

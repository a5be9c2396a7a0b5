"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words become hashed embeddings: one for the word and two for its beginnings, which inflected and compounded forms
share. Filters of several widths run over the word sequence, the strongest response of each filter anywhere in
the text counts (max pooling), and a logistic layer gives the score. Thresholds are calibrated for each language,
which is told from the text's function words, and folded into the score, so 0.5 is the threshold everywhere.

A filter's response to words in a row is a sum of one term per word, so scoring looks these terms up in
tables computed once from the trained weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.text import small_batches

#: Frequent function words that tell languages apart.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht ein eine mit von zu den für auf sich",
    "en": "the of and to is that with for it was this are on by be",
    "es": "el los las y que por con una para del se su como más no",
    "fr": "le les des et est une dans pour pas que du qui sur au avec",
    "it": "il che di della per non sono gli nel è una con più anche si",
    "nl": "het een van dat niet zijn met voor op ook aan er wordt maar bij",
    "pt": "o que não uma os com para do da em mais como dos foi ao",
}
LANGUAGES = sorted(FUNCTION_WORDS)
WIDTHS = (1, 2, 3)
FILTERS, EMBEDDING, BUCKETS = 4, 8, 1 << 15
#: A filter of width k has k positions, so this many columns hold all positions' terms.
COLUMNS = sum(WIDTHS) * FILTERS
#: Padding after each text, so that no filter spans two texts.
PAD = max(WIDTHS)
_word = re.compile(r"\w+")


def word_buckets(word: str) -> tuple[int, int, int]:
    """Embedding rows of a word: of the word itself and of its first four and five letters. Row 0 is padding."""
    parts = (word, "^" + word[:4], "^" + word[:5])
    return tuple(1 + zlib.crc32(p.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) for p in parts)


class Vocabulary:
    """Numbers words as they come, with what is known of each; forgets everything when it is full."""

    def __init__(self, tables: np.ndarray | None = None, limit: int = 200_000):
        self.tables, self.limit = tables, limit
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.rows: list[tuple[int, int, int]] = [(0, 0, 0)]
        self.languages: list[int] = [0]
        self.terms = np.zeros((1, COLUMNS), np.float32)
        self.spoken = np.zeros(1, np.uint8)

    def read(self, text: str | None) -> list[int]:
        """Word numbers of a text; 0 is padding."""
        words, numbers = _word.findall((text or "").lower()), self.numbers
        for word in set(words).difference(numbers):
            numbers[word] = len(self.rows)
            self.rows.append(word_buckets(word))
            self.languages.append(_SPOKEN.get(word, 0))
        return [numbers[word] for word in words]

    def look_up(self) -> None:
        """Bring each word's filter terms and languages up to date with the words read."""
        known = len(self.terms)
        if known < len(self.rows):
            self.terms = np.concatenate([self.terms, self.tables[np.array(self.rows[known:])].sum(1)])
            self.spoken = np.concatenate([self.spoken, np.array(self.languages[known:], np.uint8)])


#: For each function word, a bit for each language that uses it.
_SPOKEN: dict[str, int] = {}
for _i, _language in enumerate(LANGUAGES):
    for _w in FUNCTION_WORDS[_language].split():
        _SPOKEN[_w] = _SPOKEN.get(_w, 0) | 1 << _i


def _joined(texts: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another with padding behind each, and where each begins."""
    sizes = np.array([len(t) + PAD for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    flat = np.zeros(int(sizes.sum()), np.int64)
    for start, text in zip(starts.tolist(), texts):
        flat[start : start + len(text)] = text
    return flat, starts


def _responses(terms: np.ndarray) -> np.ndarray:
    """Filter responses at each word, from each word's terms for every filter position."""
    out, column = [], 0
    for width in WIDTHS:
        total = terms[:, column : column + FILTERS].copy()
        for offset in range(1, width):
            block = terms[:, column + offset * FILTERS : column + (offset + 1) * FILTERS]
            total[:-offset] += block[offset:]
        out.append(total)
        column += width * FILTERS
    return np.concatenate(out, axis=1)


@dataclass
class ConvolutionModel:
    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    #: Logit of the threshold by language, and for texts in none of them.
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def vocabulary(self) -> Vocabulary:
        return Vocabulary((self.embedding @ self.filters).astype(np.float32))

    def logits(self, texts: Sequence[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, list[str]]:
        """Raw logits and each text's language ('' if it has no function word)."""
        if len(vocabulary.rows) > vocabulary.limit:
            vocabulary.clear()
        flat, starts = _joined([vocabulary.read(t) for t in texts])
        vocabulary.look_up()
        pooled = np.maximum(np.maximum.reduceat(_responses(vocabulary.terms[flat]), starts), 0)
        spoken = vocabulary.spoken[flat]
        words = np.flatnonzero(spoken)
        text_of, spoken = np.searchsorted(starts, words, "right") - 1, spoken[words]
        counts = np.stack([np.bincount(text_of[spoken >> i & 1 == 1], minlength=len(texts)) for i in range(len(LANGUAGES))], 1)
        names = [LANGUAGES[i] if n else "" for i, n in zip(counts.argmax(1), counts.max(1))]
        return pooled @ self.weights + self.bias, names

    def scores(self, texts: Sequence[str | None], vocabulary: Vocabulary) -> np.ndarray:
        # A few texts at a time: each of their words takes half a kilobyte here.
        parts = [self.logits(texts[i : i + 16], vocabulary) for i in range(0, len(texts), 16)]
        logits, names = np.concatenate([p[0] for p in parts]), [n for p in parts for n in p[1]]
        shifted = logits - [self.thresholds.get(n, self.threshold) for n in names]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def label_evidence(rows: np.ndarray, texts: Sequence[list[int]], labels: np.ndarray) -> np.ndarray:
    """For each embedding row, how surely its words point to label 1: the log ratio of the shares of texts that
    have them, less two standard errors; 0 where that is not positive."""
    found = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels):
        found[int(label)][np.unique(rows[text])] += 1
    clean, toxic = found[0] + 0.5, found[1] + 0.5
    ratio = np.log(toxic / ((labels == 1).sum() + 1)) - np.log(clean / ((labels == 0).sum() + 1))
    return np.clip(ratio - 2 * np.sqrt(1 / toxic + 1 / clean), 0, None)


def fit(sample: Sequence[tuple[str, int]], epochs: int = 6, batch: int = 32, rate: float = 0.02, seed: int = 11) -> ConvolutionModel:
    """Train on (text, label) pairs; every fifth text is kept for the thresholds."""
    rng = np.random.default_rng(seed)
    vocabulary = Vocabulary()
    texts, labels = [vocabulary.read(t) for t, _ in sample], np.array([label for _, label in sample], float)
    rows = np.array(vocabulary.rows)
    held = np.arange(len(sample)) % 5 == 4
    train = np.flatnonzero(~held)
    model = ConvolutionModel(
        rng.normal(0, 0.02, (BUCKETS, EMBEDDING)), rng.normal(0, 0.3, (EMBEDDING, COLUMNS)), rng.normal(0, 0.3, len(WIDTHS) * FILTERS)
    )
    # The first dimension starts from the words' own evidence, so that few texts are enough to learn from.
    model.embedding[:, 0] = label_evidence(rows, [texts[i] for i in train], labels[train])
    model.filters[0], model.weights = np.abs(model.filters[0]), np.abs(model.weights)
    model.embedding[0] = 0
    share = np.clip(labels[train].mean(), 0.01, 0.99)
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    squares = [np.full_like(model.embedding, 1e-3), np.full_like(model.filters, 1e-3), np.full_like(model.weights, 1e-3)]
    # Column of each filter's first position, and its width.
    firsts = np.concatenate([sum(WIDTHS[:i]) * FILTERS + np.arange(FILTERS) for i in range(len(WIDTHS))])
    widths = np.repeat(WIDTHS, FILTERS)
    for _ in range(epochs):
        order = rng.permutation(train)
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            flat, starts = _joined([texts[i] for i in chosen])
            vectors = model.embedding[rows[flat]].sum(1)
            responses = _responses(vectors @ model.filters)
            ends = np.r_[starts[1:], len(flat)]
            peaks = np.stack([a + responses[a:b].argmax(0) for a, b in zip(starts, ends)])
            top = responses[peaks, np.arange(responses.shape[1])]
            pooled = np.maximum(top, 0)
            error = importance[chosen] * (1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - labels[chosen]) / len(chosen)
            slope = error[:, None] * model.weights * (top > 0)
            to_filters, to_embedding = np.zeros_like(model.filters), {}
            words, gradients = [], []
            for offset in range(max(WIDTHS)):
                wide = np.flatnonzero(widths > offset)
                places = np.minimum(peaks[:, wide] + offset, len(flat) - 1)
                columns = firsts[wide] + offset * FILTERS
                for j, column in enumerate(columns):
                    to_filters[:, column] += slope[:, wide[j]] @ vectors[places[:, j]]
                words.append(flat[places].ravel())
                gradients.append((slope[:, wide, None] * model.filters[:, columns].T).reshape(-1, EMBEDDING))
            touched, where = np.unique(rows[np.concatenate(words)], return_inverse=True)
            change = np.zeros((len(touched), EMBEDDING))
            np.add.at(change, where.reshape(-1, 3), np.concatenate(gradients)[:, None, :])
            change[touched == 0] = 0
            squares[0][touched] += change**2
            model.embedding[touched] -= rate * change / np.sqrt(squares[0][touched])
            for parameter, gradient, square in ((model.filters, to_filters, squares[1]), (model.weights, pooled.T @ error, squares[2])):
                gradient = gradient + 1e-4 * parameter
                square += gradient**2
                parameter -= rate * gradient / np.sqrt(square)
            model.bias -= rate * error.sum()
    calibrate(model, [sample[i] for i in np.flatnonzero(held)])
    return model


def calibrate(model: ConvolutionModel, sample: Sequence[tuple[str, int]], enough: int = 20) -> None:
    """Set each language's threshold where the sample's two labels are told apart best.

    Languages with fewer than ``enough`` texts of either label share one threshold.
    """
    vocabulary = model.vocabulary()
    parts = [model.logits([t for t, _ in sample[i : i + 64]], vocabulary) for i in range(0, len(sample), 64)]
    if not parts:
        return
    logits, names = np.concatenate([p[0] for p in parts]), np.array([n for p in parts for n in p[1]])
    labels = np.array([label for _, label in sample])
    model.threshold = best_threshold(logits, labels)
    for name in set(names.tolist()) - {""}:
        own = names == name
        if min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= enough:
            model.thresholds[name] = best_threshold(logits[own], labels[own])


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that loses the smallest shares of both labels, a share of clean texts counting twice.

    If several gaps do, the widest one.
    """
    positive, negative = max((labels == 1).sum(), 1), max((labels == 0).sum(), 1)
    order = np.argsort(logits)
    ranked, hits = logits[order], labels[order]
    accuracy = 2 * np.cumsum(hits == 0)[:-1] / negative - np.cumsum(hits == 1)[:-1] / positive
    if len(ranked) < 2 or len(set(labels.tolist())) < 2:
        return 0.0
    gaps = np.where(accuracy >= accuracy.max() - 1e-9, np.diff(ranked), -1)
    i = int(gaps.argmax())
    return float((ranked[i] + ranked[i + 1]) / 2)


def score(docs: DataFrame, model: ConvolutionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, from its whole text: 0 to 1, at least 0.5 for texts judged toxic.

    Null and empty texts get the score of a text without words. Repeated rows come back repeated, null ids as
    null. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        vocabulary = fitted.vocabulary()
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                yield pa.record_batch(
                    [part.column(0), pa.array(fitted.scores(part.column(1).to_pylist(), vocabulary))], ["doc_id", "score"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ConvolutionModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not judged toxic, with all their columns.

    Each row is judged by its whole text alone, so rows without an id and repeated rows need no special care.
    Null and empty texts are judged as texts without words. Nothing is shuffled.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared, column = spark.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        vocabulary = fitted.vocabulary()
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                yield part.filter(pa.array(fitted.scores(part.column(column).to_pylist(), vocabulary) < 0.5))

    return docs.mapInArrow(run, docs.schema)

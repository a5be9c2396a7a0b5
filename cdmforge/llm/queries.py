"""The operators applied to the tables of a corpus folder.

Each function takes a session and a folder with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``
and returns one row per row of its table, with digests in place of texts. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm import alignment, exact, language, lines, mixing, neighbours, samples, secrets, simhash, tokens, toxicity, urls
from cdmforge.llm.text import crc_remainder, read

#: Texts of each label that a classifier is fitted to.
TOXICITY_SAMPLE, LANGUAGE_SAMPLE = 1500, 400

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ConvolutionModel:
    """Fitted to the labelled documents outside the held-out fifth."""
    labels = read(spark, folder, "labels").where(crc_remainder(F.col("doc_id"), 5) != 0)
    sample = samples.labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), TOXICITY_SAMPLE)
    return toxicity.fit(sample)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id", (crc_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source, as large as the corpus: ``doc_id, size, source_size, target, taken``."""
    mixed = mixing.mix(read(spark, folder, "documents"), weights=(1, 2, 3), repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them: ``doc_id, held_out, lang_pred, score``."""
    docs = read(spark, folder, "documents")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = language.fit(samples.labelled_sample(docs, labels, LANGUAGE_SAMPLE))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more have: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    docs = read(spark, folder, "documents")
    left = lines.drop_lines(docs, lines.keep_bitmaps(docs, min_docs=10, keep_first=False))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked: ``page_id, host, path, rule, verdict``."""
    return urls.judge(read(spark, folder, "pages"), urls.fit(urls.labelled_urls(spark)), BLOCKED, ALLOWED)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return encoded_digests(read(spark, folder, "documents"), tokenizer_dir)


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``; the rank file is in ``tokenizer_dir`` or TOKENIZER_DIR."""
    ranks = tokens.rank_file(folder=tokenizer_dir or os.environ["TOKENIZER_DIR"])
    decoded = tokens.decode(tokens.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact.deduplicate(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group: ``doc_id, fingerprint, component_id``."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth: ``query_id, rank, vec_id, score``."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens correspond in every document, with a digest of the groups."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = alignment.align(read(spark, folder, "documents"), alignment.ranks_of_json(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those of a known form, and the places of all."""
    docs = read(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.shared_identifiers(docs))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != secrets.NOVEL)
    counts = [of_kind(kind).alias(f"n_{kind}") for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written("spans").alias("spans"))

"""Bounded samples of labelled documents for fitting a classifier in the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 100_000, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, object]]:
    """Up to ``per_label`` texts for each value of ``labels`` (``doc_id, label``), as (text, label) pairs.

    The choice depends on the ids alone and is made before any text is read: the ids with the lowest hashes.
    A cut that about ``4 * per_label`` ids of a label pass comes first, so that no task ranks all ids of a frequent
    label. Null labels, and documents that are null, empty or longer than ``max_chars``, are left out.
    """
    labels = labels.where("label IS NOT NULL").select(F.col("doc_id").cast("long").alias("__id"), "label")
    counts = F.broadcast(labels.groupBy("label").agg(F.count("*").alias("__n")))  # one row per label
    place = F.xxhash64("__id") / F.lit(2.0**64) + 0.5
    passing = labels.join(counts, "label").where(place < 4 * per_label / F.col("__n")).drop("__n")
    by_label = Window.partitionBy("label").orderBy(F.xxhash64("__id"), "__id")
    chosen = passing.withColumn("__n", F.row_number().over(by_label)).where(F.col("__n") <= per_label)
    size = F.length(text_col)
    rows = (
        docs.where((size > 0) & (size <= max_chars))
        .join(F.broadcast(chosen), F.col(id_col).cast("long") == F.col("__id"))
        .select("__id", F.col(text_col).alias("text"), "label")
        .collect()
    )
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r["__id"], r.text))]

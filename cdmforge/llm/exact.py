"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per text ever seen. A new batch
of documents is reduced to digests, digests that the index holds are removed by a sort-merge anti-join
(the index side needs no shuffle), and the rest is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm.text import ascii_lower
from cdmforge.session import new_run_root, shuffle_partitions, store


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the document that stays.

    ``path`` is the folder of the index; an existing one is opened with the ``buckets`` it was made with.
    One writer at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and say for each of its rows which document of that text stays.

        Texts are equal when they are identical after lower-casing A-Z; null counts as empty. A text new to
        the index keeps the batch's largest id, a text already there keeps the indexed one. Rows with a null
        id are judged like others and are never the one that stays, unless the text has no other id (then
        ``keep_id`` is null). Rows that repeat an id and a text share one decision. Other columns are ignored.

        Returns ``doc_id, keep_id, group_size`` (rows of the batch with this text) ``, kept, digest``.
        """
        digest = F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256))
        rows = store(docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest")), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)
        # Stored, so that both sides of the last join are plain shuffles, which Spark splits when one text is hot.
        settled = store(groups.drop("keep_id").join(self.rows(), "digest"), "digest-groups")
        return rows.join(settled, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decisions for one batch on its own: ``DigestIndex.add`` into a new index."""
    spark = docs.sparkSession
    index = DigestIndex(spark, new_run_root(spark, "digest-index"), shuffle_partitions(spark))
    return index.add(docs, id_col, text_col)

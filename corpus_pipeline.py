"""A text corpus made ready for training, in stages that each read what the stage before wrote.

Run it with ``run(spark, folder)`` on a folder with the tables ``documents`` and ``labels``. The shared folder
that ``spark.checkpoint.dir`` names takes the tables between the stages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm import exact, mixing, queries, simhash, tokens, toxicity
from cdmforge.llm.text import ROW_KEY, numbered, read
from cdmforge.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts, numbered for the next stages.

    The classifier is fitted to the folder's labelled documents.
    """
    model = queries.toxicity_model(spark, docs, sf_dir)
    return toxicity.without_toxic(docs, model).withColumn(ROW_KEY, F.monotonically_increasing_id())


def one_of_each(rows: DataFrame, groups: DataFrame, stays: Column) -> DataFrame:
    """One row of each group. ``groups`` has the ``row`` number and ``group`` of every row; ``stays`` picks a ``row``."""
    ids = rows.select(F.col(ROW_KEY).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    # Both sides of the join by group are stored, so that Spark can split it when one group is hot.
    named = store(groups.join(ids, "row"), "groups")
    staying = store(named.groupBy("group").agg(stays.alias("stays")), "staying")
    copies = named.join(staying, "group").where("row <> stays").select(F.col("row").alias(ROW_KEY))
    return rows.join(copies, ROW_KEY, "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; one without an id only if no other has the text."""
    rows = numbered(docs)
    groups = exact.deduplicate(rows, id_col=ROW_KEY).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.coalesce(F.max_by("row", "doc_id"), F.max("row"))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; one without an id only if none has one."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, bits=3, id_col=ROW_KEY)
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return one_of_each(rows, groups, F.coalesce(F.min_by("row", "doc_id"), F.min("row"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: left out, once, or repeated up to three times."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), repeats=3)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row: its token ids and the bytes that they stand for."""
    ranks = tokens.rank_file()
    return tokens.decode(tokens.encode(docs, ranks), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one makes."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

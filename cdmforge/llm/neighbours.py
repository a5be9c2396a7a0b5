"""Approximate nearest neighbours by cosine, with an adaptive scan of the vectors' dimensions.

Vectors are scaled to length one, turned by a random rotation and dealt into lists by their nearest centroid. A
query probes its nearest lists. Within a list the rotated vectors are read in blocks of columns: after each block the
distance so far, scaled up to all dimensions, is an estimate whose error is known, and candidates that it places
farther off than the k-th best by more than that error are abandoned. What is left is scored exactly. The k-th best
is bounded from the start by a query's distances to those of a shared set of reference vectors that lie in the lists it
probes. A query that is left with too few candidates is searched again without a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.session import store

#: Columns read between two tests.
BLOCK = 16
#: How many standard errors a candidate must lie beyond the k-th best to be abandoned.
CONFIDENCE = 2.5
#: Vectors of one list that meet one task at a time; longer lists are dealt into parts of about this size.
PART_ROWS = 20_000
#: Reference vectors that bound each query's k-th best distance.
REFERENCES = 4096
#: Pairs of query and candidate that a task looks at together.
PAIRS = 2_000_000


@dataclass
class Lists:
    """The rotation; in rotated space, the centroids of the lists and some of the vectors for reference, with their lists."""

    rotation: np.ndarray
    centroids: np.ndarray
    references: np.ndarray
    reference_lists: np.ndarray

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (scaled @ self.rotation).astype(np.float32)

    def nearest(self, turned: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each row, nearest first."""
        near = turned @ self.centroids.T - (self.centroids**2).sum(1) / 2
        n = min(n, near.shape[1])
        some = np.argpartition(-near, n - 1, axis=1)[:, :n]
        return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)

    def bounds(self, turned: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """A squared distance within which each row has at least ``k`` vectors of its ``probed`` lists, itself included.

        Infinite for rows with fewer than ``k`` reference vectors in these lists.
        """
        if len(self.references) < k:
            return np.full(len(turned), np.inf)
        probes = np.zeros((len(turned), len(self.centroids)), bool)
        np.put_along_axis(probes, probed, True, axis=1)
        apart = 2 - 2 * turned @ self.references.T
        apart[~probes[:, self.reference_lists]] = np.inf
        return np.partition(apart, k - 1, axis=1)[:, k - 1]


def fit_lists(sample: np.ndarray, n_lists: int, rounds: int = 10, seed: int = 5) -> Lists:
    """K-means over a sample of vectors."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))
    lists = Lists(rotation, np.zeros((1, sample.shape[1]), np.float32), np.zeros((0, sample.shape[1]), np.float32), np.zeros(0, int))
    rows = lists.turned(np.unique(sample, axis=0))
    lists.references = rows[rng.permutation(len(rows))[:REFERENCES]]
    lists.centroids = rows[rng.choice(len(rows), min(n_lists, len(rows)), replace=False)]
    for _ in range(rounds):
        own = np.concatenate([lists.nearest(rows[i : i + 4096], 1)[:, 0] for i in range(0, len(rows), 4096)])
        sizes = np.bincount(own, minlength=len(lists.centroids))
        sums = np.zeros_like(lists.centroids, np.float64)
        np.add.at(sums, own, rows)
        lists.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], lists.centroids).astype(np.float32)
    lists.reference_lists = lists.nearest(lists.references, 1)[:, 0]
    return lists


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that may lie within each query's squared distance ``bounds``; all in rotated space."""
    width = rows.shape[1]

    def near(so_far: np.ndarray, bound: np.ndarray, end: int) -> np.ndarray:
        slack = 1 + CONFIDENCE * math.sqrt(2 / end) if end < width else 1
        return so_far <= bound * end / width * slack + 1e-5

    end = min(BLOCK, width)
    a, b = queries[:, :end], rows[:, :end]
    so_far = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    query, row = np.nonzero(near(so_far, bounds[:, None], end))
    so_far = so_far[query, row]
    while end < width and len(row):
        start, end = end, min(end + BLOCK, width)
        so_far += ((rows[row, start:end] - queries[query, start:end]) ** 2).sum(1)
        alive = near(so_far, bounds[query], end)
        query, row, so_far = query[alive], row[alive], so_far[alive]
    return query, row


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows that take part: not null, finite, not zero, of the most frequent length."""
    value = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(lengths.select("n")), F.size("vector") == F.col("n"), "left_semi")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    probe_share: float = 0.6,
    min_probes: int = 16,
    sample_rows: int = 50_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, a row's own id left out.

    Returns ``query_id, rank`` (from 1) ``, vec_id, score``: the cosine in double precision on the original vectors,
    ties to the smaller id. Null and zero vectors, those with null or non-finite components, those of another length
    than most, and rows with a null id take no part; rows that repeat an id and a vector count once. A query with
    fewer than ``k`` candidates gets them all. Other columns are ignored.

    The lists, about the square root of the number of vectors, are fitted to at most ``sample_rows`` of them;
    every vector is in a list. Each query probes ``probe_share`` of the lists and at least ``min_probes``.
    """
    spark = vectors.sparkSession
    rows = store(usable(vectors, id_col, vector_col), "vectors")
    asked = store(usable(queries, id_col, vector_col), "queries")
    # Of equal vectors only the smallest ids can be among the nearest of anything, one more than k with the query's own.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    # Equal queries are answered once.
    asked_once = store(asked.groupBy("vector").agg(F.min("vec_id").alias("asked_id")), "distinct-queries")

    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"]
    lists = fit_lists(np.stack(sample.to_numpy()), max(1, round(math.sqrt(total))))
    shared, n_lists = spark.sparkContext.broadcast(lists), len(lists.centroids)
    probes = min(n_lists, max(min_probes, round(probe_share * n_lists)))

    def place(n: int, bounded: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    turned = shared.value.turned(np.stack(batch["vector"]))
                    near = shared.value.nearest(turned, n)
                    batch["bound"] = shared.value.bounds(turned, near, k + 1) if bounded else 0.0
                    yield batch.loc[batch.index.repeat(near.shape[1])].assign(list=near.ravel())

        return run

    placed_row = "vec_id long, vector array<double>, bound double, list int"

    placed = store(candidates.mapInPandas(place(1, bounded=False), placed_row), "lists")
    parts = placed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per list
    part = F.pmod(F.hash("vec_id"), F.col("parts")).alias("part")
    index = placed.join(parts, "list").select("list", part, "vec_id", "vector")
    probing = asked_once.select(F.col("asked_id").alias("vec_id"), "vector").mapInPandas(place(probes, bounded=True), placed_row)
    probing = probing.join(parts, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "vector", "bound"
    )

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"asked_id": [], "vec_id": [], "score": []})]
        step = max(1, PAIRS // max(len(own), 1))
        for start in range(0, len(asking) if len(own) else 0, step):
            some = asking.iloc[start : start + step]
            rows, wanted = np.stack(own["vector"]), np.stack(some["vector"])
            query, row = adaptive_scan(shared.value.turned(wanted), shared.value.turned(rows), some["bound"].to_numpy())
            scores = (wanted[query] * rows[row]).sum(1)
            scores /= np.sqrt((wanted**2).sum(1))[query] * np.sqrt((rows**2).sum(1))[row]
            pairs = pd.DataFrame({"asked_id": some["vec_id"].to_numpy()[query], "vec_id": own["vec_id"].to_numpy()[row], "score": scores})
            pairs = pairs.sort_values(["asked_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(pairs.groupby("asked_id").head(k + 1))
        return pd.concat(found)

    best_first = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")

    def nearest(probing: DataFrame) -> DataFrame:
        near = index.groupBy("list", "part").cogroup(probing.groupBy("list", "part"))
        found = near.applyInPandas(search, "asked_id long, vec_id long, score double")
        return store(found.withColumn("rank", F.row_number().over(best_first("asked_id"))).where(F.col("rank") <= k + 1).drop("rank"), "nearest")

    found = nearest(probing)
    # The scan may have abandoned one of the vectors that a bound rests on.
    enough = found.groupBy("asked_id").count().where(F.col("count") > k)
    short = store(asked_once.join(enough, "asked_id", "left_anti").select(F.col("asked_id").alias("vec_id")), "short-queries")
    if not short.isEmpty():
        again = nearest(probing.join(short, "vec_id", "left_semi").withColumn("bound", F.lit(float("inf"))))
        found = found.join(short, F.col("asked_id") == short["vec_id"], "left_anti").unionByName(again)
    named = asked.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(asked_once, "vector").select("query_id", "asked_id")
    answers = named.join(found, "asked_id").where(F.col("vec_id") != F.col("query_id"))
    return answers.withColumn("rank", F.row_number().over(best_first("query_id"))).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

"""Mix documents from several sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, as often as the source has to repeat. A document's virtual
time is the number of its source's words up to the document's middle, divided by the source's target. Served in
the order of that time, all sources reach their targets together; the queue ends at the total budget.
Taking the middle instead of the end rounds each source to the nearest whole document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge.llm.text import ROW_KEY, numbered, word_count
from cdmforge.session import store

#: Slices of each source's shuffled queue, and slices of the virtual time. Running totals are taken within
#: slices and over the table of slices, so a source with most of the documents is not one task's work.
SLICES = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], repeats: int, share: float = 1.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` over and over. They divide ``share`` of all words
    by weight. A target stops at ``repeats`` times its source's size and the excess goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    budget, open_ = share * sum(sizes.values()), set(names)
    targets = dict.fromkeys(names, 0.0)
    while open_:
        unit = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > repeats * sizes[s]}
        for s in full or open_:
            targets[s] = float(repeats * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        budget -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return targets


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    repeats: int = 3,
    share: float = 1.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, size, source_size, target`` (of the document's source) ``, times, taken``; a document is
    taken whole, ``times`` times, at most ``repeats``. Documents without words are taken 0 times. A null source is
    a source like others. Repeated rows count and are taken separately, alike. The same rows give the same mix in
    any order. ``row_col`` names a column that comes back too; others are ignored. The sources, like the weights, are a list that the driver holds.
    """
    spark = docs.sparkSession
    id_, source = F.col(id_col).cast("long"), F.col(source_col).cast("string")
    # Documents without an id are shuffled by their texts.
    ticket = F.when(id_.isNull(), F.xxhash64(F.col(text_col), F.lit(seed))).otherwise(F.xxhash64(id_, F.lit(seed)))
    row = [row_col] if row_col else []
    sized = docs.select(id_.alias("doc_id"), source.alias("source"), word_count(F.col(text_col)).alias("size"), ticket.alias("ticket"), *row)
    sized = store(sized, "sizes")
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, repeats, share)
    table = spark.createDataFrame(
        [(i, s, int(sizes[s]), targets[s]) for i, s in enumerate(targets)],
        "source_no int, source string, source_size long, target double",
    )
    queued = (
        sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"]))
        .select("doc_id", "size", "source_no", "source_size", "target", "ticket", *row)
        .withColumn("slice", F.shiftrightunsigned("ticket", 52))
    )
    slices = queued.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source_no", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source_no", "slice").orderBy("ticket", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("ahead") + F.sum("size").over(within) - F.col("size") / 2
    served = store(queued.join(slices, ["source_no", "slice"]).withColumn("middle", middle), "queue")

    passes = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(repeats - 1))).otherwise(F.array().cast("array<int>"))
    time_of = lambda k: F.try_divide(F.col("middle") + k * F.col("source_size"), F.col("target"))
    copies = served.select("doc_id", "size", F.explode(passes).alias("pass"), "middle", "source_size", "target")
    copies = copies.select("doc_id", "pass", "size", time_of(F.col("pass")).alias("time")).where("time IS NOT NULL")
    cut = _budget_cut(copies, round(share * sum(sizes.values())))
    before = [
        F.when(F.struct(time_of(F.lit(k)).alias("time"), F.col("doc_id"), F.lit(k).alias("pass")) <= cut, 1).otherwise(0)
        for k in range(repeats)
    ]
    times = F.when((F.col("size") > 0) & (F.col("target") > 0), sum(before[1:], before[0])).otherwise(0)
    return served.withColumn("times", times).select(
        "doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"), *row
    )


def _budget_cut(copies: DataFrame, budget: int):
    """The last (time, doc_id, pass) within the budget, in the order of these three, as a struct column.

    Virtual times are dealt into ranges. The ranges' totals show in which one the budget ends, and only that one
    is sorted.
    """
    at = F.least(F.floor(F.col("time") * SLICES), F.lit(2 * SLICES)).cast("int")
    ranged = copies.withColumn("range", at)
    left, last = budget, -1
    for row in ranged.groupBy("range").agg(F.sum("size").alias("words")).orderBy("range").collect():
        last = row.range
        if row.words > left:
            break
        left -= row.words
    order = Window.partitionBy("range").orderBy("time", "doc_id", "pass").rowsBetween(Window.unboundedPreceding, 0)
    final = ranged.where(F.col("range") == last).withColumn("total", F.sum("size").over(order)).where(F.col("total") <= left)
    end = final.agg(F.max(F.struct("time", "doc_id", "pass"))).first()[0]
    # With nothing taken from the last range, the cut lies at its lower edge.
    time, doc_id, number = end or (max(last, 0) / SLICES, None, None)
    return F.struct(F.lit(time).cast("double").alias("time"), F.lit(doc_id).cast("long").alias("doc_id"), F.lit(number).cast("int").alias("pass"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as the mix takes it, with the columns of ``docs``.

    Rows without an id and rows that share one are taken like others. Row numbers (``ROW_KEY``) are left out, as they
    would repeat.
    """
    rows = numbered(docs)
    taken = mix(rows, row_col=ROW_KEY, **options).where("times > 0").select(ROW_KEY, F.col("times").alias("__times"))
    repeated = rows.join(taken, ROW_KEY).withColumn("__pass", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(*[rows[c] for c in docs.columns if c != ROW_KEY])

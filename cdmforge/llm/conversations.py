"""Repair of the structure of conversations at the lowest cost.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn. A generalised LR
parser reads the turns as they are: beside shifting a turn (keep), it may skip it (delete), shift it as another role
(rerole), or shift a turn that isn't there (insert). That gives many stacks at once. Stacks with the same top accept the
same rest, so only the one with the lowest cost, then the least audit, goes on.

No task needs a whole conversation: a piece of it is summed up by the cheapest way from every stack top to every
other. The pieces' summaries are chained, which fixes where each piece starts and ends, and then each piece is edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.text import ASCII_SPACE, small_batches, sorted_groups
from cdmforge.session import store

# The parser's table for   chat: nothing | pairs | s pairs    pairs: u a | pairs u a
# State 3 has read "u a" and state 6 "pairs u a"; both are replaced by "pairs" at once, so no stack ends there.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}, 7: {"u": 5}}
REDUCE = {3: 2, 6: 3}
PAIRS_AFTER = {0: 4, 1: 7}
#: A stack for each state that can be on top between two turns, and the tops of complete chats.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 4: (0, 4), 5: (0, 4, 5), 7: (0, 1, 7)}
COMPLETE = {0, 4, 7}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: What one top can do with the rest, any other can do with two more inserted turns, so dearer ones are given up.
BEHIND = 2 * INSERT
#: A turn is one number: its role's place here plus four times its fault.
ROLES = " sua"
FINE, CUT_OFF, BLANK, DUPLICATE = range(4)


def shifted(top: int, role: str) -> int | None:
    """The top after reading a role, or None if it can't come here."""
    if (state := SHIFT[top].get(role)) is None:
        return None
    stack = (*STACKS[top], state)
    while stack[-1] in REDUCE:
        stack = stack[: -REDUCE[stack[-1]]]
        stack = (*stack, PAIRS_AFTER[stack[-1]])
    return stack[-1]


def inserts(top: int) -> dict[int, tuple[int, str]]:
    """Cheapest cost and audit of reaching each top by inserted turns alone."""
    best, fresh = {top: (0, "")}, [top]
    while fresh:
        cost, audit = best[at := fresh.pop()]
        for role in "ua":
            after, way = shifted(at, role), (cost + INSERT, audit + "I")
            if after is not None and way < best.get(after, (np.inf,)):
                best[after] = way
                fresh.append(after)
    return best


@lru_cache(maxsize=None)
def moves(top: int, turn: int) -> dict[int, tuple[int, str]]:
    """Cheapest cost and audit of reading one turn, after any inserts, by the top it leads to."""
    fault, role = divmod(turn, 4)
    best: dict[int, tuple[int, str]] = {}
    for at, (cost, audit) in inserts(top).items():
        ways = [(at, cost + DELETE, "D")]
        if fault in (FINE, CUT_OFF):
            extra = cost + TRUNCATED * (fault == CUT_OFF)
            ways += [(shifted(at, ROLES[role]), extra + KEEP, "K"), *((shifted(at, r), extra + REROLE, "R") for r in "ua")]
        for after, total, edit in ways:
            if after is not None:
                best[after] = min(best.get(after, (np.inf,)), (total, audit + edit))
    return best


# A front holds, for each live top, the cost above the cheapest and the rank of its audit among the live ones. Audits
# of different tops have read the same turns and end with the last, so none begins another: what follows can't change
# their order. Few fronts exist, so each step is worked out once per front and turn.
Front = tuple[tuple[int, int, int], ...]


def _ahead(front: Front, ways) -> tuple[Front, int, dict[int, int]]:
    """The next front, the cost of its cheapest top, and the top that each of its tops came from.

    ``ways(top)`` gives the cost and order of the ways from a top to others.
    """
    best: dict[int, tuple] = {}
    for top, cost, rank in front:
        for after, (more, order) in ways(top).items():
            best[after] = min(best.get(after, (np.inf,)), (cost + more, rank, order, top))
    low = min(way[0] for way in best.values())
    ranked = sorted((top for top in best if best[top][0] - low <= BEHIND), key=lambda top: best[top][1:3])
    return tuple((top, best[top][0] - low, i) for i, top in enumerate(ranked)), low, {top: way[3] for top, way in best.items()}


@lru_cache(maxsize=None)
def step(front: Front, turn: int) -> tuple[Front, int, dict[int, int]]:
    return _ahead(front, lambda top: moves(top, turn))


def summary(turns: bytes) -> list[list[int]]:
    """The cheapest ways through some turns: rows of first top, last top, cost and rank among those from that top."""
    ways = []
    for first in STACKS:
        front, cost = ((first, 0, 0),), 0
        for turn in turns:
            front, more, _ = step(front, turn)
            cost += more
        ways += [[first, last, cost + above, rank] for last, above, rank in front]
    return ways


def edits(turns: bytes, first: int, last: int) -> list[str]:
    """The edits of each turn on the cheapest way from one top to another.

    ``K`` and ``D`` keep and delete; ``U`` and ``A`` make the turn the user's or the assistant's; ``u`` and ``a`` insert
    such a turn.
    """
    front, back = ((first, 0, 0),), []
    for turn in turns:
        front, _, came_from = step(front, turn)
        back.append(came_from)
    tops = [last]
    for came_from in reversed(back):
        tops.append(came_from[tops[-1]])
    tops.reverse()
    return [_named(top, moves(top, turn)[after][1]) for top, after, turn in zip(tops, tops[1:], turns)]


@lru_cache(maxsize=None)
def _named(top: int, audit: str) -> str:
    """An audit with the roles of inserted and reroled turns; at each top only one of the two roles can come."""
    out = ""
    for edit in audit:
        role = "u" if "u" in SHIFT[top] else "a"
        out += {"I": role, "R": role.upper()}.get(edit, edit)
        top = shifted(top, role) if edit in "IR" else top  # a kept or deleted turn ends the audit
    return out


class Chain:
    """The summaries of a conversation's pieces, put together in order."""

    def __init__(self):
        self.front, self.cost, self.back = ((0, 0, 0),), 0, []

    def add(self, ways: list[list[int]]) -> None:
        by_first = {first: {w[1]: (w[2], w[3]) for w in some} for first, some in groupby(ways, lambda w: w[0])}
        self.front, more, came_from = _ahead(self.front, by_first.__getitem__)
        self.cost += more
        self.back.append(came_from)

    def end(self) -> tuple[int, list[int], str]:
        """The lowest cost of a complete chat, the tops between the pieces, and the turns inserted at the end."""
        done = [(above + more, rank, audit, top) for top, above, rank in self.front for to, (more, audit) in inserts(top).items() if to in COMPLETE]
        above, _, audit, top = min(done)
        tops = [top]
        for came_from in reversed(self.back):
            tops.append(came_from[tops[-1]])
        return self.cost + above, tops[::-1], _named(top, audit)


# -- the same over a table of turns -----------------------------------------------------------------

PIECES = "conv_id long, place long, places array<long>, turns binary, span array<long>, faults array<long>, ways array<array<int>>"
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}


def in_order(turns: DataFrame) -> DataFrame:
    """All turns in one order, conversation by conversation, stored with their ``place`` in it."""
    numbers, texts = ([F.col(c).cast(kind) for c in names] for kind, names in (("long", ("conv_id", "turn")), ("string", ("role", "text"))))
    rows = turns.select(*numbers, *(F.coalesce(c, F.lit("")).alias(n) for c, n in zip(texts, ("role", "text"))))
    order = ["conv_id", "turn", "role", "text"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return store(placed, "turns")


def coded(ordered: DataFrame) -> DataFrame:
    """``conv_id, place, turn, code`` of every turn: its role and its first fault as one number."""
    trimmed = F.btrim("text", F.lit(ASCII_SPACE))
    role = F.array_position(F.array(*map(F.lit, ROLES[1:])), F.left("role", F.lit(1)))
    rows = ordered.select(
        *("conv_id", "place", "turn", role.alias("role"), (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(*".!?").alias("ended")),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
    )
    firsts = rows.where("NOT blank").groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("ended"), FINE).otherwise(CUT_OFF)
    return rows.join(firsts, "place", "left").select("conv_id", "place", "turn", (fault * 4 + F.col("role")).cast("int").alias("code"))


def illegal_pairs(codes: bytes) -> int:
    roles = [ROLES[code % 4] for code in codes]
    return sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))


def pieces(codes: DataFrame) -> DataFrame:
    """Each conversation's turns in pieces of at most one batch, with the summary of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (conv_id,), turns in sorted_groups(iter([batch]), 1):
                _, places, numbers, found = zip(*turns)
                known, found = [n for n in numbers if n is not None], bytes(found)
                span = [known[0], known[-1], len(set(known))] if known else None
                faults = [sum(code // 4 == fault for code in found) for fault in (BLANK, DUPLICATE, CUT_OFF)]
                rows.append((conv_id, places[0], places, found, span, [*faults, illegal_pairs(found)], summary(found)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema)], names)

    names = [column.split()[0] for column in PIECES.split(", ")]
    longs = pa.list_(pa.int64())
    schema = [pa.int64(), pa.int64(), longs, pa.binary(), longs, longs, pa.list_(pa.list_(pa.int32()))]
    return store(codes.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(run, PIECES), "pieces")


def chained(cut: DataFrame) -> DataFrame:
    """For each piece the tops it starts and ends with, and on a conversation's last one its report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id,), some in sorted_groups(batches, 1):
            chain, places, faults, last, turns, span = Chain(), [], np.zeros(4, np.int64), b"", 0, []
            for _, place, ends, own_span, own_faults, ways in some:
                chain.add(ways)
                places.append(place)
                faults += own_faults
                faults[3] += illegal_pairs(last + ends[:1])
                last = ends[-1:]
                if own_span:
                    turns += own_span[2] - (bool(span) and span[-1] == own_span[0])
                    span += own_span[:2]
                    span = [span[0], span[-1]]
            cost, tops, after = chain.end()
            gaps = span[1] - span[0] + 1 - turns if span else 0
            n = len(places)
            report = dict(zip(REPORT, [gaps, *faults.tolist(), cost]))
            yield pa.RecordBatch.from_pydict(
                {
                    "place": pa.array(places, pa.int64()),
                    "first": pa.array(tops[:-1], pa.int32()),
                    "last": pa.array(tops[1:], pa.int32()),
                    "after": pa.array([""] * (n - 1) + [after], pa.string()),
                    "report": pa.array([None] * (n - 1) + [report], pa.struct([(name, pa.int64()) for name in REPORT])),
                }
            )

    ends = F.concat(F.substring("turns", 1, 1), F.substring("turns", -1, 1))
    rows = cut.select("conv_id", "place", ends, "span", "faults", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    report = ", ".join(f"{name}: long" for name in REPORT)
    return rows.mapInArrow(run, f"place long, first int, last int, after string, report struct<{report}>")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on each conversation, and its turns after the repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by number, nulls first, then
    by role and text. A null role or text counts as empty, and turns without a ``conv_id`` are one conversation. Roles
    count by their first letter: ``s``, ``u`` or ``a``.

    The first table has a row per conversation: ``conv_id``; ``gaps``, the numbers missing between the first and the
    last turn; the turns that are ``blank``, else repeat an earlier one (``duplicate``), else don't end with a full
    stop, question or exclamation mark (``truncated``); ``illegal``, the neighbours whose roles can't follow each
    other; the ``cost`` of the repair; and its ``audit``, the edits in order: Keep, Rerole, Delete and Insert. Blank and duplicate turns
    are always deleted, truncated ones cost more to keep. Of equally cheap repairs the one with the least audit counts.

    The second has ``conv_id, place, part, role, text``, in order of ``place`` and ``part``.
    """
    small_batches(turns.sparkSession)
    ordered = in_order(turns)
    cut = pieces(coded(ordered))

    @F.arrow_udf("array<string>")
    def edits_of(found: pa.Array, first: pa.Array, last: pa.Array, after: pa.Array) -> pa.Array:
        ways = [edits(*piece) for piece in zip(*(c.to_pylist() for c in (found, first, last)))]
        return pa.array([[*way[:-1], way[-1] + more] for way, more in zip(ways, after.to_pylist())], pa.list_(pa.string()))

    edited = store(cut.join(chained(cut), "place").select("conv_id", "place", "places", "report", edits_of("turns", "first", "last", "after").alias("edits")), "edits")
    audit = F.translate(F.array_join("edits", ""), "uaUA", "IIRR")
    in_turn = F.array_sort(F.collect_list(F.struct("place", audit.alias("audit"))))
    whole = F.array_join(F.transform(in_turn, lambda piece: piece["audit"]), "")
    report = edited.groupBy("conv_id").agg(F.max("report").alias("report"), whole.alias("audit")).select("conv_id", "report.*", "audit")

    by_turn = edited.select(F.explode(F.arrays_zip("places", "edits")).alias("e")).select(F.col("e.places").alias("place"), F.col("e.edits").alias("edits"))
    parts = ordered.join(by_turn.where("edits <> 'D'"), "place").select("*", F.posexplode(F.split("edits", "")).alias("part", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return report, parts.where("edit <> 'D' AND edit <> ''").select("conv_id", "place", "part", role.alias("role"), text.alias("text"))

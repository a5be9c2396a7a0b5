"""Repair of conversations against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cdmforge.llm import conversations as chats

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # 0 and 3 are complete
TURNS = "conv_id long, turn long, role string, text string, place string"


def every_repair(turns):
    """Least cost and audit of all ways to edit some (role, fault), with no way given up but hopeless ones."""

    def with_inserts(ways):
        for _ in range(4):
            yield from ways
            ways = [(c + 5, audit + "I", AFTER[at, r]) for c, audit, at in ways for r in "ua" if (at, r) in AFTER]

    ways = [(0, "", 0)]
    for role, fault in turns:
        new = []
        for cost, audit, at in with_inserts(ways):
            new.append((cost + 2, audit + "D", at))
            if fault in (chats.FINE, chats.CUT_OFF):
                extra = cost + 5 * (fault == chats.CUT_OFF)
                new += [(extra + (edit == "R"), audit + edit, AFTER[at, r]) for edit, r in (("K", role), ("R", "u"), ("R", "a")) if (at, r) in AFTER]
        least = min(new)[0]
        ways = [way for way in new if way[0] <= least + 12]
    return min(way for way in with_inserts(ways) if way[2] in (0, 3))[:2]


def test_pieces_give_the_cheapest_repair():
    rng = random.Random(2)
    for _ in range(400):
        turns = [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 6))]
        codes = bytes(fault * 4 + max(0, chats.ROLES.find(role)) for role, fault in turns)
        cuts = [0, *sorted(rng.sample(range(1, len(codes)), rng.randrange(len(codes)))), len(codes)]
        pieces = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        chain = chats.Chain()
        for piece in pieces:
            chain.add(chats.summary(piece))
        cost, tops, after = chain.end()
        edits = [e for piece, first, last in zip(pieces, tops, tops[1:]) for e in chats.edits(piece, first, last)]
        audit = ("".join(edits) + after).translate(str.maketrans("uaUA", "IIRR"))
        assert (cost, audit) == every_repair(turns)


def repaired(spark, rows):
    report, turns = chats.repair(spark.createDataFrame(rows, TURNS).repartition(3))
    lines = [(r.conv_id, r.role, r.text) for r in turns.orderBy("conv_id", "place", "part").collect()]
    return {r.conv_id: tuple(r[1:]) for r in report.collect()}, lines


def test_written_out_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Hi!", ""),
        (2, 3, "user", "Hello?", ""), (2, 3, "user", "Hello?", ""), (2, 5, "user", "Fine.", ""), (2, None, "user", "  ", ""),
        (3, 0, "user", "Alone.", ""),
        (None, 0, None, None, ""), (None, 1, "tool", "Cut o", ""),
    ]
    report, lines = repaired(spark, [tuple(r) for r in rows])
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 0, 3, 5, "DKDR"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 1, 0, 1, 1, 4, "DD"),
    }
    assert lines == [
        (1, "system", "Be kind."), (1, "user", "Hello?"), (1, "assistant", "Hi!"), (2, "user", "Hello?"), (2, "assistant", "Fine."),
    ]


@pytest.mark.parametrize("rows_at_once", ["7", "1000"])
def test_one_long_conversation_is_repaired_in_pieces(spark, rows_at_once):
    rng = random.Random(5)
    said = [(rng.choice(["user", "user", "assistant", "assistant", "system"]), rng.choice(["Yes.", "No", "", f"{i}.", f"{i}!", f"{i}?"])) for i in range(600)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    report, lines = repaired(spark, [(7, i, role, text, "") for i, (role, text) in enumerate(said)])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    seen, codes = set(), []
    for role, text in said:
        fault = chats.BLANK if not text else chats.DUPLICATE if (role, text) in seen else chats.FINE if text[-1] in ".!?" else chats.CUT_OFF
        seen.add((role, text))
        codes.append(fault * 4 + chats.ROLES.find(role[0]))
    chain = chats.Chain()
    chain.add(chats.summary(bytes(codes)))
    cost, (first, last), after = chain.end()
    audit = "".join(chats.edits(bytes(codes), first, last)) + after
    assert report[7][5:] == (cost, audit.translate(str.maketrans("uaUA", "IIRR")))
    assert [role for _, role, _ in lines][-2:] == ["user", "assistant"]
    assert len(lines) == sum(edit != "D" for edit in audit)


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, [])

"""Column rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cdmforge.functions.columns import (
    code_label,
    code_text,
    composite_key,
    condition_type,
    era,
    era_pick,
    guarded_end_time,
    person_id_from_participant,
    stay_label,
    stop_reason,
    whole_number,
)


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_whole_number_accepts_only_digits(spark):
    ids = ["123", " 42 ", "077", "12.5", "$", "3e2", "-1", "E123", "1 2", "", None, "99999999999999999999"]
    got = _one(spark, "s string", [(i,) for i in ids], whole_number("s"))
    assert got == [123, 42, 77, None, None, None, None, None, None, None, None, None]


def test_person_id_drops_prefix_and_trailing_spaces(spark):
    got = _one(spark, "p string", [("P0000012345",), ("P0000000007 ",), (None,)], person_id_from_participant("p"))
    assert got == [12345, 7, None]


def test_code_text_narrows_wide_integers(spark):
    got = _one(spark, "c int", [(1,), (9,), (10,), (13,), (-1,), (None,)], code_text("c"))
    assert got == ["1", "9", "*", "*", "*", None]


def test_code_label_is_null_when_a_part_is_null(spark):
    rows = [("A01", 'Typhoid "fever"'), (None, "x"), ("B02", None), ("C", "y" * 80)]
    got = _one(spark, "c string, n string", rows, code_label("c", "n"))
    assert got[0] == 'A01:Typhoid "fever"'
    assert got[1] is None and got[2] is None
    assert got[3] == ("C:" + "y" * 80)[:50]


def test_composite_key_treats_null_as_empty_and_cuts(spark):
    rows = [("1 MAIN ST ", None, "Town", "CA"), (None, None, None, None), ("x" * 60, "y", "z", "w")]
    got = _one(spark, "a string, b string, c string, d string", rows, composite_key(["a", "b", "c", "d"]))
    assert got == ["1 MAIN ST TownCA", "", "x" * 50]


def test_era_choice_at_the_cutover(spark):
    rows = [(dt.datetime(2015, 9, 30, 23, 59),), (dt.datetime(2015, 10, 1),), (None,)]
    df = spark.createDataFrame(rows, "d timestamp_ntz").withColumn("i10", F.lit("A")).withColumn("i9", F.lit("B"))
    got = df.select(era("d", null_era="ICD9"), era_pick("d", "i10", "i9")).collect()
    assert [tuple(r) for r in got] == [("ICD9", "B"), ("ICD10", "A"), ("ICD9", "B")]


def test_guarded_end_time(spark):
    s = dt.datetime(2019, 1, 1, 12)
    before, after = dt.datetime(2019, 1, 1, 11), dt.datetime(2019, 1, 2)
    rows = [(s, after, None), (s, before, after), (s, before, before), (s, s, None), (None, after, after)]
    got = _one(spark, "s timestamp_ntz, e1 timestamp_ntz, e2 timestamp_ntz", rows, guarded_end_time("s", ["e1", "e2"]))
    assert got == [after, after, None, s, None]


def test_stay_label_rules(spark):
    rows = [
        ("ICU", "Surgery", "R1", "B1", "Cardio"),
        ("ICU", None, "R1", "B1", "Cardio"),
        ("ICU", None, "R1", None, "Cardio"),
        ("ICU", None, None, "B1", "Cardio"),
        ("W" * 45, "Procedure", None, None, None),
    ]
    schema = "d string, p string, r string, b string, s string"
    got = _one(spark, schema, rows, stay_label("d", "p", "r", "b", "s"))
    assert got == ["ICU_Surgery", "ICU_R1_B1_Cardio", None, "ICU", ("W" * 45 + "_Procedure")[:50]]


def test_condition_type_and_stop_reason(spark):
    rows = [("Y", 20), ("y", 1), (None, None), ("N", 20)]
    got = spark.createDataFrame(rows, "f string, d int").select(condition_type("f"), stop_reason("d")).collect()
    assert [tuple(r) for r in got] == [
        (44786627, "Expired"),
        (44786629, "Discharged"),
        (44786629, "Discharged"),
        (44786629, "Expired"),
    ]

"""Plan shape of the loads: no Cartesian product, nested-loop join or Python UDF; filters reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.plans import diagnoses, jobs, person, visit_detail
from cdmforge.plans.analyses import approx_patients_per_concept, condition_table
from cdmforge.sources.extract import Extract

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, small):
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-plans")
    provider = jobs.run_provider(ex, wh)
    return ex, wh, provider


@pytest.mark.parametrize("spec", list(diagnoses.MODULES.values()), ids=lambda s: s.module)
def test_diagnosis_plans_have_no_nested_loops_or_python(loaded, spec):
    ex, _, provider = loaded
    staged = diagnoses.stage_rows(ex, spec)
    rows = diagnoses.load_rows(ex, staged, provider, spec)
    for df in (staged, rows):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_person_and_visit_detail_plans(loaded):
    ex, _, provider = loaded
    rows = person.person_rows(ex["patient"], ex["cohort"], ex["code_map"], provider)
    staged = visit_detail.stage_rows(ex)
    for df in (rows, staged):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_vocabulary_lookups_are_broadcast_even_without_automatic_broadcasts(spark, loaded):
    ex, _, provider = loaded
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = Extract(spark, ex.root)
        staged = diagnoses.stage_rows(fresh, diagnoses.CONDITION_SNOMED_AMB)
        plan = _plan(diagnoses.load_rows(fresh, staged, provider, diagnoses.CONDITION_SNOMED_AMB))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Cohort, crosswalk, SNOMED standards, both ICD sources and the provider ids are broadcast; the
    # diagnosis rows meet their encounter by shuffle, as they would at any size.
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" in plan


def test_diagnosis_scan_is_pruned(loaded):
    ex, _, _ = loaded
    plan = _plan(diagnoses.stage_rows(ex, diagnoses.CONDITION_ICD_AMB))
    scan = [line for line in plan.splitlines() if "encounter_dx" in line and "FileScan" in line]
    assert scan, plan
    # Ambulatory conditions take the date and patient from the encounter: three columns are read.
    assert "ReadSchema: struct<pat_enc_csn_id:bigint,dx_id:bigint,primary_dx_yn:string>" in scan[0]
    assert "PushedFilters: [IsNotNull(pat_enc_csn_id), IsNotNull(dx_id)]" in scan[0]


def test_broadcast_only_within_the_limit(spark):
    small = spark.range(10)
    large = spark.range(50)
    assert "broadcast" in _plan(spark.range(100).join(broadcast_if_small(small, 10), "id")).lower()
    joined = spark.range(100).join(broadcast_if_small(large, 10), "id")
    assert joined._jdf.queryExecution().analyzed().toString().count("broadcast") == 0


def test_approximate_persons_are_within_five_percent(spark, small):
    exact = condition_table(spark, small, "test-exact").groupBy("condition_concept_id").agg(
        F.countDistinct("person_id").alias("exact"), F.count(F.lit(1)).alias("exact_rows")
    )
    approx = approx_patients_per_concept(spark, small)
    joined = approx.join(exact, "condition_concept_id", "full").collect()
    assert joined
    for r in joined:
        assert r["rows"] == r["exact_rows"]
        assert abs(r["persons"] - r["exact"]) <= max(1, 0.05 * r["exact"])


def test_broadcast_checks_bytes_as_well_as_rows(spark):
    wide = spark.range(20).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert "broadcast" in _plan(spark.range(100).join(broadcast_if_small(wide, 100, 100_000), "id")).lower()
    joined = spark.range(100).join(broadcast_if_small(wide, 100, 10_000), "id")
    assert joined._jdf.queryExecution().analyzed().toString().count("broadcast") == 0


def test_modules_shuffle_nothing_that_the_shared_join_has_brought_together(spark, loaded):
    ex, _, _ = loaded
    joined = ex.stored("shared-join", lambda: diagnoses.diagnosis_encounters(ex))
    for spec in diagnoses.MODULES.values():
        staged = diagnoses.stage_rows(ex, spec, joined=joined)
        assert not [line for line in _plan(staged).splitlines() if "Exchange hashpartitioning" in line and "pat_enc_csn_id" in line]
        alone = diagnoses.stage_rows(ex, spec)
        assert staged.count() == alone.count() and staged.exceptAll(alone).isEmpty()


def test_hospital_diagnoses_meet_the_cohort_once(spark, loaded):
    ex, _, _ = loaded
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(diagnoses.stage_rows(ex, diagnoses.CONDITION_ICD_HSP))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2  # the cohort and the crosswalk


def test_a_large_cohort_is_not_broadcast(spark):
    # A million patients would take hundreds of MB of the driver's memory in each of the jobs that run side by side.
    patients = spark.range(1_000_000).select(F.concat(F.lit("Z"), "id").alias("pat_id"))
    assert "ResolvedHint" not in broadcast_if_small(patients)._jdf.queryExecution().analyzed().toString()


def test_a_hospital_diagnosis_may_name_another_patient_than_its_encounter(spark, loaded):
    ex, _, _ = loaded
    other = ex["cohort"].agg(F.min("pat_id")).first()[0]
    moved = F.when(F.col("line") % 3 == 0, F.lit(other)).when(F.col("line") % 3 == 1, F.col("pat_id")).otherwise(F.lit("nobody"))
    mixed = ex.with_tables(encounter_dx=ex["encounter_dx"].withColumn("pat_id", moved))
    joined = mixed.stored("mixed-patients", lambda: diagnoses.diagnosis_encounters(mixed))
    staged = diagnoses.stage_rows(mixed, diagnoses.CONDITION_ICD_HSP, joined=joined)
    alone = diagnoses.stage_rows(mixed, diagnoses.CONDITION_ICD_HSP)
    assert not staged.where(F.col("pat_id") == other).isEmpty()
    assert staged.count() == alone.count() and staged.exceptAll(alone).isEmpty()


def test_facts_are_made_distinct_without_their_source_texts(loaded):
    ex, _, provider = loaded
    for spec in diagnoses.MODULES.values():
        rows = diagnoses.load_rows(ex, diagnoses.stage_rows(ex, spec), provider, spec)
        final = next(line for line in _plan(rows).splitlines() if "Exchange hashpartitioning" in line)
        assert "label_id" in final and "source_value" not in final


def test_more_diagnoses_are_dealt_to_more_tasks(loaded, monkeypatch):
    # Tasks would otherwise sort ever larger partitions, since the session's number of them stays the same.
    ex, _, _ = loaded
    monkeypatch.setattr(diagnoses, "ROWS_PER_TASK", 100)
    tasks = -(-ex["encounter_dx"].count() // 100)
    assert tasks > 8
    for rows in (diagnoses.diagnosis_encounters(ex), diagnoses.stage_rows(ex, diagnoses.CONDITION_ICD_HSP)):
        assert f", {tasks})" in next(line for line in _plan(rows).splitlines() if "Exchange hashpartitioning(pat_enc_csn_id" in line)


def test_large_loads_look_for_repeated_facts_only_after_dealing_visits_to_tasks(loaded, monkeypatch):
    # Before the shuffle, a task would keep every fact of the files that it reads in memory.
    ex, _, provider = loaded
    for spec in (diagnoses.CONDITION_ICD_HSP, diagnoses.OBSERVATION_AMB):
        staged = diagnoses.stage_rows(ex, spec).localCheckpoint()
        expected = diagnoses.load_rows(ex, staged, provider, spec)
        monkeypatch.setattr(diagnoses, "ROWS_PER_TASK", 100)
        rows = diagnoses.load_rows(ex, staged.union(staged), provider, spec, n_staged=1_950)
        monkeypatch.undo()
        above, below = _plan(rows).split("Exchange hashpartitioning(person_id", 1)
        assert ", 20)" in below.splitlines()[0]
        distinct = [[line for line in part.splitlines() if "HashAggregate" in line and "visit_occurrence_id" in line] for part in (above, below)]
        assert distinct[0] and not distinct[1]
        assert rows.count() == expected.count() and rows.exceptAll(expected).isEmpty()

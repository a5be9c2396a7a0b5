"""Audits, withdrawal, concept suggestions and counts by hierarchy against plain Python over the same rows."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import date

import pytest

from cdmforge.plans import analyses, audits, jobs, segments, vocabulary, withdrawal
from cdmforge.plans.diagnoses import MODULES
from cdmforge.plans.refresh import FACT_TABLES, run_refresh
from cdmforge.schemas import TARGETS
from cdmforge.session import shared_root
from cdmforge.sources.extract import Extract


@pytest.fixture(scope="module")
def refreshed(spark, small):
    ex, wh = Extract(spark, small), jobs.fresh_warehouse(spark, "test-audits")
    run_refresh(ex, wh, complete=True)
    return ex, wh


def test_rows_called_loaded_are_those_that_the_loads_write(refreshed):
    ex, wh = refreshed
    rows = audits.diagnosis_outcomes(ex).collect()
    assert len(rows) == ex["encounter_dx"].count()
    written = {r[0] for t in ("condition_occurrence", "observation") for r in wh.read_target(t).select("visit_occurrence_id").distinct().collect()}
    assert {r.visit_occurrence_id for r in rows if r.outcome == "loaded"} == written
    assert {r.outcome for r in rows} >= {"loaded", "no_visit", "not_in_cohort", "no_standard_concept"}


def test_a_fact_has_at_most_one_fault(spark):
    day = lambda d: date(2018, 1, d)
    visits = spark.createDataFrame(
        [(1, 7, day(2), day(4)), (2, 8, day(2), None), (3, 7, day(2), day(3)), (3, 7, day(9), day(9)), (4, 7, None, None)],
        "visit_occurrence_id long, person_id long, visit_start_date date, visit_end_date date",
    )
    facts = [(1, 7, day(2)), (1, 7, day(2)), (1, 7, day(5)), (1, 7, None), (2, 7, day(3)), (2, 8, day(30)), (3, 7, day(9)), (3, 7, day(5)), (4, 7, day(1)), (9, 7, day(1)), (1, None, day(2))]
    facts = spark.createDataFrame([("t", "m", p, v, d) for v, p, d in facts], "table_name string, etl_module string, person_id long, visit_occurrence_id long, start_date date")
    assert [tuple(r) for r in audits.visit_links(facts, visits).collect()] == [("t", "m", 11, 1, 2, 2)]


def test_suggestions_have_the_most_words_in_common(spark, small):
    ex = Extract(spark, small)
    words = lambda name: frozenset(re.findall(r"[^\W_]+", name.lower()))
    concepts = {r.concept_id: r for r in ex["concept"].collect()}
    good = {i for i, c in concepts.items() if c.standard_concept == "S" and not (c.invalid_reason or "").strip() and c.domain_id in ("Condition", "Observation")}
    sources = {
        concepts[e.concept_id_1].concept_code
        for e in ex["concept_relationship"].where("relationship_id = 'Maps to'").collect()
        if e.concept_id_2 in good and e.concept_id_1 in concepts
        for c in [concepts[e.concept_id_1]]
        if c.vocabulary_id in ("ICD9CM", "ICD10CM") and not (c.invalid_reason or "").strip() and c.domain_id == concepts[e.concept_id_2].domain_id
    }
    names = [(i, words(concepts[i].concept_name)) for i in good]
    expected = set()
    for d in ex["diagnosis"].where("dx_name IS NOT NULL").collect():
        if not sources & {c.rstrip(" ") for c in [*d.icd10_codes, *d.icd9_codes] if c}:
            own = words(d.dx_name)
            near = sorted((-len(own & w) / len(own | w), i) for i, w in names if own & w)[:5]
            expected |= {(d.dx_id, n + 1, i, round(-s, 9)) for n, (s, i) in enumerate(near)}
    got = vocabulary.suggest_standard_concepts(spark, small).collect()
    assert expected and {(r.dx_id, r.suggestion_rank, r.concept_id, round(r.similarity, 9)) for r in got} == expected


def test_persons_of_a_concept_include_those_of_its_descendants(spark, small, refreshed):
    ex, wh = refreshed
    own, parents = defaultdict(set), defaultdict(set)
    for r in wh.read_target("condition_occurrence").select("condition_concept_id", "person_id").distinct().collect():
        own[r[0]].add(r[1])
    for e in ex["concept_relationship"].where("relationship_id = 'Is a'").collect():
        parents[e.concept_id_1].add(e.concept_id_2)
    total = defaultdict(set)
    for concept, persons in own.items():
        seen, waiting = {concept}, [concept]
        while waiting:
            new = parents[waiting.pop()] - seen
            seen |= new
            waiting += new
        for above in seen:
            total[above] |= persons
    got = {tuple(r) for r in analyses.persons_by_concept_hierarchy(spark, small).collect()}
    assert got == {(c, len(p), len(own.get(c, ()))) for c, p in total.items()}


def test_source_values_belong_to_the_loaded_visit_details(spark, small, refreshed):
    _, wh = refreshed
    loaded = wh.read_target("visit_detail").select("visit_detail_id", "visit_source_value").distinct()
    found = segments.visit_detail_source_values(spark, small)
    assert {tuple(r) for r in found.select(*loaded.columns).collect()} == {tuple(r) for r in loaded.collect()}
    assert found.where("adt_patient_stat_name IS NOT NULL").count() and found.count() == found.distinct().count()


def test_withdrawal_removes_the_persons_and_nothing_else(spark, refreshed):
    _, wh = refreshed
    tables = [t for t, (schema, _) in TARGETS.items() if "person_id" in schema.fieldNames()]
    rows = lambda: {t: sorted(wh.read_target(t).collect(), key=str) for t in tables}
    before = rows()
    some = before["condition_occurrence"][0].person_id
    ids = spark.createDataFrame([(some,), (some,), (-5,), (None,)], "id long")
    result = {r.table_name: (r.rows_removed, r.rows_left) for r in withdrawal.withdraw(wh, ids).collect()}
    after = rows()
    for t in tables:
        kept = [r for r in before[t] if r.person_id != some]
        assert after[t] == kept and result.get(t, (len(before[t]) - len(kept), len(kept))) == (len(before[t]) - len(kept), len(kept))
    assert result["person"][0] and result["condition_occurrence"][0] and len(before["visit_occurrence"]) > len(after["visit_occurrence"])
    assert set(result) == {"person", *FACT_TABLES}
    homes = {r.location_source_value for r in after["person"]}
    assert {r.location_source_value for r in wh.read_target("location").collect()} == homes
    for name in (m.stage_name for m in MODULES.values()):
        assert not wh.read_staging(name).where(f"person_id = {some}").count()
    assert not any(r.rows_removed for r in withdrawal.withdraw(wh, ids).collect())


def test_removing_staged_rows_writes_the_table_in_place(spark, refreshed):
    _, wh = refreshed
    before = wh.read_staging("stage_specimen").collect()
    some = before[0].person_id
    written = sorted(os.listdir(f"{shared_root(spark)}/cdmforge"))
    wh.remove_staged_rows("stage_specimen", spark.createDataFrame([(some,)], "person_id long"), "person_id")
    assert sorted(wh.read_staging("stage_specimen").collect(), key=str) == sorted((r for r in before if r.person_id != some), key=str)
    wh.remove_staged_rows("stage_specimen", wh.read_staging("stage_specimen").select("person_id").distinct(), "person_id")
    assert wh.read_staging("stage_specimen").isEmpty()
    assert sorted(os.listdir(f"{shared_root(spark)}/cdmforge")) == written  # no copy of personal rows is left elsewhere

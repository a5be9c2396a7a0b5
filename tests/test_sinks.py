"""Writes: module replacement, refreshes that repeat and resume, surrogate ids, schema checks, orphans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.plans import diagnoses, jobs, refresh
from cdmforge.sources.extract import Extract, ExtractSchemaError
from cdmforge.sources.warehouse import Warehouse
from rowsets import bag


def _counts(df):
    return {(r["table_name"], r["etl_module"]): r["row_count"] for r in df.collect()}


@pytest.fixture(scope="module")
def refreshed(spark, small):
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-refresh")
    refresh.run_refresh(ex, wh)
    return ex, wh


def test_full_refresh_fills_every_target(refreshed):
    _, wh = refreshed
    counts = _counts(refresh.row_counts(wh))
    assert counts[("provider", None)] > 0 and counts[("person", None)] > 0
    for _job, table, module in refresh.REFRESH_ORDER:
        if module:
            assert counts.get((table, module), 0) > 0, (table, module)


def test_full_refresh_twice_gives_the_same_tables(spark, refreshed):
    ex, wh = refreshed
    before = {t: bag(wh.read_target(t).drop(*[k for k in ("condition_occurrence_id", "observation_id", "specimen_id") if k in wh.read_target(t).columns])) for t in ("person", "visit_detail", "condition_occurrence", "observation", "specimen")}
    refresh.run_refresh(ex, wh)
    for t, rows in before.items():
        df = wh.read_target(t)
        df = df.drop(*[k for k in ("condition_occurrence_id", "observation_id", "specimen_id") if k in df.columns])
        assert bag(df) == rows, t


def test_resumed_refresh_equals_uninterrupted(spark, small, refreshed):
    _, full = refreshed
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-resume")
    with pytest.raises(refresh.RefreshStopped):
        refresh.run_refresh(ex, wh, stop_after=4)
    ran = refresh.run_refresh(ex, wh, resume=True)
    assert "load_provider" not in ran and "load_specimen" in ran
    assert _counts(refresh.row_counts(wh)) == _counts(refresh.row_counts(full))


def test_rerun_replaces_only_its_module(spark, small):
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-replace")
    jobs.run_provider(ex, wh)
    other = jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_SNOMED_AMB)
    other_rows = bag(other)
    first = bag(jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_ICD_AMB).drop("condition_occurrence_id"))
    again = jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_ICD_AMB).drop("condition_occurrence_id")
    assert bag(again) == first
    table = wh.read_target("condition_occurrence")
    assert bag(table.where(F.col("etl_module") == config.MODULE_CONDITION_SNOMED_AMB)) == other_rows
    assert table.where(F.col("etl_module") == config.MODULE_CONDITION_ICD_AMB).count() == sum(first.values())


def test_empty_reload_clears_the_module_and_a_failed_one_keeps_it(spark, small):
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-empty")
    jobs.run_provider(ex, wh)
    kept = jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_SNOMED_AMB).count()
    loaded = jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_ICD_AMB).count()
    assert loaded > 0
    rows = wh.read_module("condition_occurrence", config.MODULE_CONDITION_ICD_AMB).drop("condition_occurrence_id")
    failing = rows.withColumn("person_id", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception):
        wh.replace_module(failing, "condition_occurrence", config.MODULE_CONDITION_ICD_AMB)
    assert wh.read_module("condition_occurrence", config.MODULE_CONDITION_ICD_AMB).count() == loaded
    wh.replace_module(rows.limit(0), "condition_occurrence", config.MODULE_CONDITION_ICD_AMB)
    assert wh.read_module("condition_occurrence", config.MODULE_CONDITION_ICD_AMB).count() == 0
    assert wh.read_module("condition_occurrence", config.MODULE_CONDITION_SNOMED_AMB).count() == kept


def test_surrogate_ids_are_unique_and_survive_another_modules_rerun(spark, small):
    ex = Extract(spark, small)
    wh = jobs.fresh_warehouse(spark, "test-ids")
    jobs.run_provider(ex, wh)
    for spec in diagnoses.CONDITION_MODULES:
        jobs.run_diagnosis_module(ex, wh, spec)
    table = wh.read_target("condition_occurrence")
    ids = [r[0] for r in table.select("condition_occurrence_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0 and max(ids) < 2**63
    snomed = {r[0] for r in table.where(F.col("etl_module") == config.MODULE_CONDITION_SNOMED_AMB)
              .select("condition_occurrence_id").collect()}
    jobs.run_diagnosis_module(ex, wh, diagnoses.CONDITION_ICD_AMB)
    after = wh.read_target("condition_occurrence")
    assert {r[0] for r in after.where(F.col("etl_module") == config.MODULE_CONDITION_SNOMED_AMB)
            .select("condition_occurrence_id").collect()} == snomed
    ids = [r[0] for r in after.select("condition_occurrence_id").collect()]
    assert len(ids) == len(set(ids))


def test_orphans_are_facts_without_parents(spark, refreshed):
    _, wh = refreshed
    found = {(r["table_name"], r["etl_module"], r["link"]): r["orphan_rows"] for r in refresh.orphans(wh).collect()}
    persons = {r[0] for r in wh.read_target("person").select("person_id").collect()}
    for table in refresh.FACT_TABLES:
        facts = wh.read_target(table)
        for r in facts.groupBy("etl_module").agg(
            F.count(F.when(~F.col("person_id").isin(list(persons)), 1)).alias("n")
        ).collect():
            assert found.get((table, r["etl_module"], "person"), 0) == r["n"]


def test_schema_check_names_the_missing_column(spark, small, tmp_path):
    spark.read.parquet(f"{small}/cohort.parquet").drop("pat_id").write.parquet(str(tmp_path / "cohort.parquet"))
    with pytest.raises(ExtractSchemaError, match="cohort.*pat_id"):
        Extract(spark, str(tmp_path)).check(["cohort"])
    with pytest.raises(ExtractSchemaError, match="patient"):
        Extract(spark, str(tmp_path)).check(["patient"])


def test_ingest_counts_rows_and_nulls(spark, small):
    out = refresh.ingest_extract(spark, small, ["patient", "diagnosis"])
    got = {(r["table_name"], r["column_name"]): (r["row_count"], r["null_count"]) for r in out.collect()}
    pat = spark.read.parquet(f"{small}/patient.parquet")
    n = pat.count()
    assert got[("patient", "pat_id")] == (n, 0)
    assert got[("patient", "zip")] == (n, pat.where(F.col("zip").isNull()).count())
    assert got[("diagnosis", "icd10_codes")][1] == 0


def test_appends_add_rows_with_new_ids(spark, small):
    ex = Extract(spark, small)
    scratch = jobs.fresh_warehouse(spark, "test-append-rows")
    jobs.run_provider(ex, scratch)
    rows = jobs.run_diagnosis_module(ex, scratch, diagnoses.CONDITION_ICD_AMB).drop("condition_occurrence_id")
    wh = jobs.fresh_warehouse(spark, "test-append")
    once = wh.append_conformed(rows, "condition_occurrence", config.MODULE_CONDITION_ICD_AMB)
    twice = wh.append_conformed(rows, "condition_occurrence", config.MODULE_CONDITION_ICD_AMB)
    n = rows.count()
    assert once.count() == n and twice.count() == 2 * n
    ids = [r[0] for r in twice.select("condition_occurrence_id").collect()]
    assert len(set(ids)) == len(ids)
    with pytest.raises(ValueError):
        wh.append_conformed(rows, "condition_occurrence")


def test_visit_detail_files_are_written_in_id_order(spark, refreshed):
    _, wh = refreshed
    path = f"{wh.target_path('visit_detail')}/etl_module={config.MODULE_VISIT_DETAIL}"
    rows = spark.read.parquet(path).select("visit_detail_id", F.input_file_name().alias("f"))
    per_file = rows.groupBy("f").agg(F.min("visit_detail_id").alias("lo"), F.max("visit_detail_id").alias("hi"))
    spans = sorted((r["lo"], r["hi"]) for r in per_file.collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:])), spans
    for f in [r["f"] for r in per_file.collect()]:
        ids = [r[0] for r in spark.read.parquet(f).select("visit_detail_id").collect()]
        assert ids == sorted(ids)


def test_visit_detail_table_has_one_row_per_segment_and_concept(spark, refreshed):
    # Codes listed twice in the admit, discharge and service lists must not multiply stay segments.
    _, wh = refreshed
    table = wh.read_target("visit_detail")
    key = ["visit_detail_id", "visit_detail_concept_id"]
    assert table.count() == table.select(*key).distinct().count()


def test_ordered_rows_are_made_distinct_as_they_are_written(spark):
    wh = jobs.fresh_warehouse(spark, "test-distinct")
    rows = spark.range(30).select((F.col("id") % 10).alias("visit_detail_id"), F.lit(1).alias("person_id"))
    written = wh.replace_module(rows, "visit_detail", config.MODULE_VISIT_DETAIL, order_by="visit_detail_id", distinct=True)
    assert sorted(r["visit_detail_id"] for r in written.collect()) == list(range(10))
    assert all(".zstd." in file for file in written.inputFiles())

"""Audits of a load: facts against their visits, and what became of every diagnosis row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import era
from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.operators.terminology import code_key, diagnosis_codes, snomed_entries, standard_concept_map
from cdmforge.plans import diagnoses, jobs
from cdmforge.plans.visit_detail import VISIT_DETAIL_RESULT
from cdmforge.sources.extract import as_extract

#: Tables that point to a visit, with the column of their start date.
VISIT_FACTS = {
    "visit_detail": "visit_detail_start_datetime",
    "condition_occurrence": "condition_start_date",
    "observation": "observation_date",
}


def visit_links(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Per table and module: all fact rows, and those whose visit is missing, another person's or at another time.

    ``facts`` has ``table_name, etl_module, person_id, visit_occurrence_id, start_date``. A fact has at most one
    fault, the first of the three. Facts that are alike are counted before they meet the visits.
    """
    link = ["table_name", "etl_module", "person_id", "visit_occurrence_id", "start_date"]
    alike = facts.groupBy(*link).agg(F.count(F.lit(1)).alias("n"))
    known = visits.select(
        F.col("visit_occurrence_id").alias("_visit"),
        F.col("person_id").alias("_person"),
        F.col("visit_start_date").alias("_from"),
        F.col("visit_end_date").alias("_to"),
    ).distinct()
    day = F.col("start_date")
    within = F.coalesce(day >= F.col("_from"), F.lit(True)) & F.coalesce(day <= F.col("_to"), F.lit(True))
    own = F.coalesce(F.col("_person") == F.col("person_id"), F.lit(False))
    met = alike.join(known, F.col("visit_occurrence_id") == F.col("_visit"), "left")
    found = met.groupBy(*link, "n").agg(
        F.max(F.col("_visit").isNotNull()).alias("found"), F.max(own).alias("own"), F.max(own & within).alias("within")
    )
    rows = lambda fault: F.coalesce(F.sum(F.when(fault, F.col("n"))), F.lit(0))
    return found.groupBy("table_name", "etl_module").agg(
        F.sum("n").alias("fact_rows"),
        rows(~F.col("found")).alias("missing_visit"),
        rows(F.col("found") & ~F.col("own")).alias("other_person"),
        rows(F.col("own") & ~F.col("within")).alias("outside_visit"),
    )


def visit_link_audit(spark: SparkSession, source) -> DataFrame:
    """Load the facts that point to visits and check them against the visit table of the same extract."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "visit_link_audit")
    jobs.run_provider(ex, wh)
    jobs.run_person(ex, wh)
    visits = jobs.run_visit_occurrence(ex, wh)
    jobs.run_visit_detail(ex, wh)
    for spec in diagnoses.MODULES.values():
        jobs.run_diagnosis_module(ex, wh, spec, share_join=True)
    facts = None
    for table, start in VISIT_FACTS.items():
        rows = wh.read_target(table)
        if table == "visit_detail":
            rows = rows.select("etl_module", *VISIT_DETAIL_RESULT).distinct()
        rows = rows.select(
            F.lit(table).alias("table_name"), "etl_module", "person_id", "visit_occurrence_id", F.to_date(start).alias("start_date")
        )
        facts = rows if facts is None else facts.union(rows)
    return visit_links(facts, visits)


def _loadable(ex) -> DataFrame:
    """Per diagnosis, whether its ICD-10 or ICD-9 codes give conditions, and whether its SNOMED route gives any row."""
    icd = diagnosis_codes(ex["diagnosis"])
    snomed = snomed_entries(ex["diagnosis"]).select("dx_id", F.lit("snomed").alias("system"), code_key("snomed_code").alias("code_key"))
    mapped = None
    for domain in (config.CONDITION_DOMAIN, config.OBSERVATION_DOMAIN):
        for codes, vocabularies in ((icd, config.ICD_VOCABULARIES), (snomed, config.SNOMED_VOCABULARIES)):
            concepts = standard_concept_map(ex["concept"], ex["concept_relationship"], domain, vocabularies)
            rows = codes.join(concepts, F.col("code_key") == F.col("source_code"), "left_semi")
            rows = rows.select("dx_id", F.lit(domain).alias("domain"), "system")
            mapped = rows if mapped is None else mapped.union(rows)
    has = lambda system: F.max(F.col("system") == system)
    condition = F.col("domain") == config.CONDITION_DOMAIN
    systems = mapped.groupBy("dx_id", "domain").agg(has("icd10").alias("icd10"), has("icd9").alias("icd9"), has("snomed").alias("snomed"))
    return systems.groupBy("dx_id").agg(
        F.max(condition & F.col("icd10")).alias("by_icd10"),
        F.max(condition & F.col("icd9")).alias("by_icd9"),
        F.max(F.col("icd10") & F.col("icd9") & F.col("snomed")).alias("by_snomed"),
    )


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def diagnosis_outcomes(ex) -> DataFrame:
    """``pat_id, visit_occurrence_id, outcome`` of every diagnosis row: 'loaded', or the first reason why not.

    A row's fate depends on its encounter, its patient and its diagnosis. The codes are resolved per diagnosis,
    and the diagnosis rows are shuffled once, to meet their encounters.
    """
    patients = ex["cohort"].select(F.col("pat_id").alias("_pat")).distinct()
    patients = broadcast_if_small(patients)
    encounters = ex["encounter"].select(
        "pat_enc_csn_id", F.col("pat_id").alias("enc_pat_id"), F.col("contact_date").alias("enc_date"), "enc_type_c", "visit_occurrence_id"
    )
    encounters = encounters.join(patients, F.col("enc_pat_id") == F.col("_pat"), "left").withColumn("enc_member", F.col("_pat").isNotNull())
    known = ex["diagnosis"].select("dx_id", F.lit(True).alias("known")).distinct().join(_loadable(ex), "dx_id", "left")
    rows = (
        ex["encounter_dx"]
        .select("pat_enc_csn_id", "pat_id", "dx_id", "contact_date")
        .join(patients, F.col("pat_id") == F.col("_pat"), "left")
        .withColumn("dx_member", F.col("_pat").isNotNull())
        .drop("_pat")
        .join(encounters.drop("_pat").withColumn("met", F.lit(True)), "pat_enc_csn_id", "left")
        .join(broadcast_if_small(known), "dx_id", "left")
    )
    hospital = F.col("enc_type_c") == config.HOSPITAL_ENCOUNTER_TYPE
    code_era = era(F.when(hospital, F.col("contact_date")).otherwise(F.col("enc_date")))
    by_icd = ((code_era == "ICD10") & _flag("by_icd10")) | ((code_era == "ICD9") & _flag("by_icd9"))
    member = F.when(hospital, F.col("dx_member")).otherwise(F.col("enc_member"))
    usable = member & F.col("visit_occurrence_id").isNotNull() & F.col("enc_type_c").isNotNull()
    outcome = (
        F.when(usable & (F.coalesce(by_icd, F.lit(False)) | _flag("by_snomed")), "loaded")
        .when(F.col("met").isNull(), "no_encounter")
        .when(~F.col("enc_member"), "not_in_cohort")
        .when(F.col("visit_occurrence_id").isNull(), "no_visit")
        .when(F.col("enc_type_c").isNull(), "no_encounter_type")
        .when(F.col("known").isNull(), "unknown_diagnosis")
        .otherwise("no_standard_concept")
    )
    return rows.select("pat_id", "visit_occurrence_id", outcome.alias("outcome"))


def diagnosis_attrition(spark: SparkSession, source) -> DataFrame:
    """Diagnosis rows and patients by outcome: loaded by some condition or observation load, or why not."""
    per_patient = diagnosis_outcomes(as_extract(spark, source)).groupBy("outcome", "pat_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("outcome").agg(F.sum("n").alias("dx_rows"), F.count("pat_id").alias("patients"))

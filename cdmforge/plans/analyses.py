"""Analyses of the loaded rows, and load variants that change one matching rule.

The condition analyses read the four condition modules as one table (no deduplication across
modules), which :func:`condition_table` takes from a loaded warehouse or writes once. The variants rerun one module with another
:class:`~cdmforge.plans.diagnoses.MatchOptions`, so the difference to the standard load is one rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.operators.terminology import concept_ancestors
from cdmforge.plans import diagnoses, jobs
from cdmforge.plans.diagnoses import MatchOptions
from cdmforge.plans.person import person_rows
from cdmforge.plans.provider import provider_rows
from cdmforge.plans.visits import condition_eras
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketch: 1% keeps an estimate within 5% of the
# exact count far more often than 95 times in 100.
APPROX_RSD = 0.01


def condition_table(spark: SparkSession, source, label: str = "conditions") -> DataFrame:
    """Rows of all four condition modules.

    ``source`` may be a :class:`~cdmforge.sources.warehouse.Warehouse` that a refresh has filled, whose table is
    read as it is; an extract is loaded into one fresh condition table first.
    """
    if isinstance(source, Warehouse):
        return source.read_target("condition_occurrence").drop("condition_occurrence_id")
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, label)
    jobs.run_provider(ex, wh)
    for spec in diagnoses.CONDITION_MODULES:
        jobs.run_diagnosis_module(ex, wh, spec, share_join=True)
    return wh.read_target("condition_occurrence").drop("condition_occurrence_id")


def conditions_by_concept_month(spark: SparkSession, source) -> DataFrame:
    """Rows and distinct persons per standard condition concept and month of the start date."""
    rows = condition_table(spark, source, "conditions_by_concept_month")
    return rows.groupBy(
        "condition_concept_id", F.trunc("condition_start_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("persons"))


def approx_patients_per_concept(spark: SparkSession, source, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct persons (HyperLogLog++) and exact rows per standard condition concept.

    The sketch is merged map-side, so a concept holding a tenth of all rows costs one small state per
    task instead of a shuffle of its persons.
    """
    rows = condition_table(spark, source, "approx_patients_per_concept")
    return rows.groupBy("condition_concept_id").agg(
        F.approx_count_distinct("person_id", rsd).cast("long").alias("persons"),
        F.count(F.lit(1)).alias("rows"),
    )


def persons_by_concept_hierarchy(spark: SparkSession, source) -> DataFrame:
    """Distinct persons per condition concept with everything below it in the 'Is a' hierarchy.

    ``source`` is an extract. Persons are made distinct per concept before they are repeated for the concept's
    ancestors, so a frequent condition costs no more than its persons.
    """
    ex = as_extract(spark, source)
    own = condition_table(spark, ex, "persons_by_concept_hierarchy").select("condition_concept_id", "person_id").distinct()
    above = concept_ancestors(ex["concept_relationship"]).where("descendant_concept_id <> ancestor_concept_id")
    above = broadcast_if_small(above.select(F.col("descendant_concept_id").alias("condition_concept_id"), "ancestor_concept_id"))
    counted = own.select(F.col("condition_concept_id").alias("concept_id"), "person_id", F.lit(True).alias("_own")).union(
        own.join(above, "condition_concept_id").select("ancestor_concept_id", "person_id", F.lit(False))
    )
    persons = counted.groupBy("concept_id", "person_id").agg(F.max("_own").alias("_own"))
    return persons.groupBy("concept_id").agg(
        F.count("person_id").alias("persons"), F.count(F.when(F.col("_own"), F.col("person_id"))).alias("own_persons")
    )


OCCURRENCE = ("person_id", "visit_occurrence_id", "condition_start_datetime", "condition_source_value")


def condition_route_overlap(spark: SparkSession, source) -> DataFrame:
    """Per setting, diagnosis occurrences loaded by both the ICD and SNOMED route, or by only one."""
    rows = condition_table(spark, source, "condition_route_overlap")
    tagged = rows.select(
        *OCCURRENCE,
        F.when(F.col("etl_module").endswith("_amb"), F.lit("amb")).otherwise(F.lit("hsp")).alias("setting"),
        F.col("etl_module").contains("_icd_").cast("int").alias("_icd"),
        F.col("etl_module").contains("_snomed_").cast("int").alias("_snomed"),
    )
    per = tagged.groupBy("setting", *OCCURRENCE).agg(F.max("_icd").alias("_icd"), F.max("_snomed").alias("_snomed"))
    return per.groupBy("setting").agg(
        F.count(F.when((F.col("_icd") == 1) & (F.col("_snomed") == 1), 1)).alias("both_routes"),
        F.count(F.when((F.col("_icd") == 1) & (F.col("_snomed") == 0), 1)).alias("icd_only"),
        F.count(F.when((F.col("_icd") == 0) & (F.col("_snomed") == 1), 1)).alias("snomed_only"),
    )


def multi_row_persons(spark: SparkSession, source) -> DataFrame:
    """Persons the person load writes more than once: their row count, and whether race is the cause."""
    ex = as_extract(spark, source)
    provider = provider_rows(ex["staff"], ex["code_map"])
    rows = person_rows(ex["patient"], ex["cohort"], ex["code_map"], provider).drop("_race_code").distinct()
    race = F.struct("race_concept_id", "race_source_value")
    grouped = rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.to_json(race)).alias("_races")
    )
    return grouped.where(F.col("rows") >= 2).select(
        "person_id",
        F.col("rows").cast("long"),
        F.when(F.col("_races") > 1, F.lit("race")).otherwise(F.lit("mapping")).alias("reason"),
    )


def _variant(spark: SparkSession, source, spec: diagnoses.DiagnosisModule, opts: MatchOptions, label: str) -> DataFrame:
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, label)
    return jobs.run_diagnosis_module(ex, wh, spec, opts=opts).drop("condition_occurrence_id")


def era_source_concept(spark: SparkSession, source) -> DataFrame:
    """Ambulatory SNOMED-route conditions whose source concept is that of the era's ICD code."""
    return _variant(spark, source, diagnoses.CONDITION_SNOMED_AMB, MatchOptions(era_source_concept=True), "era_source_concept")


def fold_case_codes(spark: SparkSession, source) -> DataFrame:
    """Ambulatory ICD conditions when codes match concept codes ignoring case and trailing spaces."""
    return _variant(spark, source, diagnoses.CONDITION_ICD_AMB, MatchOptions(fold_case=True), "fold_case_codes")


def match_vocabulary_codes(spark: SparkSession, source) -> DataFrame:
    """Ambulatory ICD conditions where ICD-10 codes look only in ICD10CM and ICD-9 codes only in ICD9CM."""
    return _variant(
        spark, source, diagnoses.CONDITION_ICD_AMB, MatchOptions(match_vocabulary=True), "match_vocabulary_codes"
    )


def condition_era(spark: SparkSession, source) -> DataFrame:
    """Condition eras over all four condition modules."""
    return condition_eras(condition_table(spark, source, "condition_era"))

"""Building blocks as queries of their own: each applies one operator of the loads to the extract.

The loads compose these operators; running one alone shows what it does to real rows, for checking a
new extract or explaining a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.operators.events import opening_events
from cdmforge.operators.lookups import has_code_entry
from cdmforge.operators.terminology import valid_concepts
from cdmforge.plans import diagnoses, jobs
from cdmforge.plans.analyses import condition_table
from cdmforge.plans.common import cohort_lookup
from cdmforge.sources.extract import as_extract


def scan_table(spark: SparkSession, source, name: str = "encounter_dx") -> DataFrame:
    """One extract table read with its declared schema (filters and column choices reach the scan)."""
    return as_extract(spark, source)[name]


def filter_in_list(spark: SparkSession, source) -> DataFrame:
    """ADT events that can open a stay segment: type not transfer-out or noise, with a sequence number."""
    return opening_events(as_extract(spark, source)["adt_event"])


def filter_not_null(spark: SparkSession, source) -> DataFrame:
    """Specimens with a collected or a received time; the loads keep no others."""
    spec = as_extract(spark, source)["lab_specimen"]
    return spec.where(F.coalesce("spec_dtm_collected", "spec_dtm_received").isNotNull())


def filter_null_or_blank(spark: SparkSession, source) -> DataFrame:
    """Concepts not invalidated: invalid_reason NULL, empty or blank."""
    return valid_concepts(as_extract(spark, source)["concept"])


def join_cohort(spark: SparkSession, source) -> DataFrame:
    """Diagnosis rows of cohort members, with the participant and person ids attached."""
    ex = as_extract(spark, source)
    return ex["encounter_dx"].join(cohort_lookup(ex), "pat_id", "inner")


def join_existence_gate(spark: SparkSession, source) -> DataFrame:
    """Specimens whose site code has an entry in the local site list (a semi-join: no fan-out)."""
    ex = as_extract(spark, source)
    return has_code_entry(ex["lab_specimen"], ex["code_map"], "spec_source_c", config.SH_ANATOMIC_SITE)


def union_modules(spark: SparkSession, source) -> DataFrame:
    """The condition table as the four condition modules fill it, without deduplication across them."""
    return condition_table(spark, source, "union_modules")


def append_conformed(spark: SparkSession, source) -> DataFrame:
    """Ambulatory ICD conditions appended to an empty condition table, conformed to its columns and types.

    The rows are loaded once into a scratch table and appended as a backfill; the result is the table.
    """
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "append_conformed")
    scratch = jobs.fresh_warehouse(spark, "append_conformed_rows")
    jobs.run_provider(ex, scratch)
    rows = jobs.run_diagnosis_module(ex, scratch, diagnoses.CONDITION_ICD_AMB).drop("condition_occurrence_id")
    return wh.append_conformed(rows, "condition_occurrence", config.MODULE_CONDITION_ICD_AMB)

"""Checks of loaded facts for impossible dates and unusable concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.operators.terminology import valid_concepts
from cdmforge.plans import jobs
from cdmforge.plans.person import one_row_per_person_rows
from cdmforge.plans.refresh import run_refresh
from cdmforge.plans.visit_detail import VISIT_DETAIL_RESULT
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import Warehouse

#: Per fact table, the columns of its concept, start and end; observations and specimens have no end.
CHECKED = {
    "visit_detail": ("visit_detail_concept_id", "visit_detail_start_datetime", "visit_detail_end_datetime"),
    "condition_occurrence": ("condition_concept_id", "condition_start_datetime", "condition_end_datetime"),
    "observation": ("observation_concept_id", "observation_datetime", None),
    "specimen": ("specimen_concept_id", "specimen_datetime", None),
}
CHECKS = ("before_birth", "after_death", "outside_period", "end_before_start", "unmapped", "not_standard")


def facts_to_check(wh: Warehouse) -> DataFrame:
    """All loaded facts as ``etl_module, person_id, concept_id, start, end, has_end``."""
    parts = None
    for table, (concept, start, end) in CHECKED.items():
        rows = wh.read_target(table)
        if table == "visit_detail":
            rows = rows.select("etl_module", *VISIT_DETAIL_RESULT).distinct()
        rows = rows.select(
            "etl_module",
            "person_id",
            F.col(concept).alias("concept_id"),
            F.col(start).alias("start"),
            (F.col(end) if end else F.lit(None).cast("timestamp_ntz")).alias("end"),
            F.lit(end is not None).alias("has_end"),
        )
        parts = rows if parts is None else parts.unionByName(rows)
    return parts


def failed_checks(facts: DataFrame, births: DataFrame, deaths: DataFrame, periods: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per module and check, how many facts there are and how many fail; modules without an end have no check of it.

    ``births``, ``deaths`` and ``periods`` have one row per person. A fact passes where a date to compare is missing.
    Concept 0 is unmapped; any other must be a valid standard concept. A null concept fails neither check.
    """
    people = (
        births.select("person_id", F.to_date("birth_datetime").alias("born"))
        .join(deaths.select("person_id", "death_date"), "person_id", "full")
        .join(periods, "person_id", "full")
    )
    standard = valid_concepts(concepts).where(F.col("standard_concept") == config.STANDARD_FLAG)
    standard = standard.select("concept_id", F.lit(True).alias("standard")).distinct()
    day = F.to_date("start")
    fails = {
        "before_birth": day < F.col("born"),
        "after_death": day > F.col("death_date"),
        "outside_period": (day < F.col("observation_period_start_date")) | (day > F.col("observation_period_end_date")),
        "end_before_start": F.col("end") < F.col("start"),
        "unmapped": F.col("concept_id") == config.UNMAPPED_CONCEPT,
        "not_standard": (F.col("concept_id") != config.UNMAPPED_CONCEPT) & F.col("standard").isNull(),
    }
    rows = facts.join(broadcast_if_small(people), "person_id", "left").join(broadcast_if_small(standard), "concept_id", "left")
    counts = rows.groupBy("etl_module", "has_end").agg(
        F.count(F.lit(1)).alias("fact_rows"), *(F.count_if(fails[name]).alias(name) for name in CHECKS)
    )
    long = counts.unpivot(["etl_module", "has_end", "fact_rows"], list(CHECKS), "check_name", "failed_rows")
    long = long.where(F.col("has_end") | (F.col("check_name") != "end_before_start"))
    return long.select("etl_module", "check_name", "fact_rows", "failed_rows")


def data_quality_report(spark: SparkSession, source) -> DataFrame:
    """Load all facts, deaths and observation periods of an extract and check every fact."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "data_quality_report")
    run_refresh(ex, wh)
    deaths = jobs.run_death(ex, wh)
    jobs.run_visit_occurrence(ex, wh)
    periods = jobs.run_observation_period(ex, wh)
    return failed_checks(facts_to_check(wh), one_row_per_person_rows(ex), deaths, periods, ex["concept"])

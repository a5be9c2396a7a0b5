"""Links from loaded rows to the parents that their loads wrote: visits, providers, care sites and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.plans import jobs
from cdmforge.plans.diagnoses import CONDITION_MODULES, OBSERVATION_MODULES
from cdmforge.plans.visit_detail import VISIT_DETAIL_RESULT
from cdmforge.session import store
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import Warehouse

#: Fact tables with a visit: the columns of their concept and start.
LINKED_FACTS = {
    "visit_detail": ("visit_detail_concept_id", "visit_detail_start_datetime"),
    "condition_occurrence": ("condition_concept_id", "condition_start_datetime"),
    "observation": ("observation_concept_id", "observation_datetime"),
}


def linked_facts(wh: Warehouse) -> DataFrame:
    """All facts with a visit in one shape; ``own_site`` says whether a fact names its care site itself."""
    parts = None
    for table, (concept, start) in LINKED_FACTS.items():
        rows, own = wh.read_target(table), table == "visit_detail"
        if own:
            rows = rows.select("etl_module", *VISIT_DETAIL_RESULT).distinct()
        rows = rows.select(
            *("etl_module", "person_id", F.col(concept).alias("concept_id"), F.col(start).alias("start_datetime"), "visit_occurrence_id", "provider_id"),
            (F.col("care_site_id") if own else F.lit(None).cast("long")).alias("care_site_id"),
            F.lit(own).alias("own_site"),
        )
        parts = rows if parts is None else parts.union(rows)
    return parts


def met_parents(facts: DataFrame, visits: DataFrame, providers: DataFrame, care_sites: DataFrame) -> DataFrame:
    """One row per fact with what was found of its parents: ``visits`` (null if none), ``provider`` and ``site``.

    Facts are shuffled once, to meet their visits. Providers and care sites are reduced to one row per id, so repeated
    ones multiply nothing.
    """
    providers = broadcast_if_small(providers.select(F.col("provider_id").alias("provider")).where("provider IS NOT NULL").distinct())
    names = care_sites.groupBy(F.col("care_site_id").alias("id")).agg(F.min("care_site_name").alias("name"))
    names = broadcast_if_small(names.select("id", F.struct("id", "name").alias("site")))
    with_site = visits.join(names, F.col("care_site_id") == F.col("id"), "left")
    visit = F.struct("visit_source_value", "site", (F.col("care_site_id").isNotNull() & F.col("site").isNull()).alias("site_lost"))
    by_id = with_site.groupBy("visit_occurrence_id").agg(F.collect_list(visit).alias("visits"))
    return (
        facts.join(providers, F.col("provider_id") == F.col("provider"), "left")
        .join(names, F.col("care_site_id") == F.col("id"), "left")
        .drop("id")
        .join(by_id, "visit_occurrence_id", "left")
    )


def lost_parents(met: DataFrame) -> DataFrame:
    """Per module, the facts whose visit, provider or care site is named but not loaded."""
    site_lost = F.when(F.col("own_site"), F.col("care_site_id").isNotNull() & F.col("site").isNull()).otherwise(
        F.exists("visits", lambda visit: visit["site_lost"])
    )
    return met.groupBy("etl_module").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("visits").isNull()).alias("visit_not_loaded"),
        F.count_if(F.col("provider_id").isNotNull() & F.col("provider").isNull()).alias("provider_not_loaded"),
        F.count_if(site_lost).alias("care_site_not_loaded"),
    )


def resolve_parents(wh: Warehouse) -> DataFrame:
    """Every fact whose visit is loaded, once per such visit, with the provider and care site that are loaded.

    How many facts miss a parent is written to the staging table ``lost_parents``, by module.
    """
    parents = (wh.read_target(table) for table in ("visit_occurrence", "provider", "care_site"))
    met = store(met_parents(linked_facts(wh), *parents), "facts-with-parents")
    wh.stage_replace(lost_parents(met), "lost_parents")
    rows = met.withColumn("visit", F.explode("visits"))
    site = F.when(F.col("own_site"), F.col("site")).otherwise(F.col("visit.site"))
    return rows.withColumn("site", site).select(
        *("etl_module", "person_id", "concept_id", "start_datetime", "visit_occurrence_id", "visit.visit_source_value"),
        F.col("provider").alias("provider_id"),
        F.col("site.id").alias("care_site_id"),
        F.col("site.name").alias("care_site_name"),
    )


def resolve_keys(spark: SparkSession, source) -> DataFrame:
    """Load places, providers, persons, visits and facts, then give each fact its loaded parents."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "resolve_keys")
    for run in (jobs.run_care_site, jobs.run_provider, jobs.run_person, jobs.run_visit_occurrence, jobs.run_visit_detail):
        run(ex, wh)
    for spec in (*CONDITION_MODULES, *OBSERVATION_MODULES):
        jobs.run_diagnosis_module(ex, wh, spec, share_join=True)
    return resolve_parents(wh)


def person_locations(wh: Warehouse) -> DataFrame:
    """``person_id, location_source_value, location_id``: where each loaded person lives, by the location table."""
    persons = wh.read_target("person").select("person_id", "location_source_value").distinct()
    ids = broadcast_if_small(wh.read_target("location").select("location_source_value", "location_id"))
    return persons.join(ids, "location_source_value", "left").select("person_id", "location_source_value", "location_id")


def join_address_key(spark: SparkSession, source) -> DataFrame:
    """Load locations, then persons, and give each person the permanent id of their location."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "join_address_key")
    for run in (jobs.run_location, jobs.run_provider, jobs.run_person):
        run(ex, wh)
    return person_locations(wh)

"""Pieces every job shares: the cohort, person ids and the provider-id lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.functions.columns import person_id_from_participant
from cdmforge.operators.lookups import broadcast_if_small


def cohort_members(cohort: DataFrame) -> DataFrame:
    """Distinct (participant_id, pat_id) with the integer person id derived from the participant id."""
    return (
        cohort.select("participant_id", "pat_id")
        .distinct()
        .withColumn("person_id", person_id_from_participant("participant_id"))
    )


def cohort_lookup(ex) -> DataFrame:
    """Cohort members of an extract, materialised once per extract and size-checked for broadcast."""
    return ex.derived("cohort_members", lambda: cohort_members(ex["cohort"]))


def cohort_people(ex) -> DataFrame:
    """``pat_id, people``: each cohort patient once, with all their participant and person ids.

    Rows that are shuffled to meet it stay as many as they are; ``people`` is exploded when they are needed.
    """
    people = F.collect_list(F.struct("participant_id", "person_id")).alias("people")
    return ex.derived("cohort_people", lambda: cohort_members(ex["cohort"]).groupBy("pat_id").agg(people))


def cohort_for_join(cohort: DataFrame) -> DataFrame:
    """Cohort members keyed by pat_id, broadcast when their number is within the broadcast limit."""
    return broadcast_if_small(cohort_members(cohort))


def provider_ids(provider: DataFrame) -> DataFrame:
    """Lookup from a provider's source id text to its integer id, one row per id the provider load keeps."""
    return broadcast_if_small(
        provider.select(
            F.col("provider_source_value").alias("_prov_src"), F.col("provider_id").alias("_prov_id")
        ).distinct()
    )


def attach_provider_id(df: DataFrame, provider: DataFrame, source_col: str, out: str = "provider_id") -> DataFrame:
    """Integer provider id of ``source_col`` when the provider load kept that id, else NULL."""
    return (
        df.join(provider_ids(provider), F.col(source_col) == F.col("_prov_src"), "left")
        .withColumn(out, F.col("_prov_id"))
        .drop("_prov_src", "_prov_id")
    )

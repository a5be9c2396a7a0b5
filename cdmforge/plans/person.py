"""Person table: cohort patients with known sex, race and ethnicity, birth parts, address key and provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import code_label, code_text, composite_key, left
from cdmforge.operators.lookups import broadcast_if_small, code_list
from cdmforge.plans.common import attach_provider_id, cohort_for_join, cohort_members
from cdmforge.plans.provider import provider_rows
from cdmforge.schemas import PERSON
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import conform_to_target

ADDRESS_PARTS = ("add_line_1", "add_line_2", "city", "_state2", "zip", "county_c")


def address_key(patient: DataFrame) -> DataFrame:
    """Each patient's 50-character address key: the address parts run together, NULL as empty."""
    return patient.select(
        "pat_id",
        composite_key(
            ["add_line_1", "add_line_2", "city", left("state_abbr", 2), "zip", "county_c"],
            config.ADDRESS_KEY_WIDTH,
        ).alias("location_source_value"),
    )


def participant_person_ids(cohort: DataFrame) -> DataFrame:
    """Distinct cohort rows with the integer person id (participant id without its prefix character)."""
    return cohort_members(cohort)


def _matched(df: DataFrame, code_map: DataFrame, code: str, vocabulary: str, prefix: str) -> DataFrame:
    """Inner lookup keeping every code-list match, mapped or not (concept 0 when the target is NULL)."""
    cl = broadcast_if_small(code_list(code_map, vocabulary, prefix))
    return df.join(cl, F.col(code).cast("long") == F.col(f"{prefix}_key"), "inner")


def person_candidates(patient: DataFrame, cohort: DataFrame, code_map: DataFrame) -> DataFrame:
    """Cohort patients with one row per race entry and per sex, race and ethnicity match."""
    members = cohort_for_join(cohort)
    pats = patient.join(members, "pat_id", "inner").withColumn("race_code", F.explode("race_c"))
    pats = _matched(pats, code_map, "sex_c", config.SH_GENDER, "_g")
    pats = _matched(pats, code_map, "race_code", config.SH_RACE, "_r")
    return _matched(pats, code_map, "ethnic_group_c", config.SH_ETHNICITY, "_e")


def person_rows(patient: DataFrame, cohort: DataFrame, code_map: DataFrame, provider: DataFrame) -> DataFrame:
    """The person load: distinct rows, two races giving two rows, a missing match giving none."""
    cand = person_candidates(patient, cohort, code_map)
    cand = attach_provider_id(cand, provider, "cur_pcp_prov_id")
    out = cand.select(
        "person_id",
        F.coalesce("_g_target", F.lit(0)).alias("gender_concept_id"),
        F.year("birth_date").alias("year_of_birth"),
        F.month("birth_date").alias("month_of_birth"),
        F.dayofmonth("birth_date").alias("day_of_birth"),
        F.col("birth_date").alias("birth_datetime"),
        F.coalesce("_r_target", F.lit(0)).alias("race_concept_id"),
        F.coalesce("_e_target", F.lit(0)).alias("ethnicity_concept_id"),
        composite_key(
            ["add_line_1", "add_line_2", "city", left("state_abbr", 2), "zip", "county_c"],
            config.ADDRESS_KEY_WIDTH,
        ).alias("location_source_value"),
        "provider_id",
        F.col("cur_prim_loc_id").alias("care_site_id"),
        F.col("participant_id").alias("person_source_value"),
        code_label(code_text("sex_c"), "_g_name", None).alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
        code_label(code_text("race_code"), "_r_name", None).alias("race_source_value"),
        F.lit(0).alias("race_source_concept_id"),
        code_label(code_text("ethnic_group_c"), "_e_name", None).alias("ethnicity_source_value"),
        F.lit(0).alias("ethnicity_source_concept_id"),
        F.col("race_code").alias("_race_code"),
    )
    return out


def load_person_rows(ex) -> DataFrame:
    provider = provider_rows(ex["staff"], ex["code_map"])
    rows = person_rows(ex["patient"], ex["cohort"], ex["code_map"], provider)
    return conform_to_target(rows, PERSON).distinct()


def load_person(spark: SparkSession, source) -> DataFrame:
    """Person rows built from the extract at ``source``."""
    return load_person_rows(as_extract(spark, source))


def one_row_per_person_rows(ex) -> DataFrame:
    """The person load with one row per person: lowest race code, then address key, then the other columns."""
    provider = provider_rows(ex["staff"], ex["code_map"])
    rows = person_rows(ex["patient"], ex["cohort"], ex["code_map"], provider)
    cols = [f.name for f in PERSON.fields]
    order = ["_race_code", "location_source_value", "race_concept_id"] + [
        c for c in cols if c not in ("person_id", "location_source_value", "race_concept_id")
    ]
    w = Window.partitionBy("person_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return conform_to_target(
        rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1), PERSON
    )


def one_row_per_person(spark: SparkSession, source) -> DataFrame:
    return one_row_per_person_rows(as_extract(spark, source))


def address_key_query(spark: SparkSession, source) -> DataFrame:
    return address_key(as_extract(spark, source)["patient"])


def participant_person_ids_query(spark: SparkSession, source) -> DataFrame:
    return participant_person_ids(as_extract(spark, source)["cohort"])

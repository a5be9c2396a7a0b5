"""Provider table: active staff with a numeric id, a login department, an NPI and a mapped sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import code_label, code_text, left, whole_number
from cdmforge.operators.lookups import broadcast_if_small, code_list, map_required_code
from cdmforge.schemas import PROVIDER
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import conform_to_target


def numeric_provider_ids(staff: DataFrame) -> DataFrame:
    """Distinct staff ids that are whole numbers once trimmed, with their 64-bit value."""
    return (
        staff.select("prov_id")
        .distinct()
        .withColumn("provider_id", whole_number("prov_id"))
        .where(F.col("provider_id").isNotNull())
    )


def provider_rows(staff: DataFrame, code_map: DataFrame) -> DataFrame:
    """The provider load. One row per qualifying staff row and sex match; repeated staff rows stay repeated.

    A specialty resolves only through a code-list entry with a target; otherwise concept 0 and no name.
    """
    base = staff.where(
        (F.col("active_status_c") == 1)
        & whole_number("prov_id").isNotNull()
        & F.col("npi").isNotNull()
        & F.col("login_department_id").isNotNull()
    )
    with_sex = map_required_code(base, code_map, "sex_c", config.SH_GENDER, "gender_concept_id", "_sex_name")
    specialties = broadcast_if_small(
        code_list(code_map, config.SH_SPECIALTY, "_sp").where(F.col("_sp_target").isNotNull())
    )
    with_spec = with_sex.join(specialties, F.col("specialty_c").cast("long") == F.col("_sp_key"), "left")
    out = with_spec.select(
        whole_number("prov_id").alias("provider_id"),
        F.col("prov_name").alias("provider_name"),
        "npi",
        F.col("dea_number").alias("dea"),
        F.coalesce(F.col("_sp_target"), F.lit(config.UNMAPPED_CONCEPT)).alias("specialty_concept_id"),
        F.col("login_department_id").alias("care_site_id"),
        F.year("birth_date").alias("year_of_birth"),
        "gender_concept_id",
        F.col("prov_id").alias("provider_source_value"),
        left("_sp_name", config.SOURCE_VALUE_WIDTH).alias("specialty_source_value"),
        F.lit(0).alias("specialty_source_concept_id"),
        code_label(code_text("sex_c"), "_sex_name", None).alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
    )
    return conform_to_target(out, PROVIDER)


def load_provider(spark: SparkSession, source) -> DataFrame:
    """Provider rows built from the extract at ``source`` (a folder or an :class:`Extract`)."""
    ex = as_extract(spark, source)
    return provider_rows(ex["staff"], ex["code_map"])


def numeric_provider_ids_query(spark: SparkSession, source) -> DataFrame:
    """Staff ids that are whole numbers, with that number."""
    return numeric_provider_ids(as_extract(spark, source)["staff"])

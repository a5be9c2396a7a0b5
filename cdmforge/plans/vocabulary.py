"""Vocabulary and code-list queries: crosswalks, concept maps, closures and local code lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import code_label
from cdmforge.operators import lookups, terminology
from cdmforge.sources.extract import as_extract


def dx_icd_crosswalk(spark: SparkSession, source) -> DataFrame:
    """Every diagnosis with every combination of its ICD-10 and ICD-9 codes."""
    return terminology.dx_icd_crosswalk(as_extract(spark, source)["diagnosis"])


def dx_snomed_crosswalk(spark: SparkSession, source) -> DataFrame:
    """The ICD crosswalk extended with each qualifying SNOMED entry."""
    return terminology.dx_snomed_crosswalk(as_extract(spark, source)["diagnosis"])


def source_concepts(spark: SparkSession, source) -> DataFrame:
    """Valid ICD concepts of the Condition domain, names without double quotes."""
    return terminology.source_concepts(as_extract(spark, source)["concept"], config.ICD_VOCABULARIES, config.CONDITION_DOMAIN, True)


def standard_concept_map(spark: SparkSession, source) -> DataFrame:
    """One 'Maps to' hop from ICD Condition concepts to valid standard Condition concepts."""
    ex = as_extract(spark, source)
    return terminology.standard_concept_map(ex["concept"], ex["concept_relationship"]).select(
        "source_concept_id", "source_code", "standard_concept_id"
    )


def code_label_query(spark: SparkSession, source) -> DataFrame:
    """``code:name`` labels of ICD Condition source concepts, cut to 50 characters."""
    src = terminology.source_concepts(as_extract(spark, source)["concept"])
    return src.select("concept_id", code_label("concept_code", "concept_name").alias("label"))


def concept_ancestors(spark: SparkSession, source) -> DataFrame:
    """Transitive closure of 'Is a' with the fewest hops."""
    return terminology.concept_ancestors(as_extract(spark, source)["concept_relationship"])


def maps_to_closure(spark: SparkSession, source) -> DataFrame:
    """'Maps to' followed until a standard concept, from ICD Condition sources."""
    ex = as_extract(spark, source)
    return terminology.maps_to_closure(ex["concept"], ex["concept_relationship"])


def suggest_standard_concepts(spark: SparkSession, source) -> DataFrame:
    """For each diagnosis without a standard concept, the five most similarly named ones, for mapping by hand."""
    ex = as_extract(spark, source)
    return terminology.suggest_standard_concepts(ex["diagnosis"], ex["concept"], ex["concept_relationship"])


def map_local_code(spark: SparkSession, source) -> DataFrame:
    """Example: patient sex codes through the local gender vocabulary, 0 when unmapped."""
    ex = as_extract(spark, source)
    out = lookups.map_local_code(ex["patient"], ex["code_map"], "sex_c", config.SH_GENDER, "concept_id", "source_name")
    return out.select("pat_id", F.col("sex_c").alias("code"), "source_name", "concept_id")


def map_required_code(spark: SparkSession, source) -> DataFrame:
    """Example: staff sex codes; rows without a mapped entry drop."""
    ex = as_extract(spark, source)
    out = lookups.map_required_code(ex["staff"], ex["code_map"], "sex_c", config.SH_GENDER, "concept_id", "source_name")
    return out.select("prov_id", F.col("sex_c").alias("code"), "source_name", "concept_id")


def decode_codes(spark: SparkSession, source) -> DataFrame:
    """Example: admit source and discharge disposition names of each encounter."""
    ex = as_extract(spark, source)
    out = lookups.decode_codes(
        ex["encounter"].select("pat_enc_csn_id", "admit_source_c", "disch_disp_c"),
        ex["code_map"],
        [("admit_source_c", config.SH_ADMIT, "admit_source_name"), ("disch_disp_c", config.SH_DISCHARGE, "discharge_name")],
    )
    return out.select("pat_enc_csn_id", "admit_source_name", "discharge_name")

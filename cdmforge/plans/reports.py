"""Reports over the extract and the loads: recodes, late rows, repeats, open stays, coverage and attrition.

Each report is a small aggregate or projection of the extract, or of the rows the loads write. They help
a data team see what the loads drop, collapse or cannot map, without changing what the loads do.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import condition_type, era, era_pick, stop_reason
from cdmforge.operators import events
from cdmforge.operators.lookups import broadcast_if_small, code_list
from cdmforge.operators.terminology import code_key, dx_icd_crosswalk, standard_concept_map
from cdmforge.plans.common import cohort_for_join, cohort_members
from cdmforge.sources.extract import as_extract


def condition_type_recode(spark: SparkSession, source) -> DataFrame:
    """Each diagnosis row with its condition type (primary or not) and the stay's stop reason."""
    ex = as_extract(spark, source)
    enc = ex["encounter"].select("pat_enc_csn_id", "disch_disp_c")
    return ex["encounter_dx"].join(enc, "pat_enc_csn_id", "inner").select(
        "pat_enc_csn_id",
        "dx_id",
        condition_type("primary_dx_yn").alias("condition_type_concept_id"),
        stop_reason("disch_disp_c").alias("stop_reason"),
    )


def era_code_choice_rows(encounter_dx: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Diagnosis rows times their code pairs, with the era of the row's date and that era's code."""
    xw = broadcast_if_small(dx_icd_crosswalk(diagnosis).select("dx_id", "icd10_code", "icd9_code"))
    rows = encounter_dx.join(xw, "dx_id", "inner")
    return rows.withColumn("era", era("contact_date", null_era="ICD9")).withColumn(
        "era_code", era_pick("contact_date", "icd10_code", "icd9_code")
    )


def era_code_choice(spark: SparkSession, source) -> DataFrame:
    """The ICD code in force on each diagnosis row's date: ICD-10 from the cutover, ICD-9 before."""
    ex = as_extract(spark, source)
    return era_code_choice_rows(ex["encounter_dx"], ex["diagnosis"]).select(
        "pat_enc_csn_id", "dx_id", "contact_date", "era", "era_code"
    )


def late_diagnosis_rows(spark: SparkSession, source, min_gap_days: int = 30) -> DataFrame:
    """Distinct diagnosis rows dated more than ``min_gap_days`` after their encounter, with the gap."""
    ex = as_extract(spark, source)
    enc = ex["encounter"].select("pat_enc_csn_id", F.col("contact_date").alias("_enc_date"))
    rows = ex["encounter_dx"].select("pat_enc_csn_id", "dx_id", "line", "contact_date").join(enc, "pat_enc_csn_id")
    late = rows.where(F.col("contact_date") > F.col("_enc_date") + F.expr(f"INTERVAL {int(min_gap_days)} DAYS"))
    return late.select(
        "pat_enc_csn_id",
        "dx_id",
        "line",
        "contact_date",
        F.datediff(F.to_date("contact_date"), F.to_date("_enc_date")).cast("int").alias("gap_days"),
    ).distinct()


REPEAT_AUDIT_TABLES = ("staff", "cohort", "encounter_dx", "adt_event")


def duplicate_source_rows(spark: SparkSession, source, tables=REPEAT_AUDIT_TABLES) -> DataFrame:
    """Total rows, distinct rows (NULLs equal) and repeated rows of each listed extract table.

    Both counts come from one aggregation per table: rows are grouped by all columns and the group
    sizes summed, so the table is read once.
    """
    ex = as_extract(spark, source)
    parts = []
    for name in tables:
        df = ex[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.col("distinct_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def open_stays(spark: SparkSession, source, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Cohort hospital stays with no discharge time, with each attending still current at ``as_of``."""
    ex = as_extract(spark, source)
    members = cohort_for_join(ex["cohort"]).select("pat_id").distinct()
    return events.open_stays(ex["encounter"], ex["attending"], members, as_of)


def attending_at_discharge(spark: SparkSession, source, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Attending providers whose interval covers each hospital stay's discharge time."""
    ex = as_extract(spark, source)
    return events.attending_at_discharge(ex["encounter"], ex["attending"], as_of)


def unmapped_diagnosis_codes(spark: SparkSession, source) -> DataFrame:
    """ICD codes in force on cohort diagnosis rows that map to no standard Condition or Observation concept.

    One row per (era, code) with the number of diagnosis rows using it and of distinct patients. A row counts
    once for a code however many pairs of ICD-10 and ICD-9 codes its diagnosis has. The
    mapped codes form a vocabulary-sized set that is broadcast after a size check, so the anti-join
    does not shuffle the diagnosis rows, whose hot diagnosis would otherwise land in one task.
    """
    ex = as_extract(spark, source)
    members = cohort_for_join(ex["cohort"]).select("pat_id").distinct()
    dx = ex["encounter_dx"].join(members, "pat_id", "left_semi")
    pairs = dx_icd_crosswalk(ex["diagnosis"])
    codes = pairs.select("dx_id", F.lit("ICD10").alias("era"), F.col("icd10_code").alias("era_code")).union(
        pairs.select("dx_id", F.lit("ICD9"), "icd9_code")
    )
    codes = broadcast_if_small(codes.where(F.col("era_code").isNotNull()).distinct())
    rows = dx.withColumn("era", era("contact_date", null_era="ICD9")).join(codes, ["dx_id", "era"])
    mapped = (
        standard_concept_map(ex["concept"], ex["concept_relationship"], config.CONDITION_DOMAIN)
        .select("source_code")
        .unionByName(
            standard_concept_map(ex["concept"], ex["concept_relationship"], config.OBSERVATION_DOMAIN).select(
                "source_code"
            )
        )
        .select(F.col("source_code").alias("_mapped_code"))
        .distinct()
    )
    unmapped = rows.join(
        broadcast_if_small(mapped), code_key("era_code") == F.col("_mapped_code"), "left_anti"
    )
    return unmapped.groupBy("era", "era_code").agg(
        F.count(F.lit(1)).alias("dx_rows"), F.countDistinct("pat_id").alias("patients")
    )


def _codes_in_use(ex) -> dict[str, DataFrame]:
    """For each local vocabulary the loads use, the distinct non-null integer codes that appear."""

    def col(table: str, c: str) -> DataFrame:
        return ex[table].select(F.col(c).cast("long").alias("code")).where(F.col("code").isNotNull())

    races = (
        ex["patient"]
        .select(F.explode("race_c").alias("code"))
        .select(F.col("code").cast("long"))
        .where(F.col("code").isNotNull())
    )
    used = {
        config.SH_GENDER: col("patient", "sex_c").unionByName(col("staff", "sex_c")),
        config.SH_RACE: races,
        config.SH_ETHNICITY: col("patient", "ethnic_group_c"),
        config.SH_SPECIALTY: col("staff", "specialty_c"),
        config.SH_VISIT: col("encounter", "adt_pat_class_c"),
        config.SH_ADMIT: col("encounter", "admit_source_c"),
        config.SH_DISCHARGE: col("encounter", "disch_disp_c"),
        config.SH_SPECIMEN: col("lab_specimen", "specimen_type_c"),
        config.SH_ANATOMIC_SITE: col("lab_specimen", "spec_source_c"),
    }
    return {v: df.distinct() for v, df in used.items()}


def mapping_coverage(spark: SparkSession, source) -> DataFrame:
    """Per local vocabulary: distinct codes in use, how many have a code-list entry, how many map."""
    ex = as_extract(spark, source)
    parts = []
    for vocabulary, codes in _codes_in_use(ex).items():
        cl = code_list(ex["code_map"], vocabulary, "_cv").groupBy("_cv_key").agg(
            F.max(F.col("_cv_target").isNotNull().cast("int")).alias("_mapped")
        )
        joined = codes.join(broadcast_if_small(cl), F.col("code") == F.col("_cv_key"), "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("codes_used"),
                F.count("_cv_key").alias("codes_matched"),
                F.coalesce(F.sum("_mapped"), F.lit(0)).alias("codes_mapped"),
            ).select(
                F.lit(vocabulary).alias("vocabulary"),
                F.col("codes_used").cast("long"),
                F.col("codes_matched").cast("long"),
                F.col("codes_mapped").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ATTRITION_STEPS = ("cohort", "in_patient", "sex_known", "race_known", "ethnicity_known")


def cohort_attrition(spark: SparkSession, source) -> DataFrame:
    """Distinct cohort patients left after each person-load requirement, in the order they apply.

    Each requirement is a flag per patient; one aggregation counts the patients meeting a step and all
    steps before it. A race is known when at least one of the patient's race entries has a code-list match.
    """
    ex = as_extract(spark, source)
    members = cohort_members(ex["cohort"]).select("pat_id").distinct()
    cm = ex["code_map"]

    def has_entry(vocabulary: str) -> DataFrame:
        return broadcast_if_small(code_list(cm, vocabulary, "_k").select("_k_key").distinct())

    pats = ex["patient"].select("pat_id", "sex_c", "ethnic_group_c", "race_c")
    race_known = (
        pats.select("pat_id", F.explode("race_c").alias("_race"))
        .withColumn("_race", F.col("_race").cast("long"))
        .join(has_entry(config.SH_RACE), F.col("_race") == F.col("_k_key"), "left_semi")
        .select("pat_id")
        .distinct()
        .withColumn("_race_ok", F.lit(1))
    )
    flags = (
        pats.withColumn("_in_patient", F.lit(1))
        .join(
            has_entry(config.SH_GENDER).withColumn("_sex_ok", F.lit(1)),
            F.col("sex_c").cast("long") == F.col("_k_key"),
            "left",
        )
        .drop("_k_key")
        .join(
            has_entry(config.SH_ETHNICITY).withColumn("_eth_ok", F.lit(1)),
            F.col("ethnic_group_c").cast("long") == F.col("_k_key"),
            "left",
        )
        .drop("_k_key")
        .join(race_known, "pat_id", "left")
        .select("pat_id", "_in_patient", "_sex_ok", "_race_ok", "_eth_ok")
        .groupBy("pat_id")
        .agg(*[F.max(c).alias(c) for c in ("_in_patient", "_sex_ok", "_race_ok", "_eth_ok")])
    )
    per = members.join(flags, "pat_id", "left").fillna(0, ["_in_patient", "_sex_ok", "_race_ok", "_eth_ok"])
    step1 = F.col("_in_patient") == 1
    step2 = step1 & (F.col("_sex_ok") == 1)
    step3 = step2 & (F.col("_race_ok") == 1)
    step4 = step3 & (F.col("_eth_ok") == 1)
    counts = per.agg(
        F.count(F.lit(1)).alias("cohort"),
        F.count(F.when(step1, 1)).alias("in_patient"),
        F.count(F.when(step2, 1)).alias("sex_known"),
        F.count(F.when(step3, 1)).alias("race_known"),
        F.count(F.when(step4, 1)).alias("ethnicity_known"),
    )
    stack = ", ".join(f"'{s}', {i + 1}, `{s}`" for i, s in enumerate(ATTRITION_STEPS))
    return counts.select(F.expr(f"stack({len(ATTRITION_STEPS)}, {stack}) AS (step, step_order, patients)")).select(
        "step", F.col("step_order").cast("int"), F.col("patients").cast("long")
    )

"""Visit-detail table: one row per closed ADT segment of a discharged cohort stay.

Stage: pair ADT events into segments, keep those of discharged cohort stays, decode codes, label the
segment and number it (gap-free ids, rank within the stay, links). Load: resolve the visit, times,
concepts and provider, replace this module's rows and write them in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import first_non_null, guarded_end_time, left, stay_label, whole_number
from cdmforge.operators.events import adt_segment_pairs
from cdmforge.operators.lookups import decode_codes, map_local_code
from cdmforge.operators.sequence import number_segments
from cdmforge.plans.common import attach_provider_id, cohort_people
from cdmforge.schemas import VISIT_DETAIL
from cdmforge.sources.warehouse import conform_to_target

_ENCOUNTER_COLS = (
    "pat_enc_csn_id",
    "contact_date",
    "department_name",
    "appt_time",
    "checkin_time",
    "checkout_time",
    "appt_prc_name",
    "hosp_disch_time",
    "adt_pat_class_c",
    "adt_patient_stat_c",
    "admit_source_c",
    "disch_disp_c",
    "ed_disposition_c",
    "hospital_area_id",
    "attending_prov_id",
    "visit_occurrence_id",
)


def segments_with_encounter(adt_event: DataFrame, encounter: DataFrame, *more: str) -> DataFrame:
    """ADT segments joined to their encounter's columns by encounter id; ``more`` names further columns to keep."""
    segs = adt_segment_pairs(adt_event, keep_location=True)
    enc = encounter.select(F.col("pat_id").alias("enc_pat_id"), *_ENCOUNTER_COLS, *more)
    return segs.join(enc, "pat_enc_csn_id", "inner")


def segment_times(df: DataFrame) -> DataFrame:
    """Start: first known of opening time, check-in, appointment, contact date. End: guarded, see below.

    e1 is the first known of closing time, discharge and check-out; e2 the first known of discharge and
    check-out. The end is e1 if not before the start, else e2 if not before the start, else NULL.
    """
    start = first_non_null("open_time", "checkin_time", "appt_time", "contact_date")
    e1 = first_non_null("close_time", "hosp_disch_time", "checkout_time")
    e2 = first_non_null("hosp_disch_time", "checkout_time")
    return df.withColumn("start_time", start).withColumn("end_time", guarded_end_time("start_time", [e1, e2]))


def one_entry_per_code(code_map: DataFrame, vocabularies) -> DataFrame:
    """The code list of the given vocabularies with one entry per code: the lowest name and its target.

    The descriptive columns of a visit-detail row (stay label, admit source, discharge names and
    concepts) use this list, so a code listed twice cannot turn one stay segment into two rows.
    """
    cm = code_map.where(F.col("source_vocabulary_id").isin(list(vocabularies)))
    # Codes are grouped by their numeric value, the key the lookups match on ('05' and '5' are one code).
    best = cm.groupBy("source_vocabulary_id", whole_number("source_code").alias("_code")).agg(
        F.min(F.struct("source_name", "target_concept_id", "source_code")).alias("_best")
    )
    return best.select(
        "source_vocabulary_id",
        F.col("_best.source_code").alias("source_code"),
        F.col("_best.source_name").alias("source_name"),
        F.col("_best.target_concept_id").alias("target_concept_id"),
    )


DESCRIPTIVE_VOCABULARIES = (
    config.SH_SERVICE,
    config.SH_ADMIT,
    config.SH_DISCHARGE,
    config.SH_VISIT,
    config.SH_PATIENT_STATUS,
    config.SH_ED_DISPOSITION,
)


def with_stay_label(df: DataFrame, code_map: DataFrame) -> DataFrame:
    """Add the service name and the segment label (department with procedure or with room, bed, service)."""
    named = decode_codes(df, code_map, [("pat_service_c", config.SH_SERVICE, "service_name")])
    return named.withColumn(
        "label", stay_label("department_name", "appt_prc_name", "room_id", "bed_id", "service_name")
    )


def numbered_stays(ex) -> DataFrame:
    """Segments of discharged cohort stays with their encounter's columns and ``people``, ranked and numbered.

    Whose stay it is goes by the encounter; the events' own patient only pairs them. Stays meet each cohort patient
    once, and every decode comes after the numbering, so neither a patient listed twice nor a code listed
    twice can shift the ids.
    """
    stays = ex["encounter"].where(F.col("hosp_disch_time").isNotNull()).join(cohort_people(ex), "pat_id", "inner")
    return number_segments(segments_with_encounter(ex["adt_event"], stays, "people"))


def stage_rows(ex) -> DataFrame:
    """Segments of discharged cohort stays, decoded, labelled, ranked and numbered."""
    segs = numbered_stays(ex)
    segs = segs.select("enc_pat_id", *(c for c in segs.columns if c not in ("enc_pat_id", "people")), F.inline("people"))
    descriptive = one_entry_per_code(ex["code_map"], DESCRIPTIVE_VOCABULARIES)
    segs = with_stay_label(segs, descriptive)
    segs = segs.withColumn(
        "visit_code",
        F.when(F.col("pat_lvl_of_care_c") == config.ICU_LEVEL_OF_CARE, F.lit(config.ICU_VISIT_CODE)).otherwise(
            F.col("adt_pat_class_c")
        ),
    )
    segs = decode_codes(
        segs,
        code_map=descriptive,
        pairs=[
            ("admit_source_c", config.SH_ADMIT, "admit_source_name"),
            ("disch_disp_c", config.SH_DISCHARGE, "discharge_name"),
            ("adt_pat_class_c", config.SH_VISIT, "adt_pat_class_name"),
            ("adt_patient_stat_c", config.SH_PATIENT_STATUS, "adt_patient_stat_name"),
            ("ed_disposition_c", config.SH_ED_DISPOSITION, "ed_disposition_name"),
        ],
    )
    return segs


def source_values(ex) -> DataFrame:
    """What the source says about each visit detail: its label and the names and concepts of its codes.

    One row per visit detail and combination of code-list entries, so a code listed under two names shows both.
    """
    rows = numbered_stays(ex).where(F.col("visit_occurrence_id").isNotNull())
    rows = with_stay_label(rows, ex["code_map"])
    for code, vocabulary, concept, name in (
        ("admit_source_c", config.SH_ADMIT, "admitting_source_concept_id", "admit_source_name"),
        ("disch_disp_c", config.SH_DISCHARGE, "discharge_to_concept_id", "discharge_name"),
    ):
        rows = map_local_code(rows, ex["code_map"], code, vocabulary, concept, name)
    rows = decode_codes(
        rows,
        ex["code_map"],
        [
            ("adt_pat_class_c", config.SH_VISIT, "adt_pat_class_name"),
            ("adt_patient_stat_c", config.SH_PATIENT_STATUS, "adt_patient_stat_name"),
            ("ed_disposition_c", config.SH_ED_DISPOSITION, "ed_disposition_name"),
        ],
    )
    return rows.select(
        "visit_detail_id",
        F.col("pat_enc_csn_id").cast("string").alias("visit_source_value"),
        F.col("label").alias("visit_detail_source_value"),
        F.lit(0).alias("visit_detail_source_concept_id"),
        left("admit_source_name", config.SOURCE_VALUE_WIDTH).alias("admitting_source_value"),
        "admitting_source_concept_id",
        left("discharge_name", config.SOURCE_VALUE_WIDTH).alias("discharge_to_source_value"),
        "discharge_to_concept_id",
        "adt_pat_class_name",
        "adt_patient_stat_name",
        "ed_disposition_name",
    ).distinct()


def load_rows(ex, staged: DataFrame, provider: DataFrame) -> DataFrame:
    """Visit-detail rows of staged segments whose encounter has a visit; equal rows are left to the write."""
    rows = staged.where(F.col("visit_occurrence_id").isNotNull())
    rows = segment_times(rows)
    rows = map_local_code(rows, ex["code_map"], "visit_code", config.SH_VISIT, "visit_detail_concept_id")
    descriptive = one_entry_per_code(ex["code_map"], DESCRIPTIVE_VOCABULARIES)
    rows = map_local_code(rows, descriptive, "admit_source_c", config.SH_ADMIT, "admitting_source_concept_id")
    rows = map_local_code(rows, descriptive, "disch_disp_c", config.SH_DISCHARGE, "discharge_to_concept_id")
    rows = attach_provider_id(rows, provider, "attending_prov_id")
    out = rows.select(
        "visit_detail_id",
        "person_id",
        "visit_detail_concept_id",
        F.to_date("start_time").alias("visit_detail_start_date"),
        F.col("start_time").alias("visit_detail_start_datetime"),
        F.to_date("end_time").alias("visit_detail_end_date"),
        F.col("end_time").alias("visit_detail_end_datetime"),
        F.lit(config.VISIT_DETAIL_TYPE).alias("visit_detail_type_concept_id"),
        "provider_id",
        F.col("hospital_area_id").alias("care_site_id"),
        F.col("label").alias("visit_detail_source_value"),
        F.lit(0).alias("visit_detail_source_concept_id"),
        left("admit_source_name", config.SOURCE_VALUE_WIDTH).alias("admitting_source_value"),
        "admitting_source_concept_id",
        left("discharge_name", config.SOURCE_VALUE_WIDTH).alias("discharge_to_source_value"),
        "discharge_to_concept_id",
        "preceding_visit_detail_id",
        "visit_detail_parent_id",
        "visit_occurrence_id",
        F.lit(config.MODULE_VISIT_DETAIL).alias("etl_module"),
        F.col("pat_enc_csn_id").cast("string").alias("visit_source_value"),
    )
    return conform_to_target(out, VISIT_DETAIL)


def ordered_for_write(df: DataFrame, key: str = "visit_detail_id") -> DataFrame:
    """Range-partition and sort by ``key`` so the files are written in key order."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, key).sortWithinPartitions(key)


VISIT_DETAIL_RESULT = (
    "visit_detail_id",
    "person_id",
    "visit_detail_concept_id",
    "visit_detail_start_datetime",
    "visit_detail_end_datetime",
    "visit_detail_type_concept_id",
    "provider_id",
    "care_site_id",
    "preceding_visit_detail_id",
    "visit_detail_parent_id",
    "visit_occurrence_id",
)

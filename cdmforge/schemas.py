"""Declared schemas of the extract tables and of the target tables.

Extract tables are read with these schemas, so a job never depends on what a file happens to infer.
Target schemas fix the column order and types of every table the loads write.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_F = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SNOMED_MAP_ENTRY = _struct(
    ("mapping_id", _L),
    ("entity_ini", _S),
    ("entity_item", T.DecimalType(12, 2)),
    ("snomed_code", _S),
    ("snomed_name", _S),
)

EXTRACT: dict[str, T.StructType] = {
    "diagnosis": _struct(
        ("dx_id", _L),
        ("dx_name", _S),
        ("icd10_codes", T.ArrayType(_S)),
        ("icd9_codes", T.ArrayType(_S)),
        ("snomed_maps", T.ArrayType(SNOMED_MAP_ENTRY)),
    ),
    "concept": _struct(
        ("concept_id", _I),
        ("concept_code", _S),
        ("concept_name", _S),
        ("vocabulary_id", _S),
        ("domain_id", _S),
        ("standard_concept", _S),
        ("invalid_reason", _S),
    ),
    "concept_relationship": _struct(("concept_id_1", _I), ("concept_id_2", _I), ("relationship_id", _S)),
    "code_map": _struct(
        ("source_vocabulary_id", _S), ("source_code", _S), ("source_name", _S), ("target_concept_id", _I)
    ),
    "facility": _struct(("facility_id", _L), ("facility_name", _S)),
    "department": _struct(("department_id", _L), ("department_name", _S), ("rev_loc_id", _L)),
    "staff": _struct(
        ("prov_id", _S),
        ("prov_name", _S),
        ("sex_c", _I),
        ("active_status_c", _I),
        ("dea_number", _S),
        ("birth_date", _TS),
        ("npi", _S),
        ("specialty_c", _I),
        ("login_department_id", _L),
    ),
    "patient": _struct(
        ("pat_id", _S),
        ("birth_date", _TS),
        ("sex_c", _I),
        ("ethnic_group_c", _I),
        ("race_c", T.ArrayType(_I)),
        ("cur_pcp_prov_id", _S),
        ("cur_prim_loc_id", _L),
        ("add_line_1", _S),
        ("add_line_2", _S),
        ("city", _S),
        ("state_abbr", _S),
        ("zip", _S),
        ("county_c", _S),
    ),
    "cohort": _struct(("participant_id", _S), ("pat_id", _S)),
    "encounter": _struct(
        ("pat_enc_csn_id", _L),
        ("pat_id", _S),
        ("contact_date", _TS),
        ("enc_type_c", _I),
        ("visit_prov_id", _S),
        ("department_id", _L),
        ("department_name", _S),
        ("appt_time", _TS),
        ("checkin_time", _TS),
        ("checkout_time", _TS),
        ("appt_prc_id", _S),
        ("appt_prc_name", _S),
        ("hsp_account_id", _L),
        ("hosp_admsn_time", _TS),
        ("hosp_disch_time", _TS),
        ("adt_pat_class_c", _I),
        ("adt_patient_stat_c", _I),
        ("admit_source_c", _I),
        ("disch_disp_c", _I),
        ("ed_disposition_c", _I),
        ("hospital_area_id", _L),
        ("attending_prov_id", _S),
        ("bill_attend_prov_id", _S),
        ("visit_occurrence_id", _L),
    ),
    "attending": _struct(
        ("pat_enc_csn_id", _L), ("prov_id", _S), ("attend_from_date", _TS), ("attend_to_date", _TS)
    ),
    "adt_event": _struct(
        ("event_id", _L),
        ("next_out_event_id", _L),
        ("pat_id", _S),
        ("pat_enc_csn_id", _L),
        ("event_type_c", _I),
        ("seq_num_in_enc", _I),
        ("effective_time", _TS),
        ("pat_service_c", _I),
        ("pat_lvl_of_care_c", _I),
        ("room_id", _S),
        ("bed_id", _S),
    ),
    "encounter_dx": _struct(
        ("pat_enc_csn_id", _L),
        ("pat_id", _S),
        ("line", _I),
        ("dx_id", _L),
        ("contact_date", _TS),
        ("primary_dx_yn", _S),
    ),
    "lab_specimen": _struct(
        ("specimen_col_id", _L),
        ("spec_ept_pat_id", _S),
        ("spec_source_c", _I),
        ("spec_dtm_collected", _TS),
        ("spec_dtm_received", _TS),
        ("specimen_type_c", _I),
        ("specimen_unit_c", _I),
        ("specimen_size", _F),
    ),
}

# Columns that the extract promises are never null.
FILLED: dict[str, tuple[str, ...]] = {
    "diagnosis": ("dx_id", "icd10_codes", "icd9_codes", "snomed_maps"),
    "concept": ("concept_id", "concept_code", "concept_name", "domain_id", "vocabulary_id"),
    "concept_relationship": ("concept_id_1", "concept_id_2", "relationship_id"),
    "code_map": ("source_code", "source_name", "source_vocabulary_id"),
    "staff": ("prov_id",),
    "patient": ("pat_id", "race_c"),
    "cohort": ("participant_id", "pat_id"),
    "encounter": ("pat_enc_csn_id", "pat_id"),
    "attending": ("attend_from_date", "pat_enc_csn_id"),
    "adt_event": ("event_id", "event_type_c", "pat_enc_csn_id", "pat_id", "pat_lvl_of_care_c", "pat_service_c"),
    "encounter_dx": ("dx_id", "line", "pat_enc_csn_id", "pat_id"),
    "lab_specimen": ("spec_ept_pat_id", "specimen_col_id"),
}

PERSON = _struct(
    ("person_id", _L),
    ("gender_concept_id", _I),
    ("year_of_birth", _I),
    ("month_of_birth", _I),
    ("day_of_birth", _I),
    ("birth_datetime", _TS),
    ("race_concept_id", _I),
    ("ethnicity_concept_id", _I),
    ("location_source_value", _S),
    ("provider_id", _L),
    ("care_site_id", _L),
    ("person_source_value", _S),
    ("gender_source_value", _S),
    ("gender_source_concept_id", _I),
    ("race_source_value", _S),
    ("race_source_concept_id", _I),
    ("ethnicity_source_value", _S),
    ("ethnicity_source_concept_id", _I),
)

PROVIDER = _struct(
    ("provider_id", _L),
    ("provider_name", _S),
    ("npi", _S),
    ("dea", _S),
    ("specialty_concept_id", _I),
    ("care_site_id", _L),
    ("year_of_birth", _I),
    ("gender_concept_id", _I),
    ("provider_source_value", _S),
    ("specialty_source_value", _S),
    ("specialty_source_concept_id", _I),
    ("gender_source_value", _S),
    ("gender_source_concept_id", _I),
)

VISIT_DETAIL = _struct(
    ("visit_detail_id", _L),
    ("person_id", _L),
    ("visit_detail_concept_id", _I),
    ("visit_detail_start_date", _D),
    ("visit_detail_start_datetime", _TS),
    ("visit_detail_end_date", _D),
    ("visit_detail_end_datetime", _TS),
    ("visit_detail_type_concept_id", _I),
    ("provider_id", _L),
    ("care_site_id", _L),
    ("visit_detail_source_value", _S),
    ("visit_detail_source_concept_id", _I),
    ("admitting_source_value", _S),
    ("admitting_source_concept_id", _I),
    ("discharge_to_source_value", _S),
    ("discharge_to_concept_id", _I),
    ("preceding_visit_detail_id", _L),
    ("visit_detail_parent_id", _L),
    ("visit_occurrence_id", _L),
    ("etl_module", _S),
    ("visit_source_value", _S),
)

CONDITION_OCCURRENCE = _struct(
    ("person_id", _L),
    ("condition_concept_id", _I),
    ("condition_start_date", _D),
    ("condition_start_datetime", _TS),
    ("condition_end_date", _D),
    ("condition_end_datetime", _TS),
    ("condition_type_concept_id", _I),
    ("stop_reason", _S),
    ("provider_id", _L),
    ("visit_occurrence_id", _L),
    ("condition_source_value", _S),
    ("condition_source_concept_id", _I),
    ("condition_status_source_value", _S),
    ("condition_status_concept_id", _I),
    ("etl_module", _S),
)

OBSERVATION = _struct(
    ("person_id", _L),
    ("observation_concept_id", _I),
    ("observation_date", _D),
    ("observation_datetime", _TS),
    ("observation_type_concept_id", _I),
    ("value_as_number", _F),
    ("value_as_string", _S),
    ("value_as_concept_id", _I),
    ("qualifier_concept_id", _I),
    ("unit_concept_id", _I),
    ("provider_id", _L),
    ("visit_occurrence_id", _L),
    ("observation_source_value", _S),
    ("observation_source_concept_id", _I),
    ("unit_source_value", _S),
    ("qualifier_source_value", _S),
    ("etl_module", _S),
)

SPECIMEN = _struct(
    ("person_id", _L),
    ("specimen_concept_id", _I),
    ("specimen_type_concept_id", _I),
    ("specimen_date", _D),
    ("specimen_datetime", _TS),
    ("quantity", _F),
    ("unit_concept_id", _I),
    ("anatomic_site_concept_id", _I),
    ("disease_status_concept_id", _I),
    ("specimen_source_id", _S),
    ("specimen_source_value", _S),
    ("unit_source_value", _S),
    ("anatomic_site_source_value", _S),
    ("disease_status_source_value", _S),
    ("etl_module", _S),
)

LOCATION = _struct(
    ("location_id", _L),
    ("address_1", _S),
    ("address_2", _S),
    ("city", _S),
    ("state", _S),
    ("zip", _S),
    ("county", _S),
    ("location_source_value", _S),
)

CARE_SITE = _struct(("care_site_id", _L), ("care_site_name", _S), ("care_site_source_value", _S))

VISIT_OCCURRENCE = _struct(
    ("visit_occurrence_id", _L),
    ("person_id", _L),
    ("visit_concept_id", _I),
    ("visit_start_date", _D),
    ("visit_start_datetime", _TS),
    ("visit_end_date", _D),
    ("visit_end_datetime", _TS),
    ("visit_type_concept_id", _I),
    ("provider_id", _L),
    ("care_site_id", _L),
    ("visit_source_value", _S),
)

OBSERVATION_PERIOD = _struct(("person_id", _L), ("observation_period_start_date", _D), ("observation_period_end_date", _D))

DEATH = _struct(("person_id", _L), ("death_date", _D), ("death_datetime", _TS), ("death_type_concept_id", _I))

# Tables that only the care-site load reads; an extract for the other loads may lack them.
SITE_TABLES = ("facility", "department")

# Target tables, their schemas and the surrogate key added at write time (None: no key).
TARGETS: dict[str, tuple[T.StructType, str | None]] = {
    "provider": (PROVIDER, None),
    "person": (PERSON, None),
    "visit_detail": (VISIT_DETAIL, None),
    "condition_occurrence": (CONDITION_OCCURRENCE, "condition_occurrence_id"),
    "observation": (OBSERVATION, "observation_id"),
    "specimen": (SPECIMEN, "specimen_id"),
    "location": (LOCATION, None),
    "care_site": (CARE_SITE, None),
    "visit_occurrence": (VISIT_OCCURRENCE, None),
    "observation_period": (OBSERVATION_PERIOD, None),
    "death": (DEATH, None),
}

"""Fixed values of the conversion: coding cutover, concept ids, vocabularies and module names."""

from __future__ import annotations

import datetime as _dt

# The day diagnosis coding moved from ICD-9 to ICD-10 in US claims data.
ICD10_CUTOVER = _dt.datetime(2015, 10, 1)

# Clock used for attending intervals that are still open, unless a run fixes its own.
DEFAULT_AS_OF = _dt.datetime(2021, 1, 1)

# OMOP concept ids written as constants by the loads.
PRIMARY_DIAGNOSIS_TYPE = 44786627  # primary condition
SECONDARY_DIAGNOSIS_TYPE = 44786629  # secondary condition
FINAL_DIAGNOSIS_STATUS = 4230359  # "Final diagnosis"
FINAL_DIAGNOSIS_STATUS_NAME = "Final diagnosis"
OBSERVATION_TYPE = 38000282  # chief complaint
SPECIMEN_TYPE = 32817  # EHR
VISIT_DETAIL_TYPE = 44818518  # visit derived from EHR record
UNMAPPED_CONCEPT = 0

# Discharge disposition code meaning the patient died, and the stop reasons derived from it.
EXPIRED_DISPOSITION = 20
DEATH_TYPE = 32817  # recorded in the health record
STOP_REASON_EXPIRED = "Expired"
STOP_REASON_DISCHARGED = "Discharged"

# Level of care meaning intensive care, and the visit code used for it in the local visit vocabulary.
ICU_LEVEL_OF_CARE = 6
ICU_VISIT_CODE = 9999

# Encounter type of a hospital stay; every other non-null type is ambulatory.
HOSPITAL_ENCOUNTER_TYPE = 3

# ADT event types: an opening event is any type but these; a closing event is one of these.
ADT_NOT_OPENING_TYPES = (4, 5, 6)
ADT_CLOSING_TYPES = (2, 4)

# Standard vocabularies.
ICD_VOCABULARIES = ("ICD9CM", "ICD10CM")
ICD9_VOCABULARY = "ICD9CM"
ICD10_VOCABULARY = "ICD10CM"
SNOMED_VOCABULARIES = ("SNOMED",)
CONDITION_DOMAIN = "Condition"
OBSERVATION_DOMAIN = "Observation"
MAPS_TO = "Maps to"
IS_A = "Is a"
STANDARD_FLAG = "S"

# External concept map entries that link a diagnosis to SNOMED.
SNOMED_MAP_ENTITY = "EDG"
SNOMED_MAP_ITEM = "0.10"
SNOMED_CODE_PREFIX = "SNOMED#"

# Local code-list vocabularies.
SH_GENDER = "SH_gender"
SH_RACE = "SH_race"
SH_ETHNICITY = "SH_ethnicity"
SH_SPECIALTY = "SH_specialty"
SH_VISIT = "SH_visit"
SH_ADMIT = "SH_admit"
SH_DISCHARGE = "SH_discharge"
SH_SPECIMEN = "SH_specimen"
SH_ANATOMIC_SITE = "SH_anatomic_site"
SH_SERVICE = "SH_service"
SH_PATIENT_STATUS = "SH_patient_status"
SH_ED_DISPOSITION = "SH_ed_disposition"

# Target widths of text columns.
SOURCE_VALUE_WIDTH = 50
ADDRESS_KEY_WIDTH = 50

# Module tags: each fact row carries the name of the job that wrote it.
MODULE_VISIT_DETAIL = "load_visit_detail"
MODULE_CONDITION_ICD_AMB = "load_condition_icd_amb"
MODULE_CONDITION_ICD_HSP = "load_condition_icd_hsp"
MODULE_CONDITION_SNOMED_AMB = "load_condition_snomed_amb"
MODULE_CONDITION_SNOMED_HSP = "load_condition_snomed_hsp"
MODULE_OBSERVATION_AMB = "load_observation_amb"
MODULE_OBSERVATION_HSP = "load_observation_hsp"
MODULE_SPECIMEN = "load_specimen"

# Largest lookup that is broadcast to every task: rows, and bytes of data. A broadcast takes several times its data in the
# memory of the driver and of every task, and jobs that run side by side each hold their own.
BROADCAST_ROW_LIMIT = 250_000
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024

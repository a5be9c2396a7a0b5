"""Runnable jobs: each stages its rows, loads them and writes its target, against one output root.

Every job takes the extract (a folder or an :class:`~cdmforge.sources.extract.Extract`) and a
:class:`~cdmforge.sources.warehouse.Warehouse`. The functions named after a job take
``(spark, source)``, run the job into a fresh output root under the session's shared folder and
return what the job wrote, so each can be run and inspected on its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.plans import diagnoses, places, specimen, visit_detail, visits
from cdmforge.plans.diagnoses import DiagnosisModule, MatchOptions
from cdmforge.plans.person import load_person_rows
from cdmforge.plans.provider import provider_rows
from cdmforge.schemas import TARGETS
from cdmforge.session import new_run_root
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_root(spark, label))


def _provider(ex, wh: Warehouse | None) -> DataFrame:
    """The provider table as written by this run, or as the provider load would write it."""
    if wh is not None and wh._exists(wh.target_path("provider")):
        return wh.read_target("provider")
    return provider_rows(ex["staff"], ex["code_map"])


def _without_key(df: DataFrame, table: str) -> DataFrame:
    key = TARGETS[table][1]
    return df.drop(key) if key else df


# -- job runners ---------------------------------------------------------------------------------


def run_provider(ex, wh: Warehouse) -> DataFrame:
    return wh.replace_table(provider_rows(ex["staff"], ex["code_map"]), "provider")


def run_person(ex, wh: Warehouse) -> DataFrame:
    from cdmforge.plans.person import person_rows
    from cdmforge.schemas import PERSON
    from cdmforge.sources.warehouse import conform_to_target

    rows = person_rows(ex["patient"], ex["cohort"], ex["code_map"], _provider(ex, wh))
    return wh.replace_table(conform_to_target(rows, PERSON).distinct(), "person")


def run_visit_detail(ex, wh: Warehouse) -> DataFrame:
    staged = wh.stage_replace(visit_detail.stage_rows(ex), "stage_visit_detail")
    rows = visit_detail.load_rows(ex, staged, _provider(ex, wh))
    return wh.replace_module(rows, "visit_detail", config.MODULE_VISIT_DETAIL, order_by="visit_detail_id", distinct=True)


def run_diagnosis_module(
    ex,
    wh: Warehouse,
    spec: DiagnosisModule,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    opts: MatchOptions = diagnoses.DEFAULT_MATCH,
    share_join: bool = False,
) -> DataFrame:
    """Stage and load one diagnosis module, replacing its rows in the target table.

    With ``share_join`` the diagnosis rows joined to their encounters are stored once per extract and
    reused by every module that runs on the same extract (see ``diagnoses.diagnosis_encounters``).
    """
    joined = None
    if share_join:
        joined = ex.stored(f"diagnosis_encounters-{as_of:%Y%m%dT%H%M%S}", lambda: diagnoses.diagnosis_encounters(ex, as_of))
    staged = wh.stage_replace(diagnoses.stage_rows(ex, spec, as_of, joined=joined), spec.stage_name)
    rows = diagnoses.load_rows(ex, staged, _provider(ex, wh), spec, opts, staged.count())
    return wh.replace_module(rows, spec.table, spec.module)


def _person(ex, wh: Warehouse) -> DataFrame:
    """The person table as written by this run, or as the person load would write it."""
    return wh.read_target("person") if wh._exists(wh.target_path("person")) else load_person_rows(ex)


def run_location(ex, wh: Warehouse) -> DataFrame:
    rows = places.location_rows(ex["patient"], ex["cohort"])
    return wh.replace_table(wh.with_permanent_ids(rows, "location_source_value", "location_id"), "location")


def run_care_site(ex, wh: Warehouse) -> DataFrame:
    return wh.replace_table(places.care_site_rows(ex), "care_site")


def run_death(ex, wh: Warehouse) -> DataFrame:
    return wh.replace_table(visits.death_rows(ex, _person(ex, wh)), "death")


def run_visit_occurrence(ex, wh: Warehouse) -> DataFrame:
    return wh.replace_table(visits.visit_rows(ex, _person(ex, wh), _provider(ex, wh)), "visit_occurrence")


def run_observation_period(ex, wh: Warehouse) -> DataFrame:
    return wh.replace_table(visits.observation_periods(wh.read_target("visit_occurrence")), "observation_period")


def run_specimen(ex, wh: Warehouse) -> DataFrame:
    staged = wh.stage_replace(specimen.stage_rows(ex, _person(ex, wh)), "stage_specimen")
    return wh.replace_module(specimen.load_rows(staged), "specimen", config.MODULE_SPECIMEN)


# -- one job each, into a fresh output root ------------------------------------------------------


def _diagnosis_query(spark: SparkSession, source, spec: DiagnosisModule) -> DataFrame:
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, spec.module)
    return _without_key(run_diagnosis_module(ex, wh, spec), spec.table)


def load_condition_icd_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory conditions through the ICD code in force on the encounter date."""
    return _diagnosis_query(spark, source, diagnoses.CONDITION_ICD_AMB)


def load_condition_icd_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital conditions through the era's ICD code, with attending at discharge and stop reason."""
    return _diagnosis_query(spark, source, diagnoses.CONDITION_ICD_HSP)


def load_condition_snomed_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory conditions through the SNOMED code, gated on both ICD codes mapping."""
    return _diagnosis_query(spark, source, diagnoses.CONDITION_SNOMED_AMB)


def load_condition_snomed_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital conditions through the SNOMED code."""
    return _diagnosis_query(spark, source, diagnoses.CONDITION_SNOMED_HSP)


def load_observation_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory diagnoses in the Observation domain."""
    return _diagnosis_query(spark, source, diagnoses.OBSERVATION_AMB)


def load_observation_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital diagnoses in the Observation domain, billing attending as provider."""
    return _diagnosis_query(spark, source, diagnoses.OBSERVATION_HSP)


def _stage_query(spark: SparkSession, source, spec: DiagnosisModule) -> DataFrame:
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, spec.stage_name)
    return wh.stage_replace(diagnoses.stage_rows(ex, spec), spec.stage_name)


def stage_condition_icd_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory cohort diagnoses with their ICD code pairs, as staged for the load."""
    return _stage_query(spark, source, diagnoses.CONDITION_ICD_AMB)


def stage_condition_icd_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital cohort diagnoses with ICD pairs and attending at discharge."""
    return _stage_query(spark, source, diagnoses.CONDITION_ICD_HSP)


def stage_condition_snomed_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory cohort diagnoses with ICD pairs and SNOMED codes."""
    return _stage_query(spark, source, diagnoses.CONDITION_SNOMED_AMB)


def stage_condition_snomed_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital cohort diagnoses with SNOMED codes and attending at discharge."""
    return _stage_query(spark, source, diagnoses.CONDITION_SNOMED_HSP)


def stage_observation_amb(spark: SparkSession, source) -> DataFrame:
    """Ambulatory diagnoses with SNOMED codes, dated by the diagnosis row."""
    return _stage_query(spark, source, diagnoses.OBSERVATION_AMB)


def stage_observation_hsp(spark: SparkSession, source) -> DataFrame:
    """Hospital diagnoses with SNOMED codes and billing attending."""
    return _stage_query(spark, source, diagnoses.OBSERVATION_HSP)


def stage_visit_detail(spark: SparkSession, source) -> DataFrame:
    """Paired, decoded, ranked and numbered ADT segments of discharged cohort stays."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "stage_visit_detail")
    return wh.stage_replace(visit_detail.stage_rows(ex), "stage_visit_detail")


def stage_specimen(spark: SparkSession, source) -> DataFrame:
    """Specimens of loaded persons with decoded type and site, staged after the person load."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "stage_specimen")
    run_provider(ex, wh)
    person = run_person(ex, wh)
    return wh.stage_replace(specimen.stage_rows(ex, person), "stage_specimen")


def load_provider(spark: SparkSession, source) -> DataFrame:
    """The provider table, written and read back."""
    ex = as_extract(spark, source)
    return run_provider(ex, fresh_warehouse(spark, "load_provider"))


def load_person(spark: SparkSession, source) -> DataFrame:
    """The person table, written after the provider table and read back."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_person")
    run_provider(ex, wh)
    return run_person(ex, wh)


def load_location(spark: SparkSession, source) -> DataFrame:
    """One location per address key of the cohort's patients."""
    return run_location(as_extract(spark, source), fresh_warehouse(spark, "load_location"))


def load_care_site(spark: SparkSession, source) -> DataFrame:
    """Every facility that a department, a patient or a hospital stay names."""
    return run_care_site(as_extract(spark, source), fresh_warehouse(spark, "load_care_site"))


def load_death(spark: SparkSession, source) -> DataFrame:
    """Loaded persons who died in hospital, written after the persons."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_death")
    run_provider(ex, wh)
    run_person(ex, wh)
    return run_death(ex, wh)


def load_visit_occurrence(spark: SparkSession, source) -> DataFrame:
    """The visits of the persons loaded in the same run."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_visit_occurrence")
    run_provider(ex, wh)
    run_person(ex, wh)
    return run_visit_occurrence(ex, wh)


def load_observation_period(spark: SparkSession, source) -> DataFrame:
    """The span of each person's dated visits, from the visits loaded in the same run."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_observation_period")
    run_provider(ex, wh)
    run_person(ex, wh)
    run_visit_occurrence(ex, wh)
    return run_observation_period(ex, wh)


def load_visit_detail(spark: SparkSession, source) -> DataFrame:
    """Visit-detail rows, written in id order; the result shows the columns that carry the stay."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_visit_detail")
    run_provider(ex, wh)
    written = run_visit_detail(ex, wh)
    return written.select(*visit_detail.VISIT_DETAIL_RESULT).distinct()


def load_specimen(spark: SparkSession, source) -> DataFrame:
    """Specimen rows of persons loaded in the same run."""
    ex = as_extract(spark, source)
    wh = fresh_warehouse(spark, "load_specimen")
    run_provider(ex, wh)
    run_person(ex, wh)
    return _without_key(run_specimen(ex, wh), "specimen")

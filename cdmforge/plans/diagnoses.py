"""Condition and observation loads from encounter diagnoses.

Six jobs share one shape: a *stage* step that restricts diagnoses to cohort encounters of one setting
(ambulatory or hospital) and attaches the diagnosis's code pairs, and a *load* step that maps the codes
to standard concepts and writes the module's rows.

* setting ``amb``: encounters of any non-NULL type but hospital; the date is the encounter's
  (conditions) or the diagnosis row's (observations); the provider is the visit provider.
* setting ``hsp``: hospital encounters; the date is the diagnosis row's; conditions take the attending
  at discharge as provider and end at discharge; observations take the billing attending.
* route ``icd``: the concept is the standard of the ICD code in force on the date.
* route ``snomed``: the concept is the standard of the diagnosis's SNOMED code, kept only when the
  SNOMED, ICD-9 and ICD-10 codes all map within the domain.

Plan shape: the vocabulary work (crosswalk, source concepts, 'Maps to' hop) runs on vocabulary-sized
tables and is broadcast after a size check; the diagnosis rows are shuffled once on the encounter id to
meet their encounter and once more by the final ``distinct``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmforge import config
from cdmforge.functions.columns import condition_type, era_pick, stop_reason
from cdmforge.operators.events import attending_at_discharge
from cdmforge.operators.terminology import code_concepts, code_key, dx_icd_crosswalk, dx_snomed_crosswalk
from cdmforge.plans.common import attach_provider_id, cohort_lookup, cohort_people
from cdmforge.schemas import CONDITION_OCCURRENCE, OBSERVATION
from cdmforge.session import shuffle_partitions
from cdmforge.sources.warehouse import conform_to_target


@dataclass(frozen=True)
class DiagnosisModule:
    """One diagnosis job: its target table, setting, coding route and domain."""

    module: str
    table: str
    setting: str  # "amb" or "hsp"
    route: str  # "icd" or "snomed"
    domain: str
    date_from_encounter: bool  # ambulatory conditions use the encounter date
    provider_source: str  # staged column holding the provider's source id

    @property
    def stage_name(self) -> str:
        return self.module.replace("load_", "stage_", 1)


CONDITION_ICD_AMB = DiagnosisModule(
    config.MODULE_CONDITION_ICD_AMB, "condition_occurrence", "amb", "icd", config.CONDITION_DOMAIN, True, "visit_prov_id"
)
CONDITION_ICD_HSP = DiagnosisModule(
    config.MODULE_CONDITION_ICD_HSP, "condition_occurrence", "hsp", "icd", config.CONDITION_DOMAIN, False, "attend_prov_id"
)
CONDITION_SNOMED_AMB = DiagnosisModule(
    config.MODULE_CONDITION_SNOMED_AMB, "condition_occurrence", "amb", "snomed", config.CONDITION_DOMAIN, True, "visit_prov_id"
)
CONDITION_SNOMED_HSP = DiagnosisModule(
    config.MODULE_CONDITION_SNOMED_HSP, "condition_occurrence", "hsp", "snomed", config.CONDITION_DOMAIN, False, "attend_prov_id"
)
OBSERVATION_AMB = DiagnosisModule(
    config.MODULE_OBSERVATION_AMB, "observation", "amb", "snomed", config.OBSERVATION_DOMAIN, False, "visit_prov_id"
)
OBSERVATION_HSP = DiagnosisModule(
    config.MODULE_OBSERVATION_HSP, "observation", "hsp", "snomed", config.OBSERVATION_DOMAIN, False, "bill_attend_prov_id"
)

CONDITION_MODULES = (CONDITION_ICD_AMB, CONDITION_ICD_HSP, CONDITION_SNOMED_AMB, CONDITION_SNOMED_HSP)
OBSERVATION_MODULES = (OBSERVATION_AMB, OBSERVATION_HSP)
MODULES = {m.module: m for m in CONDITION_MODULES + OBSERVATION_MODULES}


@dataclass(frozen=True)
class MatchOptions:
    """How diagnosis code text meets concept codes.

    ``fold_case``: compare ignoring case (trailing spaces are always dropped).
    ``match_vocabulary``: an ICD-10 code looks only in ICD10CM and an ICD-9 code only in ICD9CM.
    ``era_source_concept``: on the SNOMED route, the source concept follows the era's code instead of
    always being the ICD-10 one.
    """

    fold_case: bool = False
    match_vocabulary: bool = False
    era_source_concept: bool = False


DEFAULT_MATCH = MatchOptions()


# ---------------------------------------------------------------------------------------------
# Stage
# ---------------------------------------------------------------------------------------------


def _setting_filter(setting: str):
    if setting == "amb":
        return F.col("enc_type_c").isNotNull() & (F.col("enc_type_c") != config.HOSPITAL_ENCOUNTER_TYPE)
    return F.col("enc_type_c") == config.HOSPITAL_ENCOUNTER_TYPE


_ENCOUNTER_COLUMNS = (
    "pat_enc_csn_id",
    "contact_date",
    "enc_type_c",
    "visit_prov_id",
    "visit_occurrence_id",
    "hosp_disch_time",
    "disch_disp_c",
    "bill_attend_prov_id",
)


def _diagnosis_columns(encounter_dx: DataFrame) -> DataFrame:
    """Diagnosis rows as the loads use them."""
    return encounter_dx.select(
        "pat_enc_csn_id",
        F.col("pat_id").alias("dx_pat_id"),
        "dx_id",
        F.col("contact_date").alias("dx_contact_date"),
        "primary_dx_yn",
    )


#: Most diagnosis rows that one task joins, sorts or makes distinct, on average.
ROWS_PER_TASK = 250_000


def _by_encounter(dx: DataFrame, rows: int) -> DataFrame:
    """Diagnosis rows dealt to all shuffle partitions or, if those would grow too large, to more; none are merged afterwards.

    The tasks that join and sort them do so several times over, so large partitions would need much memory. ``rows`` is
    the size of the table they come from.
    """
    return dx.repartition(max(shuffle_partitions(dx.sparkSession), -(-rows // ROWS_PER_TASK)), "pat_enc_csn_id")


def diagnosis_encounters(ex, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Diagnoses of cohort patients with their encounter (any non-NULL type), for the modules of both settings.

    This is the one join of fact-sized tables that every diagnosis module makes. A run of several
    modules (a refresh, the condition analyses) stores it once and passes it to each module's stage. Patients, attendings
    at discharge and repeated rows are settled here, while the rows lie together by encounter, so that no module
    shuffles them again. Each row is different: the dates of a diagnosis that is listed under several are in
    ``dx_dates``, and the attendings in ``attendings``.

    Encounters meet the cohort, since they are fewer than diagnoses. A hospital diagnosis can name another patient than its
    encounter; its ``people`` are null, and the module looks that patient up.
    """
    hospital = _setting_filter("hsp")
    enc = ex["encounter"].where(F.col("enc_type_c").isNotNull()).select("pat_id", *_ENCOUNTER_COLUMNS)
    enc = enc.join(cohort_people(ex), "pat_id", "left").where(hospital | F.col("people").isNotNull())
    enc = enc.withColumnRenamed("pat_id", "enc_pat_id")
    attendings = attending_at_discharge(ex["encounter"], ex["attending"], as_of).groupBy("pat_enc_csn_id")
    attendings = attendings.agg(F.collect_set(F.struct("prov_id")).alias("attendings"))
    dx = ex["encounter_dx"]
    rows = _by_encounter(_diagnosis_columns(dx), dx.count()).join(enc, "pat_enc_csn_id", "inner")
    other = hospital & ~F.col("dx_pat_id").eqNullSafe(F.col("enc_pat_id"))
    rows = rows.where(other | F.col("people").isNotNull()).withColumns(
        {"pat_id": F.when(other, F.col("dx_pat_id")).otherwise(F.col("enc_pat_id")), "people": F.when(~other, F.col("people"))}
    )
    rows = rows.groupBy("pat_id", "dx_id", "primary_dx_yn", *_ENCOUNTER_COLUMNS).agg(
        F.collect_set(F.struct("dx_contact_date")).alias("dx_dates"), F.first("people", ignorenulls=True).alias("people")
    )
    return rows.join(attendings, "pat_enc_csn_id", "left")


_STAGED_ORDER = (
    "person_id",
    "participant_id",
    "pat_id",
    "pat_enc_csn_id",
    "event_date",
    "primary_dx_yn",
    "dx_id",
    "dx_name",
    "icd10_code",
    "icd9_code",
    "visit_occurrence_id",
    "visit_prov_id",
    "attend_prov_id",
    "bill_attend_prov_id",
    "snomed_code",
    "snomed_name",
    "hosp_disch_time",
    "disch_disp_c",
)


def _staged_columns(spec: DiagnosisModule) -> list[str]:
    """Columns of a staged row that don't depend on its codes."""
    keep = ["person_id", "participant_id", "pat_id", "pat_enc_csn_id", "event_date", "primary_dx_yn", "dx_id"]
    keep += ["visit_occurrence_id", spec.provider_source]
    if spec.setting == "hsp" and spec.table == "condition_occurrence":
        keep += ["hosp_disch_time", "disch_disp_c"]
    return keep


def _from_shared_join(ex, joined: DataFrame, spec: DiagnosisModule) -> DataFrame:
    """One module's rows of a stored :func:`diagnosis_encounters`."""
    rows = joined.where(_setting_filter(spec.setting))
    known = rows.where(F.col("people").isNotNull()).select("*", F.inline("people")).drop("people")
    if spec.setting == "hsp":
        others = rows.where(F.col("people").isNull()).drop("people").join(cohort_lookup(ex), "pat_id", "inner")
        known = known.unionByName(others)
    rows = known
    if spec.date_from_encounter:
        rows = rows.withColumn("event_date", F.col("contact_date"))
    else:
        rows = rows.withColumn("event_date", F.explode("dx_dates.dx_contact_date"))
    if spec.provider_source == "attend_prov_id":
        rows = rows.withColumn("attend_prov_id", F.explode_outer("attendings.prov_id"))
    return rows.select(*_staged_columns(spec))


def _from_extract(ex, spec: DiagnosisModule, as_of: _dt.datetime, encounter_dx: DataFrame | None) -> DataFrame:
    """One module's rows, each once. Patients outside the cohort are left out before diagnoses meet encounters."""
    members = cohort_lookup(ex)
    source = ex["encounter_dx"] if encounter_dx is None else encounter_dx
    dx = _diagnosis_columns(source)
    enc = ex["encounter"].where(_setting_filter(spec.setting))
    if spec.setting == "amb":  # the encounter says whose diagnosis it is
        enc = enc.select("pat_id", *_ENCOUNTER_COLUMNS).join(members, "pat_id", "inner")
    else:  # the diagnosis row does
        enc = enc.select(*_ENCOUNTER_COLUMNS)
        dx = dx.withColumnRenamed("dx_pat_id", "pat_id").join(members, "pat_id", "inner")
    rows = _by_encounter(dx, source.count()).join(enc, "pat_enc_csn_id", "inner")
    if spec.provider_source == "attend_prov_id":
        att = attending_at_discharge(ex["encounter"], ex["attending"], as_of)
        att = att.select("pat_enc_csn_id", F.col("prov_id").alias("attend_prov_id"))
        rows = rows.join(att, "pat_enc_csn_id", "left")
    rows = rows.withColumn("event_date", F.col("contact_date" if spec.date_from_encounter else "dx_contact_date"))
    return rows.select(*_staged_columns(spec)).distinct()


def stage_rows(
    ex,
    spec: DiagnosisModule,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    encounter_dx: DataFrame | None = None,
    joined: DataFrame | None = None,
) -> DataFrame:
    """Cohort diagnoses of one setting with their code pairs (and SNOMED codes on that route).

    The encounter side is filtered and projected before the join, and the diagnosis rows meet it on the
    encounter id. Repeated rows go before the crosswalk (vocabulary-sized, broadcast after a size check) gives each of
    them several codes. ``encounter_dx`` replaces the extract's diagnosis rows, for instance with one micro-batch of a
    stream; ``joined`` is a stored :func:`diagnosis_encounters` shared by several modules.
    """
    rows = _from_extract(ex, spec, as_of, encounter_dx) if joined is None else _from_shared_join(ex, joined, spec)
    if spec.route == "icd":
        xw = ex.derived("dx_icd_crosswalk", lambda: dx_icd_crosswalk(ex["diagnosis"]).distinct())
        how = "inner" if spec.setting == "amb" else "left"
    else:
        xw = ex.derived("dx_snomed_crosswalk", lambda: dx_snomed_crosswalk(ex["diagnosis"]))
        how = "inner"
    rows = rows.join(xw, "dx_id", how)
    return rows.select(*[c for c in _STAGED_ORDER if c in rows.columns])


# ---------------------------------------------------------------------------------------------
# Load
# ---------------------------------------------------------------------------------------------


def _icd_concepts(ex, spec: DiagnosisModule, opts: MatchOptions) -> DataFrame:
    """ICD concepts that map to the domain; ``label_id`` is a number for each different label."""
    strip = spec.table == "condition_occurrence"
    same_label = Window.partitionBy("label")
    return ex.derived(
        f"icd_concepts/{spec.domain}/{strip}/{opts.fold_case}",
        lambda: code_concepts(
            ex["concept"], ex["concept_relationship"], spec.domain, config.ICD_VOCABULARIES, strip, opts.fold_case
        ).withColumn("label_id", F.min("source_concept_id").over(same_label)),
    )


def _icd_lookup(ex, spec: DiagnosisModule, opts: MatchOptions, prefix: str) -> DataFrame:
    """Per code text: source concepts that map to the domain, the number of their label and their vocabulary."""
    return _icd_concepts(ex, spec, opts).select(
        F.col("code_key").alias(f"{prefix}_key"),
        F.col("source_concept_id").alias(f"{prefix}_src"),
        F.col("source_code").alias(f"{prefix}_code"),
        F.col("label_id").alias(f"{prefix}_label"),
        F.col("vocabulary_id").alias(f"{prefix}_vocab"),
        F.col("standard_concept_id").alias(f"{prefix}_std"),
    )


def _provider_and_visit(rows: DataFrame, provider: DataFrame, spec: DiagnosisModule) -> DataFrame:
    rows = rows.where(F.col("visit_occurrence_id").isNotNull())
    return attach_provider_id(rows, provider, spec.provider_source)


def _icd_labels(ex, spec: DiagnosisModule, opts: MatchOptions, name: str) -> DataFrame:
    """``label_id`` with its text as the column ``name``."""
    key = f"icd_labels/{spec.domain}/{opts.fold_case}"
    return ex.derived(key, lambda: _icd_concepts(ex, spec, opts).select("label_id", F.col("label").alias(name)).distinct())


def _distinct(rows: DataFrame, schema: T.StructType, following: dict, labels: DataFrame, n_staged: int) -> DataFrame:
    """Each different row of a target table once; columns that follow from the others are added after the shuffle.

    So is the text of the source value, which takes much of a row: ``rows`` bring its ``label_id`` instead.

    Beyond ``ROWS_PER_TASK`` staged rows, the rows of each visit are dealt to tasks first. Looking for repeated rows before
    the shuffle would find few, and keep all that a task reads in its memory.
    """
    shuffled = [f for f in schema.fields if f.name not in (*following, *labels.columns)]
    needed = conform_to_target(rows, T.StructType([*shuffled, T.StructField("label_id", T.IntegerType())]))
    if n_staged > ROWS_PER_TASK:
        needed = needed.repartition(-(-n_staged // ROWS_PER_TASK), "person_id", "visit_occurrence_id")
    return conform_to_target(needed.distinct().join(labels, "label_id", "left").withColumns(following), schema)


def _distinct_conditions(ex, rows: DataFrame, spec: DiagnosisModule, opts: MatchOptions, n_staged: int) -> DataFrame:
    following = {
        "condition_start_date": F.to_date("condition_start_datetime"),
        "condition_end_date": F.to_date("condition_end_datetime"),
        "condition_status_source_value": F.lit(config.FINAL_DIAGNOSIS_STATUS_NAME),
        "condition_status_concept_id": F.lit(config.FINAL_DIAGNOSIS_STATUS),
        "etl_module": F.lit(spec.module),
    }
    if spec.setting == "amb":  # conditions of an ambulatory encounter end when they start
        following |= {"condition_end_datetime": F.col("condition_start_datetime"), "condition_end_date": F.to_date("condition_start_datetime")}
    return _distinct(rows, CONDITION_OCCURRENCE, following, _icd_labels(ex, spec, opts, "condition_source_value"), n_staged)


def _condition_common(spec: DiagnosisModule) -> list:
    hospital = spec.setting == "hsp"
    return [
        "person_id",
        F.col("event_date").alias("condition_start_datetime"),
        F.col("hosp_disch_time" if hospital else "event_date").alias("condition_end_datetime"),
        condition_type("primary_dx_yn").alias("condition_type_concept_id"),
        (stop_reason("disch_disp_c") if hospital else F.lit(None).cast("string")).alias("stop_reason"),
        "provider_id",
        "visit_occurrence_id",
    ]


def load_icd_rows(
    ex, staged: DataFrame, provider: DataFrame, spec: DiagnosisModule, opts: MatchOptions = DEFAULT_MATCH, n_staged: int = 0
) -> DataFrame:
    """Conditions through the ICD code in force on the row's date; NULL dates and unmapped codes drop."""
    rows = _provider_and_visit(staged, provider, spec)
    cut = F.lit(config.ICD10_CUTOVER).cast("timestamp_ntz")
    d = F.col("event_date")
    rows = rows.withColumn("_era_code", F.when(d >= cut, F.col("icd10_code")).when(d < cut, F.col("icd9_code")))
    lk = _icd_lookup(ex, spec, opts, "_c")
    cond = code_key("_era_code", opts.fold_case) == F.col("_c_key")
    if opts.match_vocabulary:
        vocab = F.when(d >= cut, F.lit(config.ICD10_VOCABULARY)).otherwise(F.lit(config.ICD9_VOCABULARY))
        cond = cond & (F.col("_c_vocab") == vocab)
    rows = rows.join(lk, cond, "inner")
    out = rows.select(
        *_condition_common(spec),
        F.col("_c_std").alias("condition_concept_id"),
        F.col("_c_label").alias("label_id"),
        F.col("_c_src").alias("condition_source_concept_id"),
    )
    return _distinct_conditions(ex, out, spec, opts, n_staged)


def _snomed_gated(ex, staged: DataFrame, provider: DataFrame, spec: DiagnosisModule, opts: MatchOptions) -> DataFrame:
    """Rows whose SNOMED, ICD-10 and ICD-9 codes all map within the domain, one per combination."""
    rows = _provider_and_visit(staged, provider, spec)
    sno = ex.derived(
        f"snomed_standards/{spec.domain}/{opts.fold_case}",
        lambda: code_concepts(
            ex["concept"], ex["concept_relationship"], spec.domain, config.SNOMED_VOCABULARIES, False, opts.fold_case
        )
        .select(F.col("code_key").alias("_s_key"), F.col("standard_concept_id").alias("_s_std"))
        .distinct(),
    )
    strip = spec.table == "condition_occurrence"
    sources = ex.derived(
        f"icd_sources/{spec.domain}/{strip}/{opts.fold_case}",
        lambda: _icd_lookup(ex, spec, opts, "_x").select("_x_key", "_x_src", "_x_code", "_x_label", "_x_vocab").distinct(),
    )
    i10 = sources.select(*[F.col(c).alias(c.replace("_x_", "_i10_")) for c in sources.columns])
    i9 = sources.select(*[F.col(c).alias(c.replace("_x_", "_i9_")) for c in sources.columns])
    c10 = code_key("icd10_code", opts.fold_case) == F.col("_i10_key")
    c9 = code_key("icd9_code", opts.fold_case) == F.col("_i9_key")
    if opts.match_vocabulary:
        c10 = c10 & (F.col("_i10_vocab") == config.ICD10_VOCABULARY)
        c9 = c9 & (F.col("_i9_vocab") == config.ICD9_VOCABULARY)
    return (
        rows.join(sno, code_key("snomed_code", opts.fold_case) == F.col("_s_key"), "inner")
        .join(i10, c10, "inner")
        .join(i9, c9, "inner")
    )


def load_snomed_condition_rows(
    ex, staged: DataFrame, provider: DataFrame, spec: DiagnosisModule, opts: MatchOptions = DEFAULT_MATCH, n_staged: int = 0
) -> DataFrame:
    """Conditions through the SNOMED code, gated on both ICD codes mapping in the domain."""
    rows = _snomed_gated(ex, staged, provider, spec, opts)
    src = era_pick("event_date", "_i10_src", "_i9_src") if opts.era_source_concept else F.col("_i10_src")
    out = rows.select(
        *_condition_common(spec),
        F.col("_s_std").alias("condition_concept_id"),
        era_pick("event_date", "_i10_label", "_i9_label").alias("label_id"),
        src.alias("condition_source_concept_id"),
    )
    return _distinct_conditions(ex, out, spec, opts, n_staged)


def load_observation_rows(
    ex, staged: DataFrame, provider: DataFrame, spec: DiagnosisModule, opts: MatchOptions = DEFAULT_MATCH, n_staged: int = 0
) -> DataFrame:
    """Observations: SNOMED standard as concept, the era's ICD code and its standards as the value."""
    rows = _snomed_gated(ex, staged, provider, spec, opts)
    rows = rows.withColumn("_era_src", era_pick("event_date", "_i10_src", "_i9_src"))
    stds = ex.derived(
        f"icd_standards/{spec.domain}/{opts.fold_case}",
        lambda: _icd_lookup(ex, spec, opts, "_v").select(F.col("_v_src"), F.col("_v_std")).distinct(),
    )
    rows = rows.join(stds, F.col("_era_src") == F.col("_v_src"), "inner")
    out = rows.select(
        "person_id",
        F.col("_s_std").alias("observation_concept_id"),
        F.col("event_date").alias("observation_datetime"),
        era_pick("event_date", "_i10_code", "_i9_code").alias("value_as_string"),
        F.col("_v_std").alias("value_as_concept_id"),
        "provider_id",
        "visit_occurrence_id",
        era_pick("event_date", "_i10_label", "_i9_label").alias("label_id"),
        (era_pick("event_date", "_i10_src", "_i9_src") if opts.era_source_concept else F.col("_i10_src")).alias(
            "observation_source_concept_id"
        ),
    )
    following = {
        "observation_date": F.to_date("observation_datetime"),
        "observation_type_concept_id": F.lit(config.OBSERVATION_TYPE),
        "qualifier_concept_id": F.lit(0),
        "unit_concept_id": F.lit(0),
        "etl_module": F.lit(spec.module),
    }
    return _distinct(out, OBSERVATION, following, _icd_labels(ex, spec, opts, "observation_source_value"), n_staged)


def load_rows(
    ex, staged: DataFrame, provider: DataFrame, spec: DiagnosisModule, opts: MatchOptions = DEFAULT_MATCH, n_staged: int = 0
) -> DataFrame:
    """The load step of any diagnosis module, from its staged rows.

    ``n_staged`` is their number, for the number of tasks; without it, that is left to Spark.
    """
    if spec.table == "observation":
        return load_observation_rows(ex, staged, provider, spec, opts, n_staged)
    if spec.route == "icd":
        return load_icd_rows(ex, staged, provider, spec, opts, n_staged)
    return load_snomed_condition_rows(ex, staged, provider, spec, opts, n_staged)

"""Whole refreshes, resumable refreshes, module reruns and the checks around them.

A full refresh empties every target and runs the jobs parents first: provider, then person, then the
facts (visit detail, the four condition modules, the two observation modules and specimens) side by side, since none
of them reads another. Each finished job is recorded in the warehouse ledger with the run's
``as_of`` and extract; a resumed refresh skips the jobs recorded with the same ones and redoes the rest. Fact
modules replace only their own partition, and only when their rows are fully written, so a stop
at any point leaves either the old or the new rows of a module visible, never part of them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmforge import config
from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.plans import diagnoses, jobs
from cdmforge.schemas import EXTRACT
from cdmforge.sources.extract import Extract, as_extract
from cdmforge.sources.warehouse import Warehouse, conform_to_target

# (job name, target table, etl_module or None for a whole-table dimension)
REFRESH_ORDER: tuple[tuple[str, str, str | None], ...] = (
    ("load_provider", "provider", None),
    ("load_person", "person", None),
    ("load_visit_detail", "visit_detail", config.MODULE_VISIT_DETAIL),
    *((m.module, m.table, m.module) for m in diagnoses.CONDITION_MODULES),
    *((m.module, m.table, m.module) for m in diagnoses.OBSERVATION_MODULES),
    ("load_specimen", "specimen", config.MODULE_SPECIMEN),
)

#: A complete refresh also loads these: places before everything that points to them, deaths and visits between persons and facts.
PLACES = (("load_location", "location", None), ("load_care_site", "care_site", None))
VISITS = (("load_death", "death", None), ("load_visit_occurrence", "visit_occurrence", None), ("load_observation_period", "observation_period", None))
COMPLETE_ORDER = (*PLACES, *REFRESH_ORDER[:2], *VISITS, *REFRESH_ORDER[2:])

REPORTED_TABLES = tuple(dict.fromkeys(table for _, table, _ in REFRESH_ORDER))
FACT_TABLES = ("visit_detail", "condition_occurrence", "observation", "specimen")


class RefreshStopped(RuntimeError):
    """A refresh was told to stop after a given number of jobs."""


RUNNERS = {
    "load_location": jobs.run_location,
    "load_care_site": jobs.run_care_site,
    "load_provider": jobs.run_provider,
    "load_person": jobs.run_person,
    "load_death": jobs.run_death,
    "load_visit_occurrence": jobs.run_visit_occurrence,
    "load_observation_period": jobs.run_observation_period,
    "load_visit_detail": jobs.run_visit_detail,
    "load_specimen": jobs.run_specimen,
}


def _runner(job: str, as_of: _dt.datetime) -> Callable[[Extract, Warehouse], DataFrame]:
    if job in diagnoses.MODULES:
        return lambda ex, wh: jobs.run_diagnosis_module(ex, wh, diagnoses.MODULES[job], as_of, share_join=True)
    return RUNNERS[job]


def run_refresh(
    ex: Extract,
    wh: Warehouse,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    resume: bool = False,
    stop_after: int | None = None,
    complete: bool = False,
) -> list[str]:
    """Run every job, parents one after the other and then all facts at once; return the names of those that ran.

    A ``complete`` refresh also loads places, deaths and visits, which need the department and facility tables. Without ``resume`` the ledger is cleared and every target emptied first. With ``resume`` the jobs
    already recorded for the same ``as_of`` and extract are skipped. The extract's schema is checked first, so
    a missing table or column stops the refresh before any target changes. ``stop_after`` raises :class:`RefreshStopped`
    once that many jobs have run, which is how a stop part way through is reproduced.
    """
    ex.check(EXTRACT if complete else None)
    order = COMPLETE_ORDER if complete else REFRESH_ORDER
    done = wh.completed_jobs() if resume else {}
    if not resume:
        wh.clear_ledger()
        for table in dict.fromkeys(table for _, table, _ in order):
            wh.empty_table(table)
    todo = [job for job, _, _ in order if done.get(job) != (as_of, ex.root)]
    stopped = todo[stop_after - 1 : stop_after] if stop_after is not None else []
    todo = todo[:stop_after]
    facts = {job for job, table, _ in order if table in FACT_TABLES}
    for job in todo:
        if job not in facts:
            _run_job(job, ex, wh, as_of)
    at_once([job for job in todo if job in facts], lambda job: _run_job(job, ex, wh, as_of))
    if stopped:
        raise RefreshStopped(f"stopped after {stopped[0]}")
    return todo


def _run_job(job: str, ex: Extract, wh: Warehouse, as_of: _dt.datetime) -> None:
    wh.record_done(job, as_of, _runner(job, as_of)(ex, wh).count(), ex.root)


def at_once(names: Sequence[str], run: Callable[[str], None]) -> None:
    """Run jobs side by side, each in a scheduler pool of its own; the first error is raised when all have ended.

    With ``spark.scheduler.mode`` FAIR the pools share the cluster evenly; otherwise earlier jobs go first and later ones
    take the cores that they leave idle.
    """
    if not names:
        return
    spark = SparkSession.active()

    @inheritable_thread_target(spark)
    def in_pool(name: str) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        run(name)

    with ThreadPoolExecutor(len(names)) as pool:
        for ended in [pool.submit(in_pool, name) for name in names]:
            ended.result()


def row_counts(wh: Warehouse, tables: Sequence[str] = REPORTED_TABLES) -> DataFrame:
    """Rows per target table and etl_module (NULL module for provider and person)."""
    parts = []
    for table in tables:
        df = wh.read_target(table)
        module = F.col("etl_module") if "etl_module" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.groupBy(module.alias("etl_module")).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "etl_module", F.col("row_count").cast("long")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, source, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Empty and refill every target from one extract; rows written per table and module."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "full_refresh")
    run_refresh(ex, wh, as_of)
    return row_counts(wh)


def resume_refresh(
    spark: SparkSession, source, as_of: _dt.datetime = config.DEFAULT_AS_OF, stop_after: int = 5
) -> DataFrame:
    """A refresh stopped after ``stop_after`` jobs, then resumed: ends with the full refresh's tables."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "resume_refresh")
    try:
        run_refresh(ex, wh, as_of, stop_after=stop_after)
    except RefreshStopped:
        pass
    run_refresh(ex, wh, as_of, resume=True)
    return row_counts(wh)


def replace_module(
    spark: SparkSession,
    source,
    module: str = config.MODULE_CONDITION_ICD_AMB,
    others: Sequence[str] = (config.MODULE_CONDITION_SNOMED_AMB,),
    reruns: int = 2,
) -> DataFrame:
    """Load ``others`` and ``module`` into one table, rerun ``module``; rows per etl_module afterwards."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "replace_module")
    spec = diagnoses.MODULES[module]
    for other in others:
        jobs.run_diagnosis_module(ex, wh, diagnoses.MODULES[other])
    for _ in range(max(1, reruns)):
        jobs.run_diagnosis_module(ex, wh, spec)
    counts = row_counts(wh, [spec.table])
    return counts.select("etl_module", "row_count")


def assign_identity(spark: SparkSession, source) -> DataFrame:
    """Condition rows of all four condition modules with their surrogate ids, unique across modules."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "assign_identity")
    jobs.run_provider(ex, wh)
    for spec in diagnoses.CONDITION_MODULES:
        jobs.run_diagnosis_module(ex, wh, spec, share_join=True)
    return wh.read_target("condition_occurrence")


def orphan_audit(spark: SparkSession, source, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows of a full refresh whose person or non-null provider is missing from the loaded parents.

    The parents' keys are broadcast after a size check; beyond it the anti-joins shuffle on the key.
    """
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "orphan_audit")
    run_refresh(ex, wh, as_of)
    return orphans(wh)


def orphans(wh: Warehouse) -> DataFrame:
    """Per fact table, module and link, the rows whose non-null person or provider id has no parent row."""
    persons = broadcast_if_small(wh.read_target("person").select(F.col("person_id").alias("_pk")).distinct())
    providers = broadcast_if_small(wh.read_target("provider").select(F.col("provider_id").alias("_pk")).distinct())
    parts = []
    for table in FACT_TABLES:
        facts = wh.read_target(table)
        checks = [("person", "person_id", persons)]
        if "provider_id" in facts.columns:
            checks.append(("provider", "provider_id", providers))
        for link, col, parent in checks:
            lost = facts.where(F.col(col).isNotNull()).join(parent, F.col(col) == F.col("_pk"), "left_anti")
            parts.append(
                lost.groupBy("etl_module")
                .agg(F.count(F.lit(1)).alias("orphan_rows"))
                .select(F.lit(table).alias("table_name"), "etl_module", F.lit(link).alias("link"), "orphan_rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_extract(spark: SparkSession, source, tables: Sequence[str] | None = None) -> DataFrame:
    """Check every extract table against its declared schema, then count rows and NULLs per column.

    The check fails naming the table and column before anything is counted. Counting is one aggregation
    per table; a NULL list counts as NULL, an empty list does not.
    """
    ex = as_extract(spark, source)
    checked = ex.check(tables)
    parts = []
    for name, df in checked.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(df.columns)
        ]
        stack = ", ".join(f"'{c}', `_null_{i}`" for i, c in enumerate(df.columns))
        parts.append(
            df.agg(*aggs).select(
                F.lit(name).alias("table_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.expr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)"),
            ).select("table_name", "column_name", "row_count", F.col("null_count").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fixed layout of staged diagnosis rows: the shape a diagnosis stage writes before its load.
DIAGNOSIS_ROW = T.StructType(
    [
        T.StructField("pat_enc_csn_id", T.LongType(), True),
        T.StructField("line", T.IntegerType(), True),
        T.StructField("dx_id", T.LongType(), True),
        T.StructField("pat_id", T.StringType(), True),
        T.StructField("contact_date", T.TimestampNTZType(), True),
        T.StructField("primary_dx_yn", T.StringType(), True),
        T.StructField("dx_row_note", T.StringType(), True),
    ]
)


def conform_to_target_query(spark: SparkSession, source) -> DataFrame:
    """Diagnosis rows read by their file schema, cast and ordered to the fixed staged-row layout.

    Columns the layout names but the rows lack come out NULL; columns the rows have but the layout
    lacks are dropped.
    """
    raw = spark.read.parquet(as_extract(spark, source).path("encounter_dx"))
    return conform_to_target(raw, DIAGNOSIS_ROW)


def stage_replace_query(spark: SparkSession, source, runs: int = 2) -> DataFrame:
    """Stage the distinct diagnosis rows ``runs`` times into one staging table; each run replaces the last."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "stage_replace")
    staged = None
    for _ in range(max(1, runs)):
        staged = wh.stage_replace(ex["encounter_dx"].distinct(), "stage_encounter_dx")
    return staged


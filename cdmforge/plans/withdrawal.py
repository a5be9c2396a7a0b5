"""Removing participants who withdrew from the study from everything that was loaded or staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.plans import jobs
from cdmforge.plans.common import cohort_members
from cdmforge.plans.diagnoses import MODULES
from cdmforge.plans.refresh import FACT_TABLES, run_refresh
from cdmforge.session import store
from cdmforge.sources.extract import as_extract
from cdmforge.sources.warehouse import Warehouse

#: Up to so many ids are broadcast: alone they take little memory, and no table is shuffled to meet them.
MOST_IDS = 1_000_000

STAGED = ("stage_visit_detail", *(m.stage_name for m in MODULES.values()), "stage_specimen")


def withdraw(wh: Warehouse, person_ids: DataFrame) -> DataFrame:
    """Remove all rows of the given persons; return ``table_name, rows_removed, rows_left`` of each table.

    Facts go first, then visits, then persons and staged rows, so a run that is stopped leaves no fact without its
    person, and running it again finishes the work. Locations where no remaining person lives go too. All other rows
    keep their ids and links. Only modules that hold rows of these persons are rewritten. The result covers the fact
    tables and persons; visits, deaths, observation periods and locations are cleared where they exist. Ids that are in no table change nothing; repeated and null ones neither.
    """
    ids = person_ids.select(F.col(person_ids.columns[0]).cast("long").alias("person_id")).where("person_id IS NOT NULL")
    ids = broadcast_if_small(ids.distinct(), MOST_IDS)
    removed = [(table, *wh.remove_rows(table, ids, "person_id")) for table in FACT_TABLES]
    for table in ("observation_period", "visit_occurrence", "death"):
        wh.remove_rows(table, ids, "person_id")
    removed.append(("person", *wh.remove_rows("person", ids, "person_id")))
    homes = wh.read_target("location").select("location_source_value")
    left = store(homes.join(wh.read_target("person"), "location_source_value", "left_anti"), "left-homes")
    wh.remove_rows("location", left, "location_source_value")
    for name in STAGED:
        wh.remove_staged_rows(name, ids, "person_id")
    return wh.spark.createDataFrame(removed, "table_name string, rows_removed long, rows_left long")


def withdraw_participants(spark: SparkSession, source) -> DataFrame:
    """Refresh all tables, then withdraw every participant whose person id is divisible by ten."""
    ex = as_extract(spark, source)
    wh = jobs.fresh_warehouse(spark, "withdraw_participants")
    run_refresh(ex, wh)
    return withdraw(wh, cohort_members(ex["cohort"]).where("person_id % 10 = 0").select("person_id"))

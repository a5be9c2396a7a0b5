"""How often conditions arise: new cases per 1,000 person-years at risk, by year, sex and age group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.plans import jobs
from cdmforge.plans.analyses import condition_table
from cdmforge.plans.person import one_row_per_person_rows
from cdmforge.sources.extract import as_extract

GROUP = ("calendar_year", "gender_concept_id", "age_group")
DAYS_PER_YEAR = 365.25


def _by_year(rows: DataFrame, since: Column, until: Column) -> DataFrame:
    """Each row once per calendar year from ``since`` to ``until``, with the age group and the ``days`` in that year."""
    spans = rows.withColumn("_since", since).withColumn("_until", until).where("_since <= _until")
    years = spans.withColumn("calendar_year", F.explode(F.sequence(F.year("_since"), F.year("_until"))))
    first = F.greatest("_since", F.make_date("calendar_year", F.lit(1), F.lit(1)))
    last = F.least("_until", F.make_date("calendar_year", F.lit(12), F.lit(31)))
    age = F.col("calendar_year") - F.col("year_of_birth")
    return years.withColumn("age_group", (F.floor(age / 10) * 10).cast("int")).withColumn("days", F.datediff(last, first) + 1)


def incidence(conditions: DataFrame, persons: DataFrame, periods: DataFrame) -> DataFrame:
    """New cases, days at risk and their rate per condition, year, sex and age group with at least one new case.

    ``persons`` and ``periods`` have one row per person. A person is at risk on the days of their observation period up
    to the first dated row of the condition. The days of everybody are counted once; per condition only the days after
    the onset are taken off, so the work grows with the cases and not with conditions times persons.
    """
    observed = periods.join(persons.select("person_id", "gender_concept_id", "year_of_birth"), "person_id")
    start, end = F.col("observation_period_start_date"), F.col("observation_period_end_date")
    everybody = _by_year(observed, start, end).groupBy(*GROUP).agg(F.sum("days").alias("all_days"))

    onset = conditions.groupBy("condition_concept_id", "person_id").agg(F.min("condition_start_date").alias("onset"))
    onset = onset.where("onset IS NOT NULL").join(observed, "person_id")
    # The onset's own year is kept even if no day follows in it, so that every case has a row.
    since = F.greatest("onset", start)
    after = _by_year(onset, since, end)
    is_case = (F.col("onset") >= start) & (F.year("onset") == F.col("calendar_year"))
    per_condition = after.groupBy("condition_concept_id", *GROUP).agg(
        F.count_if(is_case).alias("new_cases"), F.sum(F.col("days") - is_case.cast("int")).alias("days_after")
    )
    known = broadcast_if_small(everybody.select(*(F.col(c).alias(f"_{c}") for c in GROUP), "all_days"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    days = F.col("all_days") - F.col("days_after")
    return per_condition.where("new_cases > 0").join(known, same).select(
        "condition_concept_id", *GROUP, "new_cases", days.alias("person_days"), (F.col("new_cases") * 1000 * DAYS_PER_YEAR / days).alias("rate")
    )


def condition_incidence(spark: SparkSession, source) -> DataFrame:
    """Incidence of every condition that the four condition modules load from an extract."""
    ex = as_extract(spark, source)
    conditions = condition_table(spark, ex, "condition_incidence")
    return incidence(conditions, one_row_per_person_rows(ex), jobs.load_observation_period(spark, ex))

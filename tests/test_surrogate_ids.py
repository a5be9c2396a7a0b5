"""Surrogate ids stay unique when one module is appended to and another is rerun with more rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdmforge.plans import jobs
from cdmforge.sources.warehouse import module_id_base


def test_append_then_rerun_of_a_later_module(spark):
    wh = jobs.fresh_warehouse(spark, "test-ids")
    rows = lambda n: spark.range(n).select(F.col("id").alias("person_id"))
    wh.replace_module(rows(5), "condition_occurrence", "load_condition_snomed_hsp")
    wh.append_conformed(rows(40), "condition_occurrence", "load_condition_icd_amb")
    wh.replace_module(rows(60), "condition_occurrence", "load_condition_snomed_hsp")
    table = wh.read_target("condition_occurrence")
    assert table.count() == table.select("condition_occurrence_id").distinct().count() == 100


def test_unknown_modules_have_no_ids():
    with pytest.raises(ValueError, match="load_drug_ab"):
        module_id_base("load_drug_ab")

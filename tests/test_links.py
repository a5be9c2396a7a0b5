"""Permanent ids and parents of loaded facts against rows written out by hand. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdmforge.plans import jobs, links
from cdmforge.sources.extract import Extract


def ids(wh, spark, *keys):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "home string, n int").repartition(3)
    found = wh.with_permanent_ids(rows, "home", "home_id").collect()
    assert sorted(r.n for r in found) == list(range(len(keys)))
    return {r.home: r.home_id for r in found}


def test_ids_stay_and_new_keys_get_new_ones(spark):
    wh = jobs.fresh_warehouse(spark, "test-ids")
    first = ids(wh, spark, "b", "a", "", "A", "a ", "b", None)
    assert first.pop(None) is None and min(first.values()) > 0 and len(set(first.values())) == len(first) == 5
    later = ids(wh, spark, "new", "a", "other")
    assert later["a"] == first["a"] and not {later["new"], later["other"]} & set(first.values())
    assert ids(wh, spark, *first) == first
    assert ids(jobs.fresh_warehouse(spark, "test-ids"), spark, "", "a")["a"] == first["a"]
    stored = spark.read.parquet(f"{wh.root}/registry/home_id")
    assert stored.count() == 7 and not {"a", "new"} & {r[0] for r in stored.collect()}


def test_a_taken_id_is_never_given_again(spark):
    free = ids(jobs.fresh_warehouse(spark, "test-ids"), spark, "x")["x"]
    wh = jobs.fresh_warehouse(spark, "test-ids")
    spark.createDataFrame([("someone else", free)], "_digest string, home_id long").write.parquet(f"{wh.root}/registry/home_id")
    other = ids(wh, spark, "x", "y")
    assert free not in other.values() and ids(wh, spark, "x")["x"] == other["x"]


def test_parents_of_facts(spark):
    facts = [
        ("load_visit_detail", 1, 100, 7, 5, True), ("load_visit_detail", 1, 100, 8, 6, True), ("load_visit_detail", 1, 999, None, None, True),
        ("load_observation_amb", 1, 100, 7, None, False), ("load_observation_amb", 1, 100, 7, None, False), ("load_observation_amb", 2, 101, None, None, False),
    ]
    facts = spark.createDataFrame(facts, "etl_module string, person_id long, visit_occurrence_id long, provider_id long, care_site_id long, own_site boolean")
    visits = spark.createDataFrame([(100, "e1", 5), (101, "e2", 6), (101, "e3", None)], "visit_occurrence_id long, visit_source_value string, care_site_id long")
    providers = spark.createDataFrame([(7,), (7,), (None,)], "provider_id long")
    sites = spark.createDataFrame([(5, "St Anne"), (4, None)], "care_site_id long, care_site_name string")
    met = links.met_parents(facts, visits, providers, sites)
    rows = {(r.etl_module[5:], r.visit_occurrence_id, r.provider_id, r.provider, r.site and r.site.name, r.visits and len(r.visits)): r.n for r in met.groupBy(*met.columns).agg(F.count("*").alias("n")).collect()}
    assert rows == {
        ("visit_detail", 100, 7, 7, "St Anne", 1): 1, ("visit_detail", 100, 8, None, None, 1): 1, ("visit_detail", 999, None, None, None, None): 1,
        ("observation_amb", 100, 7, 7, None, 1): 2, ("observation_amb", 101, None, None, None, 2): 1,
    }
    lost = {tuple(r) for r in links.lost_parents(met).collect()}
    assert lost == {("load_visit_detail", 3, 1, 1, 1), ("load_observation_amb", 3, 0, 0, 1)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_locations_of_persons(spark, folder, request):
    ex = Extract(spark, request.getfixturevalue(folder))
    wh = jobs.fresh_warehouse(spark, "test-locations")
    for run in (jobs.run_location, jobs.run_provider, jobs.run_person):
        run(ex, wh)
    found = [tuple(r) for r in links.person_locations(wh).collect()]
    persons = {tuple(r) for r in wh.read_target("person").select("person_id", "location_source_value").collect()}
    assert {r[:2] for r in found} == persons and len(found) == len(persons)
    pairs = {r[1:] for r in found}
    assert len(pairs) == len({key for key, _ in pairs}) == len({i for _, i in pairs}) and None not in {i for _, i in pairs}
    jobs.run_location(ex, wh)
    assert {tuple(r) for r in links.person_locations(wh).collect()} == set(found)

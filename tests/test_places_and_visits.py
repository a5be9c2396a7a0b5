"""Locations, care sites, visits, observation periods and eras against rows written out by hand.

The extract is made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cdmforge.plans import jobs
from cdmforge.schemas import EXTRACT
from cdmforge.sources.extract import Extract, ExtractSchemaError

DAY = lambda d, h=0: datetime(2018, 1, d, h)
ROWS = {
    "cohort": [dict(participant_id="P12", pat_id="a"), dict(participant_id="P07 ", pat_id="a"), dict(participant_id="P3", pat_id="b")],
    "patient": [
        dict(pat_id="a", sex_c=1, ethnic_group_c=1, race_c=[1, 2], add_line_1="1 Elm", city="Rye", state_abbr="NYC", zip="1", cur_prim_loc_id=5),
        dict(pat_id="b", sex_c=9, ethnic_group_c=1, race_c=[1], add_line_1="1", add_line_2=" Elm", city="Rye", state_abbr="NY", zip="1"),
        dict(pat_id="c", sex_c=1, ethnic_group_c=1, race_c=[1], add_line_1="not in the cohort", cur_prim_loc_id=8),
    ],
    "code_map": [
        dict(source_vocabulary_id=v, source_code=c, source_name="n", target_concept_id=t)
        for v, c, t in [("SH_gender", "1", 8507), ("SH_race", "1", 1), ("SH_race", "2", 2), ("SH_ethnicity", "1", 3), ("SH_visit", "4", 9202), ("SH_visit", "04", 9201)]
    ],
    "staff": [dict(prov_id="77", active_status_c=1, npi="1", login_department_id=1, sex_c=1), dict(prov_id="78", active_status_c=2, npi="1", login_department_id=1, sex_c=1)],
    "department": [dict(department_id=1, rev_loc_id=5), dict(department_id=2, rev_loc_id=6), dict(department_id=3)],
    "facility": [dict(facility_id=5, facility_name="St Anne "), dict(facility_id=9, facility_name="Unused")],
    "encounter": [
        dict(pat_enc_csn_id=1, pat_id="a", visit_occurrence_id=100, enc_type_c=3, adt_pat_class_c=4, hosp_admsn_time=DAY(2, 9), hosp_disch_time=DAY(5), attending_prov_id="77", visit_prov_id="78", hospital_area_id=7),
        dict(pat_enc_csn_id=2, pat_id="a", visit_occurrence_id=101, enc_type_c=50, contact_date=DAY(9), checkout_time=DAY(8), visit_prov_id="78"),
        dict(pat_enc_csn_id=3, pat_id="a", enc_type_c=50, contact_date=DAY(20)),
        dict(pat_enc_csn_id=4, pat_id="b", visit_occurrence_id=102, enc_type_c=50, contact_date=DAY(9)),
        dict(pat_enc_csn_id=5, pat_id="a", visit_occurrence_id=103),
    ],
}


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extract"))
    for table, rows in ROWS.items():
        fields = EXTRACT[table].fieldNames()
        full = [tuple(r.get(f) for f in fields) for r in rows]
        spark.createDataFrame(full, EXTRACT[table]).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return root


def test_addresses_with_one_key_give_one_location(spark, extract):
    (row,) = jobs.load_location(spark, extract).collect()
    assert row.location_id > 0
    assert tuple(row)[1:] == ("1", " Elm", "Rye", "NY", "1", None, "1 ElmRyeNY1")


def test_care_sites(spark, extract):
    got = {tuple(r) for r in jobs.load_care_site(spark, extract).collect()}
    assert got == {(5, "St Anne ", "5"), (6, None, "6"), (7, None, "7"), (8, None, "8")}


def test_visits_and_periods(spark, extract):
    got = {r.visit_occurrence_id: tuple(r)[1:] for r in jobs.load_visit_occurrence(spark, extract).collect()}
    assert got == {
        100: (7, 9201, date(2018, 1, 2), DAY(2, 9), date(2018, 1, 5), DAY(5), 44818518, 77, 7, "1"),
        101: (7, 0, date(2018, 1, 9), DAY(9), None, None, 44818518, None, None, "2"),
        103: (7, 0, None, None, None, None, 44818518, None, None, "5"),
    }
    periods = jobs.load_observation_period(spark, extract).collect()
    assert [tuple(r) for r in periods] == [(7, date(2018, 1, 2), date(2018, 1, 9))]


def test_a_missing_column_stops_a_load(spark, extract, tmp_path):
    spark.read.parquet(f"{extract}/encounter.parquet").drop("visit_occurrence_id").write.parquet(str(tmp_path / "encounter.parquet"))
    with pytest.raises(ExtractSchemaError, match="encounter.*visit_occurrence_id"):
        Extract(spark, str(tmp_path)).table("encounter")

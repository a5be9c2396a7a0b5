"""The fact loads against rows written out by hand. The whole extract is made up for the tests.

Patient a has two races, a finished stay with overlapping attendings, and visits before the coding cutover, after it and
without a date. Patient b's stay is still open. An event of another patient is filed under a's stay.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cdmforge.plans import jobs
from cdmforge.schemas import EXTRACT

D = datetime
ADMITTED, MOVED, LEFT = D(2016, 1, 2, 9), D(2016, 1, 3, 8), D(2016, 1, 5, 10)
OLD, NEW, ROW_DAY = D(2015, 9, 30), D(2015, 10, 1), D(2016, 1, 3)


def snomed(code):
    return [(1, "EDG", Decimal("0.10"), f"SNOMED#{code}", "name"), (2, "EDG", Decimal("0.20"), "SNOMED#7", "another item")]


def concept(number, code, name, vocabulary, domain="Condition", standard=None):
    return dict(concept_id=number, concept_code=code, concept_name=name, vocabulary_id=vocabulary, domain_id=domain, standard_concept=standard)


ROWS = {
    "cohort": [dict(participant_id="P12", pat_id="a"), dict(participant_id="P3", pat_id="b")],
    "patient": [dict(pat_id="a", sex_c=1, ethnic_group_c=1, race_c=[1, 2], cur_pcp_prov_id="78"), dict(pat_id="b", sex_c=1, ethnic_group_c=1, race_c=[1], cur_pcp_prov_id="77")],
    "code_map": [
        dict(source_vocabulary_id=v, source_code=c, source_name=f"{v} {c}", target_concept_id=t)
        for v, c, t in [
            ("SH_gender", "1", 8507), ("SH_race", "1", 1), ("SH_race", "2", None), ("SH_ethnicity", "1", 3), ("SH_visit", "4", 9202),
            ("SH_visit", "9999", 32037), ("SH_anatomic_site", "5", 100), ("SH_specimen", "6", 200),
        ]
    ],
    "staff": [dict(prov_id=p, active_status_c=s, npi="1", login_department_id=1, sex_c=1) for p, s in [("77", 1), ("78", 2), ("79", 1)]],
    "diagnosis": [
        dict(dx_id=1, dx_name="Gout", icd10_codes=["M10"], icd9_codes=["274"], snomed_maps=snomed(90)),
        dict(dx_id=2, dx_name="Smoker", icd10_codes=["Z72"], icd9_codes=["V15"], snomed_maps=snomed(77)),
        dict(dx_id=3, dx_name="In both", icd10_codes=["E1"], icd9_codes=["E1"], snomed_maps=[]),
    ],
    "concept": [
        concept(10, "M10", "Gout, new", "ICD10CM"), concept(11, "274", 'Gout, "old"', "ICD9CM"), concept(12, "90", "Gout", "SNOMED", standard="S"),
        concept(20, "E1", "Ten", "ICD10CM"), concept(21, "E1", "Nine", "ICD9CM"), concept(22, "22", "X", "SNOMED", standard="S"), concept(23, "23", "Y", "SNOMED", standard="S"),
        concept(30, "Z72", 'Smoker "10"', "ICD10CM", "Observation"), concept(31, "V15", "Smoker 9", "ICD9CM", "Observation"), concept(32, "77", "Smoker", "SNOMED", "Observation", "S"),
    ],
    "concept_relationship": [
        dict(concept_id_1=a, concept_id_2=b, relationship_id="Maps to") for a, b in [(10, 12), (11, 12), (12, 12), (20, 22), (21, 23), (30, 32), (31, 32), (32, 32), (10, 999)]
    ],
    "encounter": [
        dict(pat_enc_csn_id=1, pat_id="a", enc_type_c=3, visit_occurrence_id=100, contact_date=D(2016, 1, 2), hosp_admsn_time=ADMITTED, hosp_disch_time=LEFT, disch_disp_c=20, adt_pat_class_c=4, attending_prov_id="77", bill_attend_prov_id="79", hospital_area_id=7),
        dict(pat_enc_csn_id=2, pat_id="a", enc_type_c=50, visit_occurrence_id=101, contact_date=OLD, visit_prov_id="77"),
        dict(pat_enc_csn_id=3, pat_id="a", enc_type_c=50, visit_occurrence_id=102, visit_prov_id="78"),
        dict(pat_enc_csn_id=4, pat_id="b", enc_type_c=3, visit_occurrence_id=103, contact_date=D(2016, 2, 1)),
        dict(pat_enc_csn_id=5, pat_id="a", enc_type_c=50, visit_occurrence_id=104, contact_date=NEW),
        dict(pat_enc_csn_id=6, pat_id="a", enc_type_c=50, contact_date=NEW),
        dict(pat_enc_csn_id=7, pat_id="z", enc_type_c=50, visit_occurrence_id=105, contact_date=NEW),
    ],
    "encounter_dx": [
        dict(pat_enc_csn_id=e, pat_id=p, line=n, dx_id=dx, contact_date=day, primary_dx_yn=yn)
        for e, p, n, dx, day, yn in [
            (1, "a", 1, 1, ROW_DAY, "Y"), (1, "a", 2, 2, ROW_DAY, "N"), (2, "a", 1, 1, OLD, "Y"), (2, "a", 1, 1, OLD, "Y"), (2, "a", 2, 3, OLD, "y"),
            (2, "a", 3, 2, NEW, None), (3, "a", 1, 1, NEW, "N"), (4, "b", 1, 1, D(2016, 2, 1), "Y"), (5, "a", 1, 1, OLD, "N"), (6, "a", 1, 1, NEW, "Y"), (7, "z", 1, 1, NEW, "Y"),
        ]
    ],
    "attending": [
        dict(pat_enc_csn_id=1, prov_id="77", attend_from_date=ADMITTED), dict(pat_enc_csn_id=1, prov_id="79", attend_from_date=MOVED, attend_to_date=LEFT),
        dict(pat_enc_csn_id=1, prov_id="78", attend_from_date=ADMITTED, attend_to_date=MOVED), dict(pat_enc_csn_id=4, prov_id="77", attend_from_date=ADMITTED),
    ],
    "adt_event": [
        dict(event_id=i, next_out_event_id=to, pat_id=p, pat_enc_csn_id=e, event_type_c=kind, seq_num_in_enc=n, effective_time=at, pat_service_c=1, pat_lvl_of_care_c=level)
        for i, to, p, e, kind, n, at, level in [
            (1, 2, "a", 1, 1, 1, ADMITTED, 6), (2, None, "a", 1, 4, 2, MOVED, 6), (3, 4, "a", 1, 3, 3, MOVED, 1), (4, None, "a", 1, 2, 4, LEFT, 1),
            (5, 6, "z", 1, 1, 5, D(2016, 1, 4), 1), (6, None, "z", 1, 2, 6, D(2016, 1, 3), 1), (7, 8, "b", 4, 1, 1, D(2016, 2, 1), 1), (1, 2, "a", 1, 1, 1, ADMITTED, 6),
        ]
    ],
    "lab_specimen": [
        dict(specimen_col_id=i, spec_ept_pat_id=p, spec_source_c=site, spec_dtm_received=at, specimen_type_c=6, specimen_size=2.5)
        for i, p, site, at in [(1, "a", 5, MOVED), (2, "a", 5, MOVED), (3, "a", 8, MOVED), (4, "a", 5, None), (5, "z", 5, MOVED)]
    ],
}


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extract"))
    for table, rows in ROWS.items():
        full = [tuple(row.get(name) for name in EXTRACT[table].fieldNames()) for row in rows]
        spark.createDataFrame(full, EXTRACT[table]).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return root


def rows_of(load, spark, extract, columns):
    return sorted((tuple(row) for row in load(spark, extract).select(*columns.split()).collect()), key=str)


def test_persons(spark, extract):
    got = rows_of(jobs.load_person, spark, extract, "person_id race_concept_id race_source_value provider_id")
    assert got == [(12, 0, "2:SH_race 2", None), (12, 1, "1:SH_race 1", None), (3, 1, "1:SH_race 1", 77)]


def test_visit_details(spark, extract):
    columns = "visit_detail_id person_id visit_detail_concept_id visit_detail_start_datetime visit_detail_end_datetime provider_id care_site_id preceding_visit_detail_id visit_detail_parent_id visit_occurrence_id"
    assert rows_of(jobs.load_visit_detail, spark, extract, columns) == [
        (1, 12, 32037, ADMITTED, MOVED, 77, 7, None, 1, 100),
        (2, 12, 9202, MOVED, LEFT, 77, 7, 1, 1, 100),
        # The other patient's event: its end is before its start, so the stay's discharge ends it.
        (3, 12, 9202, D(2016, 1, 4), LEFT, 77, 7, 2, 1, 100),
    ]


CONDITION = (
    "person_id condition_concept_id condition_start_datetime condition_end_datetime condition_type_concept_id stop_reason "
    "provider_id visit_occurrence_id condition_source_value condition_source_concept_id"
)
FIRST, OTHER = 44786627, 44786629


def test_ambulatory_conditions_by_icd(spark, extract):
    assert rows_of(jobs.load_condition_icd_amb, spark, extract, CONDITION) == [
        (12, 12, NEW, NEW, OTHER, None, None, 104, "M10:Gout, new", 10),
        (12, 12, OLD, OLD, FIRST, None, 77, 101, "274:Gout, old", 11),
        (12, 22, OLD, OLD, OTHER, None, 77, 101, "E1:Ten", 20),
        (12, 23, OLD, OLD, OTHER, None, 77, 101, "E1:Nine", 21),
    ]


def test_ambulatory_conditions_by_snomed(spark, extract):
    assert rows_of(jobs.load_condition_snomed_amb, spark, extract, CONDITION) == sorted(
        [
            (12, 12, None, None, OTHER, None, None, 102, "274:Gout, old", 10),
            (12, 12, OLD, OLD, FIRST, None, 77, 101, "274:Gout, old", 10),
            (12, 12, NEW, NEW, OTHER, None, None, 104, "M10:Gout, new", 10),
        ],
        key=str,
    )


@pytest.mark.parametrize("load", [jobs.load_condition_icd_hsp, jobs.load_condition_snomed_hsp])
def test_hospital_conditions(spark, extract, load):
    assert rows_of(load, spark, extract, CONDITION) == [
        (12, 12, ROW_DAY, LEFT, FIRST, "Expired", 77, 100, "M10:Gout, new", 10),
        (12, 12, ROW_DAY, LEFT, FIRST, "Expired", 79, 100, "M10:Gout, new", 10),
        (3, 12, D(2016, 2, 1), None, FIRST, "Discharged", None, 103, "M10:Gout, new", 10),
    ]


OBSERVATION = "person_id observation_concept_id observation_datetime value_as_string value_as_concept_id provider_id visit_occurrence_id observation_source_value observation_source_concept_id"


def test_observations(spark, extract):
    assert rows_of(jobs.load_observation_amb, spark, extract, OBSERVATION) == [(12, 32, NEW, "Z72", 32, 77, 101, 'Z72:Smoker "10"', 30)]
    assert rows_of(jobs.load_observation_hsp, spark, extract, OBSERVATION) == [(12, 32, ROW_DAY, "Z72", 32, 79, 100, 'Z72:Smoker "10"', 30)]


def test_specimens(spark, extract):
    columns = "person_id specimen_concept_id specimen_datetime quantity anatomic_site_concept_id specimen_source_value anatomic_site_source_value"
    assert rows_of(jobs.load_specimen, spark, extract, columns) == [(12, 200, MOVED, 2.5, 100, "SH_specimen 6", "SH_anatomic_site 5")]

"""Gap-free numbering, ranks and links: equal to a single-task window at any partition count."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st

SEGMENT_SCHEMA = "pat_enc_csn_id bigint, seq_num_in_enc int, open_time timestamp_ntz, open_event_id bigint"


def _segments(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


segment_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(1, 3),
        st.one_of(st.none(), st.integers(0, 4).map(lambda h: dt.datetime(2019, 1, 1, h))),
    ),
    min_size=1,
    max_size=40,
)


def test_visit_detail_ids_do_not_depend_on_partition_count(spark, small):
    from cdmforge.plans import visit_detail
    from cdmforge.sources.extract import Extract

    def ids(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            rows = visit_detail.stage_rows(Extract(spark, small))
            return {r["open_event_id"]: (r["visit_detail_id"], r["rank"], r["visit_detail_parent_id"])
                    for r in rows.select("open_event_id", "visit_detail_id", "rank", "visit_detail_parent_id").collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    first = ids(8)
    assert first and sorted(v[0] for v in first.values()) == list(range(1, len(first) + 1))
    assert ids(3) == first
    assert ids(13) == first

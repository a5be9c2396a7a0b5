"""Event and interval joins: ADT segment pairing, attending at discharge, open stays."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge import config

SEGMENT_COLUMNS = (
    "open_event_id",
    "close_event_id",
    "pat_id",
    "pat_enc_csn_id",
    "seq_num_in_enc",
    "open_time",
    "close_time",
    "pat_lvl_of_care_c",
    "pat_service_c",
)


def opening_events(adt_event: DataFrame) -> DataFrame:
    """Events that open a segment: a type other than transfer out or noise, with a sequence number."""
    return adt_event.where(
        F.col("event_type_c").isNotNull()
        & ~F.col("event_type_c").isin(list(config.ADT_NOT_OPENING_TYPES))
        & F.col("seq_num_in_enc").isNotNull()
    ).select(
        F.col("event_id").alias("open_event_id"),
        F.col("next_out_event_id"),
        "pat_id",
        "pat_enc_csn_id",
        "seq_num_in_enc",
        F.col("effective_time").alias("open_time"),
        "pat_lvl_of_care_c",
        "pat_service_c",
        "room_id",
        "bed_id",
    )


def closing_events(adt_event: DataFrame) -> DataFrame:
    """Events that close a segment: discharge or transfer out."""
    return adt_event.where(F.col("event_type_c").isin(list(config.ADT_CLOSING_TYPES))).select(
        F.col("event_id").alias("close_event_id"),
        F.col("pat_id").alias("_close_pat_id"),
        F.col("pat_enc_csn_id").alias("_close_csn"),
        F.col("effective_time").alias("close_time"),
    )


def adt_segment_pairs(adt_event: DataFrame, keep_location: bool = False) -> DataFrame:
    """Each opening ADT event paired with the closing event it points to: one stay segment.

    Repeated identical events count once (each side is deduplicated before the join); an opening
    event whose closing event is absent gives no segment. Each side is shuffled once, on the join's keys,
    which also bring its repeated rows together.
    """
    opens = opening_events(adt_event).repartition("pat_enc_csn_id", "pat_id", "next_out_event_id").distinct()
    closes = closing_events(adt_event).repartition("_close_csn", "_close_pat_id", "close_event_id").distinct()
    pairs = opens.join(
        closes,
        (F.col("pat_enc_csn_id") == F.col("_close_csn"))
        & (F.col("pat_id") == F.col("_close_pat_id"))
        & (F.col("next_out_event_id") == F.col("close_event_id")),
        "inner",
    )
    cols = list(SEGMENT_COLUMNS) + (["room_id", "bed_id"] if keep_location else [])
    return pairs.select(*cols)


def attending_at_discharge(
    encounter: DataFrame, attending: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Attending providers whose interval covers each hospital stay's discharge time.

    A left point-in-interval join on the encounter id: both bounds inclusive, an open end meaning
    ``as_of``. Overlapping intervals give several rows; a stay with no covering interval (or no
    discharge time) keeps one row with a NULL provider; repeated rows count once.
    """
    stays = encounter.where(F.col("enc_type_c") == config.HOSPITAL_ENCOUNTER_TYPE).select(
        "pat_enc_csn_id", "hosp_disch_time"
    )
    spans = attending.select(
        F.col("pat_enc_csn_id").alias("_a_csn"),
        F.col("prov_id"),
        F.col("attend_from_date").alias("_a_from"),
        F.coalesce(F.col("attend_to_date"), F.lit(as_of).cast("timestamp_ntz")).alias("_a_to"),
    )
    covers = (
        (F.col("pat_enc_csn_id") == F.col("_a_csn"))
        & (F.col("hosp_disch_time") >= F.col("_a_from"))
        & (F.col("hosp_disch_time") <= F.col("_a_to"))
    )
    return stays.join(spans, covers, "left").select("pat_enc_csn_id", "hosp_disch_time", "prov_id").distinct()


def open_stays(
    encounter: DataFrame, attending: DataFrame, cohort_pat_ids: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Cohort hospital stays without a discharge time, with each attending still current at ``as_of``."""
    stays = encounter.where(
        (F.col("enc_type_c") == config.HOSPITAL_ENCOUNTER_TYPE) & F.col("hosp_disch_time").isNull()
    ).join(cohort_pat_ids, "pat_id", "left_semi")
    current = attending.where(
        F.col("attend_to_date").isNull() | (F.col("attend_to_date") > F.lit(as_of).cast("timestamp_ntz"))
    ).select(F.col("pat_enc_csn_id").alias("_a_csn"), "prov_id")
    return (
        stays.join(current, F.col("pat_enc_csn_id") == F.col("_a_csn"), "left")
        .select("pat_enc_csn_id", "pat_id", "hosp_admsn_time", "prov_id")
        .distinct()
    )

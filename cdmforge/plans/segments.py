"""Stay-segment queries: ADT pairing, ranks, gap-free numbering, links, labels and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmforge.operators.events import adt_segment_pairs as _pairs
from cdmforge.operators.sequence import SEGMENT_ORDER, global_row_number as _number, number_segments
from cdmforge.plans.visit_detail import segment_times, segments_with_encounter, source_values, with_stay_label
from cdmforge.sources.extract import as_extract


def adt_segment_pairs(spark: SparkSession, source) -> DataFrame:
    """Each opening ADT event with the closing event it points to."""
    return _pairs(as_extract(spark, source)["adt_event"])


def rank_in_encounter(spark: SparkSession, source) -> DataFrame:
    """Rank of each segment within its encounter by sequence number, then opening time."""
    stay = Window.partitionBy("pat_enc_csn_id").orderBy("seq_num_in_enc", "open_time")
    segs = _pairs(as_extract(spark, source)["adt_event"])
    return segs.select("open_event_id", "pat_enc_csn_id", F.rank().over(stay).alias("rank"))


def global_row_number(spark: SparkSession, source) -> DataFrame:
    """Gap-free numbers 1..N over all segments in encounter, sequence, time and event order."""
    segs = _pairs(as_extract(spark, source)["adt_event"])
    return _number(segs, SEGMENT_ORDER, "row_id").select("open_event_id", "row_id")


def link_sequence(spark: SparkSession, source) -> DataFrame:
    """Segment ids with preceding and parent ids by rank arithmetic."""
    segs = number_segments(_pairs(as_extract(spark, source)["adt_event"]))
    return segs.select("open_event_id", "visit_detail_id", "rank", "preceding_visit_detail_id", "visit_detail_parent_id")


def window_links(spark: SparkSession, source) -> DataFrame:
    """Segment ids with preceding and first segment of the stay by position, robust to rank ties."""
    segs = number_segments(_pairs(as_extract(spark, source)["adt_event"]))
    return segs.select(
        "open_event_id",
        "visit_detail_id",
        F.col("window_preceding_id").alias("preceding_visit_detail_id"),
        F.col("window_parent_id").alias("visit_detail_parent_id"),
    )


def stay_label(spark: SparkSession, source) -> DataFrame:
    """Label of each segment by department and procedure, or department, room, bed and service."""
    ex = as_extract(spark, source)
    segs = with_stay_label(segments_with_encounter(ex["adt_event"], ex["encounter"]), ex["code_map"])
    return segs.select("open_event_id", "label")


def visit_detail_times(spark: SparkSession, source) -> DataFrame:
    """Start and guarded end time of each segment."""
    ex = as_extract(spark, source)
    segs = segment_times(segments_with_encounter(ex["adt_event"], ex["encounter"]))
    return segs.select("open_event_id", "start_time", "end_time")


def visit_detail_source_values(spark: SparkSession, source) -> DataFrame:
    """Source labels, names and concepts of each visit detail, for checking the mapped columns against."""
    return source_values(as_extract(spark, source))

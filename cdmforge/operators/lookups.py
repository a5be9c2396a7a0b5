"""Local code-list lookups and dictionary decodes.

The local code list (``code_map``) is small: one row per (vocabulary, code). A lookup filters it to one
vocabulary and joins it to the rows. The filtered list is broadcast only after its size is checked;
beyond the limit the planner's own join choice applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmforge import config
from cdmforge.functions.columns import whole_number


_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    """Bytes one value of ``field`` takes: its fixed width, or the length of its text or JSON form."""
    c = F.col(field.name)
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(field.dataType, kind):
            return F.lit(width)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def broadcast_if_small(
    df: DataFrame, max_rows: int = config.BROADCAST_ROW_LIMIT, max_bytes: int = config.BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` of data.

    One job reads at most ``max_rows + 1`` rows and sums their bytes (text by its encoded length), so the
    check stays cheap for small lookups and bounded for large ones. Beyond either limit ``df`` is
    returned unmarked and the planner joins it by shuffling on the key.
    """
    size = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= max_rows and total <= max_bytes:
        return F.broadcast(df)
    return df


def code_list(code_map: DataFrame, vocabulary: str, prefix: str = "_cm") -> DataFrame:
    """One vocabulary of the code list: numeric code key, display name and target concept.

    A code matches when its text, trimmed of spaces, is the decimal value of the integer code
    (leading zeros allowed). Text that is not a whole number, such as 'UNK', matches nothing.
    """
    return code_map.where(F.col("source_vocabulary_id") == vocabulary).select(
        whole_number("source_code").alias(f"{prefix}_key"),
        F.col("source_name").alias(f"{prefix}_name"),
        F.col("target_concept_id").alias(f"{prefix}_target"),
    ).where(F.col(f"{prefix}_key").isNotNull())


def _code(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def map_local_code(
    df: DataFrame,
    code_map: DataFrame,
    code: str | Column,
    vocabulary: str,
    concept_out: str,
    name_out: str | None = None,
) -> DataFrame:
    """Left lookup of an integer code in one vocabulary: the target concept, 0 when unmapped.

    Every match gives a row (a code listed twice fans out); a NULL or unknown code keeps its row with
    concept 0 and a NULL name.
    """
    prefix = f"_m_{concept_out}"
    cl = broadcast_if_small(code_list(code_map, vocabulary, prefix))
    out = df.join(cl, _code(code) == F.col(f"{prefix}_key"), "left").withColumn(
        concept_out, F.coalesce(F.col(f"{prefix}_target"), F.lit(config.UNMAPPED_CONCEPT)).cast("int")
    )
    if name_out:
        out = out.withColumn(name_out, F.col(f"{prefix}_name"))
    return out.drop(f"{prefix}_key", f"{prefix}_name", f"{prefix}_target")


def map_required_code(
    df: DataFrame,
    code_map: DataFrame,
    code: str | Column,
    vocabulary: str,
    concept_out: str,
    name_out: str | None = None,
) -> DataFrame:
    """Inner lookup: only rows whose code matches an entry with a non-NULL target, one row per such match."""
    prefix = f"_r_{concept_out}"
    cl = broadcast_if_small(
        code_list(code_map, vocabulary, prefix).where(F.col(f"{prefix}_target").isNotNull())
    )
    out = df.join(cl, _code(code) == F.col(f"{prefix}_key"), "inner").withColumn(
        concept_out, F.col(f"{prefix}_target").cast("int")
    )
    if name_out:
        out = out.withColumn(name_out, F.col(f"{prefix}_name"))
    return out.drop(f"{prefix}_key", f"{prefix}_name", f"{prefix}_target")


def decode_codes(df: DataFrame, code_map: DataFrame, pairs: Sequence[tuple[str | Column, str, str]]) -> DataFrame:
    """Attach the display name of each (code column, vocabulary, output name); unknown codes give NULL."""
    out = df
    for code, vocabulary, name_out in pairs:
        prefix = f"_d_{name_out}"
        names = broadcast_if_small(code_list(code_map, vocabulary, prefix).drop(f"{prefix}_target"))
        out = (
            out.join(names, _code(code) == F.col(f"{prefix}_key"), "left")
            .withColumnRenamed(f"{prefix}_name", name_out)
            .drop(f"{prefix}_key")
        )
    return out


def has_code_entry(df: DataFrame, code_map: DataFrame, code: str | Column, vocabulary: str) -> DataFrame:
    """Rows whose code has at least one entry in the vocabulary (a semi-join: no fan-out)."""
    prefix = "_h"
    cl = broadcast_if_small(code_list(code_map, vocabulary, prefix).select(f"{prefix}_key").distinct())
    return df.join(cl, _code(code) == F.col(f"{prefix}_key"), "left_semi")

"""Column expressions: id parsing, labels, keys, era choice and guarded times.

All are built from ``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdmforge import config

ColumnOrName = Column | str

_DIGITS = r"^[0-9]+\z"  # unlike $, \z does not match before a final newline


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def left(c: ColumnOrName, width: int) -> Column:
    """The first ``width`` characters; NULL stays NULL."""
    return F.substring(_c(c), 1, width)


def whole_number(c: ColumnOrName) -> Column:
    """The 64-bit value of text that, trimmed of spaces, is one or more ASCII digits; otherwise NULL.

    Signs, decimal points, exponents, currency marks, letters and inner spaces do not count as
    whole numbers, and a value too large for 64 bits gives NULL instead of an error.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("long"))


def person_id_from_participant(c: ColumnOrName) -> Column:
    """Participant id without its prefix character and trailing spaces, read as an integer."""
    body = F.rtrim(F.substring(_c(c), 2, 1 << 30))
    return F.when(body.rlike(_DIGITS), body.try_cast("long"))


def code_text(c: ColumnOrName, width: int = 1) -> Column:
    """An integer code rendered into a text column of ``width`` characters.

    A value whose text is longer than the column shows as ``*``, as an integer converted to a
    too-narrow character column does.
    """
    s = _c(c).cast("string")
    return F.when(F.length(s) > width, F.lit("*")).otherwise(s)


def code_label(code: ColumnOrName, name: ColumnOrName, width: int | None = config.SOURCE_VALUE_WIDTH) -> Column:
    """``code:name``, NULL when either part is NULL, cut to ``width`` characters."""
    label = F.concat(_c(code), F.lit(":"), _c(name))
    return left(label, width) if width else label


def composite_key(parts: Sequence[ColumnOrName], width: int = config.ADDRESS_KEY_WIDTH) -> Column:
    """Parts concatenated with no separator, a NULL part counting as empty, cut to ``width``."""
    return left(F.concat_ws("", *[F.coalesce(_c(p), F.lit("")) for p in parts]), width)


def strip_literal(c: ColumnOrName, text: str) -> Column:
    """Remove every occurrence of ``text``; NULL stays NULL."""
    return F.replace(_c(c), F.lit(text), F.lit(""))


def era(date: ColumnOrName, cutover=config.ICD10_CUTOVER, null_era: str | None = None) -> Column:
    """'ICD10' on or after the cutover, 'ICD9' before it; a NULL date gives ``null_era``."""
    d = _c(date)
    cut = F.lit(cutover).cast("timestamp_ntz")
    e = F.when(d >= cut, F.lit("ICD10")).when(d < cut, F.lit("ICD9"))
    return F.coalesce(e, F.lit(null_era)) if null_era else e


def era_pick(date: ColumnOrName, icd10: ColumnOrName, icd9: ColumnOrName, cutover=config.ICD10_CUTOVER) -> Column:
    """The ICD-10 value on or after the cutover, otherwise the ICD-9 one (also for a NULL date)."""
    return F.when(_c(date) >= F.lit(cutover).cast("timestamp_ntz"), _c(icd10)).otherwise(_c(icd9))


def guarded_end_time(start: ColumnOrName, candidates: Sequence[ColumnOrName]) -> Column:
    """The first candidate end that is not NULL and not before the start; NULL otherwise."""
    s = _c(start)
    expr = None
    for cand in candidates:
        cnd = _c(cand)
        expr = F.when(cnd >= s, cnd) if expr is None else expr.when(cnd >= s, cnd)
    return expr


def stay_label(
    dept: ColumnOrName,
    procedure: ColumnOrName,
    room: ColumnOrName,
    bed: ColumnOrName,
    service: ColumnOrName,
    width: int = config.SOURCE_VALUE_WIDTH,
) -> Column:
    """``dept_procedure``; else ``dept_room_bed_service`` when room and service are known; else ``dept``.

    Only room and service are tested, so a NULL bed (or department) makes the second form NULL.
    """
    d, p, r, b, s = (_c(x) for x in (dept, procedure, room, bed, service))
    label = (
        F.when(p.isNotNull(), F.concat(d, F.lit("_"), p))
        .when(r.isNotNull() & s.isNotNull(), F.concat(d, F.lit("_"), r, F.lit("_"), b, F.lit("_"), s))
        .otherwise(d)
    )
    return left(label, width)


def condition_type(primary_flag: ColumnOrName) -> Column:
    """Primary-diagnosis type when the flag is exactly 'Y', the secondary type otherwise."""
    return (
        F.when(_c(primary_flag) == "Y", F.lit(config.PRIMARY_DIAGNOSIS_TYPE))
        .otherwise(F.lit(config.SECONDARY_DIAGNOSIS_TYPE))
        .cast("int")
    )


def stop_reason(disposition: ColumnOrName) -> Column:
    """'Expired' for the death disposition, 'Discharged' for anything else, NULL included."""
    return F.when(_c(disposition) == config.EXPIRED_DISPOSITION, F.lit(config.STOP_REASON_EXPIRED)).otherwise(
        F.lit(config.STOP_REASON_DISCHARGED)
    )


def first_non_null(*cols: ColumnOrName) -> Column:
    return F.coalesce(*[_c(c) for c in cols])

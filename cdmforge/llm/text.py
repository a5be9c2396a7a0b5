"""Column expressions and session settings that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.session import store

#: The six ASCII white-space characters that separate words.
ASCII_SPACE = " \t\n\x0b\x0c\r"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

#: A column that numbers the rows of a table, for tables whose ids may be null or repeated.
ROW_KEY = "__row"

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    A text whose bytes and characters are equally many is pure ASCII, where the fast ``lower`` does that.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def crc_remainder(key: Column, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``: a fold number that depends on the key alone."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python ``rows`` at a time, unless the session says otherwise.

    Spark's own default of 10,000 rows a batch is meant for narrow rows; whole documents need fewer.
    """
    if spark.conf.get(BATCH_ROWS_KEY, None) is None:
        spark.conf.set(BATCH_ROWS_KEY, str(rows))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a different number in ``ROW_KEY`` for each row, stored so that every plan reads the same numbers.

    A table that has the column already comes back as it is.
    """
    if ROW_KEY in docs.columns:
        return docs
    return store(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered-rows")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows sorted by their first ``keys`` columns in groups of equal keys, each row read only when it is asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, lambda row: row[:keys])

"""The extract: source tables of one run, read lazily with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmforge.schemas import EXTRACT, SITE_TABLES
from cdmforge.session import store


class ExtractSchemaError(ValueError):
    """A table or column of the extract is missing or has a type that does not convert."""


class Extract:
    """Extract tables under one root folder, one Parquet table per name.

    Every table is checked against its declared schema when it is first used: a missing table or column,
    or a type that does not convert, raises :class:`ExtractSchemaError` instead of reading as NULL.
    Column pruning and filter pushdown still reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self._locks: dict[str, RLock] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path as a pattern: streams accept one for a single file as well as for a folder of files."""
        return f"{self.root}/{{{name}}}.parquet"

    def table(self, name: str) -> DataFrame:
        return self._once(self._cache, name, lambda: self.check([name])[name])

    def _once(self, made: dict[str, DataFrame], key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``made[key]``, built on first use. Jobs that run at the same time wait for whichever builds it."""
        with self._locks.setdefault(key, RLock()):
            if key not in made:
                made[key] = build()
        return made[key]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> Extract:
        """The same extract with other rows in some of its tables."""
        other = Extract(self.spark, self.root)
        other._cache.update(tables)
        return other

    def stored(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A fact-sized table derived from the extract, written once to the shared folder per extract.

        For intermediate results that several jobs of one run read, such as the diagnosis rows joined
        to their encounters: the first use writes them, later uses read the files.
        """
        return self._once(self._stored, key, lambda: store(build(), key))

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A lookup derived from the extract's tables, built and size-checked once per extract.

        Vocabulary-sized tables (crosswalks, concept maps, code lists) and the cohort are used by many
        jobs of a refresh; the size check (see ``broadcast_if_small``) runs on first use only, and later
        jobs reuse the same plan and broadcast decision. The extract is read-only, so neither goes stale.
        """
        from cdmforge.operators.lookups import broadcast_if_small

        return self._once(self._derived, key, lambda: broadcast_if_small(build()))

    def check(self, names=None) -> dict[str, DataFrame]:
        """Read each table by its file schema and conform it to the declared one, or fail naming the gap.

        Without ``names``, these are all tables but those that only the care-site load reads.
        """
        out = {}
        for name in names or [n for n in EXTRACT if n not in SITE_TABLES]:
            declared = EXTRACT[name]
            try:
                found = self.spark.read.parquet(self.path(name))
            except Exception as exc:  # the table itself is missing or unreadable
                raise ExtractSchemaError(f"table {name}: cannot be read at {self.path(name)}") from exc
            have = {f.name.lower(): f for f in found.schema.fields}
            cols = []
            for field in declared.fields:
                got = have.get(field.name.lower())
                if got is None:
                    raise ExtractSchemaError(f"table {name}: column {field.name} is missing")
                if _converts(got.dataType, field.dataType):
                    cols.append(_converted(F.col(got.name), got.dataType, field.dataType).alias(field.name))
                else:
                    raise ExtractSchemaError(
                        f"table {name}: column {field.name} has type {got.dataType.simpleString()}, "
                        f"which does not convert to {field.dataType.simpleString()}"
                    )
            out[name] = found.select(*cols)
        return out


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _converts(src: T.DataType, dst: T.DataType) -> bool:
    """Conversions a load accepts without losing meaning: numeric to numeric, time to time, text to text."""
    if src == dst:
        return True
    if isinstance(src, _NUMERIC) and isinstance(dst, _NUMERIC):
        return True
    if isinstance(src, _TIME) and isinstance(dst, _TIME):
        return True
    if isinstance(src, (T.StringType, T.VarcharType, T.CharType)) and isinstance(dst, T.StringType):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return _converts(src.elementType, dst.elementType)
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        names = {f.name.lower(): f.dataType for f in src.fields}
        return all(f.name.lower() in names and _converts(names[f.name.lower()], f.dataType) for f in dst.fields)
    return False


def _converted(value: Column, src: T.DataType, dst: T.DataType) -> Column:
    """``value`` as the declared type. Struct fields are matched by name, where a cast would go by position."""
    if src == dst:
        return value
    if isinstance(dst, T.ArrayType):
        return F.transform(value, lambda item: _converted(item, src.elementType, dst.elementType))
    if isinstance(dst, T.StructType):
        names = {f.name.lower(): f for f in src.fields}
        fields = [(f, names[f.name.lower()]) for f in dst.fields]
        built = F.struct(*(_converted(value[got.name], got.dataType, f.dataType).alias(f.name) for f, got in fields))
        return F.when(value.isNotNull(), built)
    return value.cast(dst)


def as_extract(spark: SparkSession, source) -> Extract:
    """Accept either an ``Extract`` or the root folder of one."""
    return source if isinstance(source, Extract) else Extract(spark, source)

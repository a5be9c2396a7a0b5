"""Staging and target tables of one output root, and the writes the jobs make to them.

Layout under the root::

    staging/<name>/part=all/             rebuilt on every run (drop and recreate)
    targets/<table>/part=all/            persons, providers, places and visits, replaced whole
    targets/<table>/etl_module=<m>/      fact tables, one partition per loading module
    ledger/<job>/                        one record per completed job of a refresh
    registry/<name>/                     permanent ids of text keys, only ever added to
    revisions/persons/, revisions/done/  whose rows an update replaced, and the updates in force

Tables and modules are replaced with dynamic partition overwrite: Spark writes the new partition aside and
swaps it in when the job commits, so a failed rerun leaves the earlier rows in place and other modules are
never touched. An empty result clears its partition with a static overwrite instead, because a dynamic
overwrite with no rows would keep the old ones.

An update adds the new rows of changed persons beside the old ones, each with the number of its revision. Of a person's
rows in a partition only those of the latest revision in force are read, so an update counts for all tables at once
when its number is put on the list, and one that stopped before that changes nothing.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmforge.schemas import TARGETS
from cdmforge.session import CODEC, store

LEDGER = "job string, as_of timestamp_ntz, row_count bigint, extract string"

# Surrogate ids are the module's base plus a per-partition position; each module owns one range.
_ID_RANGE_BITS = 56
_MODULE_ORDER = (
    "load_condition_icd_amb",
    "load_condition_icd_hsp",
    "load_condition_snomed_amb",
    "load_condition_snomed_hsp",
    "load_observation_amb",
    "load_observation_hsp",
    "load_specimen",
)


def conform_to_target(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns in its order, each cast to its declared type (NULL when absent)."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def module_id_base(module: str) -> int:
    """First surrogate id of a module; the ranges of different modules never overlap."""
    if module not in _MODULE_ORDER:
        raise ValueError(f"module {module} has no range of surrogate ids; add it at the end of _MODULE_ORDER")
    return _MODULE_ORDER.index(module) + 1 << _ID_RANGE_BITS


def assign_identity(df: DataFrame, id_col: str, module: str) -> DataFrame:
    """Add a positive 64-bit surrogate id, unique within the module and outside every other module's range.

    The position comes from ``monotonically_increasing_id`` (partition index and row position), so no
    row is moved and no single task numbers the table. A retried task recomputes the same partition and
    so reuses the same ids.
    """
    return df.withColumn(id_col, F.lit(module_id_base(module)) + F.monotonically_increasing_id())


class Warehouse:
    """The staging and target tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------------------------
    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def target_path(self, table: str) -> str:
        return f"{self.root}/targets/{table}"

    def _exists(self, path: str) -> bool:
        """Whether a table has been written there; unreadable files raise."""
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    # -- staging -----------------------------------------------------------------------------
    def stage_replace(self, df: DataFrame, name: str) -> DataFrame:
        """Drop the staging table if present and recreate it from ``df``; return the written rows."""
        df.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.staging_path(name)}/part=all")
        return self.read_staging(name)

    def read_staging(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.staging_path(name)}/part=all")

    # -- targets -----------------------------------------------------------------------------
    def target_schema(self, table: str) -> T.StructType:
        schema, key = TARGETS[table]
        fields = list(schema.fields)
        if key:
            fields.append(T.StructField(key, T.LongType(), True))
        return T.StructType(fields)

    def read_target(self, table: str) -> DataFrame:
        """Every row of a target table, with the target's columns (and surrogate key) in order."""
        schema = self.target_schema(table)
        if not self._exists(self.target_path(table)):
            return self.spark.createDataFrame([], schema)
        return conform_to_target(self._stored_rows(table).where("_current"), schema)

    def _stored_rows(self, table: str) -> DataFrame:
        """Every row in a target table's files; ``_current`` is false for those that an update replaced or left unfinished."""
        schema = self.target_schema(table)
        files = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("_revision", T.LongType())]))
        rows = files.parquet(self.target_path(table)).withColumn("_revision", F.coalesce("_revision", F.lit(0)))
        in_force = self.revisions_in_force()
        current = F.col("_revision").isin(0, *in_force)
        if in_force and "person_id" in schema.fieldNames():
            part = "etl_module" if "etl_module" in schema.fieldNames() else "part"
            revised = self.spark.read.parquet(f"{self.root}/revisions/persons")
            revised = revised.where((F.col("table_name") == table) & F.col("revision").isin(in_force))
            latest = revised.groupBy(F.col("part").alias("_part"), F.col("person_id").alias("_person")).agg(F.max("revision").alias("_latest"))
            same = (F.col(part) == F.col("_part")) & F.col("person_id").eqNullSafe(F.col("_person"))
            rows = rows.join(latest, same, "left")
            current = current & (F.col("_revision") >= F.coalesce("_latest", F.lit(0)))
        return rows.withColumn("_current", current)

    def replace_table(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a whole dimension table with ``df``; return the written rows.

        The rows live in one partition, so a failed run keeps the earlier table.
        """
        schema, _ = TARGETS[table]
        self._replace_partition(conform_to_target(df, schema), table, "part", "all")
        return self.read_target(table)

    def _replace_partition(
        self, rows: DataFrame, table: str, column: str, value: str, order_by: str | None = None, distinct: bool = False
    ) -> None:
        """Write ``rows`` once as the partition ``column=value`` of a target table, in place of the earlier one."""
        seen = Observation()
        # Finding the ranges for ``order_by`` may count rows twice; only whether there are any matters.
        revision = max(self.revisions_in_force(), default=0)
        rows = rows.withColumn("_revision", F.lit(revision).cast("long")).withColumn(column, F.lit(value)).observe(seen, F.count(F.lit(1)).alias("rows"))
        if order_by:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            # The partitioned writer needs rows ordered by the partition column; leading with it (one value
            # here) satisfies that, so the writer adds no sort of its own that would lose the order.
            rows = rows.repartitionByRange(n, order_by)
        if distinct:  # equal rows lie in the same range already, so this moves none
            rows = rows.distinct()
        if order_by:
            rows = rows.sortWithinPartitions(column, order_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
        writer.option("compression", CODEC).parquet(self.target_path(table))
        if not seen.get["rows"]:
            fields = [f for f in self.target_schema(table).fields if f.name != column]
            empty = self.spark.createDataFrame([], T.StructType(fields))
            empty.write.mode("overwrite").parquet(f"{self.target_path(table)}/{column}={value}")

    def append_conformed(self, df: DataFrame, table: str, module: str | None = None) -> DataFrame:
        """Append ``df`` to a target table, conformed to the target's columns and types.

        This is a plain append: running it twice writes the rows twice. The loads use
        :meth:`replace_module` instead, which can be repeated; append is for rows known to be new, such
        as a backfill. On a fact table ``module`` tags the rows, and their surrogate ids continue above
        the highest id already stored in that module's range, so ids stay unique in the table.
        """
        schema, key = TARGETS[table]
        if "etl_module" in schema.fieldNames():
            if module is None:
                raise ValueError(f"appending to {table} needs the module that writes the rows")
            df = df.withColumn("etl_module", F.lit(module))
        rows = conform_to_target(df, schema)
        if key:
            base = module_id_base(module)
            own = (F.col(key) >= base) & (F.col(key) < base + (1 << _ID_RANGE_BITS))
            top = self.read_target(table).where(own).agg(F.max(key)).first()[0]
            start = base if top is None else top + 1
            rows = rows.withColumn(key, F.lit(start) + F.monotonically_increasing_id())
        self._append(rows, table, module, max(self.revisions_in_force(), default=0))
        return self.read_target(table)

    def _append(self, rows: DataFrame, table: str, module: str | None, revision: int) -> None:
        """Add files to one partition, through its own folder: appends to one folder at the same time would disturb each other."""
        part = f"etl_module={module}" if "etl_module" in rows.columns else "part=all"
        rows = rows.drop("etl_module").withColumn("_revision", F.lit(revision).cast("long"))
        rows.write.mode("append").option("compression", CODEC).parquet(f"{self.target_path(table)}/{part}")

    def empty_table(self, table: str) -> None:
        """Remove every row of a target table, all modules of a fact table included."""
        empty = self.spark.createDataFrame([], self.target_schema(table))
        column = "etl_module" if "etl_module" in empty.columns else "part"
        if column == "part":
            empty = empty.withColumn("part", F.lit("all"))
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(column).parquet(self.target_path(table))

    def replace_module(
        self, df: DataFrame, table: str, module: str, order_by: str | None = None, distinct: bool = False
    ) -> DataFrame:
        """Replace only ``module``'s rows of a fact table with ``df``; other modules stay as they are.

        A non-empty result replaces the module's partition by dynamic partition overwrite; an empty one
        clears the partition. ``order_by`` writes the rows range-partitioned and sorted by that column.
        ``distinct`` writes repeated rows once, for tables without a surrogate key.
        Returns the module's rows as now stored.
        """
        schema, key = TARGETS[table]
        rows = conform_to_target(df.withColumn("etl_module", F.lit(module)), schema)
        if key:
            rows = assign_identity(rows, key, module)
        self._replace_partition(rows, table, "etl_module", module, order_by, distinct)
        return self.read_module(table, module)

    def read_module(self, table: str, module: str) -> DataFrame:
        return self.read_target(table).where(F.col("etl_module") == module)

    # -- revisions ---------------------------------------------------------------------------
    def revisions_in_force(self) -> list[int]:
        """Numbers of the finished updates of this warehouse, one for each."""
        path = f"{self.root}/revisions/done"
        return sorted(r[0] for r in self.spark.read.parquet(path).collect()) if self._exists(path) else []

    def new_revision(self) -> int:
        """A number above those of all earlier updates, unfinished ones included."""
        return max(time.time_ns() // 1000, *(r + 1 for r in self.revisions_in_force()), 0)

    def revise_persons(self, rows: DataFrame, persons: DataFrame, table: str, module: str | None, revision: int) -> None:
        """Store ``rows`` as all that ``persons`` have in a table or module, from the moment the revision is in force.

        Rows of other persons aren't read or written. Rows whose surrogate id is null get one that no stored row has.
        """
        schema, key = self.target_schema(table), TARGETS[table][1]
        rows = conform_to_target(rows, schema)
        if key:
            base = module_id_base(module)
            files = self.spark.read.schema(schema).parquet(self.target_path(table))
            top = files.where(F.col("etl_module") == module).agg(F.max(key)).first()[0]
            start = base if top is None else top + 1
            rows = rows.withColumn(key, F.coalesce(key, F.lit(start) + F.monotonically_increasing_id()))
        self._append(rows, table, module, revision)
        persons = persons.select("person_id", F.lit(revision).cast("long").alias("revision"))
        persons.write.mode("append").parquet(f"{self.root}/revisions/persons/table_name={table}/part={module or 'all'}")

    def put_in_force(self, revision: int) -> None:
        """Let the rows of a revision take the place of the earlier ones, in all tables at once."""
        done = self.spark.createDataFrame([(revision,)], "revision long").coalesce(1)
        done.write.mode("append").parquet(f"{self.root}/revisions/done")

    # -- removals ----------------------------------------------------------------------------
    def remove_rows(self, table: str, keys: DataFrame, column: str) -> tuple[int, int]:
        """Remove the rows whose ``column`` is among ``keys``; return how many went and how many are left.

        Only partitions that hold such rows are written anew, each put in place when it is complete.
        """
        if not self._exists(self.target_path(table)):
            return 0, 0
        rows = self._stored_rows(table)
        part = "etl_module" if "etl_module" in rows.columns else "part"
        marked = rows.join(keys.withColumn("_gone", F.lit(1)), column, "left")
        counts = marked.groupBy(part).agg(
            F.count("_gone").alias("stored"),  # with rows that an update replaced: they must go from the files too
            F.count(F.when(F.col("_current"), F.col("_gone"))).alias("gone"),
            F.count_if("_current").alias("all"),
        ).collect()
        for count in counts:
            if count["stored"]:
                left = self.read_target(table)
                if part == "etl_module":
                    left = left.where(F.col(part) == count[part])
                order = "visit_detail_id" if table == "visit_detail" else None
                self._replace_partition(left.join(keys, column, "left_anti"), table, part, count[part], order)
        gone = sum(c["gone"] for c in counts)
        return gone, sum(c["all"] for c in counts) - gone

    def remove_staged_rows(self, name: str, keys: DataFrame, column: str) -> None:
        """Remove the rows whose ``column`` is among ``keys`` from a staging table, if there is one.

        The rest is written once, as a new partition that takes the place of the one it is read from.
        """
        if not self._exists(self.staging_path(name)):
            return
        seen = Observation()
        kept = self.read_staging(name).join(keys, column, "left_anti").observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = kept.withColumn("part", F.lit("all")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").option("compression", CODEC).parquet(self.staging_path(name))
        if not seen.get["rows"]:  # a dynamic overwrite without rows keeps the old ones
            self.stage_replace(self.spark.createDataFrame([], kept.schema), name)

    # -- permanent ids -----------------------------------------------------------------------
    def with_permanent_ids(self, rows: DataFrame, key: str, id_col: str) -> DataFrame:
        """``rows`` with a positive id for each value of the text column ``key``, the same one in every later run.

        The registry named after ``id_col`` remembers the ids by the key's digest, so it holds no key itself. Only keys
        that it lacks are given ids: a hash of the key or, where that is taken, of the key and a number. Thus the ids
        don't depend on the order of rows, and hardly ever on earlier runs. Rows with a null key get a null id. One run
        at a time may add to a registry.
        """
        path, columns = f"{self.root}/registry/{id_col}", f"_digest string, {id_col} long"
        known = lambda: self.spark.read.schema(columns).parquet(path) if self._exists(path) else self.spark.createDataFrame([], columns)
        rows, attempt = rows.withColumn("_digest", F.sha2(key, 256)), 0
        new = store(rows.where(F.col(key).isNotNull()).select("_digest").distinct().join(known(), "_digest", "left_anti"), id_col)
        while not new.isEmpty():
            hashed = F.xxhash64("_digest", F.lit(attempt)).bitwiseAND(F.lit((1 << 63) - 1))
            free = new.withColumn(id_col, hashed).where(F.col(id_col) > 0).join(known().select(id_col), id_col, "left_anti")
            given = free.groupBy(id_col).agg(F.min("_digest").alias("_digest"))
            given.select("_digest", id_col).write.mode("append").parquet(path)
            new, attempt = store(new.join(known(), "_digest", "left_anti"), id_col), attempt + 1
        return rows.join(known(), "_digest", "left").drop("_digest")

    # -- refresh ledger ----------------------------------------------------------------------
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def record_done(self, job: str, as_of, rows: int, extract: str) -> None:
        self.spark.createDataFrame([(job, as_of, rows, extract)], LEDGER).coalesce(1).write.mode("overwrite").json(
            f"{self.ledger_path()}/{job}"
        )

    def completed_jobs(self) -> dict[str, tuple]:
        """Jobs recorded as finished, with the ``as_of`` and the extract they ran with."""
        try:
            done = self.spark.read.schema(LEDGER).json(f"{self.ledger_path()}/*")
            return {r["job"]: (r["as_of"], r["extract"]) for r in done.collect()}
        except AnalysisException:
            return {}

    def clear_ledger(self) -> None:
        """Start a new refresh: mark every job as not yet done."""
        # An empty record set replaces each earlier record.
        for job in self.completed_jobs():
            self.spark.createDataFrame([], LEDGER).coalesce(1).write.mode("overwrite").json(
                f"{self.ledger_path()}/{job}"
            )

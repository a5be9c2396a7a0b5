"""Session helpers: where jobs keep their written tables, and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Codec of all written tables, whose files are about a fifth smaller than with Spark's default.
CODEC = "zstd"

#: Folder of each local application that names none, by application id.
_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, taken from ``spark.checkpoint.dir``.

    A cluster names a folder that every executor can reach. Only a local session without the setting
    gets a fresh folder of its own, the same one for as long as the application runs.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = _local_roots.get(context.applicationId)
        if root is None:
            root = _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="cdmforge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/cdmforge/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and return the stored rows.

    Later plans read the files instead of the plan that made them, which keeps iterative plans small,
    and the rows survive the loss of any executor because the folder is shared.
    """
    spark = df.sparkSession
    path = new_run_root(spark, label)
    df.write.option("compression", CODEC).parquet(path)
    return spark.read.parquet(path)

"""A local session that names no shared folder can still run the jobs that write."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cdmforge.plans import jobs
from cdmforge.session import shared_root

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert jobs.load_provider(spark, sys.argv[1]).count() > 0
assert shared_root(spark) == shared_root(spark)
"""


def test_load_without_checkpoint_setting(small, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", ""), "TMPDIR": str(tmp_path)}
    env["SPARK_CONF_DIR"] = str(tmp_path)  # no site defaults
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, small], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]

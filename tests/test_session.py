"""The shared checkpoint folder: read from the session, or a private one for a bare local session."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from pyspark.sql import SparkSession
from ontology_analytics.plans.ontology import ancestor_closure
from ontology_analytics.session import fresh_dir, shared_dir

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.sparkContext.getCheckpointDir() is None
first = shared_dir(spark)
assert spark.sparkContext.getCheckpointDir() is not None
assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
h = spark.createDataFrame([("b", "a"), ("c", "b")], "disease_id_child string, disease_id_parent string")
assert sorted(tuple(r) for r in ancestor_closure(h).collect()) == [("b", "a", 1), ("c", "a", 2), ("c", "b", 1)]
print("ok", first)
"""


def test_bare_local_session_gets_a_private_checkpoint_folder():
    empty_conf = tempfile.mkdtemp(prefix="run-conf-", dir="/tmp")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf, PYTHONPATH=root)
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ok" in out.stdout


def test_session_setting_is_used(spark):
    from ontology_analytics.session import shared_dir

    assert shared_dir(spark).rstrip("/").endswith("checkpoints")

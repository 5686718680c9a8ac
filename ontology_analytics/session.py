"""Session helpers: the shared folder for checkpoints and job outputs.

Iterative graph jobs cut their lineage with reliable ``checkpoint()`` and
streaming jobs keep their progress and results in files. Both must live in a
folder every executor can reach and that outlives a lost executor: the one the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, because there the driver is the only
machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure reliable checkpoints use it.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    base = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if base is None and current is not None:
        base = os.path.dirname(current.rstrip("/"))
    if base is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running "
                "iterative or streaming jobs on a cluster"
            )
        base = tempfile.mkdtemp(prefix="ontology-analytics-")
    if current is None:
        sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

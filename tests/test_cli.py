"""The command line runs a named job over a tables folder and writes its result."""

from __future__ import annotations

import os
import uuid

from ontology_analytics.__main__ import main
from ontology_analytics.jobs import JOBS


def test_cli_writes_result(spark, data_root, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["association_counts", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["Query", "Result"] and written.count() > 0


def test_catalogue_names_are_unique_callables():
    assert len(JOBS) == len(set(JOBS)) and all(callable(f) for f in JOBS.values())

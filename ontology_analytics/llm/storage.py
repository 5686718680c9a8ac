"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ontology_analytics.session import fresh_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The plan that follows starts from files that every executor can reach, so a
    lost executor costs a re-read instead of the whole lineage, and joins against
    the table see its measured size. Files stay until the folder is cleaned.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Parquet inputs read from a tables folder.

A tables folder holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames; column pruning and predicate pushdown reach the parquet scan
because every job selects and filters declaratively afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_columns


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table of the folder as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_associations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Associations checked against their contract and cut to gene and disease."""
    return require_columns(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE), S.ASSOCIATIONS_REQUIRED)


def read_scored_associations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Associations with their source and score, checked against their contract."""
    return require_columns(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE), S.SCORED_ASSOCIATIONS_REQUIRED)


def read_hierarchy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy edges checked against their contract and cut to child and parent."""
    return require_columns(read_table(spark, tables_dir, S.HIERARCHY_TABLE), S.HIERARCHY_REQUIRED)


def read_query_pairs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw query requests, checked and cut to the four request columns."""
    return require_columns(read_table(spark, tables_dir, S.QUERY_PAIRS_TABLE), S.QUERY_PAIRS_REQUIRED)

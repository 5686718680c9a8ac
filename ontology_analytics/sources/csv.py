"""Comma-separated inputs with a header row.

Two readers: ``read_csv`` infers column types from the values (one extra pass
over the file, fine for exploration), and the two table readers read every
field as a string, so all-digit IDs such as ``007`` stay strings, then apply
the table contract by column name. Binding by name, not by position, means a
file with reordered or extra columns is read correctly.

Fields follow RFC 4180: quoted fields may hold commas, quotes are doubled
inside quotes, an empty field is null. Short rows are padded with nulls and
extra fields are dropped (Spark's permissive mode). Values are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_columns

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with column types inferred from the values."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with every column read as a string, named as in the header.

    Spark would rename or mix up headers that differ only by case. So the names come
    from a case-sensitive look at the header, and the values are read by position.
    """
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        names = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).columns
    finally:
        spark.conf.set(setting, before)
    by_position = ", ".join(f"_{i} string" for i in range(len(names)))
    return spark.read.options(**CSV_OPTIONS).schema(by_position).csv(path).toDF(*names)


def read_associations_csv(spark: SparkSession, path: str) -> DataFrame:
    """``gene_id, disease_id`` of an association file; fails naming every missing column."""
    return require_columns(read_csv_strings(spark, path), S.ASSOCIATIONS_REQUIRED)


def read_hierarchy_csv(spark: SparkSession, path: str) -> DataFrame:
    """``disease_id_child, disease_id_parent`` of a hierarchy file; fails naming every missing column."""
    return require_columns(read_csv_strings(spark, path), S.HIERARCHY_REQUIRED)

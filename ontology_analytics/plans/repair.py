"""Repair of misspelt gene and disease IDs, with a quarantine for what stays bad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.ids import is_disease_id, is_gene_id
from ontology_analytics.operators.contract import require_columns
from ontology_analytics.session import fresh_dir
from ontology_analytics.sources.tables import read_scored_associations_table

# Full-width forms of the printable ASCII characters, and the ASCII letters.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
ASCII = "".join(chr(c) for c in range(0x21, 0x7F))
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Unicode white space, no-break spaces included.
_SPACE = r"[ \t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def _plain(col: Column) -> Column:
    return F.translate(F.regexp_replace(col, rf"\A{_SPACE}|{_SPACE}\z", ""), LOWER, UPPER)


def repaired_gene(part: Column) -> Column:
    """One part of a gene cell in plain ASCII capitals, without white space around it or a version at its end."""
    return F.regexp_replace(_plain(F.translate(part, FULL_WIDTH, ASCII)), r"\.[0-9]+\z", "")


def repaired_disease(cell: Column) -> Column:
    """A disease cell in plain ASCII capitals with ``:`` after the prefix."""
    return F.translate(_plain(F.translate(cell, FULL_WIDTH, ASCII)), "_", ":")


def repair_associations(associations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with good IDs after repair, and a quarantine of all other rows and gene parts.

    A gene cell may hold several IDs separated by ``;``, in any width: each becomes a row
    of its own. The first table has ``gene_id, disease_id, datasource, score`` and whether
    the row was ``repaired``, which is also true for parts of a longer cell. The second has the
    original four columns, the ``gene_part`` in question and whether ``bad_gene`` and
    ``bad_disease`` are to blame. Together they hold every part of every row once, repeats
    included. Repairing the first table again changes no ID. Both read the input anew.
    """
    rows = require_columns(associations, S.SCORED_ASSOCIATIONS_REQUIRED)
    parts = F.split(F.translate(F.col(S.GENE), FULL_WIDTH, ASCII), ";", -1)
    parts = rows.select("*", F.explode_outer(parts).alias("gene_part"), repaired_disease(F.col(S.DISEASE)).alias("_disease"))
    parts = parts.withColumn("_gene", repaired_gene(F.col("gene_part"))).select(
        "*",
        (~F.coalesce(is_gene_id("_gene"), F.lit(False))).alias("bad_gene"),
        (~F.coalesce(is_disease_id("_disease"), F.lit(False))).alias("bad_disease"),
    )
    good = parts.where(~F.col("bad_gene") & ~F.col("bad_disease")).select(
        F.col("_gene").alias(S.GENE),
        F.col("_disease").alias(S.DISEASE),
        S.DATASOURCE,
        S.SCORE,
        ((F.col("_gene") != F.col(S.GENE)) | (F.col("_disease") != F.col(S.DISEASE))).alias("repaired"),
    )
    bad = parts.where(F.col("bad_gene") | F.col("bad_disease"))
    return good, bad.select(*[c for c, _ in S.SCORED_ASSOCIATIONS_REQUIRED], "gene_part", "bad_gene", "bad_disease")


def repair_associations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All evidence with repaired IDs; what stays bad is written to a quarantine in the shared folder."""
    good, bad = repair_associations(read_scored_associations_table(spark, tables_dir))
    bad.write.parquet(fresh_dir(spark, "association-quarantine"))
    return good

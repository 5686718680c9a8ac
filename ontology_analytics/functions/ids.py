"""Identifier format checks and normal forms, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed identifiers: a gene is 'ENSG' and exactly 11 ASCII digits; a
# disease is ASCII letters, ':' and ASCII digits. \A and \z anchor the whole
# value, so a trailing newline or space fails, unlike with '$'.
GENE_ID_PATTERN = r"\AENSG[0-9]{11}\z"
DISEASE_ID_PATTERN = r"\A[A-Za-z]+:[0-9]+\z"


def is_gene_id(col: Column | str) -> Column:
    """True when the value is a well-formed gene ID; null for null."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(GENE_ID_PATTERN)


def is_disease_id(col: Column | str) -> Column:
    """True when the value is a well-formed disease ID; null for null."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(DISEASE_ID_PATTERN)


def normalized_id(col: Column | str) -> Column:
    """Leading and trailing white space removed and letters upper-cased.

    Java's ``\\s`` set plus the Unicode spaces that ``trim`` misses are
    stripped, so ' mondo:1 ' and 'MONDO:1' share one normal form.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

"""Column expressions for query labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontology_analytics import schemas as S


def query_label(gene: Column | str = S.GENE, disease: Column | str = S.DISEASE) -> Column:
    """The display key ``'(gene, disease)'``.

    Built from the raw values with no trimming or case change. ``concat``
    yields null when either part is null, so a query with a missing gene or
    disease has a null label.
    """
    gene = F.col(gene) if isinstance(gene, str) else gene
    disease = F.col(disease) if isinstance(disease, str) else disease
    return F.concat(F.lit("("), gene, F.lit(", "), disease, F.lit(")"))


def names_one_pair(label: Column | str = S.QUERY) -> Column:
    """True when a label can only have been built from one (gene, disease) pair.

    A label is ``'(' + g + ', ' + d + ')'``, so it holds the separator
    ``', '`` once plus once per occurrence inside g or d. With exactly one
    occurrence the split is forced and the label names a single disease.
    Null labels (pooled queries with a missing gene) give false.
    """
    label = F.col(label) if isinstance(label, str) else label
    occurrences = (F.length(label) - F.length(F.replace(label, F.lit(", "), F.lit("")))) / 2
    return F.coalesce(label.isNotNull() & (occurrences == 1), F.lit(False))

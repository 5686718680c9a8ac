"""Entry points that start from file paths: read, validate, count.

``counts_from_paths`` and ``counts_from_config`` accept the queries as a
Python list of pairs (small, hand-written batches), as a DataFrame of
``gene_id, disease_id`` columns, or as a DataFrame with a raw ``pair`` array
column (large batches that never pass through the driver). Every tuple must
have exactly two elements.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_columns, require_tables
from ontology_analytics.plans.counts import association_counts
from ontology_analytics.session import checkpointed
from ontology_analytics.sources.csv import read_csv_strings
from ontology_analytics.sources.queries import queries_from_list
from ontology_analytics.sources.tables import read_table

ASSOCIATIONS_KEY = "gene_disease_associations"
HIERARCHY_KEY = "disease_hierarchy"

QueryInput = DataFrame | Iterable[Sequence[str | None]]


def query_table(spark: SparkSession, queries: QueryInput) -> DataFrame:
    """A ``gene_id, disease_id`` query table from any accepted query input.

    A raw ``pair`` column is checked with one Spark job that stops at the
    first bad tuple; a bad tuple raises ``ValueError``.
    """
    if not isinstance(queries, DataFrame):
        return queries_from_list(spark, queries)
    if S.PAIR in queries.columns:
        bad = queries.where(F.col(S.PAIR).isNull() | (F.size(S.PAIR) != 2))
        if not bad.isEmpty():
            raise ValueError("query pairs must have exactly two elements; found a tuple of another length")
        return queries.select(F.get(F.col(S.PAIR), 0).alias(S.GENE), F.get(F.col(S.PAIR), 1).alias(S.DISEASE))
    return require_columns(queries, [(S.GENE, "string"), (S.DISEASE, "string")])


def counts_from_paths(
    spark: SparkSession,
    queries: QueryInput,
    *,
    associations_path: str,
    hierarchy_path: str,
) -> DataFrame:
    """Association counts from an association CSV, a hierarchy CSV and a batch of queries.

    One error names every missing column of both files. Counting reads the evidence several
    times, and text is slow to parse, so that file is parsed once and its two columns are kept
    in a checkpoint.
    """
    hierarchy = read_csv_strings(spark, hierarchy_path)
    associations = read_csv_strings(spark, associations_path)
    asked = query_table(spark, queries)
    associations, hierarchy = require_tables(
        {
            S.ASSOCIATIONS_TABLE: (associations, S.ASSOCIATIONS_REQUIRED),
            S.HIERARCHY_TABLE: (hierarchy, S.HIERARCHY_REQUIRED),
        }
    )
    return association_counts(asked, checkpointed(associations), hierarchy)


def counts_from_config(spark: SparkSession, queries: QueryInput, config: Mapping[str, str]) -> DataFrame:
    """Like :func:`counts_from_paths`, with both paths taken from a mapping.

    A missing key raises ``KeyError`` naming it before anything is read.
    """
    for key in (HIERARCHY_KEY, ASSOCIATIONS_KEY):
        if key not in config:
            raise KeyError(f"configuration lacks the path key {key!r}")
    return counts_from_paths(
        spark,
        queries,
        associations_path=config[ASSOCIATIONS_KEY],
        hierarchy_path=config[HIERARCHY_KEY],
    )


def require_association_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The association table passed through its contract: ``gene_id, disease_id``."""
    return require_columns(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE), S.ASSOCIATIONS_REQUIRED)


REQUIRE_ASSOCIATION_COLUMNS_SQL = "SELECT gene_id, disease_id FROM associations"

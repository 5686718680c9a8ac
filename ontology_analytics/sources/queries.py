"""Query tables: from raw request tuples or from a Python list of pairs.

A query is a ``(gene, disease)`` pair. Requests arrive as an ``array<string>``
tuple; only tuples of exactly two elements are queries, the rest go to a
quarantine with the reason. Both outputs are lazy and row-for-row, so they
partition like the input and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import query_label


def _is_pair(pair: str = S.PAIR):
    return F.col(pair).isNotNull() & (F.size(F.col(pair)) == 2)


def queries_from_pairs(requests: DataFrame) -> DataFrame:
    """Requests whose tuple is a pair, as ``request_id, batch_id, gene_id, disease_id``.

    Repeats are kept; values are copied unchanged. ``get`` returns null past
    the end of an array instead of failing under ANSI mode.
    """
    return requests.where(_is_pair()).select(
        S.REQUEST,
        S.BATCH,
        F.get(F.col(S.PAIR), 0).alias(S.GENE),
        F.get(F.col(S.PAIR), 1).alias(S.DISEASE),
    )


def query_pair_rejects(requests: DataFrame) -> DataFrame:
    """Requests whose tuple is null or not of length two, with the reason.

    ``reason`` is ``'null'`` for a null tuple, else ``'length_<n>'``. Together
    with :func:`queries_from_pairs` every request lands in exactly one output.
    """
    return requests.where(~F.coalesce(_is_pair(), F.lit(False))).select(
        S.REQUEST,
        S.BATCH,
        S.SUBMITTED,
        S.PAIR,
        F.when(F.col(S.PAIR).isNull(), F.lit("null"))
        .otherwise(F.concat(F.lit("length_"), F.size(F.col(S.PAIR)).cast("string")))
        .alias("reason"),
    )


def valid_queries(requests: DataFrame) -> DataFrame:
    """Queries of the requests with their display label.

    Columns: ``request_id, batch_id, submitted_at, gene_id, disease_id, Query``.
    """
    return requests.where(_is_pair()).select(
        S.REQUEST,
        S.BATCH,
        S.SUBMITTED,
        F.get(F.col(S.PAIR), 0).alias(S.GENE),
        F.get(F.col(S.PAIR), 1).alias(S.DISEASE),
    ).withColumn(S.QUERY, query_label())


def with_query_label(queries: DataFrame) -> DataFrame:
    """``Query, gene_id, disease_id`` for every query row, repeats kept."""
    return queries.select(query_label().alias(S.QUERY), S.GENE, S.DISEASE)


def queries_from_list(spark: SparkSession, pairs: Iterable[Sequence[str | None]]) -> DataFrame:
    """A query table ``gene_id, disease_id`` from a Python list of pairs.

    Every element must have exactly two fields; anything else raises
    ``ValueError`` naming the offending positions. The list is small by
    nature (it lives in driver memory); larger batches should arrive as a
    table and go through :func:`queries_from_pairs`.
    """
    rows = []
    bad = []
    for position, pair in enumerate(pairs):
        if isinstance(pair, (str, bytes)) or not isinstance(pair, Sequence) or len(pair) != 2:
            bad.append(position)
        else:
            rows.append((pair[0], pair[1]))
    if bad:
        raise ValueError(f"query pairs must have exactly two fields; bad positions: {bad[:20]}")
    return spark.createDataFrame(rows, f"{S.GENE} string, {S.DISEASE} string")

"""Streaming association counts: requests arriving as a stream, or evidence arriving as a stream.

``start_query_counts``: associations and hierarchy are static, so every
disease's count is computed once when the stream starts and written as a
lookup table. The stream keeps, in its state store, the distinct
``(Query, disease)`` pairs seen so far. A label that names one pair reads the
lookup and nothing else; only labels that can pool several diseases (the null
label, labels with ', ' inside an ID) are recorded in a member log, and a
micro-batch that touches them recounts the union of their diseases' genes.

``start_evidence_counts``: requests and hierarchy are static. Every micro-batch logs
its distinct pairs of a disease and a gene, if the disease is related to a queried one.
Counts are taken from the distinct pairs of all micro-batches, so a repeated association
row never raises a count. What is kept grows with the evidence alone, not with the
number of diseases that a broad one is related to.

Both write replay-safe logs (see :mod:`ontology_analytics.streaming.common`)
and keep source offsets and state in a checkpoint folder, so a restart after
a stop neither loses nor repeats input.

``publish_query_counts`` and ``publish_evidence_counts`` merge what the log has gained
into the last version of a keyed table and publish the next version as a whole. They may
run beside the stream, one at a time. Reads then start from that version, and so cost no
more the longer the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import names_one_pair, query_label
from ontology_analytics.operators.contract import require_columns
from ontology_analytics.operators.counting import evidence_pairs, grouped_counts, pooled_counts, seed_gene_counts
from ontology_analytics.operators.neighborhood import reach, seeds_of
from ontology_analytics.operators.skew import salted_join
from ontology_analytics.plans.counts import all_diseases
from ontology_analytics.session import fresh_dir
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import read_associations_table, read_hierarchy_table, read_query_pairs_table
from ontology_analytics.sources.versions import publish, versions
from ontology_analytics.streaming.common import (
    EPOCH,
    append_epoch,
    last_complete_epoch,
    latest_by_key,
    mark_complete,
    publish_once,
    published_table,
    read_log,
    run_to_completion,
    stream_table,
)

_MEMBER_SCHEMA = f"{S.QUERY} string, {S.DISEASE} string"
_RESULT_SCHEMA = f"{S.QUERY} string, {S.RESULT} bigint"
_EVIDENCE_SCHEMA = f"{S.DISEASE} string, {S.GENE} string"

# Tables of a published version: what the next one continues from, and what users read.
_STATE, _COUNTS = "state", "counts"


def _null_safe_semi(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    return left.join(right, left[col].eqNullSafe(right[col]), "left_semi")


def disease_count_lookup(associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``disease_id, Result`` for every known disease that reaches some association."""
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    return seed_gene_counts(reach(all_diseases(associations, hierarchy), hierarchy), associations)


def start_query_counts(
    requests: DataFrame,
    associations: DataFrame,
    hierarchy: DataFrame,
    out_path: str,
    checkpoint_path: str,
    **trigger,
) -> StreamingQuery:
    """Start the stream that keeps ``Query, Result`` current as requests arrive."""
    spark = requests.sparkSession
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    lookup = publish_once(spark, out_path, "lookup", lambda: disease_count_lookup(associations, hierarchy))
    members_log = f"{out_path}/members"
    results_log = f"{out_path}/results"

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            answer(batch, epoch_id)
            mark_complete(spark, out_path, epoch_id)
        finally:
            batch.unpersist()

    def answer(batch: DataFrame, epoch_id: int) -> None:
        one = names_one_pair(S.QUERY)
        single = salted_join(batch.where(one), lookup, S.DISEASE, S.QUERY).select(S.QUERY, S.RESULT)
        append_epoch(single, results_log, epoch_id, [EPOCH])
        candidates = batch.where(~one)
        if not candidates.isEmpty():
            append_epoch(candidates, members_log, epoch_id)
            members = _null_safe_semi(
                read_log(spark, members_log, _MEMBER_SCHEMA).select(S.QUERY, S.DISEASE).distinct(),
                candidates.select(S.QUERY).distinct(),
                S.QUERY,
            )
            pooled = pooled_counts(members, reach(seeds_of(members), hierarchy), associations, lookup, [S.QUERY])
            append_epoch(pooled, results_log, epoch_id, [EPOCH])

    pairs = (
        valid_queries(requests)
        .select(S.QUERY, S.DISEASE)
        .where(F.col(S.DISEASE).isNotNull())
        .dropDuplicates([S.QUERY, S.DISEASE])
    )
    return (
        pairs.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _published_state(spark: SparkSession, out_path: str) -> tuple[DataFrame | None, int]:
    """The state of the last published version and the last epoch in it; None and -1 before the first."""
    published = versions(spark, f"{out_path}/versions", _COUNTS)
    if not published:
        return None, -1
    state = spark.read.parquet(f"{published[-1]}/{_STATE}")
    last = state.agg(F.max(EPOCH)).first()[0]
    return state, -1 if last is None else last


def _query_state(spark: SparkSession, out_path: str, until: int | None = None) -> DataFrame:
    """``Query, Result, epoch``: the last published version and the results logged since, up to ``until``."""
    state, last = _published_state(spark, out_path)
    log = read_log(spark, f"{out_path}/results", _RESULT_SCHEMA).where(F.col(EPOCH) > last)
    if until is not None:
        log = log.where(F.col(EPOCH) <= until)
    log = log.withColumn(EPOCH, F.col(EPOCH).cast("bigint"))
    return latest_by_key(log if state is None else log.unionByName(state), [S.QUERY], [S.RESULT, EPOCH])


def read_query_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current ``Query, Result`` table of a query-count stream."""
    return _query_state(spark, out_path).select(S.QUERY, S.RESULT)


def publish_query_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Publish the results of all complete micro-batches as the next version and return it."""
    state = _query_state(spark, out_path, last_complete_epoch(spark, out_path))
    return _publish(spark, out_path, state, lambda written: written.select(S.QUERY, S.RESULT))


def _publish(spark: SparkSession, out_path: str, state: DataFrame, counts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    # Counts start from the written state, so that the log is merged into it only once.
    publish(spark, f"{out_path}/versions", {_STATE: state, _COUNTS: lambda version: counts(spark.read.parquet(f"{version}/{_STATE}"))})
    return read_published_counts(spark, out_path)


def read_published_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``Query, Result`` of the last published version of either stream; empty before the first."""
    published = versions(spark, f"{out_path}/versions", _COUNTS)
    return spark.read.parquet(f"{published[-1]}/{_COUNTS}") if published else spark.createDataFrame([], _RESULT_SCHEMA)


def start_evidence_counts(
    associations: DataFrame,
    queries: DataFrame,
    hierarchy: DataFrame,
    out_path: str,
    checkpoint_path: str,
    **trigger,
) -> StreamingQuery:
    """Start the stream that keeps ``Query, Result`` current as evidence arrives."""
    spark = associations.sparkSession
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    labelled = queries.select(query_label().alias(S.QUERY), S.DISEASE).where(F.col(S.DISEASE).isNotNull()).distinct()
    labelled = publish_once(spark, out_path, "labels", lambda: labelled)
    related = publish_once(spark, out_path, "related", lambda: reach(seeds_of(labelled), hierarchy))
    wanted = related.select(F.col(S.RELATED).alias(S.DISEASE)).distinct()

    def process(batch: DataFrame, epoch_id: int) -> None:
        append_epoch(evidence_pairs(batch).join(wanted, S.DISEASE, "left_semi"), f"{out_path}/evidence", epoch_id, [EPOCH])
        mark_complete(spark, out_path, epoch_id)

    return (
        associations.select(S.DISEASE, S.GENE)
        .writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _evidence(spark: SparkSession, out_path: str, until: int | None = None) -> DataFrame:
    """``disease_id, gene_id, epoch``: pairs in the last published version and those logged since, up to ``until``."""
    state, last = _published_state(spark, out_path)
    log = read_log(spark, f"{out_path}/evidence", _EVIDENCE_SCHEMA).where(F.col(EPOCH) > last)
    if until is not None:
        log = log.where(F.col(EPOCH) <= until)
    log = log.select(S.DISEASE, S.GENE, F.col(EPOCH).cast("bigint").alias(EPOCH))
    return log if state is None else log.unionByName(state)


def _counts_of_labels(spark: SparkSession, out_path: str, evidence: DataFrame) -> DataFrame:
    labelled, related = (published_table(spark, out_path, name) for name in ("labels", "related"))
    return grouped_counts(labelled, related, evidence, [S.QUERY])


def read_evidence_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current ``Query, Result`` table of an evidence-count stream."""
    return _counts_of_labels(spark, out_path, _evidence(spark, out_path))


def publish_evidence_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Publish the counts after all complete micro-batches as the next version and return it."""
    evidence = _evidence(spark, out_path, last_complete_epoch(spark, out_path))
    state = evidence.groupBy(S.DISEASE, S.GENE).agg(F.max(EPOCH).alias(EPOCH))
    return _publish(spark, out_path, state, lambda written: _counts_of_labels(spark, out_path, written))


# ---------------------------------------------------------------- jobs


def _run_query_stream(spark: SparkSession, tables_dir: str) -> str:
    """Stream all of ``query_pairs`` against the static tables and return the folder of the results."""
    run = fresh_dir(spark, "query-counts")
    run_to_completion(
        start_query_counts(
            stream_table(spark, tables_dir, S.QUERY_PAIRS_TABLE),
            read_associations_table(spark, tables_dir),
            read_hierarchy_table(spark, tables_dir),
            f"{run}/out",
            f"{run}/checkpoint",
        )
    )
    return f"{run}/out"


def _run_evidence_stream(spark: SparkSession, tables_dir: str) -> str:
    """Stream all of ``associations`` against the static requests and return the folder of the results."""
    run = fresh_dir(spark, "evidence-counts")
    run_to_completion(
        start_evidence_counts(
            stream_table(spark, tables_dir, S.ASSOCIATIONS_TABLE),
            valid_queries(read_query_pairs_table(spark, tables_dir)),
            read_hierarchy_table(spark, tables_dir),
            f"{run}/out",
            f"{run}/checkpoint",
        )
    )
    return f"{run}/out"


def streaming_query_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final counts of a stream of requests."""
    return read_query_counts(spark, _run_query_stream(spark, tables_dir))


def streaming_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final counts of a stream of evidence."""
    return read_evidence_counts(spark, _run_evidence_stream(spark, tables_dir))


def stream_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``stream, Query, Result``: the published versions of both streams after all their input."""
    requests = publish_query_counts(spark, _run_query_stream(spark, tables_dir))
    evidence = publish_evidence_counts(spark, _run_evidence_stream(spark, tables_dir))
    return requests.select(F.lit("requests").alias("stream"), S.QUERY, S.RESULT).unionByName(
        evidence.select(F.lit("evidence").alias("stream"), S.QUERY, S.RESULT)
    )

"""Streaming jobs over the query requests: redelivery removal and hourly volume.

Requests may arrive late by any time and may be redelivered at any time, so no
watermark is used: it would drop late rows. Instead each micro-batch is compared
with the requests already written for the days it touches, and only new ones are
appended. The table on disk takes the place of state in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontology_analytics import schemas as S
from ontology_analytics.session import fresh_dir
from ontology_analytics.streaming.common import EPOCH, append_epoch, read_log, run_to_completion, stream_table

DAY = "day"
_REQUEST_SCHEMA = (
    f"{S.REQUEST} bigint, {S.BATCH} bigint, {S.SUBMITTED} timestamp, {S.PAIR} array<string>, {DAY} date"
)


def _units_since_1970(seconds: int):
    """Whole units of so many ``seconds`` up to submission, in UTC whatever the session's time zone."""
    return F.floor(F.unix_micros(S.SUBMITTED) / (seconds * 1_000_000))


def _new_requests(batch: DataFrame, output_path: str, epoch_id: int) -> DataFrame:
    """One row for each request of the micro-batch that no earlier one has written.

    Rows of the same epoch are ignored: they come from an attempt that was stopped
    before it was recorded, and writing them again is harmless.
    """
    first = batch.dropDuplicates([S.REQUEST]).withColumn(DAY, F.date_from_unix_date(_units_since_1970(86_400).cast("int")))
    low, high = first.agg(F.min(DAY), F.max(DAY)).first()
    known = (
        read_log(batch.sparkSession, output_path, _REQUEST_SCHEMA)
        .where((F.col(EPOCH) < epoch_id) & (F.col(DAY).between(low, high) | F.col(DAY).isNull()))
        .select(S.REQUEST)
    )
    return first.join(known, S.REQUEST, "left_anti")


def _start(
    requests: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict,
    also: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append new requests to ``output_path``, after handing them to ``also``."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        new = _new_requests(batch, output_path, epoch_id).select(*requests.columns, DAY).persist()
        try:
            if also:
                also(new, epoch_id)
            append_epoch(new, output_path, epoch_id, partition_by=[DAY])
        finally:
            new.unpersist()

    return (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_request_dedup(requests: DataFrame, output_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    """Append each request once, in any split and order of the stream and across restarts."""
    return _start(requests, output_path, checkpoint_path, trigger)


def read_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """The distinct requests written so far, with the columns of the stream."""
    return read_log(spark, output_path, _REQUEST_SCHEMA).distinct().drop(EPOCH, DAY)


def _valid():
    return F.coalesce(F.col(S.PAIR).isNotNull() & (F.size(S.PAIR) == 2), F.lit(False))


def start_query_volume(requests: DataFrame, log_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    """Maintain per-hour request counts as requests stream in.

    Each micro-batch appends, for its new requests, one count for every hour and
    distinct query pair, with one group in each hour for malformed tuples.
    """

    def count(new: DataFrame, epoch_id: int) -> None:
        groups = new.select(
            F.timestamp_seconds(_units_since_1970(3600) * 3600).alias("hour_start"),
            _valid().alias("valid"),
            F.when(_valid(), F.get(F.col(S.PAIR), 0)).alias(S.GENE),
            F.when(_valid(), F.get(F.col(S.PAIR), 1)).alias(S.DISEASE),
        ).groupBy("hour_start", "valid", S.GENE, S.DISEASE)
        append_epoch(groups.agg(F.count(F.lit(1)).alias("requests")), f"{log_path}/volume", epoch_id)

    return _start(requests, f"{log_path}/requests", checkpoint_path, trigger, count)


def read_query_volume(spark: SparkSession, log_path: str) -> DataFrame:
    """``hour_start, requests, valid_queries, distinct_pairs`` from the volume log."""
    log = read_log(
        spark,
        f"{log_path}/volume",
        f"hour_start timestamp, valid boolean, {S.GENE} string, {S.DISEASE} string, requests bigint",
    ).distinct()
    groups = log.groupBy("hour_start", "valid", S.GENE, S.DISEASE).agg(F.sum("requests").alias("requests"))
    return groups.groupBy("hour_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("requests"))), F.lit(0)).cast("bigint").alias("valid_queries"),
        F.count(F.when(F.col("valid"), True)).alias("distinct_pairs"),
    )


# ---------------------------------------------------------------- jobs


def request_dedup_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``query_pairs`` into a deduplicated request table and return it."""
    run = fresh_dir(spark, "request-dedup")
    run_to_completion(
        start_request_dedup(stream_table(spark, tables_dir, S.QUERY_PAIRS_TABLE), f"{run}/requests", f"{run}/checkpoint")
    )
    return read_requests(spark, f"{run}/requests")


def query_volume_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``query_pairs`` into the hourly volume table and return it."""
    run = fresh_dir(spark, "query-volume")
    run_to_completion(
        start_query_volume(stream_table(spark, tables_dir, S.QUERY_PAIRS_TABLE), f"{run}/log", f"{run}/checkpoint")
    )
    return read_query_volume(spark, f"{run}/log")


# ------------------------------------------------------ reference SQL

REQUEST_DEDUP_STREAM_SQL = "SELECT DISTINCT request_id, batch_id, submitted_at, pair FROM query_pairs"

QUERY_VOLUME_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT request_id, submitted_at, pair FROM query_pairs)
SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) AS requests,
  count(*) FILTER (WHERE pair IS NOT NULL AND len(pair) = 2) AS valid_queries,
  count(DISTINCT CASE WHEN pair IS NOT NULL AND len(pair) = 2 THEN [pair[1], pair[2]] END) AS distinct_pairs
FROM r GROUP BY 1
"""

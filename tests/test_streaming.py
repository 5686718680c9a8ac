"""Streaming jobs: several micro-batches, a stop and a restart, then compare with the batch answer."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from ontology_analytics.plans.counts import association_counts
from ontology_analytics.plans.requests import query_profile
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import read_associations_table, read_hierarchy_table, read_query_pairs_table
from ontology_analytics.streaming import counts as SC
from ontology_analytics.streaming import requests as SR
from ontology_analytics.streaming.common import publish_once, published_table, run_to_completion

from .conftest import as_bag, rows_of

CHUNKS = 4


def _chunk_files(table_file: str, folder: str) -> list[str]:
    """Split a parquet table into chunks of rows in random order, one file each."""
    table = pq.read_table(table_file)
    table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(folder)
    paths = []
    for i in range(CHUNKS):
        path = os.path.join(folder, f"chunk-{i}.parquet.pending")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _release(paths):
    """Make pending chunk files visible to the stream."""
    for p in paths:
        os.rename(p, p[: -len(".pending")])


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


@pytest.fixture(scope="module")
def odd(data_root):
    """Dirty tables: nulls, repeats; rows are not in submission order."""
    return os.path.join(data_root, "odd")


def _run_in_two_starts(spark, start, folder, schema, chunks):
    _release(chunks[:2])
    run_to_completion(start(_stream(spark, folder, schema)))
    _release(chunks[2:])
    run_to_completion(start(_stream(spark, folder, schema)))


def test_query_counts_survive_restart(spark, odd, run_dir):
    folder = os.path.join(run_dir, "requests")
    chunks = _chunk_files(os.path.join(odd, "query_pairs.parquet"), folder)
    schema = read_query_pairs_table(spark, odd).schema
    a, h = read_associations_table(spark, odd), read_hierarchy_table(spark, odd)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    _run_in_two_starts(spark, lambda s: SC.start_query_counts(s, a, h, out, ck), folder, schema, chunks)
    expected = rows_of(association_counts(valid_queries(read_query_pairs_table(spark, odd)), a, h))
    assert as_bag(rows_of(SC.read_query_counts(spark, out))) == as_bag(expected)


def test_evidence_counts_survive_restart(spark, odd, run_dir):
    folder = os.path.join(run_dir, "evidence")
    chunks = _chunk_files(os.path.join(odd, "associations.parquet"), folder)
    schema = spark.read.parquet(os.path.join(odd, "associations.parquet")).schema
    q = valid_queries(read_query_pairs_table(spark, odd))
    h = read_hierarchy_table(spark, odd)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    _run_in_two_starts(spark, lambda s: SC.start_evidence_counts(s, q, h, out, ck), folder, schema, chunks)
    expected = rows_of(association_counts(q, read_associations_table(spark, odd), h))
    assert as_bag(rows_of(SC.read_evidence_counts(spark, out))) == as_bag(expected)


def test_request_dedup_keeps_one_row_per_request(spark, odd, run_dir):
    folder = os.path.join(run_dir, "requests")
    chunks = _chunk_files(os.path.join(odd, "query_pairs.parquet"), folder)
    raw = read_query_pairs_table(spark, odd)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    _run_in_two_starts(spark, lambda s: SR.start_request_dedup(s, out, ck), folder, raw.schema, chunks)
    got = SR.read_requests(spark, out)
    assert got.count() == raw.select("request_id").distinct().count()
    assert as_bag(rows_of(got)) == as_bag(rows_of(raw.distinct()))


def test_hourly_volume_survives_restart(spark, odd, run_dir):
    folder = os.path.join(run_dir, "requests")
    chunks = _chunk_files(os.path.join(odd, "query_pairs.parquet"), folder)
    raw = read_query_pairs_table(spark, odd)
    log, ck = os.path.join(run_dir, "log"), os.path.join(run_dir, "ck")
    _run_in_two_starts(spark, lambda s: SR.start_query_volume(s, log, ck), folder, raw.schema, chunks)
    got = SR.read_query_volume(spark, log)
    totals = got.groupBy().sum("requests", "valid_queries").collect()[0]
    profile = query_profile(raw).collect()[0]
    assert totals[0] == profile["requests"] and totals[1] == profile["valid"]
    assert got.count() == raw.selectExpr("date_trunc('hour', submitted_at)").distinct().count()


def test_hours_are_those_of_utc_in_any_time_zone(spark, odd):
    expected = as_bag(rows_of(SR.query_volume_by_hour_job(spark, odd).selectExpr("unix_seconds(hour_start)", "requests")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = as_bag(rows_of(SR.query_volume_by_hour_job(spark, odd).selectExpr("unix_seconds(hour_start)", "requests")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected and all(hour % 3600 == 0 for hour, _ in got)


def test_a_stopped_setup_is_written_again(spark, odd, run_dir):
    out = os.path.join(run_dir, "out")
    # Made for the test: what an attempt leaves behind that was stopped while writing.
    unfinished = os.path.join(out, "lookup-0")
    os.makedirs(unfinished)
    spark.range(3).toPandas().to_parquet(os.path.join(unfinished, "part-0.parquet"))
    assert published_table(spark, out, "lookup") is None
    built = publish_once(spark, out, "lookup", lambda: spark.range(5))
    assert built.count() == 5
    assert publish_once(spark, out, "lookup", lambda: spark.range(9)).count() == 5


@pytest.mark.parametrize("kind", ["requests", "evidence"])
def test_published_versions_are_whole_and_follow_the_stream(spark, odd, run_dir, monkeypatch, kind):
    name = "query_pairs" if kind == "requests" else "associations"
    folder, out, ck = (os.path.join(run_dir, x) for x in (name, "out", "ck"))
    chunks = _chunk_files(os.path.join(odd, f"{name}.parquet"), folder)
    requests, a, h = read_query_pairs_table(spark, odd), read_associations_table(spark, odd), read_hierarchy_table(spark, odd)
    schema = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).schema
    if kind == "requests":
        start, publish, read, log = lambda s: SC.start_query_counts(s, a, h, out, ck), SC.publish_query_counts, SC.read_query_counts, "results"
    else:
        q = valid_queries(requests)
        start, publish, read, log = lambda s: SC.start_evidence_counts(s, q, h, out, ck), SC.publish_evidence_counts, SC.read_evidence_counts, "increments"
    assert SC.read_published_counts(spark, out).isEmpty()
    _release(chunks[:2])
    run_to_completion(start(_stream(spark, folder, schema)))
    # The second micro-batch counts as stopped here, before all of its rows were written.
    with monkeypatch.context() as patched:
        patched.setattr(SC, "last_complete_epoch", lambda *_: 0)
        early = as_bag(rows_of(publish(spark, out)))
    first = as_bag(rows_of(publish(spark, out)))
    assert early != first == as_bag(rows_of(read(spark, out)))
    # Made for the test: what a writer leaves behind that was stopped within a version.
    os.makedirs(os.path.join(out, "versions", "version-000000009-stopped", "state"))

    _release(chunks[2:])
    run_to_completion(start(_stream(spark, folder, schema)))
    assert as_bag(rows_of(SC.read_published_counts(spark, out))) == first
    expected = as_bag(rows_of(association_counts(valid_queries(requests), a, h)))
    assert as_bag(rows_of(read(spark, out))) == as_bag(rows_of(publish(spark, out))) == expected

    # Reads skip the log files that a version covers.
    assert "PartitionFilters: [isnotnull(epoch" in read(spark, out)._jdf.queryExecution().toString()


def test_evidence_is_kept_once_however_many_diseases_it_counts_for(spark, run_dir):
    children = [f"c{i}" for i in range(20)]
    folder, out, ck = (os.path.join(run_dir, x) for x in ("evidence", "out", "ck"))
    rows = [(f"g{i}", "broad") for i in range(50)] + [("g1", "unrelated")]
    evidence = spark.createDataFrame(rows * 2, "gene_id string, disease_id string")
    evidence.write.parquet(folder)
    queries = spark.createDataFrame([("q", c) for c in children], "gene_id string, disease_id string")
    hierarchy = spark.createDataFrame([(c, "broad") for c in children], "disease_id_child string, disease_id_parent string")
    run_to_completion(SC.start_evidence_counts(spark.readStream.schema(evidence.schema).parquet(folder), queries, hierarchy, out, ck))
    assert spark.read.parquet(os.path.join(out, "evidence")).count() == 50
    assert as_bag(rows_of(SC.read_evidence_counts(spark, out))) == as_bag([(f"(q, {c})", 50) for c in children])


def test_published_counts_start_from_the_merged_evidence(spark, run_dir, monkeypatch):
    folder, out, ck = (os.path.join(run_dir, x) for x in ("evidence", "out", "ck"))
    evidence = spark.createDataFrame([("g1", "d"), ("g2", "d"), (None, "d")], "gene_id string, disease_id string")
    evidence.write.parquet(folder)
    queries = spark.createDataFrame([("q", "d")], "gene_id string, disease_id string")
    hierarchy = spark.createDataFrame([("d", "e")], "disease_id_child string, disease_id_parent string")
    run_to_completion(SC.start_evidence_counts(spark.readStream.schema(evidence.schema).parquet(folder), queries, hierarchy, out, ck))
    # Made for the test: the rows of a micro-batch that was written twice.
    log = spark.read.parquet(os.path.join(out, "evidence"))
    log.localCheckpoint().write.mode("append").partitionBy("epoch").parquet(os.path.join(out, "evidence"))
    read = []
    counted = SC.grouped_counts

    def watched(labelled, related, found, columns):
        read.extend(found.inputFiles())
        return counted(labelled, related, found, columns)

    monkeypatch.setattr(SC, "grouped_counts", watched)
    assert rows_of(SC.publish_evidence_counts(spark, out)) == [("(q, d)", 2)]
    assert read and all("/versions/" in x for x in read)

"""File readers, table contracts and the path and configuration entry points."""

from __future__ import annotations

import os
import uuid

import pytest

from ontology_analytics.operators.contract import SchemaViolation, require_columns
from ontology_analytics.plans import pipelines
from ontology_analytics.plans.counts import association_counts
from ontology_analytics.plans.pipelines import counts_from_config, counts_from_paths
from ontology_analytics.schemas import ASSOCIATIONS_REQUIRED
from ontology_analytics.sources.csv import read_associations_csv, read_csv, read_hierarchy_csv
from ontology_analytics.sources.queries import query_pair_rejects, queries_from_pairs

from .test_counts import GOLDEN_ASSOCIATIONS, GOLDEN_EDGES, GOLDEN_QUERIES, GOLDEN_RESULT


@pytest.fixture()
def files(scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    os.makedirs(folder)

    def write(name, text):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        return path

    return write


def _golden_files(files):
    a = files("associations.csv", "gene_id,disease_id\n" + "".join(f"{g},{d}\n" for g, d in GOLDEN_ASSOCIATIONS))
    h = files("hierarchy.csv", "disease_id_child,disease_id_parent\n" + "".join(f"{c},{p}\n" for c, p in GOLDEN_EDGES))
    return a, h


def test_counts_from_paths_golden(spark, files):
    a, h = _golden_files(files)
    out = counts_from_paths(spark, GOLDEN_QUERIES, associations_path=a, hierarchy_path=h)
    assert [tuple(r) for r in out.collect()] == GOLDEN_RESULT


def test_counts_from_config_golden_and_missing_key(spark, files):
    a, h = _golden_files(files)
    out = counts_from_config(spark, GOLDEN_QUERIES, {"gene_disease_associations": a, "disease_hierarchy": h, "x": 1})
    assert [tuple(r) for r in out.collect()] == GOLDEN_RESULT
    with pytest.raises(KeyError, match="disease_hierarchy"):
        counts_from_config(spark, GOLDEN_QUERIES, {"gene_disease_associations": a})
    with pytest.raises(KeyError, match="gene_disease_associations"):
        counts_from_config(spark, GOLDEN_QUERIES, {"disease_hierarchy": h})


@pytest.fixture()
def counted(monkeypatch):
    """The evidence tables that were counted."""
    tables = []

    def watched(queries, associations, hierarchy):
        tables.append(associations)
        return association_counts(queries, associations, hierarchy)

    monkeypatch.setattr(pipelines, "association_counts", watched)
    return tables


def test_evidence_file_is_parsed_once(spark, files, counted):
    # Made-up rows: repeats, empty fields, a short row and one with a field too many.
    a = files("associations.csv", "score,gene_id,disease_id\n1,g1,d1\n1,g1,d1\n2,,d1\n3,g2,\n4,g3\n5,g4,d2,extra\n6,,d3\n")
    h = files("hierarchy.csv", "disease_id_child,disease_id_parent\nd1,d2\nd1,d2\nd3,\n")
    asked = [("a", "d1"), ("a", "d1"), ("b", "d3"), (None, "d2"), ("c", "none"), ("c", None)]
    out = counts_from_paths(spark, asked, associations_path=a, hierarchy_path=h)
    assert [tuple(r) for r in out.collect()] == [(None, 2), ("(a, d1)", 2), ("(b, d3)", 0)]
    assert counted[0].count() == 7 and counted[0].inputFiles() == []


def test_evidence_file_of_a_configuration_is_parsed_once(spark, files, counted):
    a, h = _golden_files(files)
    out = counts_from_config(spark, GOLDEN_QUERIES, {"gene_disease_associations": a, "disease_hierarchy": h})
    assert [tuple(r) for r in out.collect()] == GOLDEN_RESULT
    assert counted[0].count() == len(GOLDEN_ASSOCIATIONS) and counted[0].inputFiles() == []


def test_pair_table_with_bad_tuple_fails(spark, files):
    a, h = _golden_files(files)
    pairs = spark.createDataFrame([(["g", "d"],), (["g"],)], "pair array<string>")
    with pytest.raises(ValueError):
        counts_from_paths(spark, pairs, associations_path=a, hierarchy_path=h)


def test_reader_keeps_values_and_binds_by_name(spark, files):
    path = files(
        "assoc.csv",
        'source,disease_id,score,gene_id\n'
        'x, MONDO:1 ,0.5,007\n'
        '"a, b",EFO:2,,ENSG00000000001\n'
        'short\n'
        'y,EFO:3,1.0,ENSG00000000002,extra\n',
    )
    rows = [tuple(r) for r in read_associations_csv(spark, path).collect()]
    assert rows == [("007", " MONDO:1 "), ("ENSG00000000001", "EFO:2"), (None, None), ("ENSG00000000002", "EFO:3")]


def test_inferring_reader(spark, files):
    path = files("assoc.csv", "gene_id,disease_id,datasource,score\nENSG1,EFO:1,lit,0.25\n,EFO:2,lit,\nENSG3,EFO:3,lit,1\n")
    df = read_csv(spark, path)
    assert df.dtypes == [("gene_id", "string"), ("disease_id", "string"), ("datasource", "string"), ("score", "double")]
    assert [tuple(r) for r in df.collect()][1] == (None, "EFO:2", "lit", None)


def test_missing_columns_listed_together(spark, files):
    a = files("bad.csv", "not_disease_id\nx\n")
    with pytest.raises(SchemaViolation) as err:
        read_associations_csv(spark, a)
    assert len(err.value.violations) == 2
    h = files("badh.csv", "disease_id_child,other\nx,y\n")
    with pytest.raises(SchemaViolation, match="disease_id_parent"):
        read_hierarchy_csv(spark, h)


def test_require_columns(spark):
    df = spark.createDataFrame([("x", "g", "d"), ("x", "g", "d")], "extra string, gene_id string, disease_id string")
    assert [tuple(r) for r in require_columns(df, ASSOCIATIONS_REQUIRED).collect()] == [("g", "d"), ("g", "d")]
    with pytest.raises(SchemaViolation):
        require_columns(spark.createDataFrame([(1, "d")], "gene_id bigint, disease_id string"), ASSOCIATIONS_REQUIRED)
    with pytest.raises(SchemaViolation):
        require_columns(spark.createDataFrame([("GENE", "d")], "Gene_ID string, disease_id string"), ASSOCIATIONS_REQUIRED)


def test_pair_quarantine_covers_every_request(spark):
    rows = [(1, 1, None, ["g", "d"]), (2, 1, None, None), (3, 1, None, []), (4, 1, None, ["g"]), (5, 1, None, ["a", "b", "c"]), (6, 1, None, [None, " d"])]
    req = spark.createDataFrame(rows, "request_id bigint, batch_id bigint, submitted_at timestamp, pair array<string>")
    ok = [tuple(r) for r in queries_from_pairs(req).collect()]
    bad = {r[0]: r[4] for r in query_pair_rejects(req).collect()}
    assert ok == [(1, 1, "g", "d"), (6, 1, None, " d")]
    assert bad == {2: "null", 3: "length_0", 4: "length_1", 5: "length_3"}

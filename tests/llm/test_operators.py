"""Each operator against a brute-force answer, on small tables made up for the tests with odd rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from ontology_analytics.llm import pages, queries, warc
from ontology_analytics.llm.components import connected_components
from ontology_analytics.llm.embeddings import near_duplicate_embeddings
from ontology_analytics.llm.language import fit_language_model, identify_languages
from ontology_analytics.llm.lines import drop_common_lines
from ontology_analytics.llm.mixing import mix_sources, mixed_documents
from ontology_analytics.llm.near_duplicates import near_duplicates
from ontology_analytics.llm.packing import WordEncoder, pack_documents
from ontology_analytics.llm.quality import judge_quality
from ontology_analytics.llm.sharding import assign_shards, jump_hash
from ontology_analytics.llm.token_counts import PieceCounter, count_tokens, unigram_vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, n_words string, size string"


def _table(spark, texts, lang=None, source="a"):
    rows = [(i, x, lang, source if i % 3 else None, "s", "w", "z") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared lines and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(20, 150))) for _ in range(60)]
    near = [" ".join([*x.split()[: -rng.randint(1, 12)], "end"]) for x in plain[:30] for _ in range(2)]
    shared = [f"Shared LINE \n{x}\n shared line" for x in plain[30:45]]
    return [None, "", " \n ", "one two", "one two", "ONE  two", "\tÉa b\x0bc d e", "x " * 3000, *plain, *plain[:9], *near, *shared]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return _table(spark, texts)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(sets, linked):
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if linked(sets[a], sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_equal_all_pairs(documents, texts, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(x) for x in texts]
    label = _components(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, 4).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(empty, 4).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 61)}


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 16))
    vectors = [*base, *(base[:60] + 0.1 * rng.standard_normal((60, 16))), base[0], base[0]]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.9) | (unit @ unit.T > 1 - 1e-12)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_embeddings(table).collect()}
    found, true = sum(r.n_links for r in got.values()), int(linked.sum()) - len(unit)
    assert len(got) == len(rows) and 0.9 * true <= found <= true
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(unit)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(unit), len(rows)))
    assert got[len(unit) - 1].component_id == 0
    assert near_duplicate_embeddings(table.limit(0)).count() == 0


def test_embeddings_with_a_common_direction_keep_their_links(spark):
    rng = np.random.default_rng(4)
    own = rng.standard_normal((500, 64)) / 8
    near = 0.6 * own + 0.8 * rng.standard_normal((500, 64)) / 8
    vectors = np.sqrt(0.8) * np.eye(64)[0] + np.sqrt(0.2) * np.vstack([own, near])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = int((unit @ unit.T >= 0.9).sum()) - len(unit)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = near_duplicate_embeddings(table).agg(F.sum("n_links")).first()[0]
    assert true > 500 and 0.94 * true <= found <= true


def test_vectors_of_all_dimensions_keep_their_links(spark):
    rng = np.random.default_rng(2)
    few = rng.standard_normal((20, 8))
    vectors = [*rng.standard_normal((300, 16)), *few, *(few + 0.01), [1.0, 2.0], [2.0, 4.0], [3.0]]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_embeddings(table).collect()}
    assert sum(got[300 + i].component_id == got[320 + i].component_id for i in range(20)) >= 19
    assert (got[341].component_id, got[342].n_links) == (340, 0)


def test_packed_ids_are_those_of_the_tokenizer(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(2)
    signs = " \t\n\r\x0b\x1c\x85\xa0 　​ab'sÉ9!<|endoftext|>漢\0"
    noise = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)]
    right = [x.ids for x in tokenizer.encode_batch(noise, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path).encode(noise)] == right

    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(documents, path, capacity=128).collect():
        docs[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(docs[i])
        assert [x for _, ids in pieces for x in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert pack_documents(empty, path).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a", "x\r\n\r\ny"), (2, None, "x\r\n\r\ny"), (3, "http://b", None), (4, "u", ""), (5, "u", "é" * 5000)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(warc.with_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string")), path)
    chunks = warc.read_archives(spark, path, chunk_bytes=64)
    payload = collections.defaultdict(bytes)
    for r in chunks.orderBy("record_id", "chunk").collect():
        payload[r.record_id] += r.data
        assert len(r.data) <= 64 and r.bytes_so_far == len(payload[r.record_id])
    assert payload["urn:page:5"] == ("é" * 5000).encode() and payload["urn:page:2"] == b"x\r\n\r\ny"
    got = {r.record_id: (r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.archived_payloads(chunks).collect()}
    refers = {1: "urn:page:2", 3: "urn:page:4"}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[f"urn:page:{i}"] == (refers.get(i), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    with pytest.raises(EOFError):
        list(warc.chunks(io.BytesIO(b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nabc")))


def test_archives_of_repeated_missing_and_no_pages(spark, scratch):
    schema = "page_id bigint, url string, html string"
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (3, "u", "other")], schema)
    rows = lambda name, table: (warc.write_archives(table, os.path.join(scratch, name)), warc.read_archives(spark, os.path.join(scratch, name)))[1]
    found = {r.record_id: r for r in warc.archived_payloads(rows("repeated", warc.with_revisits(pages))).collect()}
    assert warc.archived_payloads(rows("repeated-2", warc.with_revisits(pages))).count() == len(found) == 3
    alone = warc.archived_payloads(rows("revisit", warc.with_revisits(pages).where("refers_to is not null"))).collect()
    assert [(r.record_id, r.payload_bytes, r.payload_digest) for r in alone] == [("urn:page:1", None, found["urn:page:2"].payload_digest)]
    assert warc.archived_payloads(rows("none", warc.with_revisits(pages.limit(0)))).isEmpty()
    assert [warc.arrow_address(x) for x in ("s3a://b/k", "s3n://b/k", "hdfs://n/s3a://x")] == ["s3://b/k", "s3://b/k", "hdfs://n/s3a://x"]


def test_shards_are_even_and_stable(documents, empty):
    keys = np.arange(50_000, dtype=np.uint64)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    assert set(after[before != after]) == {24} and abs((before != after).mean() - 1 / 25) < 0.005
    assert np.bincount(before).min() > 1800
    slots = collections.defaultdict(list)
    for r in assign_shards(documents.union(documents), "doc_id", 5).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert assign_shards(empty, "doc_id", 5).count() == 0


def test_quality_measures(documents, texts, empty):
    for r in judge_quality(documents).collect():
        words = (texts[r.doc_id] or "").encode().split()
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert judge_quality(empty).count() == 0


def test_mix_meets_its_targets(documents, texts, empty):
    pieces, sizes = mix_sources(documents, F.col("source_no") + 1, share=1.2, most=2.0)
    rows = {r.doc_id: r for r in sizes.collect()}
    taken = collections.Counter()
    for r in pieces.collect():
        taken[r.doc_id] += r.length
    assert all(taken[i] <= 2 * rows[i].size for i in rows)
    for source in (0, 1):
        own = [r for r in rows.values() if r.source_no == source]
        assert abs(sum(taken[r.doc_id] for r in own) / own[0].target - 1) < 0.01
    mixed = mixed_documents(documents, pieces).collect()
    assert sum(len(r.text.encode().split()) for r in mixed) == sum(taken.values())
    again, _ = mix_sources(documents, F.col("source_no") + 1, share=1.2, most=2.0)
    assert sorted(again.collect()) == sorted(pieces.collect())
    assert mix_sources(empty, F.lit(1))[0].count() == 0


def test_the_mix_does_not_depend_on_the_number_of_partitions(spark, documents):
    found = []
    for partitions in ("8", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted(mix_sources(documents, F.col("source_no") + 1, share=1.2)[0].collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[0] == found[1]


def test_columns_with_the_names_of_internal_ones_stay(spark, documents):
    """Also repeated rows, which every operator treats like any other."""
    names = ["_text", "_hash", "_others", "_scores", "_lines", "hash"]
    table = documents.union(documents.limit(3)).withColumns({x: F.lit("mine") for x in names})
    model = fit_language_model(table.withColumn("lang", F.lit("en")))
    for result in (drop_common_lines(table), identify_languages(table, model), assign_shards(table, "doc_id", 3)):
        assert set(table.columns) <= set(result.columns)
        assert result.where(" and ".join(f"{x} = 'mine'" for x in names)).count() == table.count()


def test_language_evidence(spark, empty):
    english, german = "the cat and the dog in the house ", "der hund und die katze in dem haus "
    labelled = _table(spark, [english * 3, "a man of the sea and the land"], "en").union(_table(spark, [german * 3], "de"))
    model = fit_language_model(labelled)
    assert model.languages == ["de", "en"]
    rows = [(0, english), (1, german), (2, None), (3, ""), (4, "zzz")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("mine"))
    found = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert [found[i].language for i in range(4)] == ["en", "de", None, None] and not found[2].kept
    declared = {r.doc_id: r for r in identify_languages(table, model, declared=F.lit("de"), host=F.lit("h")).collect()}
    assert declared[4].language == "de" and declared[0].language == "en"
    assert identify_languages(empty, fit_language_model(empty)).count() == 0


def test_language_of_held_out_documents_from_text_and_source(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    found = identify_languages(docs.where("doc_id % 2 = 1"), model, host=F.col("source"))
    right, total = found.agg(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert total > 400 and right >= 0.98 * total


def test_an_unknown_language_and_junk_are_not_kept(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    junk = [(-1, "12 345 -- 67 ## 99 !! 00 $$ 12 %% 3"), (-2, "Olen iloinen, että tulit tänne tänään ja toit mukanasi hyvää ruokaa")]
    for unknown in ("es", "de"):
        model = fit_language_model(docs.where(F.col("lang") != unknown))
        foreign = docs.where((F.col("lang") == unknown) & (F.length("text") > 60)).select("doc_id", "text")
        found = identify_languages(foreign.union(spark.createDataFrame(junk, foreign.schema)), model)
        kept, total = found.agg(F.count_if("kept"), F.count("*")).first()
        assert total > 50 and kept <= 0.03 * total
        assert found.where("doc_id < 0 and kept").isEmpty()


def test_every_page_gets_a_language(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = queries.document_languages(spark, tables)
    for name, key in (("documents", "doc_id"), ("pages", "page_id")):
        ids = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(key)
        assert sorted(found.where(f"{key} is not null").select(key).collect()) == sorted(ids.collect())


def test_evidence_of_pages(spark):
    """Invented pages and addresses."""
    rows = [
        ("http://me@WWW.Shop.de:80/a?b", '<!DOCTYPE html>\n<HTML class="x" lang="de-AT"><script>var a="<p>";</script><p>Guten&nbsp;Tag</p>'),
        ("https://127.0.0.1/", "<html data-lang='fr'><nav>Menu</nav><!-- <b> -->1 < 2</html>"),
        ("shop", None),
    ]
    table = spark.createDataFrame(rows, "url string, html string")
    host = pages.url_host("url")
    got = table.select(host, pages.host_suffix(host), pages.markup_language("html"), pages.page_text("html")).collect()
    assert [tuple(r) for r in got] == [
        ("www.shop.de", "de", "de", "Guten Tag"),
        ("127.0.0.1", None, None, "1 < 2"),
        (None, None, None, None),
    ]


def test_a_rare_language_is_known_on_a_large_table(spark):
    common = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("the cat and the dog").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(100_000, "der hund und die katze in dem haus", "de")], common.schema)
    model = fit_language_model(common.union(rare))
    assert model.languages == ["de", "en"]
    assert identify_languages(rare, model).first().language == "de"


def test_common_lines_go_from_every_document(documents, texts, empty):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").encode().lower()
    split = [(x or "").split("\n") for x in texts]
    counts = collections.Counter(k for lines in split for k in {key(x) for x in lines})
    for r in drop_common_lines(documents).collect():
        lines = split[r.doc_id]
        kept = [x for x in lines if not key(x) or counts[key(x)] < 10]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_common_lines(empty).count() == 0


def test_one_of_many_copies_outlives_the_removal_of_common_lines(spark):
    """Invented prose: a dozen copies and a dozen near copies of two texts, and others with a shared footer."""
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(20))
    copied, edited = "\n\n".join(line() for _ in range(6)), "\n".join(line() for _ in range(9))
    others = [f"{line()}\n{line()}" for _ in range(12)]
    texts = [copied] * 12 + [f"{edited}\nedition {i}" for i in range(12)] + [f"{x}\nAll rights reserved" for x in others]
    docs = _table(spark, texts).withColumn("n_chars", F.char_length("text").cast("bigint"))
    cleaned = corpus_pipeline.remove_common_lines(spark, docs, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_group(spark, cleaned, "").collect()}
    assert left == {0: copied, 12: texts[12], **{24 + i: x for i, x in enumerate(others)}}


def test_related_documents_count_once_for_common_lines(spark):
    texts = [f"shared by few\nown {i}" for i in range(3)] + [f"shared by copies\nown {i % 2}" for i in range(6)] + ["alone", None]
    asked = []

    def related(some):
        asked.extend(r.doc_id for r in some.collect())
        return some.select("doc_id", F.when(F.col("doc_id") < 3, F.col("doc_id")).otherwise(3).alias("component_id"))

    found = {r.doc_id: r.text for r in drop_common_lines(_table(spark, texts), min_documents=3, related=related).collect()}
    # "own 0" and "own 1" are in four rows each, but in two unrelated documents.
    assert found == {i: f"own {i}" if i < 3 else x or "" for i, x in enumerate(texts)}
    assert sorted(asked) == list(range(9))


def test_counts_equal_a_unigram_tokenizer(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram_vocabulary(path)
    full = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e9) for b in range(256)], *vocabulary]
    lowest = min(score for _, score in vocabulary)
    full = [(piece, score if score > -1e8 else lowest) for piece, score in full]
    tokenizer = Tokenizer(models.Unigram(full, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = PieceCounter(vocabulary)
    samples = [x for x in texts if x and len(x) < 2000] + ["  a  b ", "naïve café", "漢字 😀", "▁x", "a\nb"]
    assert [counter.count(x) for x in samples] == [len(tokenizer.encode(x).ids) for x in samples]
    assert {r.doc_id: r.n_tokens for r in count_tokens(documents, path).collect()}[0] == 0
    assert count_tokens(empty, path).count() == 0

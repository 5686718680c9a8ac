"""The operators applied to whole tables of a tables folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics.llm import warc
from ontology_analytics.llm.embeddings import near_duplicate_embeddings
from ontology_analytics.llm.language import fit_language_model, identify_languages
from ontology_analytics.llm.lines import drop_common_lines
from ontology_analytics.llm.mixing import mix_sources
from ontology_analytics.llm.near_duplicates import near_duplicates
from ontology_analytics.llm.ordering import joined_sha256
from ontology_analytics.llm.packing import pack_documents
from ontology_analytics.llm.pages import host_suffix, markup_language, page_text, url_host
from ontology_analytics.llm.prefix_trie import prefix_trie
from ontology_analytics.llm.quality import judge_quality
from ontology_analytics.llm.sharding import assign_shards, shard_of
from ontology_analytics.llm.slack_packing import pack_tightly
from ontology_analytics.llm.structure_repair import repair_conversations
from ontology_analytics.llm.token_counts import count_tokens
from ontology_analytics.session import fresh_dir
from ontology_analytics.sources.tables import read_table

SHARDS = 24
SHA256_OF_NOTHING = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` on four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=80)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``embeddings`` at a cosine of 0.9."""
    return near_duplicate_embeddings(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of 1,024, with a checksum of each piece."""
    documents = read_table(spark, tables_dir, "documents")
    packed = pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), capacity=1024)
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _page_id(urn: str) -> Column:
    return F.regexp_extract(urn, r"(-?\d+)$", 1).cast("bigint")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pages`` written to WARC archives with revisits for repeated payloads, then read back."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(warc.with_revisits(read_table(spark, tables_dir, "pages")), path)
    records = warc.archived_payloads(warc.read_archives(spark, path))
    return records.select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of all ``documents`` by key, and the shard after one more is appended."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(documents, "doc_id", SHARDS)
    return placed.select(*documents.columns, "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for all ``documents``."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def alternating_weights() -> Column:
    """Weights 5, 2 and 1 in turn for the sources in code point order."""
    turn = F.col("source_no") % 3
    return F.when(turn == 0, 5).when(turn == 1, 2).otherwise(1)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes from each of the ``documents``.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all words.
    """
    documents = read_table(spark, tables_dir, "documents")
    pieces, sizes = mix_sources(documents, alternating_weights(), share=1.5, most=2.0)
    taken = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents`` and ``pages``, by a model of the labelled documents.

    Rows have either a ``doc_id`` or a ``page_id``; ``lang`` is the declared language.
    Documents have a source in place of a host, and no address. Pages declare their
    language in markup, and their address gives a host and a suffix.
    """
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents)
    in_documents = identify_languages(documents, model, declared=F.col("lang"), host=F.col("source"))
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", page_text("html").alias("text"), markup_language("html").alias("lang"), url_host("url").alias("host")
    )
    in_pages = identify_languages(
        pages, model, declared=F.col("lang"), suffix=host_suffix("host"), host=F.col("host")
    )
    found = "lang", "language", "confidence", "kept"
    return in_documents.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), *found).unionByName(
        in_pages.select(F.lit(None).cast("bigint").alias("doc_id"), "page_id", *found)
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of all ``documents`` after lines found in ten or more of them are dropped."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of vocabulary pieces in each of the ``documents``."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def tightly_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of ``documents`` lie in as few sequences of 1,024 tokens as possible, with checksums."""
    documents = read_table(spark, tables_dir, "documents")
    packed = pack_tightly(documents, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", checksum, "sequence_id", "offset")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of openings that conversations share, with a digest of those that end at each node."""
    nodes, ends = prefix_trie(turns, conversations)
    ended = joined_sha256(
        ends.select("path.*", "conv_id", F.col("conv_id").cast("string").alias("text")), ["depth", "high", "low"], "conv_id", "text", ","
    )
    ended = ended.select(F.struct("depth", "high", "low").alias("path"), "sha256")
    return nodes.join(ended, "path", "left").select(
        "conv_id",
        "path.depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(SHA256_OF_NOTHING)).alias("ends_sha256"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of the repaired turns."""
    report, repaired = repair_conversations(turns, conversations)
    lines = repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_sha256(lines, ["conv_id"], "step", "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return report.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(SHA256_OF_NOTHING))
    )

"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last return the
columns of ``documents``; the last returns pieces of token ids in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics.llm.language import fit_language_model, identify_languages
from ontology_analytics.llm.lines import drop_common_lines
from ontology_analytics.llm.mixing import mix_sources, mixed_documents
from ontology_analytics.llm.near_duplicates import near_duplicates
from ontology_analytics.llm.packing import pack_documents
from ontology_analytics.llm.queries import alternating_weights, tokenizer_file
from ontology_analytics.llm.storage import saved
from ontology_analytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages of the labelled documents, and texts without letters.

    The label of a document is no evidence for its own language; text and source decide.
    """
    found = identify_languages(docs, fit_language_model(docs), host=F.col("source"), min_confidence=0.5)
    return found.where("kept").select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more unrelated documents share.

    Near duplicates count as one document here, so that the next stage finds them whole and keeps one.
    """

    def related(some: DataFrame) -> DataFrame:
        return saved(near_duplicates(some, width=5, percent=80).select("doc_id", "component_id"), "related-documents")

    cleaned = drop_common_lines(docs, min_documents=10, related=related)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    repeats = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id")
    return docs.join(saved(repeats, "repeated-documents"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for, some of them twice."""
    pieces, _ = mix_sources(docs, alternating_weights(), share=1.5, most=2.0)
    return mixed_documents(docs, pieces)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_common_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

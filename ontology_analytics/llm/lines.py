"""Removal of lines that many documents share, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z as a-z."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _widespread(found: DataFrame, least: int) -> DataFrame:
    return found.groupBy("hash").count().where(F.col("count") >= least).select("hash")


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    related: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``documents`` without the lines whose key occurs in at least ``min_documents`` of them.

    Keys shorter than ``min_length`` code points are never dropped. The other lines
    keep their order and text. All columns stay, with ``text`` replaced; ``n_lines``
    (before dropping) and ``n_dropped`` are added or replaced. A null or empty text
    is one empty line and becomes an empty text. Each row counts as one document,
    repeated rows too; an empty table gives an empty result.

    In a large group of copies every line is common. ``related`` finds such groups: it gets
    the rows that hold a line of at least ``min_documents`` rows, all others being safe
    anyway, and returns ``doc_id, component_id``. The documents of a component then count as
    one, so that only lines which unrelated documents share are dropped.

    Lines are exploded, hashed to 64 bits and counted with a partial aggregation.
    Only the positions to drop travel back to the documents.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    hashes = F.transform(
        lines, lambda x: F.when(F.char_length(line_key(x)) >= min_length, F.xxhash64(line_key(x)))
    )
    keyed = documents.select("doc_id", F.xxhash64("text").alias("_text"), hashes.alias("hashes"))
    if related is not None:
        keyed = saved(keyed, "line-hashes")
    found = keyed.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    common = saved(_widespread(found, min_documents), "common-lines")
    if related is not None:
        holders = keyed.select("doc_id", F.explode("hashes").alias("hash")).join(common, "hash").distinct()
        holders = saved(holders, "lines-to-check")
        groups = related(documents.join(holders.select("doc_id").distinct(), "doc_id", "left_semi"))
        counted = holders.join(groups.select("doc_id", "component_id").distinct(), "doc_id", "left")
        counted = counted.select(F.coalesce("component_id", "doc_id").alias("group"), "hash").distinct()
        common = saved(_widespread(counted, min_documents), "common-lines")
    dropped = (
        keyed.select("doc_id", "_text", F.posexplode("hashes").alias("place", "hash"))
        .join(common, "hash")
        .groupBy("doc_id", "_text")
        .agg(F.collect_set("place").alias("_dropped"))
    )
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(places, "_dropped"), lambda i: F.get("_lines", i))
    rest = [c for c in documents.columns if c.lower() not in ("doc_id", "text", "n_lines", "n_dropped")]
    # The other columns travel in one, so that no name of theirs meets one used here.
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("_others")
    columns = {c: F.col("_others").getField(c).alias(c) for c in rest} | {"doc_id": F.col("doc_id")}
    return (
        documents.select("doc_id", others, "text", F.xxhash64("text").alias("_text"))
        .join(dropped, ["doc_id", "_text"], "left")
        .withColumn("_lines", lines)
        .select(
            "doc_id",
            "_others",
            F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit("")))
            .otherwise(F.array_join(kept, "\n"))
            .alias("text"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        )
        .select(*[columns[c] for c in documents.columns if c in columns], "text", "n_lines", "n_dropped")
    )

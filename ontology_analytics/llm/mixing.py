"""Mixing of sources to target weights, in DataFrame functions only.

The words of each source form one stream, cut into blocks of equal length. A
source takes as many slots as its target needs, and every slot goes to an output
shard at random, so that the source counts of a shard are a multinomial draw. A
slot finds its block through a pseudorandom permutation of the source's blocks,
which is used again from the start when a target exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontology_analytics.llm.numbering import with_running_total
from ontology_analytics.llm.storage import saved

BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"
# Slots that one row of the slot table expands to at once.
SLOT_RUN = 10_000


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """``source_no, source, source_size, target`` for each source of ``source, size``.

    ``weight`` is an expression over ``source_no``, the place of the source in code
    point order from 0, null last. The sources share ``share`` times all sizes by
    weight; none gets more than ``most`` times its own size, and what it can't take
    goes to the others by weight. The table has one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", weight.cast("double")
    )
    # Sources reach their limit in the order of limit over weight. With the first
    # k of them at their limit, the others share the rest at a common rate; the
    # true number of full sources is the one with the highest rate.
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source_no")
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everything)
    rate = F.max("rate").over(everything)
    return sources.withColumn("rate", (total - full) / open_weight).select(
        "source_no", "source", "source_size", F.least(limit, rate * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    most: float = 2.0,
    shards: int = 64,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix as ``pieces``, and a table of ``sizes`` with one row for each document.

    ``documents`` needs ``doc_id, text, source``. ``sizes`` has ``doc_id, size`` (in
    words), ``source_no, source_size, target``. ``pieces`` has ``shard, slot,
    source_no, block, doc_id, start, length``: the words of a document that a slot
    takes. See :func:`source_targets` for ``weight``, ``share`` and ``most``; with
    the same ``seed`` and input, reruns agree. Null and blank texts have size 0 and no
    pieces; a null source is a source; other columns are ignored.
    """
    counted = saved(
        documents.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
        ),
        "word-counts",
    )
    targets = saved(source_targets(counted, weight, share, most), "source-targets")
    sizes = counted.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    sizes = sizes.select("doc_id", "size", "source_no", "source_size", "target")

    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    length = F.ceil(F.col("source_size") / F.col("blocks"))
    plan = targets.where("source_size > 0 and target > 0").withColumn("blocks", blocks)
    plan = plan.withColumn("block_words", length).select(
        "source_no", "blocks", "block_words", F.round("target").cast("bigint").alias("words")
    )
    slots = (
        plan.withColumn("last", F.ceil(F.col("words") / F.col("block_words")) - 1)
        .where("last >= 0")
        .withColumn("run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"), F.lit(SLOT_RUN).cast("bigint"))))
        .repartition("source_no", "run")
        .withColumn("slot", F.explode(F.sequence("run", F.least(F.col("last"), F.col("run") + (SLOT_RUN - 1)))))
        .select(
            "source_no",
            "slot",
            F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
            (F.col("slot") % F.col("blocks")).alias("index"),
            F.least("block_words", F.col("words") - F.col("slot") * F.col("block_words")).alias("taken"),
        )
    )

    placed = with_running_total(sizes.where("size > 0"), "source_no", ["doc_id"], "size", "at")
    first, last = F.col("at"), F.col("at") + F.col("size") - 1
    spans = saved(
        placed.join(plan.select("source_no", "block_words"), "source_no")
        .withColumn(
            "block",
            F.explode(F.sequence(F.floor(first / F.col("block_words")), F.floor(last / F.col("block_words")))),
        )
        .withColumn("block_at", F.col("block") * F.col("block_words"))
        .select(
            "source_no",
            "block",
            "doc_id",
            F.greatest(first, "block_at").alias("begin"),
            F.least(last + 1, F.col("block_at") + F.col("block_words")).alias("end"),
            "at",
            "block_at",
        ),
        "block-spans",
    )
    numbered = with_running_total(
        spans.select("source_no", "block", F.lit(seed).alias("seed")).distinct(),
        "source_no",
        ["seed", "source_no", "block"],
        F.lit(1),
        "index",
    ).drop("seed")
    stop = F.least("end", F.col("block_at") + F.col("taken"))
    pieces = (
        slots.join(numbered, ["source_no", "index"])
        .join(spans, ["source_no", "block"])
        .where(stop > F.col("begin"))
        .select(
            "shard",
            "slot",
            "source_no",
            "block",
            "doc_id",
            (F.col("begin") - F.col("at")).alias("start"),
            (stop - F.col("begin")).alias("length"),
        )
    )
    return pieces, sizes


def mixed_documents(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The texts of a mix with the columns of ``documents``: one row per document and use.

    The pieces of a document that a pass over its source takes stand in their order,
    with the white space that follows each word. ``n_chars`` is set anew if present.
    """
    uses = (
        pieces.withColumn("use", F.row_number().over(Window.partitionBy("doc_id", "start").orderBy("slot")))
        .groupBy("doc_id", "use")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"))
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    span = F.transform(
        "_spans", lambda s: F.array_join(F.slice("_words", (s["start"] + 1).cast("int"), s["length"].cast("int")), "")
    )
    mixed = documents.join(uses.drop("use"), "doc_id").withColumn("_words", words)
    mixed = mixed.withColumn("text", F.array_join(span, "")).select(*documents.columns)
    return mixed.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in mixed.columns else mixed

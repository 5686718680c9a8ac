"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes, whose bits
differ as often as the angle between two vectors is wide. The code is cut into
substrings with one table each, and vectors that agree on any substring meet in its
bucket. There their original vectors are compared, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.components import connected_components
from ontology_analytics.llm.storage import saved

BLOCK_ROWS = 2048
BUCKET_ROWS = 256
STRIP_ROWS = 256
MOST_TABLES = 128
# Pairs of each kind on which an index is measured.
MEASURED_PAIRS = 10_000

LINKS = "vec_id bigint, n_links bigint, tied bigint"


class HammingIndex(NamedTuple):
    """The mean, one column of ``planes`` for each code bit, and the bits of a substring."""

    mean: np.ndarray
    planes: np.ndarray
    width: int


def substring_width(rows: int) -> int:
    """Bits of a substring, so many that unrelated ones of ``rows`` vectors fill a bucket with about ``BUCKET_ROWS``."""
    return min(24, max(6, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS))))


def expected_tables(width: int, cosine: float, recall: float) -> int:
    """Tables in which two vectors at ``cosine`` meet with a probability of ``recall``, if their mean is zero."""
    meet = (1 - math.acos(cosine) / math.pi) ** width
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Directions whose signs are balanced codes: principal axes, rotated towards the signs' corners."""
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = axes[:bits].T
    reduced = vectors @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return axes @ rotation


def substrings(index: HammingIndex, units: np.ndarray) -> np.ndarray:
    """The value of each vector's code in each table."""
    bits = ((units - index.mean) @ index.planes >= 0).reshape(len(units), -1, index.width)
    return bits @ (1 << np.arange(index.width))


def measured_pairs(units: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs among ``units``, and each of them with a vector made at exactly ``cosine``.

    The made vector lies in the direction of another one, so that it shares what all have in common.
    """
    left, right, found = [], [], 0
    for at in range(0, len(units), STRIP_ROWS):
        a, b = np.nonzero(np.triu(units[at : at + STRIP_ROWS] @ units[at:].T >= cosine, 1))
        left.append(a + at)
        right.append(b + at)
        found += len(a)
        if found >= MEASURED_PAIRS:
            break
    left, right = (np.concatenate(x)[:MEASURED_PAIRS] for x in (left, right))
    start, other = units[:MEASURED_PAIRS], np.roll(units, 1, axis=0)[:MEASURED_PAIRS]
    across = other - (start * other).sum(axis=1, keepdims=True) * start
    length = np.linalg.norm(across, axis=1, keepdims=True)
    apart = length[:, 0] > 1e-6
    made = cosine * start[apart] + math.sqrt(1 - cosine**2) * across[apart] / length[apart]
    return [(a, b) for a, b in ((units[left], units[right]), (start[apart], made)) if len(a)]


def build_index(units: np.ndarray, rows: int, cosine: float, recall: float) -> HammingIndex:
    """An index for ``rows`` vectors like ``units``, with tables added until it finds ``recall`` of the measured pairs.

    Codes are taken around the mean, which keeps buckets even but widens the angle
    between vectors that have a direction in common. Where ``MOST_TABLES`` are not
    enough, substrings get shorter, and in the end all vectors share one bucket.
    """
    size = units.shape[1]
    # Codes suit the vectors that they are learned on better than others.
    pairs, units = measured_pairs(units[1::2], cosine), units[::2]
    mean = units.mean(axis=0) if len(units) > size else np.zeros(size)
    planes, seed = np.zeros((size, 0)), 0
    for width in range(substring_width(rows), 0, -1):
        least = expected_tables(width, cosine, recall)
        met = [np.zeros(len(a), bool) for a, _ in pairs]
        for tables in range(1, MOST_TABLES + 1):
            while planes.shape[1] < width * tables:
                planes = np.hstack([planes, learn_rotation(units - mean, size, seed=seed)])
                seed += 1
            last = HammingIndex(mean, planes[:, width * (tables - 1) : width * tables], width)
            met = [x | (substrings(last, a) == substrings(last, b))[:, 0] for x, (a, b) in zip(met, pairs)]
            if tables >= least and all(x.mean() >= recall for x in met):
                return HammingIndex(mean, planes[:, : width * tables], width)
    return HammingIndex(mean, np.zeros((size, 1)), 1)


def fit_index(vectors: DataFrame, cosine: float, recall: float, sample_rows: int = 10_000) -> HammingIndex:
    """An index fitted on the ``sample_rows`` rows of ``vec_id, unit`` that come first by a hash; all have equal dimensions."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("unit").toArrow()
    return build_index(np.array(sample.column("unit").to_pylist()), vectors.count(), cosine, recall)


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, unit``: each vector at length 1 in double precision; null if it has no direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda n, x: n + x * x))
    return (
        embeddings.select("vec_id", F.when(finite, F.col("embedding")).alias("embedding"))
        .withColumn("largest", F.when(largest > 0, largest))
        .withColumn("scaled", F.transform("embedding", lambda x: x.cast("double") / F.col("largest")))
        .select("vec_id", F.when(F.col("largest").isNotNull(), F.transform("scaled", lambda x: x / norm)).alias("unit"))
    )


def _with_codes(vectors: DataFrame, index: HammingIndex) -> DataFrame:
    """``vec_id, copies, unit, codes`` of vectors with the dimensions of the index."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(2).flatten().to_numpy().reshape(len(batch), len(index.mean))
            codes = pa.array(list(substrings(index, units).astype(np.int32)), pa.list_(pa.int32()))
            yield batch.append_column("codes", codes)

    return vectors.select("vec_id", "copies", "unit").mapInArrow(
        encode, "vec_id bigint, copies bigint, unit array<double>, codes array<int>"
    )


def _compare(block: pa.Table, table: int, same: bool, cosine: float) -> pa.Table:
    """``vec_id, n_links, tied``: links in a block, or between the two sides of a pair of blocks.

    Pairs that an earlier table finds are left to it. ``tied`` is the smallest vector
    reachable over the links found here.
    """
    block = block.combine_chunks()
    ids, copies, side = (block.column(x).to_numpy() for x in ("vec_id", "copies", "side"))
    units, codes = (
        block.column(x).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for x in ("unit", "codes")
    )
    left = np.flatnonzero(side == 0)
    right = left if same else np.flatnonzero(side == 1)
    links, tied = np.zeros(len(ids), np.int64), ids.copy()
    pairs = [(left[:0], left[:0])]
    for at in range(0, len(left), STRIP_ROWS):
        strip = left[at : at + STRIP_ROWS]
        a, b = np.nonzero(units[strip] @ units[right].T >= cosine)
        a, b = strip[a], right[b]
        new = ~(codes[a, :table] == codes[b, :table]).any(axis=1) & ((a < b) | (not same))
        a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        before = tied.copy()
        np.minimum.at(tied, a, tied[b])
        np.minimum.at(tied, b, tied[a])
        if (tied == before).all():
            break
    found = links > 0
    return pa.table({"vec_id": ids[found], "n_links": links[found], "tied": tied[found]})


def _found_links(coded: DataFrame, cosine: float) -> DataFrame:
    """Rows of :func:`_compare` from all buckets, large ones cut into blocks that meet in pairs."""
    places = coded.select("vec_id", F.posexplode("codes").alias("table", "bucket"))
    sizes = saved(places.groupBy("table", "bucket").count().where("count > 1"), "bucket-sizes")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    met = (
        coded.select("*", F.posexplode("codes").alias("table", "bucket"))
        .join(sizes, ["table", "bucket"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "table",
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("other") < F.col("own")).cast("int").alias("side"),
            "vec_id",
            "copies",
            "unit",
            "codes",
        )
    )

    def compare(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        table, _, low, high = (x.as_py() for x in key)
        return _compare(block, table, low == high, cosine)

    return met.groupBy("table", "bucket", "low", "high").applyInArrow(compare, LINKS)


def near_duplicate_embeddings(embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors are linked if their cosine is at least ``cosine``. Every reported link is
    exact; ``recall`` is the share of links to find among pairs at exactly that cosine,
    measured on a sample. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ``vec_id`` reachable, and ``kept`` marks that vector. Equal vectors
    are compared once. Vectors with different numbers of dimensions are never linked; each
    number has an index of its own. Vectors that are null, empty or zero, or that hold null
    or non-finite components, have no links. ``vec_id`` should be unique; extra columns are ignored; an empty table gives
    an empty result.
    """
    same = ["_key", "_check"]
    vectors = saved(
        _unit_vectors(embeddings)
        .withColumn("_key", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
        .withColumn("_check", F.when(F.col("unit").isNotNull(), F.xxhash64(F.lit(1), "unit"))),
        "unit-vectors",
    )
    firsts = saved(
        vectors.where("unit is not null")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")),
        "distinct-vectors",
    )
    sizes = firsts.groupBy(F.size("unit").alias("n")).count().where("count > 1").orderBy("n").collect()
    parts = [firsts.sparkSession.createDataFrame([], LINKS)]
    for size in sizes:
        alike = firsts.where(F.size("unit") == size.n)
        coded = saved(_with_codes(alike, fit_index(alike, cosine, recall)), "vector-codes")
        parts.append(_found_links(coded, cosine))
    found = saved(reduce(DataFrame.union, parts), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("found"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tied").alias("b")))
    groups = groups.withColumnRenamed("node", "vec_id")
    classes = saved(
        firsts.join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-classes",
    )
    return (
        vectors.join(classes, same, "left")
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            (F.col("vec_id") == F.col("component_id")).alias("kept"),
        )
    )

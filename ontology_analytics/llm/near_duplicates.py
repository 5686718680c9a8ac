"""Near-duplicate documents by MinHash signatures posted in an inverted list.

Every document has a set of word shingles and a signature of 32 MinHash
coordinates. A coordinate and its value form one token, and two documents
collide on as many tokens as coordinates agree. The search for pairs with at
least ``MIN_COLLISIONS`` collisions is a set-similarity join over an inverted
list of tokens:

* Tokens of a single document can never collide and are skipped.
* Prefix rule: a document is posted only under its rarest tokens, as many as
  leave fewer than ``MIN_COLLISIONS`` outside, since a qualifying pair must meet
  in one of those. Tokens of widespread passages are the least rare and drop out.
* Documents with equal shingle sets are posted once.
* Two passes compare each document with one head of each of its lists, first
  the smallest document and then a random one. They join large groups of copies
  with a number of comparisons in proportion to their size. The last pass
  compares all posted pairs that are still in different groups, so that no group
  stays apart, while lists whose documents already share a group are skipped.

Pairs that pass the signature are confirmed on their full shingle sets. A parity
sketch spares most of the pairs that would fail: each shingle flips one of 1,024
bits, so two sketches never differ in more bits than the sets in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.components import connected_components
from ontology_analytics.llm.storage import saved
from ontology_analytics.llm.wordhash import mix, shingle_hashes, utf8_blocks, word_hashes

COORDINATES = 32
# Two sets of similarity 0.8 agree on 25.6 of 32 coordinates on average, and on
# fewer than 16 with a probability of 3 in 100,000.
MIN_COLLISIONS = 16

PARITY_BITS = 1024

_SALTS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def _shingles(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive texts, block by block, and each text's first index."""
    for _, data, bounds in utf8_blocks(column):
        yield shingle_hashes(*word_hashes(data, bounds), width)


def _sets(hashes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    return (np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:]))


def _signatures(hashes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """For each text of a block one token per coordinate: its number mixed with the smallest salted hash."""
    filled = np.diff(first) > 0
    lowest = np.empty((np.count_nonzero(filled), COORDINATES), np.uint64)
    if len(lowest):
        for k, salt in enumerate(_SALTS):
            lowest[:, k] = np.minimum.reduceat((hashes ^ salt) * (salt | np.uint64(1)), first[:-1][filled])
    tokens = iter(mix(lowest ^ _SALTS))
    return (next(tokens) if some else np.zeros(0, np.uint64) for some in filled)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits: whether an odd number of shingles falls on each."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, set_check, signature, parity`` of ``doc_id, text``.

    ``set_key`` and ``set_check`` are equal for equal shingle sets only. A text
    without words has no shingles, no keys and no signature.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, checks, tokens, sketches = [], [], [], [], []
            for block in _shingles(batch.column(1), width):
                tokens.extend(_signatures(*block))
                for x in _sets(*block):
                    counts.append(len(x))
                    keys.append(int(mix(x).sum().view(np.int64)) if len(x) else None)
                    checks.append(int(np.bitwise_xor.reduce(mix(~x)).view(np.int64)) if len(x) else None)
                    sketches.append(_parity(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(checks, pa.int64()),
                    _lists(tokens),
                    _lists(sketches),
                ],
                names=["doc_id", "n_shingles", "set_key", "set_check", "signature", "parity"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sign,
        "doc_id bigint, n_shingles bigint, set_key bigint, set_check bigint, signature array<bigint>, "
        "parity array<bigint>",
    )


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles``: the distinct shingle hashes of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _lists([x for block in _shingles(batch.column(1), width) for x in _sets(*block)])
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "doc_id bigint, shingles array<bigint>")


def postings(signed: DataFrame) -> DataFrame:
    """``token, doc_id``: each document under the rarest of the tokens that it shares."""
    tokens = signed.select("doc_id", F.explode("signature").alias("token"))
    shared = saved(tokens.groupBy("token").count().where("count > 1"), "token-counts")
    return (
        tokens.join(shared, "token")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked"))
        .where(F.size("ranked") >= MIN_COLLISIONS)
        .select(F.explode(F.slice("ranked.token", 1, F.size("ranked") - (MIN_COLLISIONS - 1))).alias("token"), "doc_id")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Only the sets of documents in ``pairs`` take part in the joins.
    """
    pairs = saved(pairs, "candidates")
    a, b = (
        sets.join(pairs.select(F.col(end).alias("doc_id")), "doc_id", "left_semi").select(
            F.col("doc_id").alias(end), F.col("shingles").alias(f"of_{end}")
        )
        for end in ("a", "b")
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def _open_lists(posted: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The postings with the ``component`` of each document, of lists that hold more than one component."""
    if groups is None:
        return posted.withColumn("component", F.col("doc_id"))
    member = saved(
        posted.join(groups, F.col("doc_id") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .drop("node"),
        "grouped-postings",
    )
    spread = member.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return saved(member.join(saved(spread.where("low != high").select("token"), "open-lists"), "token"), "open-postings")


def _may_link(percent: int) -> Column:
    """Whether the sizes, signatures and sketches of ``x`` and ``y`` allow a link."""
    small, large = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    collisions = F.size(F.array_intersect("x.signature", "y.signature"))
    apart = sum(
        F.bit_count(F.get("x.parity", i).bitwiseXOR(F.get("y.parity", i))) for i in range(PARITY_BITS // 64)
    )
    return (
        (100 * small >= percent * large)
        & ((100 + percent) * apart <= (100 - percent) * (small + large))
        & (collisions >= MIN_COLLISIONS)
    )


def _pairs_with_heads(member: DataFrame, head: Column, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a document and the head of one of its lists, the one with the lowest ``head``."""
    heads = saved(
        member.groupBy("token").agg(F.min_by(F.struct("doc_id", "component"), head).alias("head")), "list-heads"
    )
    met = (
        member.join(heads, "token")
        .where(F.col("component") != F.col("head.component"))
        .select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b"))
        .distinct()
    )
    return (
        met.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_may_link(percent))
        .select("a", "b")
    )


def _pairs_in_lists(member: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one list in different components."""
    member = saved(member.join(sketches, "doc_id"), "sketched-postings")
    return (
        member.alias("x")
        .join(member.alias("y"), F.col("x.token") == F.col("y.token"))
        .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component")))
        .where(_may_link(percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked if the intersection of their sets of ``width``-word
    shingles is at least ``percent`` hundredths of the union. ``component_id``
    is the smallest ``doc_id`` reachable over links; ``kept`` marks that document.
    A text with fewer words is one shingle. A null text or one without words is
    linked with nothing and kept. Repeated rows of one ``doc_id`` are equal in
    all columns; extra columns are ignored; an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    signed = saved(signatures(documents, width), "signatures")
    same_set = ["set_key", "set_check"]
    firsts = saved(
        signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "distinct-sets"
    )
    unique = signed.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    posted = saved(postings(unique.dropDuplicates(["doc_id"])), "postings")
    several = posted.select("doc_id").distinct()
    sketches = saved(
        unique.join(several, "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "signature", "parity")
        .dropDuplicates(["doc_id"]),
        "sketches",
    )
    sets = saved(
        shingle_sets(documents.join(several, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), "shingle-sets"
    )

    links, groups = None, None
    for head in (F.col("doc_id"), F.xxhash64("token", "doc_id")):
        member = _open_lists(posted, groups)
        found = saved(_confirmed(_pairs_with_heads(member, head, sketches, percent), sets, percent), "links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    member = _open_lists(posted, groups)
    links = links.union(_confirmed(_pairs_in_lists(member, sketches, percent), sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "first_id")

    found = saved(firsts.join(groups, "first_id", "left"), "set-groups").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signed.join(found, same_set, "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )

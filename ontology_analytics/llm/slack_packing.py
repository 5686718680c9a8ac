"""Packing documents into as few training sequences as possible, by minimum bin slack.

The next sequence always gets the fullest combination of the pieces that are left,
found by subset sums over bit sets. Only the number of pieces of each length matters
for that, so the search runs on one count for each possible length, whatever the size
of the corpus, and takes a combination as often as the counts allow.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontology_analytics.llm.packing import TEXTS_AT_ONCE, WordEncoder
from ontology_analytics.llm.storage import saved

# Tokens by which a sequence may be less full than it could be; the best of these plans is used.
SLACKS = (0, 8, 32)

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("part", pa.int32()),
        ("place", pa.int64()),
    ]
)


def fullest_combinations(counts: Mapping[int, int], capacity: int, slack: int = 0) -> Iterator[tuple[int, dict[int, int]]]:
    """``times, {length: copies}``: what to put in the next ``times`` sequences, until nothing is left.

    That is the fullest combination with the longest piece left. Of those at most
    ``slack`` tokens less full, the one with the longest pieces is taken, so that
    short ones remain to fill later gaps. Bit ``s`` of ``reach[i]`` says that some
    of the ``i`` shortest lengths add up to ``s``.
    """
    lengths = sorted(x for x, n in counts.items() if n)
    left = [counts[x] for x in lengths]
    reach, known = [1], 0
    while lengths:
        left[-1] -= 1
        room = capacity - lengths[-1]
        del reach[known + 1 :]
        for length, count in zip(lengths[known:], left[known:]):
            sums, copies, step = reach[-1], min(count, capacity // length), 1
            while copies:
                step = min(step, copies)
                sums |= sums << step * length & _ones(capacity)
                copies, step = copies - step, 2 * step
            reach.append(sums)
        most = (reach[-1] & _ones(room)).bit_length() - 1
        least = max(0, most - slack)
        taken = {len(lengths) - 1: 1}
        for i in reversed(range(len(lengths))):
            copies = min(left[i], most // lengths[i])
            while not (reach[i] & _ones(most - copies * lengths[i])) >> max(0, least - copies * lengths[i]):
                copies -= 1
            if copies:
                taken[i] = taken.get(i, 0) + copies
                most, least = most - copies * lengths[i], max(0, least - copies * lengths[i])
        left[-1] += 1
        times = min(left[i] // copies for i, copies in taken.items())
        yield times, {lengths[i]: copies for i, copies in taken.items()}
        for i, copies in taken.items():
            left[i] -= times * copies
        while left and not left[-1]:
            del left[-1], lengths[-1]
        known = max(0, min(*taken, len(lengths) - 1))


def _ones(most: int) -> int:
    """Bits 0 to ``most``."""
    return (2 << most) - 1


def slots(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: one row for each run of their ranks.

    Pieces of ``length`` with ranks from ``rank`` on stand ``copies`` to a sequence,
    the first of them ``slot`` tokens after the start of all sequences.
    """
    plans = [list(fullest_combinations(counts, capacity, slack)) for slack in SLACKS]
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, taken in min(plans, key=lambda plan: sum(times for times, _ in plan)):
        slot = sequence * capacity
        for length, copies in taken.items():
            runs.append((length, used[length], copies, slot))
            used[length] += times * copies
            slot += copies * length
        sequence += times
    return pd.DataFrame(runs, columns=["length", "rank", "copies", "slot"]).sort_values(["length", "rank"])


def _pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of the token ids, numbered by ``place`` among those of the same task and length."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                few = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(few.column(0).to_pylist(), encoder.encode([x or "" for x in few.column(1).to_pylist()])):
                    ids += end
                    size = len(ids) // 4
                    start, stop = 0, size % capacity or capacity
                    for piece in range(-(-size // capacity)):
                        length = stop - start
                        rows.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], part, seen[length]))
                        seen[length] += 1
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, part int, place bigint"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_tightly(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of the token ids of ``doc_id, text`` in nearly as few sequences of ``capacity`` as can be.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. One that fits into a sequence stays whole. A longer one is cut
    into pieces of ``capacity`` tokens, of which the first may be shorter. ``piece``
    numbers them, ``start`` counts the document's tokens before each, and ``offset``
    those before it in its sequence. ``token_ids`` holds the ids as little-endian
    unsigned 32-bit numbers. Repeated rows are packed each, a null ``doc_id`` like
    any other; extra columns are ignored, and an empty table gives an empty result.

    All documents are packed together: pieces are numbered within their length over
    the whole table, and a piece's number says where it goes. The driver sees one count
    for each length, at most ``capacity`` of them; searching takes a few seconds for
    1,024 and grows with the third power. ``tokenizer_path`` must be readable on every executor.
    """
    pieces = saved(_pieces(documents, tokenizer_path, capacity, end_id), "pieces")
    found = saved(pieces.groupBy("part", "length").count(), "piece-lengths")
    counts = {r.length: r.n for r in found.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = slots(counts, capacity)
    length, first, copies, slot = (runs[x].to_numpy(np.int64) for x in ("length", "rank", "copies", "slot"))
    keys = length << 40 | first

    @F.pandas_udf("bigint")
    def slot_of(lengths: pd.Series, ranks: pd.Series) -> pd.Series:
        run = np.searchsorted(keys, lengths.to_numpy() << 40 | ranks.to_numpy(), side="right") - 1
        sequence, place = np.divmod(ranks.to_numpy() - first[run], copies[run])
        return pd.Series(slot[run] + sequence * capacity + place * length[run])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("slot", slot_of("length", F.col("place") + F.col("before")))
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
        F.expr(f"slot div {capacity}").alias("sequence_id"),
        (F.col("slot") % capacity).alias("offset"),
    )

"""Running totals and digests over ordered rows, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Neighbouring values of the order that one window covers.
BLOCK = 4096

SUM = F.sum, Column.__add__
XOR = F.bit_xor, Column.bitwiseXOR


def with_running(
    rows: DataFrame, group: str, order: str, then: Sequence[str], fold: tuple, **amounts: Column
) -> DataFrame:
    """Add each of ``amounts``, folded over the rows of the same ``group`` up to and including each row.

    Rows stand by ``order`` (bigint, nulls first) and then by ``then``; rows equal in
    all of these must be alike. Windows run over ``BLOCK`` values of ``order`` at a time,
    and only groups with several blocks join the totals of earlier blocks, so one
    group may hold any share of the rows. ``rows`` is read twice. ``fold`` is ``SUM`` or ``XOR``.
    """
    aggregate, merge = fold
    rows = rows.withColumn("_block", F.coalesce(F.floor(F.col(order) / BLOCK), F.lit(-(1 << 62))))
    within = Window.partitionBy(group, "_block").orderBy(F.asc_nulls_first(order), *then).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_block").agg(*[aggregate(x).alias(f"_{name}") for name, x in amounts.items()])
    before = totals.select(group, "_block", *[aggregate(f"_{name}").over(earlier).alias(f"_{name}") for name in amounts])
    before = before.where(F.col(f"_{next(iter(amounts))}").isNotNull())
    inside = rows.select("*", *[aggregate(x).over(within).alias(name) for name, x in amounts.items()])
    return (
        inside.join(before, [group, "_block"], "left")
        .withColumns({name: merge(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name in amounts})
        .drop("_block", *[f"_{name}" for name in amounts])
    )


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: str, text: str, separator: str) -> DataFrame:
    """``*keys, sha256``: the hash of the texts of each group, joined in ``order``.

    ``keys`` are bigint columns without nulls, ``text`` is a string. A hash depends on
    its texts one after another, so a group passes through one task, but as a sorted
    stream of which only the state of the hash is held.
    """
    schema = pa.schema([*[(k, pa.int64()) for k in keys], ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, gap = None, None, separator.encode()
        for batch in batches:
            done = []
            *columns, texts = (c.to_pylist() for c in batch.columns)
            for found, value in zip(zip(*columns), texts):
                if found != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = found, hashlib.sha256()
                else:
                    state.update(gap)
                state.update(value.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*key, state.hexdigest()), schema)], schema=schema)

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, text)
    return ordered.mapInArrow(digest, ", ".join([*[f"{k} bigint" for k in keys], "sha256 string"]))

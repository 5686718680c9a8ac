"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, group: str, key: Sequence[str], amount: str | Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before each row of its ``group``.

    Rows stand in the pseudorandom order of a hash of ``key``. Each group is cut by ranges
    of that hash into as many cells as there are shuffle partitions, so the order does
    not depend on their number. The totals of the cells are summed on their own small
    table, and windows run within a cell, so that a group with a large share of all rows
    is spread over all tasks. ``rows`` is read twice. ``group`` must not be null.
    """
    cells = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    free = "_"
    while any(c.startswith(free) for c in rows.columns):
        free += "_"
    digest, cell, total, start = (free + x for x in ("hash", "cell", "total", "start"))
    rows = rows.withColumn(digest, F.xxhash64(*key))
    rows = rows.withColumn(cell, F.floor((F.col(digest) / 2.0**64 + 0.5) * cells))
    amount = F.col(amount) if isinstance(amount, str) else amount
    totals = rows.groupBy(group, cell).agg(F.sum(amount).alias(total))
    before_cell = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, cell, F.coalesce(F.sum(total).over(before_cell), F.lit(0)).alias(start))
    before_row = Window.partitionBy(group, cell).orderBy(digest, *key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [group, cell])
        .withColumn(name, (F.col(start) + F.coalesce(F.sum(amount).over(before_row), F.lit(0))).cast("bigint"))
        .drop(digest, cell, start)
    )

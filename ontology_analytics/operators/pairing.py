"""Pairs of rows that share a key, where one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.operators.skew import salted_join

# Rows of one key that meet within one task.
ROWS_AT_ONCE = 1000


def pairs_within(rows: DataFrame, key: str, item: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``key, x, y``: every two items of a key once, as structs of the other columns.

    ``item`` is unique within its key. Which of the two is ``x`` is not defined. A key with
    more than ``rows_at_once`` rows is split into blocks that meet block by block, so no task
    holds all its rows. Conditions on a pair belong in a filter on the result, which Spark
    applies within the join.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_at_once).cast("int").alias("_all"))
    blocked = salted_join(rows, counts, key, item).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_all")).cast("int"))
    columns = F.struct(*[c for c in rows.columns if c != key])

    def side(name: str, low: Column, high: Column) -> DataFrame:
        return blocked.select(key, columns.alias(name), "_own", "_all").select(key, name, low.alias("_low"), high.alias("_high"))

    own = F.col("_own")
    left = side("x", own, F.explode(F.sequence(own, F.col("_all") - 1)))
    right = side("y", F.explode(F.sequence(F.lit(0), own)), own)
    met = left.join(right, [key, "_low", "_high"])
    return met.where((F.col("_low") < F.col("_high")) | (F.col(f"x.{item}") < F.col(f"y.{item}"))).select(key, "x", "y")

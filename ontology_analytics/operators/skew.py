"""Skew handling for joins on keys where one value may hold a large share of rows.

A hot key (a broad disease holding a tenth or a third of all evidence) would
put all of its rows into one shuffle partition and one task. ``salted_join``
spreads the rows of the hottest keys of the large side over ``buckets``
sub-partitions and replicates only the matching rows of the other side.

The hot keys are the ``hot_keys`` most frequent values of the large side, found
with a map-side combined count and a top-k (``TakeOrderedAndProject``), so the
list has a proven size bound and is safe to broadcast. Salting a key that is
not really hot costs only ``buckets`` copies of its few rows on the other side.

With ``distinct=True`` the large side is deduplicated on the way: it is
shuffled once by ``(key, salt)``, and because that partitioning also clusters
every ``(key, salt, ...)`` group, the deduplication and the join both run on
it without a second shuffle of the large side.

The number of shuffle partitions is fixed for a session, so the tasks of a large table
would need more memory the larger it gets. ``partitions_for`` gives such tables a number
that follows their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_HOT_KEYS = 32
# Fewest salt buckets per hot key; larger clusters get one bucket per 16
# shuffle partitions, so a hot key spreads over a share of the cluster that
# grows with it.
DEFAULT_BUCKETS = 16
PARTITIONS_PER_BUCKET = 16
# Where partitions follow the rows, one key may hold a large share of all rows.
SPREAD_PARTITIONS_PER_BUCKET = 4

# Rows that one task groups or joins.
ROWS_PER_TASK = 250_000

_SALT = "__salt"
_HOT = "__hot"


def top_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` (at most ``k`` rows)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), F.asc(key))
        .limit(k)
        .select(key, F.lit(True).alias(_HOT))
    )


def default_buckets(df: DataFrame) -> int:
    """Salt buckets for the session: at least 16, one per 16 shuffle partitions."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(DEFAULT_BUCKETS, partitions // PARTITIONS_PER_BUCKET)


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """Partitions in which ``rows`` rows are grouped or joined; None if Spark's own number will do.

    That is so where every core gets fewer than ``ROWS_PER_TASK`` rows anyway.
    """
    needed = -(-rows // ROWS_PER_TASK)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def spread_by(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, in ``partitions`` partitions if a number is given."""
    return df.repartition(*keys) if partitions is None else df.repartition(partitions, *keys)


def distinct_rows(df: DataFrame, partitions: int | None) -> DataFrame:
    """Distinct rows of ``df``; in ``partitions`` partitions, rows are first shuffled and then compared.

    Otherwise each scan task would keep all distinct rows of its part of a file in memory.
    """
    return df.distinct() if partitions is None else df.repartition(partitions, *df.columns).distinct()


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    spread: str,
    *,
    how: str = "inner",
    distinct: bool = False,
    hot_keys: int = DEFAULT_HOT_KEYS,
    buckets: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join of ``large`` and ``small`` on ``key``, salted on hot keys.

    Rows of ``large`` whose key is hot get a salt from the hash of ``spread``
    (a column that varies within the key, such as a gene or a request); the
    rows of ``small`` on those keys are repeated once per salt. ``how`` is
    ``"inner"`` or ``"left"`` (``large`` on the left). The result equals
    ``large.join(small, key, how)`` (with ``large`` deduplicated first when
    ``distinct`` is set); the salt column is dropped. ``partitions``, from
    :func:`partitions_for`, is the number of partitions to join in.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if buckets is None:
        buckets = max(default_buckets(large), (partitions or 0) // SPREAD_PARTITIONS_PER_BUCKET)
    hot = F.broadcast(top_keys(large, key, hot_keys))
    large_salted = large.join(hot, key, "left").withColumn(
        _SALT,
        F.when(F.col(_HOT), F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    ).drop(_HOT)
    if distinct or partitions is not None:
        large_salted = spread_by(large_salted, partitions, key, _SALT)
    if distinct:
        large_salted = large_salted.distinct()
    small_salted = small.join(hot, key, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop(_HOT)
    return large_salted.join(small_salted, [key, _SALT], how).drop(_SALT)

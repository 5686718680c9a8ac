"""Stream sources and replay-safe result logs shared by the streaming jobs.

Keyed results are kept as an append-only log: every micro-batch appends the
rows it changed, tagged with its epoch id. A replayed micro-batch (after a
crash between writing and committing progress) appends the same rows with the
same epoch again; readers take one row per key from its latest epoch, or distinct
rows, so a replay neither loses nor double counts anything and no file is ever deleted. The current table is a lazy view over the log,
partitioned by key like any aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics.sources.tables import table_path

EPOCH = "epoch"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of a tables folder as a file stream with the table's own schema.

    A table may be a folder of part files or a single parquet file. The file
    stream source needs a folder or a glob, so a single file is addressed by
    a glob that matches exactly that file.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if _store(spark, path).getFileStatus(_hadoop_path(spark, path)).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _store(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The completely written table ``name`` of ``folder``, or None.

    Each attempt to write it has a folder of its own, and only a finished one holds
    Spark's success marker, so what a stopped attempt left behind is never read.
    """
    pattern = _hadoop_path(spark, f"{folder}/{name}-*/_SUCCESS")
    done = sorted(str(x.getPath().getParent()) for x in _store(spark, folder).globStatus(pattern) or [])
    return spark.read.parquet(done[0]) if done else None


def publish_once(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of ``folder``, built and written first if no attempt has finished."""
    table = published_table(spark, folder, name)
    if table is None:
        build().write.parquet(f"{folder}/{name}-{uuid.uuid4().hex}")
        table = published_table(spark, folder, name)
    return table


def append_epoch(df: DataFrame, log_path: str, epoch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` tagged with ``epoch_id`` to the log at ``log_path``."""
    tagged = df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
    tagged.write.mode("append").partitionBy(*partition_by).parquet(log_path)


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The log rows as written, those of a replayed micro-batch more than once; an empty table before the first write."""
    try:
        return spark.read.parquet(log_path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], f"{schema}, {EPOCH} bigint")
        raise


def mark_complete(spark: SparkSession, folder: str, epoch_id: int) -> None:
    """Record that all rows of an epoch are in the logs of ``folder``."""
    path = f"{folder}/complete/{epoch_id}"
    _store(spark, path).create(_hadoop_path(spark, path), True).close()


def last_complete_epoch(spark: SparkSession, folder: str) -> int:
    """The last epoch whose rows are all written, and so those of all before it; -1 if there is none."""
    found = _store(spark, folder).globStatus(_hadoop_path(spark, f"{folder}/complete/[0-9]*")) or []
    return max((int(x.getPath().getName()) for x in found), default=-1)


def latest_by_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key from its latest epoch; keys may be null and group like values."""
    latest = F.max_by(F.struct(*values), F.col(EPOCH))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

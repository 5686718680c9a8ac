"""Tables published as whole versions, in any store that Spark can write to.

Every version has a folder of its own, in which its tables are written one after
another. The version counts once the last of them is complete, so readers see all
of it or none, and what a stopped writer left behind is never read. One writer at a
time may publish to a folder. Old versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, folder: str, last_table: str) -> list[str]:
    """Folders of the complete versions, oldest first; ``last_table`` is the one written last."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/version-*/{last_table}/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = {}
    for status in store.globStatus(pattern) or []:
        path = status.getPath().getParent().getParent()
        newest[path.getName().split("-")[1]] = path.toString()
    return [newest[number] for number in sorted(newest)]


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame | Callable[[str], DataFrame]]) -> str:
    """Write ``tables`` in order as the next version and return its folder.

    A table may be a function of that folder, called when all tables before it are written there.
    """
    before = versions(spark, folder, list(tables)[-1])
    number = int(before[-1].rsplit("/", 1)[-1].split("-")[1]) + 1 if before else 1
    path = f"{folder}/version-{number:09d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table = table if isinstance(table, DataFrame) else table(path)
        table.write.parquet(f"{path}/{name}")
    return path

"""Restart-safe state for micro-batch jobs, kept as plain files.

Each micro-batch writes a new version of a state table into its own folder
(``version=<batch>/attempt=<id>``); readers take the newest committed one
(the one with a ``_SUCCESS`` marker). Nothing is ever overwritten or
removed, so a batch replayed after a crash writes a fresh attempt and an
interrupted attempt is simply never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bingewise.sources.sinks import list_children, path_exists


def _version_name(batch_id: int) -> str:
    return f"version={batch_id:012d}"


def committed_version(spark: SparkSession, root: str, batch_id: int) -> str | None:
    folder = f"{root}/{_version_name(batch_id)}"
    for attempt in sorted(list_children(spark, folder)):
        if path_exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return f"{folder}/{attempt}"
    return None


def latest_committed(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest committed version, optionally only those older than ``before``."""
    versions = sorted((v for v in list_children(spark, root) if v.startswith("version=")), reverse=True)
    for version in versions:
        batch_id = int(version.split("=", 1)[1])
        if before is not None and batch_id >= before:
            continue
        found = committed_version(spark, root, batch_id)
        if found:
            return found
    return None


def write_version(df: DataFrame, root: str, batch_id: int, folders_by: str | None = None) -> str:
    path = f"{root}/{_version_name(batch_id)}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(folders_by) if folders_by else writer).parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    path = latest_committed(spark, root)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


def read_all_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all committed versions together; what an interrupted attempt left is not read."""
    ids = [int(name.split("=", 1)[1]) for name in list_children(spark, root) if name.startswith("version=")]
    paths = [path for batch_id in ids if (path := committed_version(spark, root, batch_id))]
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*empty.columns) if paths else empty


def store_new_rows(rows: DataFrame, key: str, root: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose ``key`` no other batch has brought, read back from where they are stored.

    They are worked out and written once. A batch that comes again gets the rows
    stored for it the first time, so that what is derived from them can be
    finished, and is the same.
    """
    spark = rows.sparkSession
    done = committed_version(spark, root, batch_id)
    if done is None:
        if latest_committed(spark, root):
            key_type = rows.schema[key].dataType.simpleString()
            known = read_all_committed(spark, root, f"{key} {key_type}")
            rows = rows.join(known, key, "left_anti")
        done = write_version(rows, root, batch_id)
    return spark.read.schema(rows.schema).parquet(done)

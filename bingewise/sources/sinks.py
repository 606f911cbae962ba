"""Writing tables, CSV copies and dated exports.

Every write goes to a folder no earlier run used, so nothing a previous run
or a user left behind is ever overwritten or removed. "Replacing" a table
means writing a newer version beside it; readers take the newest.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str) -> str:
    """Type-preserving copy; fails instead of touching an existing folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV copy with a header line."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_typed_and_csv(df: DataFrame, folder: str, name: str) -> tuple[str, str]:
    """The typed (parquet) and CSV copies of one table under ``folder``; the second is made from the first."""
    typed = write_parquet(df, f"{folder}/typed/{name}")
    text = write_csv(df.sparkSession.read.parquet(typed), f"{folder}/csv/{name}")
    return typed, text


def export_dated_csv(
    df: DataFrame, folder: str, prefix: str, run_date: _dt.date | None = None
) -> str | None:
    """Write ``{folder}/{prefix}_{yyyyMMdd}`` as CSV; nothing is written when empty."""
    if df.isEmpty():
        log.warning("%s: nothing to export, the list is empty", prefix)
        return None
    stamp = (run_date or _dt.date.today()).strftime("%Y%m%d")
    return write_csv(df, f"{folder.rstrip('/')}/{prefix}_{stamp}")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its own object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def latest_run(spark: SparkSession, job_root: str, marker: str = "") -> str | None:
    """The newest ``run=...`` folder under ``job_root``; run names sort by time.

    With a ``marker``, only runs that finished writing the table of that name count.
    """
    for name in reversed(list_children(spark, job_root)):
        folder = f"{job_root.rstrip('/')}/{name}"
        if name.startswith("run=") and (not marker or path_exists(spark, f"{folder}/{marker}/_SUCCESS")):
            return folder
    return None

"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from bingewise.session import new_run_dir


def table_store(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table into a new folder of this run and returns it as read from there.

    This cuts the lineage, survives lost executors, takes less room than a
    checkpoint, and tells Spark the size of the table for the joins that follow.
    """
    folder, number = new_run_dir(spark, job), count()

    def store(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        table.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    return store

"""Reading the raw exports."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bingewise.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one export with its declared schema (parquet, or CSV with header)."""
    schema = schema or RAW_SCHEMAS[name]
    if fmt == "csv":
        path = f"{data_dir.rstrip('/')}/{name}.csv"
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: list[str] | tuple[str, ...] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several exports; a table that cannot be found is logged and skipped."""
    found: dict[str, DataFrame] = {}
    for name in names or RAW_SCHEMAS:
        try:
            found[name] = read_table(spark, data_dir, name, fmt=fmt)
        except AnalysisException as err:
            log.warning("table %s not found under %s: %s", name, data_dir, err.getErrorClass())
    return found


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A parquet stream with a declared schema.

    All files that wait are one micro-batch, however many they are and in
    whatever order their rows lie; ``files_per_batch`` sets a smaller one.

    A folder is watched as a whole; a single file is read by watching its
    folder with a file-name filter, so new files dropped beside it are ignored.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, env_var: str | None = None) -> DataFrame:
    """Run SQL text over the given tables, registered as temporary views under their names.

    When ``env_var`` names a set environment variable, its text replaces
    ``sql``, so a deployment can swap the query without a code change.
    """
    text = os.environ.get(env_var, "") if env_var else ""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text or sql)


def named_tables(spark: SparkSession, sql: str) -> set[str]:
    """The tables that a SQL text reads, as its parsed plan names them; its own WITH names are left out."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    own = {name.strip().lower() for names in re.findall(r"CTE \[(.*?)\]", plan) for name in names.split(",")}
    found = {name.replace(", ", ".").lower() for name in re.findall(r"'UnresolvedRelation \[(.*?)\]", plan)}
    return found - own


def run_sql_over(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], sql: str) -> DataFrame:
    """The rows of a SQL text that may name the given tables; only those it names are built.

    A text that names any other table is an error. While the text is analysed,
    the tables are temporary views under their names.
    """
    named = named_tables(spark, sql)
    unknown = sorted(named - builders.keys())
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}; known are {', '.join(sorted(builders))}")
    try:
        return run_sql(spark, {name: builders[name]() for name in sorted(named)}, sql)
    finally:
        for name in named:
            spark.catalog.dropTempView(name)


def head_sample(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (a bounded top-k, repeatable)."""
    return df.orderBy(*order_by).limit(n)


def items_with_sessions(items: DataFrame, sessions: DataFrame, key: str = "movie_id") -> DataFrame:
    """Every item left-joined to its sessions; the session's copy of the key is kept renamed."""
    right = sessions.withColumnRenamed(key, f"session_{key}")
    return items.join(right, items[key] == right[f"session_{key}"], "left")

"""Per-column and per-table profiles: missing values, shapes, inspection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bingewise.functions.columns import is_missing

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _type_map(df: DataFrame):
    pairs = []
    for f in df.schema.fields:
        pairs += [F.lit(f.name), F.lit(f.dataType.simpleString())]
    return F.create_map(*pairs)


def _long_counts(df: DataFrame, table: str, per_column: dict, value_name: str) -> DataFrame:
    """One aggregate pass over ``df``, then one row per column."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[e.alias(c) for c, e in per_column.items()])
    positions = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i + 1))])
    long = wide.unpivot("_rows", list(per_column), "column_name", value_name)
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        positions[F.col("column_name")].cast("int").alias("position"),
        _type_map(df)[F.col("column_name")].alias("data_type"),
        F.col("_rows").cast("long").alias("row_count"),
        F.col(value_name).cast("long").alias(value_name),
    )


def missing_value_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing count, share and fill advice of every column that has gaps.

    NULL and NaN are missing. Advice: more than half missing -> drop;
    numbers -> median; dates and timestamps -> investigate; else mode.
    """
    parts = []
    for name, df in tables.items():
        per_col = {
            f.name: F.sum(is_missing(f.name, _is_float(f.dataType)).cast("long"))
            for f in df.schema.fields
        }
        parts.append(_long_counts(df, name, per_col, "missing_count"))
    long = reduce(DataFrame.unionByName, parts)
    pct = F.round(F.lit(100.0) * F.col("missing_count") / F.col("row_count"), 2)
    dtype = F.col("data_type")
    advice = (
        F.when(F.col("missing_pct") > 50, "Consider dropping")
        .when(dtype.isin("double", "float", "int", "bigint", "smallint") | dtype.startswith("decimal"), "Fill with median")
        .when(dtype.isin("date", "timestamp", "timestamp_ntz"), "Investigate")
        .otherwise("Fill with mode or Unknown")
    )
    return (
        long.where(F.col("missing_count") > 0)
        .withColumn("missing_pct", pct.cast("double"))
        .select("table_name", "column_name", "data_type", "missing_count", "missing_pct", advice.alias("advice"))
    )


def table_inspection(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: place, type, table rows and values that are neither NULL nor NaN."""
    parts = []
    for name, df in tables.items():
        per_col = {
            f.name: F.sum((~is_missing(f.name, _is_float(f.dataType))).cast("long"))
            for f in df.schema.fields
        }
        parts.append(_long_counts(df, name, per_col, "non_null"))
    if not parts:
        raise ValueError("no table to inspect")
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "position", "data_type", "row_count", "non_null"
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and NULL cells of each table, one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        nulls = [F.sum(F.col(c).isNull().cast("long")) for c in df.columns]
        total = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("null_cells")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("long"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
            )
        )
    return reduce(DataFrame.unionByName, parts)

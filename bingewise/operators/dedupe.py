"""Removing repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once; NULL equals NULL, as in SQL DISTINCT.

    One shuffle on the hash of the whole row, with a map-side partial
    aggregation, so repeats are collapsed before they cross the network.
    """
    return df.dropDuplicates()


def drop_repeats_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Where repeated keys only ever come from repeated rows, deduplicating on
    the key gives exactly the rows of a whole-row distinct, but lets Catalyst
    prune every column the rest of the plan does not read (a whole-row
    distinct must read and shuffle all of them). Each key is reduced
    map-side before the shuffle.
    """
    return df.dropDuplicates(keys)


def keep_earliest_per_key(df: DataFrame, key: str, order_col: str, tie_breakers: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    A row-number window with a group limit: Spark keeps each key's first row
    map-side (a partial group limit) before the shuffle on the key, and the
    plan reads only the columns used downstream. Rows tied on
    ``order_col`` must be copies, or be ordered by ``tie_breakers``, for the
    pick to be repeatable. Meant for near-unique keys such as session ids.
    """
    order = [F.col(order_col).asc()] + [F.col(c).asc() for c in tie_breakers or []]
    first = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")

"""Indicator (one-hot) encoding in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot_long(df: DataFrame, key: str, columns: list[str], drop_first: bool = True) -> DataFrame:
    """One row per (key, column, level) with indicator 1 when the row holds that level.

    Levels are the distinct non-NULL values of a text column, however many; the
    alphabetically first of each column is dropped (it is implied by all
    zeros). A subquery finds them once and each row is expanded where it lies.
    """
    found = F.struct(*(F.array_sort(F.collect_set(c)).alias(c) for c in columns))
    levels = df.agg(found.alias("levels")).scalar()
    cells = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col("_levels")[c].alias("levels"))
        for c in columns
    ))
    rows = df.select(key, *columns, levels.alias("_levels")).select(key, F.explode(cells).alias("cell")).select(key, "cell.*")
    kept = F.slice("levels", 2, F.size("levels")) if drop_first else F.col("levels")
    return rows.select(key, "column_name", "value", F.explode(kept).alias("level")).select(
        key, "column_name", "level", F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("indicator")
    )

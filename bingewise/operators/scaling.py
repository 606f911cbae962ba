"""Z-scores with the population standard deviation.

``pyspark.ml.feature.StandardScaler`` divides by the sample deviation and
does not centre by default; models here are fitted on population z-scores,
so the fit is one aggregate (mean and population deviation of every column,
a single pass) and the transform is plain column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATS_SCHEMA = "column_name string, mean double, sd double"


def fit_population_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (2 numbers per column reach the driver)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    exprs = []
    for c in columns:
        x = F.col(c).cast("double")
        exprs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / sd for each fitted column; a constant column (sd 0) becomes 0."""
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            x = F.col(c).cast("double")
            out.append((F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def stats_frame(spark: SparkSession, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """The fitted statistics as a small table, for storing beside a model."""
    return spark.createDataFrame([(c, float(m), float(s)) for c, (m, s) in stats.items()], STATS_SCHEMA)


def stats_from_frame(frame: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["mean"], r["sd"]) for r in frame.collect()}

"""Churn labels.

Two readings of the decline ratio exist side by side on purpose: reports
call a user 'Churn' only when the ratio is known and below the cut, while
models read a missing ratio as 0 and so as churn risk. ``inactive`` is the
demo models' label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHURN_CUT = 0.2


def report_churn(ratio: str = "watch_decline_ratio", cut: float = CHURN_CUT) -> Column:
    """True when the ratio is known and below ``cut``; NULL ratio is not churn."""
    return F.coalesce(F.col(ratio) < cut, F.lit(False))


def churn_label(ratio: str = "watch_decline_ratio", cut: float = CHURN_CUT) -> Column:
    return F.when(report_churn(ratio, cut), "Churn").otherwise("Not Churn")


def churn_risk(ratio: str = "watch_decline_ratio", cut: float = CHURN_CUT) -> Column:
    """1 when the ratio is missing or below ``cut`` (missing reads as 0)."""
    return (F.coalesce(F.col(ratio), F.lit(0.0)) < cut).cast("int")


def churn_labels(features: DataFrame) -> DataFrame:
    return features.select(
        "user_id",
        churn_label().alias("churn_label"),
        report_churn().cast("int").alias("churn_flag"),
        churn_risk().alias("churn_risk"),
        (~F.col("is_active")).cast("int").alias("inactive"),
    )


def label_distribution(labels: DataFrame, label_names=("churn_risk", "inactive")) -> DataFrame:
    """Class counts and shares per label; a NULL class is its own row."""
    parts = []
    for name in label_names:
        counts = labels.groupBy(F.col(name).cast("int").alias("class_value")).agg(
            F.count(F.lit(1)).alias("users")
        )
        parts.append(counts.select(F.lit(name).alias("label_name"), "class_value", "users"))
    counts = reduce(DataFrame.unionByName, parts)
    # Every user lands in exactly one class of each label, so the class counts
    # of a label add up to all users; the window runs over a handful of rows.
    total = F.sum("users").over(Window.partitionBy("label_name"))
    return counts.select("label_name", "class_value", "users", (F.col("users") / total).alias("share"))

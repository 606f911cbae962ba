"""A model matrix without invented numbers: features with gaps are left out, not filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.operators.encoding import one_hot_long
from bingewise.plans.features import CHURN_FEATURE_COLUMNS
from bingewise.plans.modelling import KEY, NOT_MODEL_INPUTS, TEXT_FEATURES

NUMBERS = [c for c in CHURN_FEATURE_COLUMNS if c not in NOT_MODEL_INPUTS + TEXT_FEATURES]


def gap_free_matrix(features: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """``(user_id, feature, value)``, and the dropped features with their number of missing values.

    A numeric feature that one user lacks is dropped for all. Infinite values
    become 0. Categories become indicators; the first level of each is left out.
    """
    missing = features.agg(*(F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in NUMBERS)).first().asDict()
    dropped = {c: n for c, n in missing.items() if n}
    numbers = [F.col(c).cast("double") for c in NUMBERS if c not in dropped]
    indicators = one_hot_long(features, KEY, TEXT_FEATURES).select(
        KEY, F.concat_ws("_", "column_name", "level").alias("feature"), F.col("indicator").cast("double").alias("value")
    )
    if not numbers:
        return indicators, dropped
    cells = F.array(*(
        F.struct(F.lit(c).alias("feature"), F.when(F.abs(x) == float("inf"), 0.0).otherwise(x).alias("value"))
        for c, x in zip((c for c in NUMBERS if c not in dropped), numbers, strict=True)
    ))
    return features.select(KEY, F.inline(cells)).unionByName(indicators), dropped

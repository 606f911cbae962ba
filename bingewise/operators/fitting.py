"""Fitting Spark ML estimators so the fitted model can be used anywhere.

A fitted Spark ML model keeps its training summary, and the summary keeps a
reference to the session. Once the session has run an ``Observation`` (the
cleaning jobs count rows that way), that reference no longer serializes, and
every later transform of the model fails with "Task not serializable". The
summary is not needed after fitting (metrics are computed from the scored
test rows), so it is dropped on the JVM side right after the fit.
"""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame


def fit_model(estimator, data: DataFrame):
    """``estimator.fit(data)`` without the training summary on the fitted model, or on any stage of a pipeline."""
    model = estimator.fit(data)
    for stage in getattr(model, "stages", [model]):
        _drop_summary(stage, data)
    return model


def _drop_summary(model, data: DataFrame) -> None:
    java_model = getattr(model, "_java_obj", None)
    if java_model is None:
        return
    try:
        if java_model.hasSummary():
            java_model.setSummary(data.sparkSession.sparkContext._jvm.scala.Option.apply(None))
    except Py4JError:
        pass  # models without a training summary (boosted trees) keep nothing to drop


def spread_rows(rows: DataFrame, rows_per_part: int = 5000) -> DataFrame:
    """Store the input of a fit and lay it out over all cores.

    Prepared rows are few bytes but much work: laid out by size, they would keep
    one or two cores busy. Trees send their counts once per part, so there are no
    more parts than cores; small inputs stay as they are.
    """
    stored = rows.checkpoint(eager=True)
    parts = min(rows.sparkSession.sparkContext.defaultParallelism, stored.count() // rows_per_part)
    return stored.repartition(parts) if parts > stored.rdd.getNumPartitions() else stored

"""Row counts at named points of a plan, gathered while the plan runs.

Each point is a Spark ``Observation``: the counts ride along with the job
that writes or collects the result, so reporting costs no extra pass over
the data.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class RowCounter:
    def __init__(self, table: str):
        self.table = table
        self._points: dict[str, Observation] = {}

    def mark(self, df: DataFrame, point: str, **extra: Column) -> DataFrame:
        obs = Observation(f"{self.table}.{point}.{uuid.uuid4().hex[:8]}")
        self._points[point] = obs
        metrics = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in extra.items()]
        return df.observe(obs, *metrics)

    def results(self) -> dict[str, dict]:
        """Counts per point; call only after an action ran the marked plan."""
        return {point: dict(obs.get) for point, obs in self._points.items()}

    def log_summary(self) -> dict[str, dict]:
        res = self.results()
        log.info("%s: %s", self.table, res)
        return res

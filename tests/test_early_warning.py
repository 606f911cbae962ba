"""Judging warnings by hindsight, and model input without filled gaps."""

import datetime as dt

import pytest
from bingewise.plans.features import CHURN_FEATURE_COLUMNS
from bingewise.plans.model_matrix import gap_free_matrix

MARCH, APRIL, MAY = dt.date(2025, 3, 31), dt.date(2025, 4, 30), dt.date(2025, 5, 31)


def test_a_gap_drops_the_feature_for_all_users(spark):
    texts = {"gender", "primary_device", "subscription_plan"}
    rows = []
    for user, age, ratio, gender in (("a", 30.0, 1.0, "Male"), ("b", None, float("inf"), "Female"), ("c", float("nan"), 2.0, "Male")):
        values = {c: "x" if c in texts else 1.0 for c in CHURN_FEATURE_COLUMNS}
        rows.append(tuple((values | {"user_id": user, "age": age, "engagement_ratio_7v30": ratio, "gender": gender}).values()))
    schema = ", ".join(f"{c} {'string' if c in texts | {'user_id'} else 'double'}" for c in CHURN_FEATURE_COLUMNS)
    matrix, dropped = gap_free_matrix(spark.createDataFrame(rows, schema))
    assert dropped == {"age": 2}
    found = {(r["user_id"], r["feature"]): r["value"] for r in matrix.collect()}
    assert {feature for _, feature in found} == {
        c for c in CHURN_FEATURE_COLUMNS
        if c not in texts | {"user_id", "age", "is_active", "watch_decline_ratio", "watch_last_7d", "total_watch_minutes"}
    } | {"gender_Male"}
    assert [found[u, "engagement_ratio_7v30"] for u in "abc"] == [1.0, 0.0, 2.0]
    assert [found[u, "gender_Male"] for u in "abc"] == [1.0, 0.0, 1.0]

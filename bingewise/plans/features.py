"""Per-user features.

The viewing log is aggregated once per user with conditional aggregates
(recency, 7/30-day minutes and lifetime figures in a single pass); each
other log is aggregated once per user as well, and only then are the
one-row-per-user results joined to the accounts. Every side of those joins
is already hash-partitioned on ``user_id`` by its aggregate, so the joins add
no shuffle of their own, and a heavy user is reduced map-side before any
data crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.functions.columns import ratio, snapshot_date

CHURN_FEATURE_COLUMNS = [
    "user_id", "age", "gender", "primary_device", "is_active", "days_since_last_watch",
    "watch_last_7d", "watch_last_30d", "engagement_ratio_7v30", "total_sessions",
    "total_watch_minutes", "avg_completion_rate", "watch_decline_ratio", "rec_click_rate",
    "avg_rec_score_seen", "total_searches", "avg_search_time", "avg_search_click_rate",
    "avg_rating_given", "avg_sentiment_score", "tenure_days", "monthly_spend", "subscription_plan",
]


def watch_features(watch: DataFrame, snapshot: str, minutes="watch_duration_minutes") -> DataFrame:
    """Recency, 7/30-day minutes and lifetime figures per user, one pass.

    Only sessions dated on or before the snapshot count. The windows include
    their lower bound, so "7 days" spans 8 calendar days and "30" spans 31.
    """
    s = snapshot_date(snapshot)
    d = F.col("watch_date")
    dated = watch.where(d <= s)
    return dated.groupBy("user_id").agg(
        F.datediff(s, F.max(d)).alias("days_since_last_watch"),
        F.sum(F.when(d >= F.date_sub(s, 7), F.col(minutes))).alias("watch_last_7d"),
        F.sum(F.when(d >= F.date_sub(s, 30), F.col(minutes))).alias("watch_last_30d"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(minutes).alias("total_watch_minutes"),
        F.avg("progress_percentage").alias("avg_completion_rate"),
    )


def rec_features(recs: DataFrame, snapshot: str) -> DataFrame:
    dated = recs.where(F.col("recommendation_date") <= snapshot_date(snapshot))
    return dated.groupBy("user_id").agg(
        F.avg(F.col("was_clicked").cast("int")).alias("rec_click_rate"),
        F.avg("recommendation_score").alias("avg_rec_score_seen"),
    )


def search_features(search: DataFrame, snapshot: str) -> DataFrame:
    dated = search.where(F.col("search_date") <= snapshot_date(snapshot))
    return dated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_searches"),
        F.avg("search_duration_seconds").alias("avg_search_time"),
        F.avg("clicked").alias("avg_search_click_rate"),
    )


def review_features(reviews: DataFrame, snapshot: str) -> DataFrame:
    dated = reviews.where(F.col("review_date") <= snapshot_date(snapshot))
    return dated.groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating_given"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
    )


def build_churn_features(
    users: DataFrame,
    watch: DataFrame,
    recs: DataFrame,
    search: DataFrame,
    reviews: DataFrame,
    snapshot: str = "2025-12-31",
) -> DataFrame:
    """One row per account with the 23 churn features as of ``snapshot``.

    Users without rows in a log get NULL for that log's figures, counts
    included; a ratio with a zero or NULL denominator is NULL.
    """
    s = snapshot_date(snapshot)
    base = users.select(
        "user_id", "age", "gender", "primary_device", "is_active", "monthly_spend",
        "subscription_plan", F.datediff(s, F.col("subscription_start_date")).alias("tenure_days"),
    )
    wide = (
        base.join(watch_features(watch, snapshot), "user_id", "left")
        .join(rec_features(recs, snapshot), "user_id", "left")
        .join(search_features(search, snapshot), "user_id", "left")
        .join(review_features(reviews, snapshot), "user_id", "left")
    )
    wide = wide.withColumns({
        "engagement_ratio_7v30": ratio("watch_last_7d", "watch_last_30d"),
        "watch_decline_ratio": ratio("watch_last_7d", F.col("total_watch_minutes") / 4.0 + 1e-9),
    })
    return wide.select(*CHURN_FEATURE_COLUMNS)


def latest_watch_date(watch: DataFrame) -> DataFrame:
    """The latest non-NULL watch date (NULL when nothing is dated)."""
    return watch.agg(F.max("watch_date").alias("snapshot_date"))

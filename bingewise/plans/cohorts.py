"""Watching in relation to the day of sign-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bingewise.functions.columns import ratio, snapshot_date

PERIOD_DAYS = 30


def watch_days_since_signup(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Each session with the days since its user signed up, and the user's longest such time.

    The longest time comes from a sum per user that is joined back, so that a
    very active user is reduced before anything is shuffled.
    """
    starts = users.select("user_id", "subscription_start_date")
    last = sessions.groupBy("user_id").agg(F.max("watch_date").alias("last_watch"))
    starts = starts.join(last, "user_id", "left")
    joined = sessions.select("session_id", "user_id", "watch_date").join(starts, "user_id", "left")
    return joined.select(
        "session_id", "user_id", "watch_date",
        F.datediff("watch_date", "subscription_start_date").alias("days_since_signup"),
        F.datediff("last_watch", "subscription_start_date").alias("max_tenure_at_watch"),
    )


def cohort_retention(sessions: DataFrame, users: DataFrame, snapshot: str) -> DataFrame:
    """Share of each month's new subscribers who watch, by 30-day periods since sign-up.

    A user is eligible for a period that had begun by the snapshot. The number
    of periods begun is known per user, so a running sum from the longest to the
    shortest gives the eligible users of every period.
    """
    at = snapshot_date(snapshot)
    started = users.where(F.col("subscription_start_date").isNotNull()).select(
        "user_id", "subscription_start_date", F.trunc("subscription_start_date", "month").alias("cohort_month"),
        F.floor(F.datediff(at, "subscription_start_date") / PERIOD_DAYS).cast("int").alias("last_index"),
    )
    days = sessions.where(F.col("watch_date") <= at).select("user_id", "watch_date").distinct()
    watched = days.join(started, "user_id").where(F.col("watch_date") >= F.col("subscription_start_date"))
    index = F.floor(F.datediff("watch_date", "subscription_start_date") / PERIOD_DAYS).cast("int")
    active = watched.select("cohort_month", index.alias("month_index"), "user_id").distinct().groupBy(
        "cohort_month", "month_index"
    ).agg(F.count("*").alias("active_users"))

    # One row per cohort and period, active or not, so that the running sum misses no user.
    ends = started.where("last_index >= 0").groupBy("cohort_month", F.col("last_index").alias("month_index")).agg(
        F.count("*").alias("ending")
    )
    longest_first = Window.partitionBy("cohort_month").orderBy(F.desc("month_index"))
    periods = active.join(ends, ["cohort_month", "month_index"], "full").withColumn(
        "eligible_users", F.sum("ending").over(longest_first)
    )
    return periods.where(F.col("active_users").isNotNull()).select(
        "cohort_month", "month_index", "eligible_users", "active_users",
        ratio("active_users", "eligible_users").alias("retention"),
    )

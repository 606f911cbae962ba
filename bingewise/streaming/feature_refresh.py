"""Keeping the churn feature table current as event rows arrive.

Rebuilding the features re-aggregates every event ever logged. Instead,
each micro-batch of each log is folded into two small states:

* per user and day: counts, sums of the known values and counts of the
  missing ones, so that features of any snapshot can be read from it;
* per median-filled column: a histogram (value, rows) of the deduplicated
  rows, from which the exact median is read at any time.

A missing value is filled with the column median in the batch build, so
its contribution to a sum is ``missing_count * median`` and to a mean that
over the row count: the feature table is re-materialised from the two
states with the current medians, one row per account, without touching a
single raw event. Events whose title is not in the catalogue are summed apart
under that title and count as soon as it arrives; those of unknown accounts
wait in the same way. Rows already seen (by id; the first delivery of a
session) are dropped, so folding a batch twice changes nothing, and every
state is versioned per batch so a replay after a crash is safe.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bingewise.functions.columns import iso_date, ratio, snapshot_date
from bingewise.operators.dedupe import drop_exact_repeats, keep_earliest_per_key
from bingewise.operators.fill import nan_as_null
from bingewise.operators.quantiles import quantiles_from_counts
from bingewise.plans.features import CHURN_FEATURE_COLUMNS
from bingewise.sources.schemas import RAW_SCHEMAS
from bingewise.sources.tables import read_stream, table_path
from bingewise.streaming.state import committed_version, latest_committed, read_all_committed, store_new_rows, write_version

LOG_KEYS = {
    "watch_sessions": "session_id",
    "rec_events": "recommendation_id",
    "search_events": "search_id",
    "title_reviews": "review_id",
}
MEDIAN_COLUMNS = {
    "watch_sessions": ["watch_duration_minutes", "progress_percentage"],
    "rec_events": ["recommendation_score"],
    "search_events": ["search_duration_seconds"],
    "title_reviews": ["sentiment_score"],
}
DATE_COLUMNS = {
    "watch_sessions": "watch_date",
    "rec_events": "recommendation_date",
    "search_events": "search_date",
    "title_reviews": "review_date",
}
# What else the sums read of each row.
OTHER_COLUMNS = {
    "watch_sessions": ["user_id", "movie_id"],
    "rec_events": ["user_id", "movie_id", "was_clicked"],
    "search_events": ["user_id", "clicked_result_position"],
    "title_reviews": ["user_id", "movie_id", "rating"],
}


def _known(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _missing(c: str) -> F.Column:
    return F.col(c).isNull().cast("long")


# What is summed per user and day, by log.
DAILY_SUMS: dict[str, dict[str, Callable[[], F.Column]]] = {
    "watch_sessions": {
        "min_known": lambda: _known("watch_duration_minutes"), "min_missing": lambda: _missing("watch_duration_minutes"),
        "prog_known": lambda: _known("progress_percentage"), "prog_missing": lambda: _missing("progress_percentage"),
    },
    "rec_events": {
        "clicked": lambda: F.col("was_clicked").cast("long"),
        "score_known": lambda: _known("recommendation_score"), "score_missing": lambda: _missing("recommendation_score"),
    },
    "search_events": {
        "clicked": lambda: F.col("clicked_result_position").isNotNull().cast("long"),
        "sec_known": lambda: _known("search_duration_seconds"), "sec_missing": lambda: _missing("search_duration_seconds"),
    },
    "title_reviews": {
        "rating_sum": lambda: F.col("rating"),
        "sent_known": lambda: _known("sentiment_score"), "sent_missing": lambda: _missing("sentiment_score"),
    },
}


class ChurnFeatureRefresh:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        users: DataFrame,
        movie_ids: DataFrame,
        snapshot: str = "2025-12-31",
    ):
        """``users`` are the cleaned accounts, ``movie_ids`` the known titles; both may grow from run to run."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.users = users
        self.movie_ids = movie_ids.distinct()
        self.snapshot = snapshot

    def _dir(self, log: str, part: str) -> str:
        return f"{self.root}/{log}/{part}"

    # ---------------------------------------------------------- per batch
    def new_rows(self, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch without rows already seen, stored with the columns that the states are built from."""
        key = LOG_KEYS[log]
        columns = [key, DATE_COLUMNS[log], *OTHER_COLUMNS[log], *MEDIAN_COLUMNS[log]]
        rows = nan_as_null(batch)
        if log == "watch_sessions":
            rows = keep_earliest_per_key(rows, key, "logged_at").select(*columns)
        else:
            rows = drop_exact_repeats(rows.select(*columns))
        return store_new_rows(rows, key, self._dir(log, "rows"), batch_id)

    def histogram_delta(self, log: str, rows: DataFrame) -> DataFrame:
        parts = [
            rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("c"))
            .select(F.lit(c).alias("column_name"), "v", "c")
            for c in MEDIAN_COLUMNS[log]
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def daily_delta(self, log: str, rows: DataFrame) -> DataFrame:
        """Sums per user and day; ``unknown_title`` is null but for events of titles not in the catalogue."""
        rows = rows.withColumn("day", iso_date(DATE_COLUMNS[log])).where(F.col("day").isNotNull())
        title = F.lit(None).cast("string")
        if log != "search_events":
            rows = rows.join(self.movie_ids.withColumn("_known", F.lit(True)), "movie_id", "left")
            title = F.when(F.col("_known").isNull(), F.coalesce("movie_id", F.lit("")))
        sums = [F.sum(value()).alias(name) for name, value in DAILY_SUMS[log].items()]
        return rows.groupBy("user_id", "day", title.alias("unknown_title")).agg(F.count(F.lit(1)).alias("n"), *sums)

    @staticmethod
    def merge_histogram(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
        both = delta if previous is None else previous.unionByName(delta)
        return both.groupBy("column_name", "v").agg(F.sum("c").alias("c"))

    def process_batch(self, log: str, batch: DataFrame, batch_id: int) -> None:
        rows = self.new_rows(log, batch, batch_id)
        histogram, daily = self._dir(log, "histogram"), self._dir(log, "daily")
        if committed_version(self.spark, histogram, batch_id) is None:
            path = latest_committed(self.spark, histogram, before=batch_id)
            previous = self.spark.read.parquet(path) if path else None
            write_version(self.merge_histogram(previous, self.histogram_delta(log, rows)), histogram, batch_id)
        if committed_version(self.spark, daily, batch_id) is None:
            write_version(self.daily_delta(log, rows), daily, batch_id)

    def run(self, data_dir: str, files_per_batch: int | None = None) -> None:
        """Fold everything available in the four logs, then stop; rerun to resume."""
        for log in LOG_KEYS:
            stream = read_stream(self.spark, table_path(data_dir, log), RAW_SCHEMAS[log], files_per_batch)
            query = (
                stream.writeStream.foreachBatch(lambda df, bid, log=log: self.process_batch(log, df, bid))
                .option("checkpointLocation", self._dir(log, "_checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

    # ------------------------------------------------------- materialize
    def _state(self, log: str) -> DataFrame:
        """Sums per user up to the snapshot; for sessions also over its last 7 and 30 days."""
        s = snapshot_date(self.snapshot)
        names = ["n", *DAILY_SUMS[log]]
        types = ", ".join(f"{name} {'double' if name.endswith(('_known', '_sum')) else 'bigint'}" for name in names)
        days = read_all_committed(self.spark, self._dir(log, "daily"), f"user_id string, day date, unknown_title string, {types}")
        arrived = self.movie_ids.select(F.col("movie_id").alias("unknown_title"))
        waiting = days.where(F.col("unknown_title").isNotNull()).join(arrived, "unknown_title", "left_semi")
        days = days.where(F.col("unknown_title").isNull()).unionByName(waiting).where(F.col("day") <= s)
        sums = [F.sum(name).alias(name) for name in names]
        if log == "watch_sessions":
            sums.append(F.max("day").alias("last_date"))
            for length in (7, 30):
                recent = F.col("day") >= F.date_sub(s, length)
                for short, name in (("n", "n"), ("min", "min_known"), ("min", "min_missing")):
                    sums.append(F.sum(F.when(recent, F.col(name)).otherwise(0)).alias(name.replace(short, f"{short}{length}", 1)))
        return days.groupBy("user_id").agg(*sums)

    def medians(self) -> dict[str, float]:
        out = {}
        for log, cols in MEDIAN_COLUMNS.items():
            path = latest_committed(self.spark, self._dir(log, "histogram"))
            for c in cols:
                if path is None:
                    out[c] = None
                    continue
                hist = self.spark.read.parquet(path).where(F.col("column_name") == c).select("v", "c")
                out[c] = quantiles_from_counts(hist, [0.5])[0]
        return out

    def features(self) -> DataFrame:
        """The feature table from the current states, as the batch build would give it."""
        med = {c: (m if m is not None else 0.0) for c, m in self.medians().items()}
        s = snapshot_date(self.snapshot)
        base = self.users.select(
            "user_id", "age", "gender", "primary_device", "is_active", "monthly_spend", "subscription_plan",
            F.datediff(s, F.col("subscription_start_date")).alias("tenure_days"),
        )

        def filled(known: str, missing: str, column: str) -> F.Column:
            return F.col(known) + F.col(missing) * F.lit(med[column])

        m = "watch_duration_minutes"
        watched = self._state("watch_sessions").select(
            "user_id",
            F.datediff(s, F.col("last_date")).alias("days_since_last_watch"),
            F.when(F.col("n7") > 0, filled("min7_known", "min7_missing", m)).alias("watch_last_7d"),
            F.when(F.col("n30") > 0, filled("min30_known", "min30_missing", m)).alias("watch_last_30d"),
            F.col("n").alias("total_sessions"),
            filled("min_known", "min_missing", m).alias("total_watch_minutes"),
            (filled("prog_known", "prog_missing", "progress_percentage") / F.col("n")).alias("avg_completion_rate"),
        )
        recommended = self._state("rec_events").select(
            "user_id", (F.col("clicked") / F.col("n")).alias("rec_click_rate"),
            (filled("score_known", "score_missing", "recommendation_score") / F.col("n")).alias("avg_rec_score_seen"),
        )
        searched = self._state("search_events").select(
            "user_id", F.col("n").alias("total_searches"),
            (filled("sec_known", "sec_missing", "search_duration_seconds") / F.col("n")).alias("avg_search_time"),
            (F.col("clicked") / F.col("n")).alias("avg_search_click_rate"),
        )
        reviewed = self._state("title_reviews").select(
            "user_id", (F.col("rating_sum") / F.col("n")).alias("avg_rating_given"),
            (filled("sent_known", "sent_missing", "sentiment_score") / F.col("n")).alias("avg_sentiment_score"),
        )
        for part in (watched, recommended, searched, reviewed):
            base = base.join(part, "user_id", "left")
        base = base.withColumns({
            "engagement_ratio_7v30": ratio("watch_last_7d", "watch_last_30d"),
            "watch_decline_ratio": ratio("watch_last_7d", F.col("total_watch_minutes") / 4.0 + 1e-9),
        })
        return base.select(*CHURN_FEATURE_COLUMNS)

    def materialize(self) -> str:
        """Write the current table as a new committed version and return its path.

        Versions are numbered by the time of writing, so the newest is the latest.
        """
        return write_version(self.features(), f"{self.root}/churn_features", time.time_ns() // 1_000_000)

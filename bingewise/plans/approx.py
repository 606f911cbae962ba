"""Approximate answers for very large logs: sketches that merge map-side, so
only small per-group summaries cross the network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.operators.fill import nan_as_null
from bingewise.plans.cleaning import drop_repeats

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
HLL_LG_K = 14  # about 0.8% relative standard error; small counts are kept exactly


def approx_title_unique_viewers(watch: DataFrame) -> DataFrame:
    """Exact distinct sessions and HyperLogLog-estimated distinct viewers per title.

    The sketch keeps exact coupons while a title has few viewers and
    switches to an estimate with about 0.8% error beyond that.
    """
    return watch.groupBy("movie_id").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("approx_viewers"),
    )


MEDIAN_FILL_COLUMNS = [
    ("titles", "duration_minutes"),
    ("watch_sessions", "watch_duration_minutes"),
    ("watch_sessions", "progress_percentage"),
    ("rec_events", "recommendation_score"),
    ("search_events", "search_duration_seconds"),
    ("title_reviews", "sentiment_score"),
]


def approx_median_fills(tables: dict[str, DataFrame]) -> DataFrame:
    """Approximate median (rank error at most 1/10,000 of the rows) and exact non-NULL count."""
    parts = []
    for table in dict.fromkeys(t for t, _ in MEDIAN_FILL_COLUMNS):
        cols = [c for t, c in MEDIAN_FILL_COLUMNS if t == table]
        deduped = drop_repeats(nan_as_null(tables[table]), table)
        aggs = []
        for c in cols:
            aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).alias(f"m_{c}")]
        row = deduped.agg(*aggs)
        for c in cols:
            parts.append(row.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"n_{c}").cast("long").alias("non_null"), F.col(f"m_{c}").cast("double").alias("approx_median"),
            ))
    return reduce(DataFrame.unionByName, parts)


def approx_genre_watch_quantiles(watch: DataFrame, titles: DataFrame) -> DataFrame:
    genres = titles.select("movie_id", "genre_primary")
    q = F.percentile_approx("watch_duration_minutes", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = watch.join(genres, "movie_id").groupBy("genre_primary").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")
    )
    return agg.select(
        "genre_primary", "sessions",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_top_search_queries(search: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent query texts.

    Counts are combined map-side, so the shuffle carries one row per
    distinct query per partition, and the top n are taken with a bounded
    top-k. The counts are exact, which is within any error allowance.
    """
    counts = search.groupBy("search_query").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("search_query").asc()).limit(n)

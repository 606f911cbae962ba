"""Content investment report: which titles and genres pay off.

Session facts join each cleaned session to its title and its viewer's
features; title facts aggregate the sessions per title *before* joining the
catalogue, so the hit title's sessions are reduced map-side instead of being
shuffled into one partition. Distinct viewers per title are counted on a
(title, user) shuffle key, which spreads a hit title across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bingewise.functions.columns import origin_label, rating_bucket
from bingewise.operators.ranking import top_k_per_group

SESSION_FACT_COLUMNS = [
    "session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes",
    "progress_percentage", "title", "imdb_rating", "genre_primary", "content_type", "is_original",
    "is_series", "release_year", "is_active", "watch_decline_ratio", "engagement_ratio_7v30",
    "watch_last_7d", "watch_last_30d", "monthly_spend", "tenure_days", "subscription_plan",
    "lifetime_completion",
]

TITLE_FACT_COLUMNS = [
    "movie_id", "title", "imdb_rating", "genre_primary", "content_type", "is_original", "is_series",
    "total_sessions", "total_watch_minutes", "avg_watch_duration", "avg_completion", "unique_viewers",
]

WELL_RATED = 7.0


def content_sessions(watch: DataFrame, titles: DataFrame, features: DataFrame) -> DataFrame:
    """Each session with its title's attributes and its viewer's churn features."""
    rated = titles.where(F.col("imdb_rating").isNotNull()).select(
        "movie_id", "title", "imdb_rating", "genre_primary", "content_type", "is_original",
        "is_series", "release_year",
    )
    viewers = features.select(
        "user_id", "is_active", "watch_decline_ratio", "engagement_ratio_7v30", "watch_last_7d",
        "watch_last_30d", "monthly_spend", "tenure_days", "subscription_plan",
        F.col("avg_completion_rate").alias("lifetime_completion"),
    )
    sessions = watch.select(
        "session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes", "progress_percentage"
    )
    return sessions.join(rated, "movie_id").join(viewers, "user_id").select(*SESSION_FACT_COLUMNS)


def content_titles(watch: DataFrame, titles: DataFrame) -> DataFrame:
    """Sessions, minutes, completion and distinct viewers per watched, rated title.

    Sessions of titles that ``titles`` lacks may be among those given. They are
    first summed per viewer and title, then per title.
    """
    minutes, progress = F.col("watch_duration_minutes"), F.col("progress_percentage")
    per_viewer = watch.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(minutes).alias("minutes"), F.count(minutes).alias("n_minutes"),
        F.sum(progress).alias("progress"), F.count(progress).alias("n_progress"),
    )
    per_title = per_viewer.groupBy("movie_id").agg(
        F.sum("sessions").alias("total_sessions"),
        F.sum("minutes").alias("total_watch_minutes"),
        F.try_divide(F.sum("minutes"), F.sum("n_minutes")).alias("avg_watch_duration"),
        F.try_divide(F.sum("progress"), F.sum("n_progress")).alias("avg_completion"),
        F.count("user_id").alias("unique_viewers"),
    )
    rated = titles.where(F.col("imdb_rating").isNotNull()).select(
        "movie_id", "title", "imdb_rating", "genre_primary", "content_type", "is_original", "is_series"
    )
    return per_title.join(rated, "movie_id").select(*TITLE_FACT_COLUMNS)


def with_origin(df: DataFrame) -> DataFrame:
    return df.withColumn("origin", origin_label("is_original"))


def with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("rating_bucket", rating_bucket("imdb_rating"))


def filter_options(sessions: DataFrame) -> DataFrame:
    """Sorted distinct genres and plans offered by the report's filters."""
    genres = sessions.select(F.lit("genre").alias("option_type"), F.col("genre_primary").alias("value"))
    plans = sessions.select(F.lit("plan").alias("option_type"), F.col("subscription_plan").alias("value"))
    options = genres.unionByName(plans).where(F.col("value").isNotNull()).distinct()
    # A handful of distinct values per option type: the window sees tiny partitions.
    order = Window.partitionBy("option_type").orderBy("value")
    return options.select("option_type", "value", F.row_number().over(order).alias("position"))


def filter_sessions(
    sessions: DataFrame,
    genres: list[str] | None = None,
    plans: list[str] | None = None,
    origin: str = "All",
) -> DataFrame:
    """Sessions narrowed by genre, plan and origin ('Original', 'Licensed' or 'All')."""
    out = with_origin(sessions)
    if genres is not None:
        out = out.where(F.col("genre_primary").isin(list(genres)))
    if plans is not None:
        out = out.where(F.col("subscription_plan").isin(list(plans)))
    if origin != "All":
        out = out.where(F.col("origin") == origin)
    return out


def filtered_session_list(sessions: DataFrame, genres, plans, origin: str) -> DataFrame:
    return filter_sessions(sessions, genres, plans, origin).select(
        "session_id", "user_id", "movie_id", "genre_primary", "subscription_plan", "origin"
    )


def content_kpis(title_facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Title counts and mean ratings by origin, plus the session-weighted active share."""
    original = F.coalesce(F.col("is_original"), F.lit(False))
    titles = title_facts.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.count(F.when(original, 1)).alias("original_titles"),
        F.count(F.when(~original, 1)).alias("licensed_titles"),
        F.avg(F.when(original, F.col("imdb_rating"))).alias("avg_rating_original"),
        F.avg(F.when(~original, F.col("imdb_rating"))).alias("avg_rating_licensed"),
    )
    # The session-weighted share is one number: aggregate it on the executors
    # and carry it into the one-row title summary as a literal.
    active_pct = sessions.agg(F.avg(F.col("is_active").cast("double")) * 100.0).first()[0]
    return titles.select(
        F.col("total_titles").cast("long"), F.col("original_titles").cast("long"),
        F.col("licensed_titles").cast("long"), "avg_rating_original", "avg_rating_licensed",
        F.lit(active_pct).cast("double").alias("active_pct"),
    )


def quality_by_origin(sessions: DataFrame) -> DataFrame:
    return with_bucket(with_origin(sessions)).groupBy("origin", "rating_bucket").agg(
        F.avg("progress_percentage").alias("avg_completion"),
        F.avg("watch_duration_minutes").alias("avg_minutes"),
        F.count(F.lit(1)).alias("sessions"),
    )


def quality_pivot(sessions: DataFrame) -> DataFrame:
    """Mean completion, rating bucket by origin, one decimal."""
    pivot = (
        with_bucket(with_origin(sessions))
        .where(F.col("rating_bucket").isNotNull())
        .groupBy("rating_bucket")
        .pivot("origin", ["Original", "Licensed"])
        .agg(F.avg("progress_percentage"))
    )
    return pivot.select(
        "rating_bucket",
        F.round("Original", 1).alias("original_completion"),
        F.round("Licensed", 1).alias("licensed_completion"),
    )


def subscriber_health(sessions: DataFrame, min_rating: float = WELL_RATED) -> DataFrame:
    """Viewers of well-rated content by origin; means are per session."""
    good = with_origin(sessions.where(F.col("imdb_rating") >= min_rating))
    agg = good.groupBy("origin").agg(
        F.countDistinct("user_id").alias("unique_users"),
        F.avg(F.col("is_active").cast("double")).alias("active_rate"),
        F.avg("monthly_spend").alias("avg_monthly_spend"),
        F.avg("tenure_days").alias("avg_tenure_days"),
        F.avg("watch_decline_ratio").alias("avg_decline_ratio"),
        F.avg("engagement_ratio_7v30").alias("avg_engagement_ratio"),
        F.avg("watch_last_30d").alias("avg_watch_last_30d"),
    )
    means = [c for c in agg.columns if c not in ("origin", "unique_users")]
    return agg.select("origin", "unique_users", *[F.round(c, 3).alias(c) for c in means])


def active_by_bucket(sessions: DataFrame, min_rating: float = WELL_RATED) -> DataFrame:
    good = with_bucket(with_origin(sessions.where(F.col("imdb_rating") >= min_rating)))
    return good.groupBy("origin", "rating_bucket").agg(
        (F.avg(F.col("is_active").cast("double")) * 100.0).alias("active_pct"),
        F.count(F.lit(1)).alias("sessions"),
    )


def box_stats(title_facts: DataFrame, value: str = "total_sessions") -> DataFrame:
    """Five-number summary of sessions per title by origin, with 1.5 IQR whiskers.

    The exact percentile keeps one counter per distinct value; distinct
    session counts of m titles summing to N sessions number at most
    sqrt(2N), so the buffer stays small even for a huge catalogue.
    """
    x = F.col(value).cast("double")
    data = with_origin(title_facts).select("origin", x.alias("x"))
    quart = data.groupBy("origin").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).select(
        "origin", "titles",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col("x") >= low_fence) & (F.col("x") <= high_fence)
    # ``quart`` has one row per origin: the join is a broadcast of two rows.
    fences = data.join(F.broadcast(quart), "origin").groupBy("origin").agg(
        F.min(F.when(F.col("x") >= low_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= high_fence, F.col("x"))).alias("whisker_high"),
        F.count(F.when(~inside, 1)).alias("outliers"),
    )
    return quart.join(fences, "origin").select(
        "origin", F.col("titles").cast("long"), "q1", "median", "q3", "iqr", "whisker_low",
        "whisker_high", F.col("outliers").cast("long"),
    )


def rating_vs_yield(title_facts: DataFrame) -> DataFrame:
    return with_origin(title_facts).select("movie_id", "origin", "imdb_rating", "total_sessions")


def audience_yield(title_facts: DataFrame) -> DataFrame:
    agg = with_bucket(with_origin(title_facts)).groupBy("origin", "rating_bucket").agg(
        F.avg("total_sessions").alias("avg_sessions"),
        F.avg("total_watch_minutes").alias("avg_minutes"),
        F.avg("unique_viewers").alias("avg_viewers"),
        F.count(F.lit(1)).alias("titles"),
    )
    return agg.select(
        "origin", "rating_bucket", F.round("avg_sessions", 1).alias("avg_sessions"),
        F.round("avg_minutes", 1).alias("avg_minutes"), F.round("avg_viewers", 1).alias("avg_viewers"),
        "titles",
    )


def top_titles(title_facts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` titles with the most sessions (ties by movie id)."""
    order = [F.col("total_sessions").desc(), F.col("movie_id").asc()]
    top = with_origin(title_facts).orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so numbering them in one partition is cheap.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("position").cast("int"), "movie_id", "title", "origin", "genre_primary", "imdb_rating",
        "total_sessions", F.round("avg_completion", 2).alias("avg_completion"),
        F.round("avg_watch_duration", 2).alias("avg_watch_duration"),
    )


def genre_by_origin(sessions: DataFrame) -> DataFrame:
    agg = with_origin(sessions).groupBy("origin", "genre_primary").agg(
        F.avg("progress_percentage").alias("avg_completion"),
        F.avg("watch_duration_minutes").alias("avg_minutes"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return agg.select(
        "origin", "genre_primary", F.round("avg_completion", 2).alias("avg_completion"),
        F.round("avg_minutes", 2).alias("avg_minutes"), "sessions",
    )


def genre_gap(sessions: DataFrame) -> DataFrame:
    """Completion of original vs licensed sessions per genre, largest gap first."""
    original = F.coalesce(F.col("is_original"), F.lit(False))
    per_genre = sessions.groupBy("genre_primary").agg(
        F.avg(F.when(original, F.col("progress_percentage"))).alias("original_completion"),
        F.avg(F.when(~original, F.col("progress_percentage"))).alias("licensed_completion"),
    ).withColumn("gap", F.col("original_completion") - F.col("licensed_completion"))
    # One row per genre: a short list, ordered in a single small partition.
    order = Window.orderBy(F.col("gap").desc_nulls_last(), F.col("genre_primary").asc())
    return per_genre.select(
        "genre_primary", "original_completion", "licensed_completion", "gap",
        F.row_number().over(order).alias("position"),
    )


def title_count_pivot(title_facts: DataFrame) -> DataFrame:
    original = F.coalesce(F.col("is_original"), F.lit(False))
    return title_facts.groupBy("genre_primary").agg(
        F.count(F.when(original, 1)).cast("long").alias("original_titles"),
        F.count(F.when(~original, 1)).cast("long").alias("licensed_titles"),
    )


def rating_bucket_sentiment(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """Review sentiment and rating per catalogue rating bucket."""
    rated = titles.select("movie_id", rating_bucket("imdb_rating").alias("rating_bucket"))
    return reviews.join(rated, "movie_id").groupBy("rating_bucket").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("rating").alias("avg_review_rating"),
        F.avg((F.col("sentiment") == "negative").cast("double")).alias("negative_share"),
    )


def trending_titles_weekly(watch: DataFrame, movie_ids: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most-watched known titles of each week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("watch_date")).cast("date")
    per_viewer = watch.where(F.col("watch_date").isNotNull()).groupBy(
        week.alias("week_start"), "movie_id", "user_id"
    ).agg(F.count(F.lit(1)).alias("sessions"))
    per_week = per_viewer.groupBy("week_start", "movie_id").agg(
        F.sum("sessions").alias("sessions"), F.count("user_id").alias("viewers")
    ).join(movie_ids, "movie_id", "left_semi")
    order = [F.col("sessions").desc(), F.col("viewers").desc()]
    ranked = top_k_per_group(per_week, ["week_start"], order, top_n, "movie_id")
    return ranked.select("week_start", "rank", "movie_id", "sessions", "viewers")


def highly_rated_titles(titles: DataFrame, min_rating: float = 8.0) -> DataFrame:
    return titles.where(F.col("imdb_rating") >= min_rating).select(
        "movie_id", "title", "genre_primary", "imdb_rating"
    )


def title_performance(titles: DataFrame, sessions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each watched title with how long its viewers stay and how reviewers feel, ranked within its rating bucket.

    A viewer stays from their first session of the title to their latest session
    of any title. Sessions are reduced per viewer and title first, so that a hit
    is spread over its viewers.
    """
    dated = sessions.where(F.col("watch_date").isNotNull())
    first = dated.groupBy("user_id", "movie_id").agg(F.min("watch_date").alias("first_watch"))
    last = dated.groupBy("user_id").agg(F.max("watch_date").alias("last_watch"))
    stays = first.join(last, "user_id").groupBy("movie_id").agg(
        F.avg(F.datediff("last_watch", "first_watch")).alias("retention_days")
    )
    felt = reviews.groupBy("movie_id").agg(F.count("*").alias("reviews"), F.avg("sentiment_score").alias("avg_sentiment"))
    rows = titles.join(stays, "movie_id", "left").join(felt, "movie_id", "left").withColumn(
        "rating_bucket", rating_bucket("imdb_rating")
    )
    order = Window.partitionBy("rating_bucket").orderBy(F.desc_nulls_last("retention_days"), "movie_id")
    return rows.select(
        "movie_id", "title", "genre_primary", "imdb_rating", "rating_bucket", "unique_viewers", "avg_completion",
        "retention_days", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "avg_sentiment",
        F.row_number().over(order).alias("position"),
    )

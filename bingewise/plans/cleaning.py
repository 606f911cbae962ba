"""Cleaning the six raw exports into analysis tables.

Order inside each table: tidy names -> NaN as NULL -> drop repeats -> parse
dates -> fills computed over the deduplicated rows -> parent checks. Parent
checks are left-semi joins against the key sets of the parents, so adaptive
execution can broadcast a parent key set once it is measured small and split
the partitions of a hot title or a very active user otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.functions.columns import iso_date, multi_format_date, plain_decimal
from bingewise.operators.dedupe import drop_repeats_by_key, keep_earliest_per_key
from bingewise.operators.fill import (
    drop_columns,
    fill_constants,
    fill_medians,
    fill_mode,
    fill_text,
    median_values,
    nan_as_null,
    presence_flag,
)
from bingewise.operators.quantiles import exact_median, exact_medians_of
from bingewise.operators.report import RowCounter


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Column names in lower case, trimmed, inner spaces as underscores."""
    return df.toDF(*[c.lower().strip().replace(" ", "_") for c in df.columns])


def _prepare(raw: DataFrame) -> DataFrame:
    return nan_as_null(normalize_column_names(raw))


# Keys of the exports: rows equal in these columns are copies of one another,
# so dropping repeats by key equals dropping exact repeated rows. (Sessions are
# the exception: a session is delivered again with a later ``logged_at``.)
TABLE_KEYS = {
    "subscribers": ["user_id"],
    "titles": ["movie_id"],
    "rec_events": ["recommendation_id"],
    "search_events": ["search_id"],
    "title_reviews": ["review_id"],
}


# Columns whose equality makes two rows copies, for every export.
COPY_KEYS = {**TABLE_KEYS, "watch_sessions": ["session_id", "logged_at"]}


def drop_repeats(df: DataFrame, table: str) -> DataFrame:
    """Exact repeated rows of an export count once (deduplicated on its copy key)."""
    return drop_repeats_by_key(df, COPY_KEYS[table])


def _mark(counter: RowCounter | None, df: DataFrame, point: str, **extra) -> DataFrame:
    return counter.mark(df, point, **extra) if counter else df


# ---------------------------------------------------------------- subscribers

def valid_subscriber(age="age", household="household_size", spend="monthly_spend"):
    """Range rules of a usable account; a NULL in any of the three fails."""
    return (F.col(age) > 0) & (F.col(household) > 0) & (F.col(spend) >= 0)


def eligible_user_ids(raw_subscribers: DataFrame) -> DataFrame:
    """Ids of accounts that pass the range rules: the parent set of every event log."""
    return _prepare(raw_subscribers).where(valid_subscriber()).select("user_id")


def clean_subscribers(raw: DataFrame, counter: RowCounter | None = None) -> DataFrame:
    df = _mark(counter, _prepare(raw), "raw")
    df = drop_repeats(df, "subscribers")
    age_ok = F.coalesce(F.col("age") > 0, F.lit(False))
    hh_ok = F.coalesce(F.col("household_size") > 0, F.lit(False))
    spend_ok = F.coalesce(F.col("monthly_spend") >= 0, F.lit(False))
    df = _mark(
        counter, df, "deduplicated",
        dropped_age=F.sum((~age_ok).cast("long")),
        dropped_household=F.sum((age_ok & ~hh_ok).cast("long")),
        dropped_spend=F.sum((age_ok & hh_ok & ~spend_ok).cast("long")),
    )
    df = df.where(valid_subscriber())
    df = df.withColumn("subscription_start_date", multi_format_date("subscription_start_date"))
    df = fill_constants(df, {"gender": "Unknown"})
    df = fill_text(df, "Unknown")
    return _mark(counter, df, "kept")


# --------------------------------------------------------------------- titles

TITLE_COLUMNS = [
    "movie_id", "title", "content_type", "genre_primary", "genre_secondary", "release_year",
    "duration_minutes", "imdb_rating", "language", "country_of_origin", "is_original",
    "is_series", "added_date",
]


def dedupe_titles(raw: DataFrame) -> DataFrame:
    return drop_repeats(_prepare(raw), "titles")


def external_rating_lookup(ratings_ext: DataFrame) -> DataFrame:
    """One usable external rating per exact title: the latest plain-decimal value."""
    usable = ratings_ext.select(
        "title", "fetched_at", plain_decimal("rating_text").alias("ext_rating")
    ).where(F.col("ext_rating").isNotNull())
    latest = F.max(F.struct("fetched_at", "ext_rating")).alias("latest")
    return usable.groupBy("title").agg(latest).select("title", F.col("latest.ext_rating").alias("ext_rating"))


def with_source_ratings(titles: DataFrame, ratings_ext: DataFrame) -> DataFrame:
    """Adds ``ext_rating`` and ``rating_after_source`` (own rating, else external)."""
    joined = titles.join(external_rating_lookup(ratings_ext), "title", "left")
    return joined.withColumn("rating_after_source", F.coalesce("imdb_rating", "ext_rating"))


def genre_rating_medians(titles: DataFrame, rating: str = "rating_after_source") -> DataFrame:
    """Median rating per primary genre.

    Spark's exact median keeps one counter per distinct value of the group;
    ratings carry one decimal on a 1-10 scale, so a group holds at most a
    few hundred counters however many titles it has.
    """
    return titles.groupBy("genre_primary").agg(F.median(rating).alias("genre_median"))


def clean_titles(
    raw: DataFrame, ratings_ext: DataFrame, counter: RowCounter | None = None, medians: dict | None = None
) -> DataFrame:
    """``medians`` may carry precomputed 'duration_minutes' and 'rating_after_source' medians."""
    df = _mark(counter, _prepare(raw), "raw")
    df = _mark(counter, drop_repeats(df, "titles"), "deduplicated")
    df = presence_flag(df, "is_series", ["number_of_seasons", "number_of_episodes"])
    df = drop_columns(df, ["production_budget", "box_office_revenue"])
    df = fill_constants(df, {"genre_secondary": "None"})
    if medians is None:
        medians = median_values(df, ["duration_minutes"])
        medians["rating_after_source"] = exact_median(with_source_ratings(df, ratings_ext), "rating_after_source")
    df = fill_medians(df, {"duration_minutes": medians["duration_minutes"]})
    rated = with_source_ratings(df, ratings_ext)
    overall = medians["rating_after_source"]
    rated = rated.join(genre_rating_medians(rated), "genre_primary", "left")
    rating = F.coalesce("rating_after_source", "genre_median", F.lit(overall).cast("double"))
    if counter:
        rated = counter.mark(
            rated, "rating_fill",
            from_source=F.sum((F.col("imdb_rating").isNull() & F.col("ext_rating").isNotNull()).cast("long")),
            by_genre=F.sum((F.col("rating_after_source").isNull() & F.col("genre_median").isNotNull()).cast("long")),
            by_overall=F.sum((F.col("rating_after_source").isNull() & F.col("genre_median").isNull()).cast("long")),
        )
    out = rated.withColumn("imdb_rating", rating)
    out = fill_text(out.select(*TITLE_COLUMNS), "Unknown")
    return out


def rating_fill_summary(raw_titles: DataFrame, ratings_ext: DataFrame) -> DataFrame:
    """How missing catalogue ratings get filled: source, genre median, overall median."""
    rated = with_source_ratings(dedupe_titles(raw_titles), ratings_ext)
    genres = rated.groupBy("genre_primary").agg(
        (F.count("rating_after_source") > 0).alias("genre_has_rating")
    )
    rated = rated.join(genres, "genre_primary", "left")
    missing = F.col("imdb_rating").isNull()
    from_source = missing & F.col("ext_rating").isNotNull()
    by_genre = F.col("rating_after_source").isNull() & F.coalesce("genre_has_rating", F.lit(False))
    agg = rated.agg(
        F.sum(missing.cast("long")).alias("nulls_before"),
        F.sum(from_source.cast("long")).alias("filled_from_source"),
        F.sum(by_genre.cast("long")).alias("filled_by_genre"),
        F.median("rating_after_source").alias("median_after_source"),
        F.avg("rating_after_source").alias("mean_after_source"),
    )
    zero = F.lit(0).cast("long")
    return agg.select(
        F.coalesce("nulls_before", zero).alias("nulls_before"),
        F.coalesce("filled_from_source", zero).alias("filled_from_source"),
        (F.coalesce("nulls_before", zero) - F.coalesce("filled_from_source", zero)).alias("not_found"),
        F.coalesce("filled_by_genre", zero).alias("filled_by_genre"),
        (
            F.coalesce("nulls_before", zero)
            - F.coalesce("filled_from_source", zero)
            - F.coalesce("filled_by_genre", zero)
        ).alias("filled_by_overall"),
        F.col("median_after_source").cast("double"),
        F.col("mean_after_source").cast("double"),
    )


# ---------------------------------------------------------------- event logs

def keep_known_parents(
    df: DataFrame,
    user_ids: DataFrame | None,
    movie_ids: DataFrame | None,
    counter: RowCounter | None = None,
) -> DataFrame:
    """Rows whose user (and title, where given) exists in the cleaned parents."""
    columns = df.columns
    if user_ids is not None:
        df = _mark(counter, df.join(user_ids, "user_id", "left_semi"), "known_user")
    if movie_ids is not None:
        df = _mark(counter, df.join(movie_ids, "movie_id", "left_semi"), "known_title")
    return df.select(*columns)


# Columns whose missing values take the median of the deduplicated rows.
TITLE_MEDIAN_COLUMNS = ["duration_minutes"]
WATCH_MEDIAN_COLUMNS = ["watch_duration_minutes", "progress_percentage"]
REC_MEDIAN_COLUMNS = ["recommendation_score"]
SEARCH_MEDIAN_COLUMNS = ["search_duration_seconds"]
REVIEW_MEDIAN_COLUMNS = ["sentiment_score"]
MEDIAN_COLUMNS = {
    "titles": [*TITLE_MEDIAN_COLUMNS, "rating_after_source"],
    "watch_sessions": WATCH_MEDIAN_COLUMNS,
    "rec_events": REC_MEDIAN_COLUMNS,
    "search_events": SEARCH_MEDIAN_COLUMNS,
    "title_reviews": REVIEW_MEDIAN_COLUMNS,
}

WATCH_COLUMNS = [
    "session_id", "user_id", "movie_id", "watch_date", "device_type", "quality", "is_download",
    "watch_duration_minutes", "progress_percentage", "has_rated", "logged_at",
]


def dedupe_watch_sessions(raw: DataFrame) -> DataFrame:
    """One row per session: the first delivery (earliest ``logged_at``)."""
    return keep_earliest_per_key(_prepare(raw), "session_id", "logged_at")


def clean_watch_sessions(
    raw: DataFrame,
    user_ids: DataFrame,
    movie_ids: DataFrame | None,
    counter: RowCounter | None = None,
    medians: dict | None = None,
) -> DataFrame:
    """``medians`` may carry precomputed fill values; an empty dict fills nothing."""
    df = _mark(counter, _prepare(raw), "raw")
    df = _mark(counter, keep_earliest_per_key(df, "session_id", "logged_at"), "deduplicated")
    df = df.withColumn("watch_date", iso_date("watch_date"))
    df = presence_flag(df, "has_rated", ["user_rating"])
    df = fill_medians(df, median_values(df, WATCH_MEDIAN_COLUMNS) if medians is None else medians)
    df = keep_known_parents(df, user_ids, movie_ids, counter)
    return df.select(*WATCH_COLUMNS)


def clean_rec_events(
    raw: DataFrame, user_ids: DataFrame, movie_ids: DataFrame, counter: RowCounter | None = None,
    medians: dict | None = None,
) -> DataFrame:
    """``medians`` may carry the score median and, under 'algorithm_version', its most frequent value."""
    df = _mark(counter, _prepare(raw), "raw")
    df = _mark(counter, drop_repeats(df, "rec_events"), "deduplicated")
    df = df.withColumn("recommendation_date", iso_date("recommendation_date"))
    if medians is None:
        df = fill_medians(df, median_values(df, REC_MEDIAN_COLUMNS))
        df = fill_mode(df, "algorithm_version")
    else:
        df = fill_medians(df, {c: medians[c] for c in REC_MEDIAN_COLUMNS})
        if medians.get("algorithm_version") is not None:
            df = fill_constants(df, {"algorithm_version": medians["algorithm_version"]})
    return keep_known_parents(df, user_ids, movie_ids, counter)


def clean_search_events(
    raw: DataFrame, user_ids: DataFrame, counter: RowCounter | None = None, medians: dict | None = None
) -> DataFrame:
    df = _mark(counter, _prepare(raw), "raw")
    df = _mark(counter, drop_repeats(df, "search_events"), "deduplicated")
    df = df.withColumn("search_date", iso_date("search_date"))
    df = presence_flag(df, "clicked", ["clicked_result_position"])
    df = fill_medians(df, medians or median_values(df, SEARCH_MEDIAN_COLUMNS))
    return keep_known_parents(df, user_ids, None, counter)


def clean_title_reviews(
    raw: DataFrame, user_ids: DataFrame, movie_ids: DataFrame, counter: RowCounter | None = None,
    medians: dict | None = None,
) -> DataFrame:
    df = _mark(counter, _prepare(raw), "raw")
    df = _mark(counter, drop_repeats(df, "title_reviews"), "deduplicated")
    df = df.withColumn("review_date", iso_date("review_date"))
    df = fill_constants(df, {"helpful_votes": 0.0, "total_votes": 0.0, "review_text": ""})
    df = fill_medians(df, medians or median_values(df, REVIEW_MEDIAN_COLUMNS))
    return keep_known_parents(df, user_ids, movie_ids, counter)


def dedupe_table(raw: DataFrame, table: str) -> DataFrame:
    return drop_repeats(_prepare(raw), table)


def cleaning_medians(raw: Callable[[str], DataFrame], tables: list[str]) -> dict[str, dict]:
    """The medians (and the one most frequent value) that the named tables are filled with, in one pass.

    ``raw`` gives an export by name; only the named ones are read, and the
    outside ratings for the catalogue. Each median is taken over the table's
    deduplicated rows (first deliveries for sessions) before any parent check;
    the catalogue's rating median is taken after the external-source fill.
    """
    specs, modes = [], []
    for table in tables:
        rows = dedupe_watch_sessions(raw(table)) if table == "watch_sessions" else dedupe_table(raw(table), table)
        if table == "titles":
            rows = with_source_ratings(rows, raw("title_ratings_ext"))
        if table == "rec_events":
            modes.append((f"{table}.algorithm_version", rows, "algorithm_version"))
        specs += [(f"{table}.{column}", rows, column) for column in MEDIAN_COLUMNS[table]]
    out: dict[str, dict] = {table: {} for table in tables}
    for label, value in exact_medians_of(specs, modes=modes).items():
        table, column = label.split(".", 1)
        out[table][column] = value
    return out

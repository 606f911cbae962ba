"""Declared schemas of the raw exports.

Reading with a declared schema skips footer inference over many files,
keeps types stable when an export drifts, and lets the scan prune columns.
Dates in the event logs arrive as text and are parsed by the cleaning jobs.
"""

from pyspark.sql import types as T

S, D, I, B, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBSCRIBERS = _schema(
    ("user_id", S), ("email", S), ("first_name", S), ("last_name", S),
    ("age", D), ("gender", S), ("country", S), ("state_province", S), ("city", S),
    ("subscription_plan", S), ("subscription_start_date", S), ("is_active", B),
    ("monthly_spend", D), ("primary_device", S), ("household_size", D),
    ("created_at", TS),
)

TITLES = _schema(
    ("movie_id", S), ("title", S), ("content_type", S), ("genre_primary", S),
    ("genre_secondary", S), ("release_year", I), ("duration_minutes", D),
    ("imdb_rating", D), ("language", S), ("country_of_origin", S),
    ("is_original", B), ("number_of_seasons", D), ("number_of_episodes", D),
    ("production_budget", D), ("box_office_revenue", D), ("added_date", S),
)

TITLE_RATINGS_EXT = _schema(
    ("title", S), ("rating_text", S), ("source", S), ("fetched_at", TS),
)

WATCH_SESSIONS = _schema(
    ("session_id", S), ("user_id", S), ("movie_id", S), ("watch_date", S),
    ("device_type", S), ("quality", S), ("is_download", B),
    ("watch_duration_minutes", D), ("progress_percentage", D), ("user_rating", D),
    ("logged_at", TS),
)

REC_EVENTS = _schema(
    ("recommendation_id", S), ("user_id", S), ("movie_id", S),
    ("recommendation_date", S), ("recommendation_type", S),
    ("recommendation_score", D), ("was_clicked", B), ("position_in_list", I),
    ("device_type", S), ("time_of_day", S), ("algorithm_version", S),
)

SEARCH_EVENTS = _schema(
    ("search_id", S), ("user_id", S), ("search_query", S), ("search_date", S),
    ("results_returned", I), ("clicked_result_position", D),
    ("search_duration_seconds", D), ("had_typo", B), ("used_filters", B),
    ("device_type", S), ("location_country", S),
)

TITLE_REVIEWS = _schema(
    ("review_id", S), ("user_id", S), ("movie_id", S), ("rating", D),
    ("review_date", S), ("device_type", S), ("is_verified_watch", B),
    ("helpful_votes", D), ("total_votes", D), ("review_text", S),
    ("sentiment", S), ("sentiment_score", D),
)

PLAN_CATALOG = _schema(
    ("plan_name", S), ("monthly_price", D), ("max_streams", I),
    ("max_quality", S), ("is_offered", B),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "subscribers": SUBSCRIBERS,
    "titles": TITLES,
    "title_ratings_ext": TITLE_RATINGS_EXT,
    "watch_sessions": WATCH_SESSIONS,
    "rec_events": REC_EVENTS,
    "search_events": SEARCH_EVENTS,
    "title_reviews": TITLE_REVIEWS,
    "plan_catalog": PLAN_CATALOG,
}

# The six tables the cleaning run turns into analysis tables.
CLEANED_TABLES = (
    "subscribers", "titles", "watch_sessions", "rec_events", "search_events", "title_reviews",
)

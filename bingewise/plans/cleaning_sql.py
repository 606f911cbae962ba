"""Reference SQL (DuckDB dialect) for the cleaning jobs, over the raw tables
registered as views under their own names. Tests run it beside the Spark
jobs and compare the results. The named CTEs are reused by the reference
SQL of the feature and report jobs."""


def _num(c: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _date(c: str, shape: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{shape}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END"


def _iso(c: str) -> str:
    return _date(c, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


VALID_USER = "age > 0 AND household_size > 0 AND monthly_spend >= 0"

SUBSCRIBER_CTES = f"""
subs_src AS (
  SELECT user_id, email, first_name, last_name, {_num('age')} AS age, gender, country,
         state_province, city, subscription_plan, subscription_start_date, is_active,
         {_num('monthly_spend')} AS monthly_spend, primary_device,
         {_num('household_size')} AS household_size, created_at
  FROM subscribers),
users_ok AS (SELECT DISTINCT user_id FROM subs_src WHERE {VALID_USER}),
clean_subscribers AS (
  SELECT user_id, coalesce(email, 'Unknown') AS email, coalesce(first_name, 'Unknown') AS first_name,
         coalesce(last_name, 'Unknown') AS last_name, age, coalesce(gender, 'Unknown') AS gender,
         coalesce(country, 'Unknown') AS country, coalesce(state_province, 'Unknown') AS state_province,
         coalesce(city, 'Unknown') AS city, coalesce(subscription_plan, 'Unknown') AS subscription_plan,
         coalesce({_date('subscription_start_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d')},
                  {_date('subscription_start_date', '[0-9]{4}/[0-9]{2}/[0-9]{2}', '%Y/%m/%d')},
                  {_date('subscription_start_date', '[0-9]{2}[.][0-9]{2}[.][0-9]{4}', '%d.%m.%Y')})
           AS subscription_start_date,
         is_active, monthly_spend, coalesce(primary_device, 'Unknown') AS primary_device,
         household_size, created_at
  FROM (SELECT DISTINCT * FROM subs_src) WHERE {VALID_USER})"""

TITLE_CTES = f"""
titles_dedup AS (
  SELECT DISTINCT movie_id, title, content_type, genre_primary, genre_secondary, release_year,
         {_num('duration_minutes')} AS duration_minutes, {_num('imdb_rating')} AS imdb_rating,
         language, country_of_origin, is_original, {_num('number_of_seasons')} AS number_of_seasons,
         {_num('number_of_episodes')} AS number_of_episodes,
         {_num('production_budget')} AS production_budget,
         {_num('box_office_revenue')} AS box_office_revenue, added_date
  FROM titles),
ext_usable AS (
  SELECT title, fetched_at, CAST(trim(rating_text) AS DOUBLE) AS ext_rating
  FROM title_ratings_ext WHERE regexp_full_match(trim(rating_text), '[0-9]+([.][0-9]+)?')),
ext_latest AS (
  SELECT title, ext_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, ext_rating DESC) AS rn
    FROM ext_usable) WHERE rn = 1),
titles_source AS (
  SELECT t.*, e.ext_rating, coalesce(t.imdb_rating, e.ext_rating) AS rating_after_source
  FROM titles_dedup t LEFT JOIN ext_latest e ON t.title = e.title),
genre_median AS (SELECT genre_primary, median(rating_after_source) AS gm FROM titles_source GROUP BY 1),
clean_titles AS (
  SELECT movie_id, coalesce(title, 'Unknown') AS title, coalesce(content_type, 'Unknown') AS content_type,
         coalesce(t.genre_primary, 'Unknown') AS genre_primary, coalesce(genre_secondary, 'None') AS genre_secondary,
         release_year,
         coalesce(duration_minutes, (SELECT median(duration_minutes) FROM titles_dedup)) AS duration_minutes,
         coalesce(rating_after_source, g.gm, (SELECT median(rating_after_source) FROM titles_source)) AS imdb_rating,
         coalesce(language, 'Unknown') AS language, coalesce(country_of_origin, 'Unknown') AS country_of_origin,
         is_original,
         CAST(CASE WHEN number_of_seasons IS NOT NULL OR number_of_episodes IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_series,
         coalesce(added_date, 'Unknown') AS added_date
  FROM titles_source t LEFT JOIN genre_median g ON t.genre_primary = g.genre_primary)"""

WATCH_CTES = f"""
watch_src AS (
  SELECT session_id, user_id, movie_id, watch_date, device_type, quality, is_download,
         {_num('watch_duration_minutes')} AS watch_duration_minutes,
         {_num('progress_percentage')} AS progress_percentage, {_num('user_rating')} AS user_rating, logged_at
  FROM watch_sessions),
watch_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY logged_at, movie_id, user_id,
           watch_date, device_type, quality, watch_duration_minutes, progress_percentage) AS rn
    FROM watch_src) WHERE rn = 1),
clean_watch_sessions AS (
  SELECT session_id, user_id, movie_id, {_iso('watch_date')} AS watch_date, device_type, quality, is_download,
         coalesce(watch_duration_minutes, (SELECT median(watch_duration_minutes) FROM watch_first)) AS watch_duration_minutes,
         coalesce(progress_percentage, (SELECT median(progress_percentage) FROM watch_first)) AS progress_percentage,
         CAST(CASE WHEN user_rating IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_rated, logged_at
  FROM watch_first
  WHERE user_id IN (SELECT user_id FROM users_ok) AND movie_id IN (SELECT movie_id FROM titles))"""

REC_CTES = f"""
rec_dedup AS (
  SELECT DISTINCT recommendation_id, user_id, movie_id, recommendation_date, recommendation_type,
         {_num('recommendation_score')} AS recommendation_score, was_clicked, position_in_list,
         device_type, time_of_day, algorithm_version
  FROM rec_events),
rec_mode AS (
  SELECT algorithm_version AS mode_version FROM rec_dedup WHERE algorithm_version IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, algorithm_version LIMIT 1),
clean_rec_events AS (
  SELECT recommendation_id, user_id, movie_id, {_iso('recommendation_date')} AS recommendation_date,
         recommendation_type,
         coalesce(recommendation_score, (SELECT median(recommendation_score) FROM rec_dedup)) AS recommendation_score,
         was_clicked, position_in_list, device_type, time_of_day,
         coalesce(algorithm_version, (SELECT mode_version FROM rec_mode)) AS algorithm_version
  FROM rec_dedup
  WHERE user_id IN (SELECT user_id FROM users_ok) AND movie_id IN (SELECT movie_id FROM titles))"""

SEARCH_CTES = f"""
search_dedup AS (
  SELECT DISTINCT search_id, user_id, search_query, search_date, results_returned,
         {_num('clicked_result_position')} AS clicked_result_position,
         {_num('search_duration_seconds')} AS search_duration_seconds, had_typo, used_filters,
         device_type, location_country
  FROM search_events),
clean_search_events AS (
  SELECT search_id, user_id, search_query, {_iso('search_date')} AS search_date, results_returned,
         coalesce(search_duration_seconds, (SELECT median(search_duration_seconds) FROM search_dedup)) AS search_duration_seconds,
         had_typo, used_filters, device_type, location_country,
         CAST(CASE WHEN clicked_result_position IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS clicked
  FROM search_dedup WHERE user_id IN (SELECT user_id FROM users_ok))"""

REVIEW_CTES = f"""
review_dedup AS (
  SELECT DISTINCT review_id, user_id, movie_id, {_num('rating')} AS rating, review_date, device_type,
         is_verified_watch, {_num('helpful_votes')} AS helpful_votes, {_num('total_votes')} AS total_votes,
         review_text, sentiment, {_num('sentiment_score')} AS sentiment_score
  FROM title_reviews),
clean_title_reviews AS (
  SELECT review_id, user_id, movie_id, rating, {_iso('review_date')} AS review_date, device_type,
         is_verified_watch, coalesce(helpful_votes, 0.0) AS helpful_votes,
         coalesce(total_votes, 0.0) AS total_votes, coalesce(review_text, '') AS review_text, sentiment,
         coalesce(sentiment_score, (SELECT median(sentiment_score) FROM review_dedup)) AS sentiment_score
  FROM review_dedup
  WHERE user_id IN (SELECT user_id FROM users_ok) AND movie_id IN (SELECT movie_id FROM titles))"""

CLEANED_CTES = ",".join([SUBSCRIBER_CTES, TITLE_CTES, WATCH_CTES, REC_CTES, SEARCH_CTES, REVIEW_CTES])

CLEAN_SUBSCRIBERS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_subscribers"
CLEAN_TITLES_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_titles"
CLEAN_WATCH_SESSIONS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_watch_sessions"
CLEAN_REC_EVENTS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_rec_events"
CLEAN_SEARCH_EVENTS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_search_events"
CLEAN_TITLE_REVIEWS_SQL = f"WITH {CLEANED_CTES} SELECT * FROM clean_title_reviews"

RATING_FILL_SUMMARY_SQL = f"""
WITH {CLEANED_CTES},
genre_has AS (SELECT genre_primary, count(rating_after_source) > 0 AS has FROM titles_source GROUP BY 1)
SELECT count(*) FILTER (WHERE imdb_rating IS NULL) AS nulls_before,
       count(*) FILTER (WHERE imdb_rating IS NULL AND ext_rating IS NOT NULL) AS filled_from_source,
       count(*) FILTER (WHERE imdb_rating IS NULL AND ext_rating IS NULL) AS not_found,
       count(*) FILTER (WHERE rating_after_source IS NULL AND coalesce(g.has, false)) AS filled_by_genre,
       count(*) FILTER (WHERE rating_after_source IS NULL AND NOT coalesce(g.has, false)) AS filled_by_overall,
       median(rating_after_source) AS median_after_source, avg(rating_after_source) AS mean_after_source
FROM titles_source t LEFT JOIN genre_has g ON t.genre_primary = g.genre_primary"""

def _profile_row(table: str, cte: str, columns: int) -> str:
    nulls = f"(SELECT sum(v) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {cte}) ON COLUMNS(*) INTO NAME k VALUE v))"
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {cte}) AS row_count, "
        f"{columns} AS column_count, {nulls} AS null_cells"
    )


CLEANED_TABLE_PROFILE_SQL = f"WITH {CLEANED_CTES} " + " UNION ALL ".join([
    _profile_row("subscribers", "clean_subscribers", 16),
    _profile_row("titles", "clean_titles", 13),
    _profile_row("watch_sessions", "clean_watch_sessions", 11),
    _profile_row("rec_events", "clean_rec_events", 11),
    _profile_row("search_events", "clean_search_events", 11),
    _profile_row("title_reviews", "clean_title_reviews", 12),
])


def _removed(table: str, key: str, rules: dict[str, str]) -> str:
    """One row per rule of a table; a rule maps to the condition that keeps a row."""
    parts, left = [], f"(SELECT DISTINCT ON ({key}) * FROM {table})"
    parts.append(f"SELECT '{table}', 'repeated', 1, (SELECT count(*) FROM {table}), "
                 f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM {left})")
    for position, (rule, keeps) in enumerate(rules.items(), 2):
        kept = f"(SELECT * FROM {left} WHERE {keeps})"
        parts.append(f"SELECT '{table}', '{rule}', {position}, (SELECT count(*) FROM {left}), "
                     f"(SELECT count(*) FROM {left}) - (SELECT count(*) FROM {kept})")
        left = kept
    return " UNION ALL ".join(parts)


_BY_USER = {"user_id": "user_id IN (SELECT user_id FROM users_ok)"}
_BY_PARENTS = {**_BY_USER, "movie_id": "movie_id IN (SELECT movie_id FROM titles)"}
CLEANING_REMOVED_ROWS_SQL = f"""
WITH {CLEANED_CTES},
found(table_name, rule, position, rows_before, removed_rows) AS (
  {_removed('subscribers', 'user_id', {
      'age': 'age > 0 AND NOT isnan(age)', 'household_size': 'household_size > 0 AND NOT isnan(household_size)',
      'monthly_spend': 'monthly_spend >= 0 AND NOT isnan(monthly_spend)'})}
  UNION ALL {_removed('titles', 'movie_id', {})}
  UNION ALL {_removed('watch_sessions', 'session_id', _BY_PARENTS)}
  UNION ALL {_removed('rec_events', 'recommendation_id', _BY_PARENTS)}
  UNION ALL {_removed('search_events', 'search_id', _BY_USER)}
  UNION ALL {_removed('title_reviews', 'review_id', _BY_PARENTS)})
SELECT * FROM found"""


def _filled(rows: str, table: str, columns: str, rule: str, fill: str) -> str:
    """One line per column; ``fill`` is 'median', 'mode' or an SQL constant."""
    lines = []
    for column in columns.split():
        number = f"(SELECT median({column}) FROM {rows})" if fill == "median" else fill if fill == "0.0" else "NULL"
        text = "(SELECT mode_version FROM rec_mode)" if fill == "mode" else fill if fill.startswith("'") else "NULL"
        lines.append(f"SELECT '{table}', '{column}', '{rule}', count(*) FILTER ({column} IS NULL), "
                     f"CAST({number} AS DOUBLE), CAST({text} AS VARCHAR) FROM {rows}")
    return " UNION ALL ".join(lines)


CLEANING_FILLED_VALUES_SQL = f"""
WITH {CLEANED_CTES},
subs_kept AS (SELECT DISTINCT * FROM subs_src WHERE {VALID_USER}),
found(table_name, column_name, rule, filled, fill_number, fill_text) AS (
  {" UNION ALL ".join([
      _filled('subs_kept', 'subscribers', 'gender', 'own', "'Unknown'"),
      _filled('subs_kept', 'subscribers', 'email first_name last_name country state_province city subscription_plan primary_device',
              'catch-all', "'Unknown'"),
      _filled('titles_dedup', 'titles', 'genre_secondary', 'own', "'None'"),
      _filled('titles_dedup', 'titles', 'title content_type genre_primary language country_of_origin', 'catch-all', "'Unknown'"),
      _filled('titles_dedup', 'titles', 'duration_minutes', 'catch-all', 'median'),
      _filled('watch_first', 'watch_sessions', 'watch_duration_minutes progress_percentage', 'own', 'median'),
      _filled('watch_first', 'watch_sessions', 'user_id movie_id device_type quality', 'catch-all', "'Unknown'"),
      _filled('rec_dedup', 'rec_events', 'recommendation_score', 'own', 'median'),
      _filled('rec_dedup', 'rec_events', 'algorithm_version', 'own', 'mode'),
      _filled('rec_dedup', 'rec_events', 'user_id movie_id recommendation_type device_type time_of_day', 'catch-all', "'Unknown'"),
      _filled('search_dedup', 'search_events', 'search_duration_seconds', 'own', 'median'),
      _filled('search_dedup', 'search_events', 'user_id search_query device_type location_country', 'catch-all', "'Unknown'"),
      _filled('review_dedup', 'title_reviews', 'helpful_votes total_votes', 'own', '0.0'),
      _filled('review_dedup', 'title_reviews', 'review_text', 'own', "''"),
      _filled('review_dedup', 'title_reviews', 'sentiment_score', 'own', 'median'),
      _filled('review_dedup', 'title_reviews', 'rating', 'catch-all', 'median'),
      _filled('review_dedup', 'title_reviews', 'user_id movie_id device_type sentiment', 'catch-all', "'Unknown'"),
  ])})
SELECT * FROM found WHERE filled > 0 AND (fill_number IS NOT NULL OR fill_text IS NOT NULL)"""

"""Reference SQL (DuckDB dialect) for the content investment report."""

from bingewise.plans.features_sql import FEATURE_CTES

ORIGIN = "CASE WHEN coalesce(is_original, false) THEN 'Original' ELSE 'Licensed' END"
BUCKET = """CASE WHEN imdb_rating >= 0 AND imdb_rating <= 5 THEN '0-5'
     WHEN imdb_rating > 5 AND imdb_rating <= 6 THEN '5-6'
     WHEN imdb_rating > 6 AND imdb_rating <= 7 THEN '6-7'
     WHEN imdb_rating > 7 AND imdb_rating <= 8 THEN '7-8'
     WHEN imdb_rating > 8 AND imdb_rating <= 9 THEN '8-9'
     WHEN imdb_rating > 9 AND imdb_rating <= 10 THEN '9-10' END"""

CONTENT_CTES = f"""{FEATURE_CTES},
session_facts AS (
  SELECT w.session_id, w.user_id, w.movie_id, w.watch_date, w.watch_duration_minutes, w.progress_percentage,
         t.title, t.imdb_rating, t.genre_primary, t.content_type, t.is_original, t.is_series, t.release_year,
         f.is_active, f.watch_decline_ratio, f.engagement_ratio_7v30, f.watch_last_7d, f.watch_last_30d,
         f.monthly_spend, f.tenure_days, f.subscription_plan, f.avg_completion_rate AS lifetime_completion
  FROM clean_watch_sessions w
  JOIN clean_titles t ON w.movie_id = t.movie_id
  JOIN churn_features f ON w.user_id = f.user_id
  WHERE t.imdb_rating IS NOT NULL),
title_facts AS (
  SELECT w.movie_id, t.title, t.imdb_rating, t.genre_primary, t.content_type, t.is_original, t.is_series,
         count(*) AS total_sessions, sum(w.watch_duration_minutes) AS total_watch_minutes,
         avg(w.watch_duration_minutes) AS avg_watch_duration, avg(w.progress_percentage) AS avg_completion,
         count(DISTINCT w.user_id) AS unique_viewers
  FROM clean_watch_sessions w JOIN clean_titles t ON w.movie_id = t.movie_id
  WHERE t.imdb_rating IS NOT NULL
  GROUP BY w.movie_id, t.title, t.imdb_rating, t.genre_primary, t.content_type, t.is_original, t.is_series)"""

CONTENT_SESSIONS_SQL = f"WITH {CONTENT_CTES} SELECT * FROM session_facts"
CONTENT_TITLES_SQL = f"WITH {CONTENT_CTES} SELECT * FROM title_facts"

CONTENT_FILTER_OPTIONS_SQL = f"""
WITH {CONTENT_CTES},
opts AS (
  SELECT DISTINCT 'genre' AS option_type, genre_primary AS value FROM session_facts WHERE genre_primary IS NOT NULL
  UNION
  SELECT DISTINCT 'plan', subscription_plan FROM session_facts WHERE subscription_plan IS NOT NULL)
SELECT option_type, value, CAST(row_number() OVER (PARTITION BY option_type ORDER BY value) AS INTEGER) AS position
FROM opts"""

CONTENT_FILTERED_SESSIONS_SQL = f"""
WITH {CONTENT_CTES}
SELECT session_id, user_id, movie_id, genre_primary, subscription_plan, {ORIGIN} AS origin
FROM session_facts
WHERE genre_primary IN ('Drama', 'Comedy', 'Thriller') AND subscription_plan IN ('Standard', 'Premium')
  AND {ORIGIN} = 'Original'"""

CONTENT_KPIS_SQL = f"""
WITH {CONTENT_CTES}
SELECT count(*) AS total_titles,
       count(*) FILTER (WHERE coalesce(is_original, false)) AS original_titles,
       count(*) FILTER (WHERE NOT coalesce(is_original, false)) AS licensed_titles,
       avg(imdb_rating) FILTER (WHERE coalesce(is_original, false)) AS avg_rating_original,
       avg(imdb_rating) FILTER (WHERE NOT coalesce(is_original, false)) AS avg_rating_licensed,
       (SELECT 100.0 * avg(CAST(is_active AS DOUBLE)) FROM session_facts) AS active_pct
FROM title_facts"""

CONTENT_QUALITY_ORIGIN_SQL = f"""
WITH {CONTENT_CTES}
SELECT {ORIGIN} AS origin, {BUCKET} AS rating_bucket, avg(progress_percentage) AS avg_completion,
       avg(watch_duration_minutes) AS avg_minutes, count(*) AS sessions
FROM session_facts GROUP BY 1, 2"""

CONTENT_QUALITY_PIVOT_SQL = f"""
WITH {CONTENT_CTES}
SELECT {BUCKET} AS rating_bucket,
       round(avg(progress_percentage) FILTER (WHERE coalesce(is_original, false)), 1) AS original_completion,
       round(avg(progress_percentage) FILTER (WHERE NOT coalesce(is_original, false)), 1) AS licensed_completion
FROM session_facts WHERE {BUCKET} IS NOT NULL GROUP BY 1"""

CONTENT_SUBSCRIBER_HEALTH_SQL = f"""
WITH {CONTENT_CTES}
SELECT {ORIGIN} AS origin, count(DISTINCT user_id) AS unique_users,
       round(avg(CAST(is_active AS DOUBLE)), 3) AS active_rate, round(avg(monthly_spend), 3) AS avg_monthly_spend,
       round(avg(tenure_days), 3) AS avg_tenure_days, round(avg(watch_decline_ratio), 3) AS avg_decline_ratio,
       round(avg(engagement_ratio_7v30), 3) AS avg_engagement_ratio, round(avg(watch_last_30d), 3) AS avg_watch_last_30d
FROM session_facts WHERE imdb_rating >= 7 GROUP BY 1"""

CONTENT_ACTIVE_BY_BUCKET_SQL = f"""
WITH {CONTENT_CTES}
SELECT {ORIGIN} AS origin, {BUCKET} AS rating_bucket, 100.0 * avg(CAST(is_active AS DOUBLE)) AS active_pct,
       count(*) AS sessions
FROM session_facts WHERE imdb_rating >= 7 GROUP BY 1, 2"""

CONTENT_BOX_STATS_SQL = f"""
WITH {CONTENT_CTES},
x AS (SELECT {ORIGIN} AS origin, CAST(total_sessions AS DOUBLE) AS x FROM title_facts),
q AS (
  SELECT origin, count(*) AS titles, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM x GROUP BY origin)
SELECT q.origin, q.titles, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(x.x) FILTER (WHERE x.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(x.x) FILTER (WHERE x.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE x.x < q.q1 - 1.5 * (q.q3 - q.q1) OR x.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN x ON q.origin = x.origin
GROUP BY q.origin, q.titles, q.q1, q.median, q.q3"""

CONTENT_RATING_VS_YIELD_SQL = f"""
WITH {CONTENT_CTES}
SELECT movie_id, {ORIGIN} AS origin, imdb_rating, total_sessions FROM title_facts"""

CONTENT_YIELD_SQL = f"""
WITH {CONTENT_CTES}
SELECT {ORIGIN} AS origin, {BUCKET} AS rating_bucket, round(avg(total_sessions), 1) AS avg_sessions,
       round(avg(total_watch_minutes), 1) AS avg_minutes, round(avg(unique_viewers), 1) AS avg_viewers,
       count(*) AS titles
FROM title_facts GROUP BY 1, 2"""

CONTENT_TOP_TITLES_SQL = f"""
WITH {CONTENT_CTES}
SELECT CAST(row_number() OVER (ORDER BY total_sessions DESC, movie_id) AS INTEGER) AS position, movie_id, title,
       {ORIGIN} AS origin, genre_primary, imdb_rating, total_sessions, round(avg_completion, 2) AS avg_completion,
       round(avg_watch_duration, 2) AS avg_watch_duration
FROM title_facts ORDER BY total_sessions DESC, movie_id LIMIT 15"""

CONTENT_GENRE_ORIGIN_SQL = f"""
WITH {CONTENT_CTES}
SELECT {ORIGIN} AS origin, genre_primary, round(avg(progress_percentage), 2) AS avg_completion,
       round(avg(watch_duration_minutes), 2) AS avg_minutes, count(*) AS sessions
FROM session_facts GROUP BY 1, 2"""

CONTENT_GENRE_GAP_SQL = f"""
WITH {CONTENT_CTES},
g AS (
  SELECT genre_primary,
         avg(progress_percentage) FILTER (WHERE coalesce(is_original, false)) AS original_completion,
         avg(progress_percentage) FILTER (WHERE NOT coalesce(is_original, false)) AS licensed_completion
  FROM session_facts GROUP BY 1)
SELECT genre_primary, original_completion, licensed_completion, original_completion - licensed_completion AS gap,
       CAST(row_number() OVER (ORDER BY original_completion - licensed_completion DESC NULLS LAST, genre_primary) AS INTEGER) AS position
FROM g"""

CONTENT_TITLE_COUNT_PIVOT_SQL = f"""
WITH {CONTENT_CTES}
SELECT genre_primary, count(*) FILTER (WHERE coalesce(is_original, false)) AS original_titles,
       count(*) FILTER (WHERE NOT coalesce(is_original, false)) AS licensed_titles
FROM title_facts GROUP BY 1"""

RATING_BUCKET_SENTIMENT_SQL = f"""
WITH {CONTENT_CTES}
SELECT {BUCKET} AS rating_bucket, count(*) AS reviews, avg(r.sentiment_score) AS avg_sentiment,
       avg(r.rating) AS avg_review_rating, avg(CASE WHEN r.sentiment = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM clean_title_reviews r JOIN clean_titles t ON r.movie_id = t.movie_id GROUP BY 1"""

TRENDING_TITLES_WEEKLY_SQL = f"""
WITH {CONTENT_CTES},
wk AS (
  SELECT CAST(date_trunc('week', watch_date) AS DATE) AS week_start, movie_id, count(*) AS sessions,
         count(DISTINCT user_id) AS viewers
  FROM clean_watch_sessions WHERE watch_date IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY sessions DESC, viewers DESC, movie_id) AS INTEGER) AS rank
  FROM wk)
SELECT week_start, rank, movie_id, sessions, viewers FROM r WHERE rank <= 10"""

HIGHLY_RATED_TITLES_SQL = f"""
WITH {CONTENT_CTES}
SELECT movie_id, title, genre_primary, imdb_rating FROM clean_titles WHERE imdb_rating >= 8.0"""

TITLE_PERFORMANCE_MATRIX_SQL = f"""
WITH {CONTENT_CTES},
dated AS (SELECT * FROM clean_watch_sessions WHERE watch_date IS NOT NULL),
stays AS (
  SELECT movie_id, avg(last_watch - first_watch) AS retention_days
  FROM (SELECT movie_id, user_id, min(watch_date) AS first_watch FROM dated GROUP BY ALL)
  JOIN (SELECT user_id, max(watch_date) AS last_watch FROM dated GROUP BY ALL) USING (user_id)
  GROUP BY ALL),
felt AS (SELECT movie_id, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment FROM clean_title_reviews GROUP BY ALL),
found AS (
  SELECT movie_id, title, genre_primary, imdb_rating, {BUCKET} AS rating_bucket, unique_viewers, avg_completion,
         retention_days, coalesce(reviews, 0) AS reviews, avg_sentiment
  FROM title_facts LEFT JOIN stays USING (movie_id) LEFT JOIN felt USING (movie_id))
SELECT *, row_number() OVER (PARTITION BY rating_bucket ORDER BY retention_days DESC NULLS LAST, movie_id) AS position
FROM found"""

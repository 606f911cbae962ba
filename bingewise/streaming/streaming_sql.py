"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from bingewise.plans.cleaning_sql import _iso, _num

FIRST_DELIVERIES = f"""
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY logged_at, movie_id, user_id, watch_date,
           device_type, quality, watch_duration_minutes, progress_percentage) AS rn
    FROM watch_sessions) WHERE rn = 1),
sessions AS (
  SELECT session_id, user_id, movie_id, {_iso('watch_date')} AS watch_date, device_type, quality, is_download,
         {_num('watch_duration_minutes')} AS watch_duration_minutes, progress_percentage, user_rating, logged_at
  FROM firsts)"""

STREAM_WATCH_INGEST_SQL = f"WITH {FIRST_DELIVERIES} SELECT * FROM sessions"

STREAM_DAILY_TITLE_VIEWS_SQL = f"""
WITH {FIRST_DELIVERIES}
SELECT watch_date, movie_id, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
       coalesce(sum(watch_duration_minutes), 0.0) AS minutes
FROM sessions
WHERE watch_date IS NOT NULL AND epoch(logged_at) < epoch(CAST(watch_date AS TIMESTAMP)) + 4 * 86400
GROUP BY 1, 2"""

STREAM_USER_ENGAGEMENT_STATE_SQL = f"""
WITH {FIRST_DELIVERIES}
SELECT user_id, count(*) AS sessions, coalesce(sum(watch_duration_minutes), 0.0) AS minutes,
       max(watch_date) AS last_watch_date, max(logged_at) AS last_logged_at
FROM sessions GROUP BY user_id"""

STREAM_SEARCH_FAILURE_BY_DAY_SQL = f"""
WITH d AS (
  SELECT DISTINCT search_id, {_iso('search_date')} AS search_date, results_returned,
         {_num('clicked_result_position')} AS clicked_result_position
  FROM search_events)
SELECT search_date, count(*) AS searches,
       count(*) FILTER (WHERE clicked_result_position IS NULL AND results_returned > 0) AS failed,
       count(*) FILTER (WHERE clicked_result_position IS NULL AND results_returned > 0) / count(*) AS failure_rate
FROM d WHERE search_date IS NOT NULL GROUP BY 1"""

STREAM_REC_CTR_BY_ALGORITHM_SQL = f"""
WITH d AS (
  SELECT DISTINCT recommendation_id, {_iso('recommendation_date')} AS recommendation_date, algorithm_version,
         was_clicked, {_num('recommendation_score')} AS recommendation_score
  FROM rec_events)
SELECT recommendation_date, algorithm_version, count(*) AS shown, count(*) FILTER (WHERE was_clicked) AS clicked,
       count(*) FILTER (WHERE was_clicked) / count(*) AS ctr, avg(recommendation_score) AS avg_score
FROM d WHERE recommendation_date IS NOT NULL GROUP BY 1, 2"""

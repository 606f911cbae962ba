"""Reference SQL (DuckDB dialect) for the churn diagnosis report."""

from bingewise.plans.features_sql import FEATURE_CTES

LABEL = "CASE WHEN f.watch_decline_ratio < 0.2 THEN 'Churn' ELSE 'Not Churn' END"

DIAG_CTES = f"""{FEATURE_CTES},
search_failure AS (
  SELECT {LABEL} AS churn_label, 100.0 * avg(u.failure_rate) AS avg_search_failure_rate
  FROM (SELECT user_id, avg(CASE WHEN clicked = 0 AND results_returned > 0 THEN 1.0 ELSE 0.0 END) AS failure_rate
        FROM clean_search_events GROUP BY user_id) u
  JOIN churn_features f ON u.user_id = f.user_id
  GROUP BY 1),
tenure AS (
  SELECT CAST(floor(tenure_days / 30) AS BIGINT) AS tenure_months, count(*) AS total_users,
         100.0 * avg(CASE WHEN watch_decline_ratio < 0.2 THEN 1.0 ELSE 0.0 END) AS churn_rate
  FROM churn_features GROUP BY 1),
bounce AS (
  SELECT t.genre_primary, {LABEL} AS churn_label, count(*) AS total_views,
         avg(CASE WHEN w.watch_duration_minutes < 5 THEN 1.0 ELSE 0.0 END) AS bounce_rate
  FROM clean_watch_sessions w
  JOIN clean_titles t ON w.movie_id = t.movie_id
  JOIN churn_features f ON w.user_id = f.user_id
  GROUP BY 1, 2)"""

DIAG_SEARCH_FAILURE_SQL = f"WITH {DIAG_CTES} SELECT * FROM search_failure"
DIAG_TENURE_SQL = f"WITH {DIAG_CTES} SELECT * FROM tenure"
DIAG_BOUNCE_SQL = f"WITH {DIAG_CTES} SELECT * FROM bounce"

DIAG_FAILED_QUERIES_SQL = f"""
WITH {DIAG_CTES},
c AS (
  SELECT s.search_query, count(*) AS failure_count
  FROM clean_search_events s JOIN churn_features f ON s.user_id = f.user_id
  WHERE f.watch_decline_ratio < 0.2 AND s.clicked = 0 AND s.results_returned > 0
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failure_count DESC, search_query) AS INTEGER) AS position, search_query,
       failure_count
FROM c ORDER BY failure_count DESC, search_query LIMIT 10"""

DIAG_SUMMARY_SQL = f"""
WITH {DIAG_CTES}
SELECT (SELECT avg(churn_rate) FROM tenure) AS avg_churn_rate,
       (SELECT 100.0 * avg(bounce_rate) FROM bounce) AS avg_bounce_pct,
       (SELECT avg(avg_search_failure_rate) FROM search_failure) AS avg_search_failure"""

DIAG_BOUNCE_REFERENCE_SQL = f"""
WITH {DIAG_CTES}
SELECT 100.0 * avg(bounce_rate) AS avg_bounce_pct, 8.0 AS baseline_churn_pct FROM bounce"""

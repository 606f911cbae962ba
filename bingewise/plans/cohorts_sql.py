"""Reference SQL (DuckDB dialect) for watching in relation to the day of sign-up."""

from bingewise.plans.cleaning_sql import CLEANED_CTES

WATCH_DAYS_SINCE_SIGNUP_SQL = f"""
WITH {CLEANED_CTES}
SELECT w.session_id, w.user_id, w.watch_date,
       CAST(w.watch_date - s.subscription_start_date AS INTEGER) AS days_since_signup,
       CAST(max(w.watch_date - s.subscription_start_date) OVER (PARTITION BY w.user_id) AS INTEGER) AS max_tenure_at_watch
FROM clean_watch_sessions w LEFT JOIN clean_subscribers s ON s.user_id = w.user_id"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {CLEANED_CTES},
started AS (
  SELECT user_id, subscription_start_date AS started, CAST(date_trunc('month', subscription_start_date) AS DATE) AS cohort_month
  FROM clean_subscribers WHERE subscription_start_date IS NOT NULL),
active AS (
  SELECT cohort_month, CAST((watch_date - started) // 30 AS INTEGER) AS month_index, count(DISTINCT user_id) AS active_users
  FROM clean_watch_sessions JOIN started USING (user_id)
  WHERE watch_date <= DATE '2025-12-31' AND watch_date >= started
  GROUP BY ALL),
eligible AS (
  SELECT a.cohort_month, a.month_index, a.active_users, count(*) AS eligible_users
  FROM active a JOIN started s ON s.cohort_month = a.cohort_month AND s.started + 30 * a.month_index <= DATE '2025-12-31'
  GROUP BY ALL)
SELECT cohort_month, month_index, eligible_users, active_users, active_users / eligible_users AS retention FROM eligible"""

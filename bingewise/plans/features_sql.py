"""Reference SQL (DuckDB dialect) for the per-user features and labels."""

from bingewise.plans.cleaning_sql import CLEANED_CTES

SNAPSHOT = "DATE '2025-12-31'"

FEATURE_CTES = f"""{CLEANED_CTES},
watch_feat AS (
  SELECT user_id,
         CAST(date_diff('day', max(watch_date), {SNAPSHOT}) AS INTEGER) AS days_since_last_watch,
         sum(CASE WHEN watch_date >= {SNAPSHOT} - 7 THEN watch_duration_minutes END) AS watch_last_7d,
         sum(CASE WHEN watch_date >= {SNAPSHOT} - 30 THEN watch_duration_minutes END) AS watch_last_30d,
         count(*) AS total_sessions, sum(watch_duration_minutes) AS total_watch_minutes,
         avg(progress_percentage) AS avg_completion_rate
  FROM clean_watch_sessions WHERE watch_date <= {SNAPSHOT} GROUP BY user_id),
rec_feat AS (
  SELECT user_id, avg(CAST(was_clicked AS INTEGER)) AS rec_click_rate,
         avg(recommendation_score) AS avg_rec_score_seen
  FROM clean_rec_events WHERE recommendation_date <= {SNAPSHOT} GROUP BY user_id),
search_feat AS (
  SELECT user_id, count(*) AS total_searches, avg(search_duration_seconds) AS avg_search_time,
         avg(clicked) AS avg_search_click_rate
  FROM clean_search_events WHERE search_date <= {SNAPSHOT} GROUP BY user_id),
review_feat AS (
  SELECT user_id, avg(rating) AS avg_rating_given, avg(sentiment_score) AS avg_sentiment_score
  FROM clean_title_reviews WHERE review_date <= {SNAPSHOT} GROUP BY user_id),
churn_features AS (
  SELECT u.user_id, u.age, u.gender, u.primary_device, u.is_active, w.days_since_last_watch,
         w.watch_last_7d, w.watch_last_30d, w.watch_last_7d / NULLIF(w.watch_last_30d, 0) AS engagement_ratio_7v30,
         w.total_sessions, w.total_watch_minutes, w.avg_completion_rate,
         w.watch_last_7d / NULLIF(w.total_watch_minutes / 4.0 + 1e-9, 0) AS watch_decline_ratio,
         r.rec_click_rate, r.avg_rec_score_seen, s.total_searches, s.avg_search_time, s.avg_search_click_rate,
         v.avg_rating_given, v.avg_sentiment_score,
         CAST(date_diff('day', u.subscription_start_date, {SNAPSHOT}) AS INTEGER) AS tenure_days,
         u.monthly_spend, u.subscription_plan
  FROM clean_subscribers u
  LEFT JOIN watch_feat w ON u.user_id = w.user_id
  LEFT JOIN rec_feat r ON u.user_id = r.user_id
  LEFT JOIN search_feat s ON u.user_id = s.user_id
  LEFT JOIN review_feat v ON u.user_id = v.user_id),
churn_labels AS (
  SELECT user_id,
         CASE WHEN watch_decline_ratio < 0.2 THEN 'Churn' ELSE 'Not Churn' END AS churn_label,
         CAST(CASE WHEN watch_decline_ratio < 0.2 THEN 1 ELSE 0 END AS INTEGER) AS churn_flag,
         CAST(CASE WHEN coalesce(watch_decline_ratio, 0) < 0.2 THEN 1 ELSE 0 END AS INTEGER) AS churn_risk,
         CAST(NOT is_active AS INTEGER) AS inactive
  FROM churn_features)"""

BUILD_CHURN_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM churn_features"

CHURN_LABELS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM churn_labels"

LATEST_WATCH_DATE_SQL = f"WITH {CLEANED_CTES} SELECT max(watch_date) AS snapshot_date FROM clean_watch_sessions"

LABEL_DISTRIBUTION_SQL = f"""
WITH {FEATURE_CTES},
counts AS (
  SELECT 'churn_risk' AS label_name, churn_risk AS class_value, count(*) AS users FROM churn_labels GROUP BY 2
  UNION ALL
  SELECT 'inactive', inactive, count(*) FROM churn_labels GROUP BY 2)
SELECT label_name, class_value, users, users / sum(users) OVER (PARTITION BY label_name) AS share FROM counts"""

SQL_TEXT_REPORT_SQL = f"""
WITH {FEATURE_CTES}
SELECT country, f.subscription_plan, count(*) AS users,
       avg(CASE WHEN watch_decline_ratio < 0.2 THEN 1 ELSE 0 END) AS churn_share, sum(f.monthly_spend) AS monthly_revenue
FROM churn_features f JOIN clean_subscribers USING (user_id) GROUP BY ALL"""

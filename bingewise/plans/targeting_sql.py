"""Reference SQL (DuckDB dialect) for the targeting report on stand-in scores."""

from bingewise.plans.features_sql import FEATURE_CTES

TARGET_CTES = f"""{FEATURE_CTES},
scored AS (
  SELECT user_id, CAST(TRY_CAST(substr(user_id, 2) AS BIGINT) % 4 AS INTEGER) AS segment,
         CAST((TRY_CAST(substr(user_id, 2) AS BIGINT) * 7919) % 1000 AS DOUBLE) / 10.0 AS churn_probability_pct,
         subscription_plan
  FROM churn_features),
targets AS (
  SELECT user_id, segment, churn_probability_pct, subscription_plan FROM scored
  WHERE churn_probability_pct >= 85 AND segment IN (0, 1, 2, 3) AND subscription_plan IS NOT NULL)"""

TARGET_FILTER_LIST_SQL = f"WITH {TARGET_CTES} SELECT * FROM targets"

TARGET_KPIS_SQL = f"""
WITH {TARGET_CTES}
SELECT count(*) AS users, coalesce(avg(churn_probability_pct), 0.0) AS avg_churn_probability,
       count(*) * 15.0 AS revenue_at_risk
FROM targets"""

TARGET_REVENUE_BY_PLAN_SQL = f"""
WITH {TARGET_CTES},
per_plan AS (SELECT subscription_plan, count(*) AS users FROM targets GROUP BY 1)
SELECT p.subscription_plan, p.users, c.monthly_price, p.users * c.monthly_price AS revenue_at_risk
FROM per_plan p LEFT JOIN plan_catalog c ON lower(trim(p.subscription_plan)) = lower(trim(c.plan_name))"""

TARGET_PROBABILITY_HISTOGRAM_SQL = f"""
WITH {TARGET_CTES},
b AS (SELECT min(churn_probability_pct) AS lo, max(churn_probability_pct) AS hi FROM targets),
binned AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0
                   ELSE least(floor((t.churn_probability_pct - b.lo) / ((b.hi - b.lo) / 20)), 19) END AS INTEGER) AS bin,
         b.lo, (b.hi - b.lo) / 20 AS w
  FROM targets t, b)
SELECT bin, lo + bin * w AS lower, lo + bin * w + w AS upper, count(*) AS users FROM binned GROUP BY bin, lo, w"""

TARGET_SEGMENT_COUNTS_SQL = f"""
WITH {TARGET_CTES},
c AS (SELECT segment, count(*) AS users FROM targets GROUP BY 1)
SELECT segment, 'Segment ' || segment AS label, users,
       CAST(row_number() OVER (ORDER BY users DESC, segment) AS INTEGER) AS position
FROM c"""

TARGET_PREVIEW_SQL = f"""
WITH {TARGET_CTES}
SELECT CAST(row_number() OVER (ORDER BY churn_probability_pct DESC, user_id) AS INTEGER) AS position, user_id,
       segment, churn_probability_pct, subscription_plan
FROM targets ORDER BY churn_probability_pct DESC, user_id LIMIT 10"""

THRESHOLD_PREDICTIONS_SQL = f"""
WITH {TARGET_CTES},
p AS (SELECT user_id, CAST((TRY_CAST(substr(user_id, 2) AS BIGINT) * 7919) % 1000 AS DOUBLE) / 1000.0 AS p0
      FROM churn_features)
SELECT user_id, p0, CAST(CASE WHEN p0 > 0.3 THEN 0 ELSE 1 END AS INTEGER) AS predicted FROM p"""

RETENTION_OFFER_SIMULATION_SQL = f"""
WITH {TARGET_CTES},
priced AS (
  SELECT monthly_price AS m, churn_probability_pct / 100 AS p
  FROM targets JOIN plan_catalog ON lower(trim(subscription_plan)) = lower(trim(plan_name))),
offers AS (SELECT d, e FROM (VALUES (10), (20), (30)) x(d), (VALUES (25), (50), (75)) y(e)),
found AS (
  SELECT d AS discount_pct, e AS effect_pct, count(m) AS users, coalesce(sum(m * (1 - p)), 0) AS revenue_without,
         coalesce(sum(m * (1 - d / 100) * (1 - p * (1 - e / 100))), 0) AS revenue_with
  FROM offers LEFT JOIN priced ON true GROUP BY ALL)
SELECT *, revenue_with - revenue_without AS net_gain FROM found"""

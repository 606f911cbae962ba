"""Reference SQL (DuckDB dialect) for the deterministic modelling steps."""

from bingewise.plans.features_sql import FEATURE_CTES
from bingewise.plans.modelling import STANDARDIZED_FEATURES

CLASS_WEIGHTS_SQL = f"""
WITH {FEATURE_CTES},
c AS (SELECT churn_risk AS class_value, count(*) AS users FROM churn_labels GROUP BY 1)
SELECT class_value, users, sum(users) OVER () / (count(*) OVER () * users) AS weight FROM c"""

ONE_HOT_CATEGORICALS_SQL = f"""
WITH {FEATURE_CTES},
lv AS (
  SELECT DISTINCT 'gender' AS column_name, gender AS level FROM churn_features WHERE gender IS NOT NULL
  UNION ALL SELECT DISTINCT 'primary_device', primary_device FROM churn_features WHERE primary_device IS NOT NULL
  UNION ALL SELECT DISTINCT 'subscription_plan', subscription_plan FROM churn_features WHERE subscription_plan IS NOT NULL),
kept AS (
  SELECT column_name, level FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) AS rn FROM lv) WHERE rn > 1),
vals AS (
  SELECT user_id, 'gender' AS column_name, gender AS value FROM churn_features
  UNION ALL SELECT user_id, 'primary_device', primary_device FROM churn_features
  UNION ALL SELECT user_id, 'subscription_plan', subscription_plan FROM churn_features)
SELECT v.user_id, v.column_name, k.level, CAST(coalesce(v.value = k.level, false) AS INTEGER) AS indicator
FROM vals v JOIN kept k ON v.column_name = k.column_name"""


def _z(c: str) -> str:
    x = f"CAST(coalesce({c}, 0) AS DOUBLE)"
    sd = f"stddev_pop({x}) OVER ()"
    return f"CASE WHEN {sd} = 0 THEN 0.0 ELSE ({x} - avg({x}) OVER ()) / {sd} END AS {c}"


STANDARDIZED_FEATURES_SQL = (
    f"WITH {FEATURE_CTES} SELECT user_id, {', '.join(_z(c) for c in STANDARDIZED_FEATURES)} FROM churn_features"
)

CLASSIFICATION_METRICS_SQL = f"""
WITH {FEATURE_CTES},
p AS (
  SELECT l.churn_risk AS t,
         CASE WHEN CAST((TRY_CAST(substr(l.user_id, 2) AS BIGINT) * 7919) % 1000 AS DOUBLE) / 1000.0 > 0.3
              THEN 0 ELSE 1 END AS p
  FROM churn_labels l),
per AS (
  SELECT c AS cls,
         count(*) FILTER (WHERE t = c AND p = c) AS tp,
         count(*) FILTER (WHERE t <> c AND p = c) AS fp,
         count(*) FILTER (WHERE t = c AND p <> c) AS fn
  FROM p, (SELECT 0 AS c UNION ALL SELECT 1) GROUP BY c),
m AS (
  SELECT cls, tp + fn AS support,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m)
SELECT 'accuracy' AS metric, (SELECT avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) FROM p) AS value
UNION ALL SELECT 'recall', recall FROM f WHERE cls = 1
UNION ALL SELECT 'f1', f1 FROM f WHERE cls = 1
UNION ALL SELECT 'precision_' || cls, precision FROM f
UNION ALL SELECT 'recall_' || cls, recall FROM f
UNION ALL SELECT 'f1_' || cls, f1 FROM f
UNION ALL SELECT 'support_' || cls, CAST(support AS DOUBLE) FROM f"""

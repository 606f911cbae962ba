import pytest

from bingewise import jobs
from bingewise.plans import exploration_sql, modelling_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.user_activity_summary, exploration_sql.USER_ACTIVITY_SUMMARY_SQL, ["user_id"]),
    (jobs.auto_depth1_features, exploration_sql.AUTO_DEPTH1_FEATURES_SQL, ["user_id"]),
    (jobs.legacy_engagement_features, exploration_sql.LEGACY_ENGAGEMENT_FEATURES_SQL, ["user_id"]),
    (jobs.dense_session_index, exploration_sql.DENSE_SESSION_INDEX_SQL, ["row_index"]),
    (jobs.missing_value_report, exploration_sql.MISSING_VALUE_REPORT_SQL, ["table_name", "column_name"]),
    (jobs.raw_table_inspection, exploration_sql.RAW_TABLE_INSPECTION_SQL, ["table_name", "column_name"]),
    (jobs.class_weights, modelling_sql.CLASS_WEIGHTS_SQL, ["class_value"]),
    (jobs.one_hot_categoricals, modelling_sql.ONE_HOT_CATEGORICALS_SQL, ["user_id", "column_name", "level"]),
    (jobs.standardized_features, modelling_sql.STANDARDIZED_FEATURES_SQL, ["user_id"]),
    (jobs.classification_metrics, modelling_sql.CLASSIFICATION_METRICS_SQL, ["metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)


ODD = ["user_activity_summary", "auto_depth1_features", "dense_session_index", "missing_value_report"]


@pytest.mark.parametrize("job,sql,key", [c for c in CASES if c[0].__name__ in ODD], ids=ODD)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, key=key)

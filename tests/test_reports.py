import pytest
from pyspark.sql import functions as F

from bingewise import jobs
from bingewise.plans import audience_sql, cleaning_sql, cohorts_sql, content_sql, diagnosis_sql, features_sql, targeting_sql
from bingewise.sources.tables import run_sql_over
from tests.compare import assert_same_rows

CASES = [
    (jobs.build_churn_features, features_sql.BUILD_CHURN_FEATURES_SQL, ["user_id"]),
    (jobs.churn_labels, features_sql.CHURN_LABELS_SQL, ["user_id"]),
    (jobs.latest_watch_date, features_sql.LATEST_WATCH_DATE_SQL, None),
    (jobs.label_distribution, features_sql.LABEL_DISTRIBUTION_SQL, ["label_name", "class_value"]),
    (jobs.rating_fill_summary, cleaning_sql.RATING_FILL_SUMMARY_SQL, None),
    (jobs.cleaned_table_profile, cleaning_sql.CLEANED_TABLE_PROFILE_SQL, ["table_name"]),
    (jobs.content_sessions, content_sql.CONTENT_SESSIONS_SQL, ["session_id"]),
    (jobs.content_titles, content_sql.CONTENT_TITLES_SQL, ["movie_id"]),
    (jobs.content_filter_options, content_sql.CONTENT_FILTER_OPTIONS_SQL, ["option_type", "value"]),
    (jobs.content_filtered_sessions, content_sql.CONTENT_FILTERED_SESSIONS_SQL, ["session_id"]),
    (jobs.content_kpis, content_sql.CONTENT_KPIS_SQL, None),
    (jobs.content_quality_origin, content_sql.CONTENT_QUALITY_ORIGIN_SQL, ["origin", "rating_bucket"]),
    (jobs.content_quality_pivot, content_sql.CONTENT_QUALITY_PIVOT_SQL, ["rating_bucket"]),
    (jobs.content_subscriber_health, content_sql.CONTENT_SUBSCRIBER_HEALTH_SQL, ["origin"]),
    (jobs.content_active_by_bucket, content_sql.CONTENT_ACTIVE_BY_BUCKET_SQL, ["origin", "rating_bucket"]),
    (jobs.content_box_stats, content_sql.CONTENT_BOX_STATS_SQL, ["origin"]),
    (jobs.content_rating_vs_yield, content_sql.CONTENT_RATING_VS_YIELD_SQL, ["movie_id"]),
    (jobs.content_yield, content_sql.CONTENT_YIELD_SQL, ["origin", "rating_bucket"]),
    (jobs.content_top_titles, content_sql.CONTENT_TOP_TITLES_SQL, ["position"]),
    (jobs.content_genre_origin, content_sql.CONTENT_GENRE_ORIGIN_SQL, ["origin", "genre_primary"]),
    (jobs.content_genre_gap, content_sql.CONTENT_GENRE_GAP_SQL, ["genre_primary"]),
    (jobs.content_title_count_pivot, content_sql.CONTENT_TITLE_COUNT_PIVOT_SQL, ["genre_primary"]),
    (jobs.rating_bucket_sentiment, content_sql.RATING_BUCKET_SENTIMENT_SQL, ["rating_bucket"]),
    (jobs.trending_titles_weekly, content_sql.TRENDING_TITLES_WEEKLY_SQL, ["week_start", "rank"]),
    (jobs.highly_rated_titles, content_sql.HIGHLY_RATED_TITLES_SQL, ["movie_id"]),
    (jobs.diag_search_failure, diagnosis_sql.DIAG_SEARCH_FAILURE_SQL, ["churn_label"]),
    (jobs.diag_failed_queries, diagnosis_sql.DIAG_FAILED_QUERIES_SQL, ["position"]),
    (jobs.diag_tenure, diagnosis_sql.DIAG_TENURE_SQL, ["tenure_months"]),
    (jobs.diag_bounce, diagnosis_sql.DIAG_BOUNCE_SQL, ["genre_primary", "churn_label"]),
    (jobs.diag_summary, diagnosis_sql.DIAG_SUMMARY_SQL, None),
    (jobs.diag_bounce_reference, diagnosis_sql.DIAG_BOUNCE_REFERENCE_SQL, None),
    (jobs.target_filter_list, targeting_sql.TARGET_FILTER_LIST_SQL, ["user_id"]),
    (jobs.target_kpis, targeting_sql.TARGET_KPIS_SQL, None),
    (jobs.target_revenue_by_plan, targeting_sql.TARGET_REVENUE_BY_PLAN_SQL, ["subscription_plan"]),
    (jobs.target_probability_histogram, targeting_sql.TARGET_PROBABILITY_HISTOGRAM_SQL, ["bin"]),
    (jobs.target_segment_counts, targeting_sql.TARGET_SEGMENT_COUNTS_SQL, ["segment"]),
    (jobs.target_preview, targeting_sql.TARGET_PREVIEW_SQL, ["position"]),
    (jobs.threshold_predictions, targeting_sql.THRESHOLD_PREDICTIONS_SQL, ["user_id"]),
    (jobs.cleaning_removed_rows, cleaning_sql.CLEANING_REMOVED_ROWS_SQL, ["table_name", "position"]),
    (jobs.watch_days_since_signup, cohorts_sql.WATCH_DAYS_SINCE_SIGNUP_SQL, ["session_id"]),
    (jobs.signup_cohort_retention, cohorts_sql.SIGNUP_COHORT_RETENTION_SQL, ["cohort_month", "month_index"]),
    (jobs.title_performance_matrix, content_sql.TITLE_PERFORMANCE_MATRIX_SQL, ["movie_id"]),
    (jobs.retention_offer_simulation, targeting_sql.RETENTION_OFFER_SIMULATION_SQL, ["discount_pct", "effect_pct"]),
    (jobs.cleaning_filled_values, cleaning_sql.CLEANING_FILLED_VALUES_SQL, ["table_name", "column_name"]),
    (jobs.titles_watched_together, audience_sql.TITLES_WATCHED_TOGETHER_SQL, ["movie_id", "position"]),
    (jobs.regional_engagement_trends, audience_sql.REGIONAL_TRENDS_SQL, ["country", "month"]),
    (jobs.quality_elasticity, audience_sql.QUALITY_ELASTICITY_SQL, ["audience", "origin"]),
    (jobs.external_rating_comparison, audience_sql.EXTERNAL_RATING_COMPARISON_SQL, ["movie_id"]),
    (jobs.sql_text_report, features_sql.SQL_TEXT_REPORT_SQL, ["country", "subscription_plan"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "build_churn_features", "content_titles", "diag_failed_queries", "content_box_stats",
    "target_revenue_by_plan", "diag_tenure", "trending_titles_weekly", "cleaning_removed_rows",
    "watch_days_since_signup", "signup_cohort_retention", "title_performance_matrix", "sql_text_report",
    "cleaning_filled_values", "titles_watched_together", "regional_engagement_trends", "quality_elasticity",
    "external_rating_comparison",
}]


@pytest.mark.parametrize("job,sql,key", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, key=key)


def test_removed_rows_add_up_to_the_cleaned_tables(spark, odd_dir):
    rows = jobs.cleaning_removed_rows(spark, odd_dir).collect()
    left = {row["table_name"]: row["rows_before"] for row in rows if row["position"] == 1}
    for row in rows:
        left[row["table_name"]] -= row["removed_rows"]
    profile = jobs.cleaned_table_profile(spark, odd_dir).collect()
    assert left == {row["table_name"]: row[1] for row in profile}


def test_a_sql_text_builds_only_the_tables_it_names(spark):
    built = []

    def table(name):
        return lambda: built.append(name) or spark.range(3).withColumn("name", F.lit(name))

    known = {name: table(name) for name in ("titles", "sessions", "users")}
    text = "WITH own AS (SELECT id FROM Titles) SELECT o.id FROM own o WHERE id IN (SELECT id FROM users WHERE name <> 'sessions')"
    assert run_sql_over(spark, known, text).count() == 3
    assert sorted(built) == ["titles", "users"]
    spark.range(1).createOrReplaceTempView("left_over")
    with pytest.raises(ValueError, match="left_over"):
        run_sql_over(spark, known, "SELECT * FROM left_over JOIN titles")


def test_the_report_text_can_be_set(spark, sf_dir):
    spark.conf.set(jobs.REPORT_SQL_SETTING, "SELECT count(*) AS n FROM subscribers")
    try:
        assert jobs.sql_text_report(spark, sf_dir).first()["n"] == jobs.clean_subscribers(spark, sf_dir).count()
    finally:
        spark.conf.unset(jobs.REPORT_SQL_SETTING)

"""Runnable jobs: each takes a session and the folder of raw exports and
returns its result as a DataFrame. Jobs that must leave files behind (cleaned
copies, the feature table, model artifacts, exports) write them under a fresh
run folder below the session's shared folder (``spark.checkpoint.dir``) and
return the result read back from the written copy, which also cuts the
lineage of long plans."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bingewise.functions.columns import iso_date
from bingewise.operators.contributions import feature_contributions, read_leaves
from bingewise.operators.encoding import one_hot_long
from bingewise.operators.fill import nan_as_null, zero_fill_numeric
from bingewise.operators.fitting import spread_rows
from bingewise.operators.profile import missing_value_report as _missing_report
from bingewise.operators.profile import table_inspection, table_profile
from bingewise.operators.scaling import stats_frame
from bingewise.operators.smote import smote
from bingewise.plans import (
    approx,
    audience,
    cleaning,
    cohorts,
    content,
    diagnosis,
    exploration,
    features,
    labels,
    modelling,
    segments,
    targeting,
)
from bingewise.plans.backtest import RESULT_SCHEMA, backtest_warnings
from bingewise.plans.cleaning import MEDIAN_COLUMNS
from bingewise.plans.filled_values import REPORT_SCHEMA, fill_caught, find_fills
from bingewise.plans.history import churn_history, month_ends, write_snapshots
from bingewise.plans.model_matrix import gap_free_matrix
from bingewise.plans.pipeline import DEFAULT_SNAPSHOT, ServiceData
from bingewise.plans.removed_rows import removed_rows
from bingewise.plans.selection import select_model
from bingewise.session import ensure_checkpoint_dir, new_run_dir, shared_dir
from bingewise.sources.published import TableSet, current_set
from bingewise.sources.schemas import CLEANED_TABLES, RAW_SCHEMAS
from bingewise.sources.sinks import export_dated_csv, latest_run, write_csv, write_parquet, write_typed_and_csv
from bingewise.sources.tables import read_tables, run_sql_over, table_path
from bingewise.streaming.feature_refresh import ChurnFeatureRefresh
from bingewise.streaming.monitors import RecClickThroughStream, SearchFailureStream
from bingewise.streaming.watch import WatchStream

log = logging.getLogger(__name__)

# Sidebar choices of the content report used by the filtered-session job.
REPORT_GENRES = ["Drama", "Comedy", "Thriller"]
REPORT_PLANS = ["Standard", "Premium"]
REPORT_ORIGIN = "Original"


def _per_data(job: str, data_dir: str) -> str:
    """Results that later runs read are kept per data folder, so data sets never mix."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{job}/data={digest}"


def _published(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{shared_dir(spark)}/bingewise/{_per_data(job, data_dir)}"


# ------------------------------------------------------------------ cleaning

def _clean_and_write(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    data = ServiceData(spark, data_dir, report=True)
    cleaned = data.cleaned_table(table)
    folder = new_run_dir(spark, f"clean_{table}")
    typed, _ = write_typed_and_csv(cleaned, folder, table)
    data.counters[table].log_summary()
    return spark.read.parquet(typed)


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "subscribers")


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "titles")


def clean_watch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "watch_sessions")


def clean_rec_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "rec_events")


def clean_search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "search_events")


def clean_title_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_write(spark, data_dir, "title_reviews")


def clean_all_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all six tables, write typed and CSV copies, return their profile.

    The run ends with the catch-all fill, for gaps that no rule of a table covers.
    """
    data = ServiceData(spark, data_dir, report=True)
    folder = out_dir or new_run_dir(spark, "clean_all_tables")
    cleaned = data.cleaned()
    fills = find_fills(data.raw, list(CLEANED_TABLES), {name: data.medians(name) for name in MEDIAN_COLUMNS})
    written = {}
    for name, df in cleaned.items():
        written[name], _ = write_typed_and_csv(fill_caught(df, name, fills), folder, name)
        data.counters[name].log_summary()
    return table_profile({name: spark.read.parquet(path) for name, path in written.items()})


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_tables(spark, data_dir, list(CLEANED_TABLES))
    return _missing_report(raw)


def raw_table_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_inspection(read_tables(spark, data_dir, list(RAW_SCHEMAS)))


def rating_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return cleaning.rating_fill_summary(data.raw("titles"), data.raw("title_ratings_ext"))


def cleaned_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(ServiceData(spark, data_dir).cleaned())


def cleaning_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each rule of the cleaning removes from each export."""
    return removed_rows(ServiceData(spark, data_dir).raw)


def cleaning_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many missing values the cleaning run fills in each column, by which rule and with what."""
    fills = find_fills(ServiceData(spark, data_dir).raw, list(CLEANED_TABLES))
    return spark.createDataFrame([tuple(vars(fill).values()) for fill in fills], REPORT_SCHEMA)


# ------------------------------------------------------------------ features

def build_churn_features(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Build the feature table and store it in place of the previous version.

    ``current_features`` gives readers the newest version that is complete.
    """
    new = TableSet(spark, _published(spark, "churn_features", data_dir))
    stored = new.write("churn_features", ServiceData(spark, data_dir, snapshot).features)
    new.commit()
    return stored


def current_features(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The stored feature table of these exports; None when none was built yet."""
    folder = current_set(spark, _published(spark, "churn_features", data_dir))
    return spark.read.parquet(f"{folder}/churn_features") if folder else None


def churn_training_history(
    spark: SparkSession, data_dir: str, first: str = "2023-01-31", last: str = "2025-11-30"
) -> DataFrame:
    """Month-end features of every user with the churn risk 30 days later, stored by snapshot."""
    data = ServiceData(spark, data_dir)
    data.prepare_medians("watch_sessions", "rec_events", "search_events", "title_reviews")
    history = churn_history(
        data.subscribers, data.watch_sessions, data.rec_events, data.search_events, data.title_reviews,
        month_ends(dt.date.fromisoformat(first), dt.date.fromisoformat(last)),
    )
    folder = f"{new_run_dir(spark, 'churn_training_history')}/history"
    write_snapshots(history, folder)
    return spark.read.schema(history.schema).parquet(folder).select(*history.columns)


def churn_early_warning_backtest(
    spark: SparkSession, data_dir: str, first: str = "2025-06-30", last: str = "2025-11-30"
) -> DataFrame:
    """Per month's end, how well a model trained on the past and today's risk label warn of next month's churn risk."""
    ensure_checkpoint_dir(spark)
    test_dates = month_ends(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
    return spark.createDataFrame(backtest_warnings(churn_training_history(spark, data_dir), test_dates), RESULT_SCHEMA)


def watch_days_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return cohorts.watch_days_since_signup(data.watch_sessions, data.subscribers)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return cohorts.cohort_retention(data.unfilled_sessions.join(data.movie_ids, "movie_id", "left_semi"), data.subscribers, data.snapshot)


# The setting that holds the SQL text of the report, and the text where it is not set.
REPORT_SQL_SETTING = "spark.bingewise.report.sql"
REPORT_SQL = """
SELECT s.country, f.subscription_plan, COUNT(*) AS users,
       AVG(CASE WHEN f.watch_decline_ratio < 0.2 THEN 1 ELSE 0 END) AS churn_share,
       SUM(f.monthly_spend) AS monthly_revenue
FROM churn_features f JOIN subscribers s ON s.user_id = f.user_id
GROUP BY s.country, f.subscription_plan"""


def sql_text_report(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    """The rows of an analyst's SQL text over the cleaned tables and ``churn_features``."""
    data = ServiceData(spark, data_dir)
    builders = {name: partial(data.cleaned_table, name) for name in CLEANED_TABLES}
    builders["churn_features"] = lambda: data.features
    return run_sql_over(spark, builders, sql or spark.conf.get(REPORT_SQL_SETTING, REPORT_SQL))


def latest_watch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return features.latest_watch_date(data.unfilled_sessions.join(data.movie_ids, "movie_id", "left_semi"))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServiceData(spark, data_dir).labels


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_distribution(ServiceData(spark, data_dir).labels)


# ------------------------------------------------------------------- content

def content_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServiceData(spark, data_dir).session_facts


def content_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServiceData(spark, data_dir).title_facts


def content_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.filter_options(ServiceData(spark, data_dir).session_facts)


def content_filtered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = ServiceData(spark, data_dir).session_facts
    return content.filtered_session_list(sessions, REPORT_GENRES, REPORT_PLANS, REPORT_ORIGIN)


def content_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return content.content_kpis(data.title_facts, data.session_facts)


def content_quality_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.quality_by_origin(ServiceData(spark, data_dir).session_facts)


def content_quality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.quality_pivot(ServiceData(spark, data_dir).session_facts)


def content_subscriber_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.subscriber_health(ServiceData(spark, data_dir).session_facts)


def content_active_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.active_by_bucket(ServiceData(spark, data_dir).session_facts)


def content_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.box_stats(ServiceData(spark, data_dir).title_facts)


def content_rating_vs_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.rating_vs_yield(ServiceData(spark, data_dir).title_facts)


def content_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.audience_yield(ServiceData(spark, data_dir).title_facts)


def content_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.top_titles(ServiceData(spark, data_dir).title_facts)


def content_genre_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.genre_by_origin(ServiceData(spark, data_dir).session_facts)


def content_genre_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.genre_gap(ServiceData(spark, data_dir).session_facts)


def content_title_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.title_count_pivot(ServiceData(spark, data_dir).title_facts)


def title_performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    data.prepare_medians("titles", "watch_sessions", "title_reviews")
    return content.title_performance(data.title_facts, data.watch_sessions, data.title_reviews)


def titles_watched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return audience.titles_watched_together(data.unfilled_sessions.join(data.movie_ids, "movie_id", "left_semi"))


def regional_engagement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    data.prepare_medians("titles", "watch_sessions")
    return audience.regional_trends(data.watch_sessions, data.subscribers, data.titles)


def quality_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    users, _ = targeting.with_top_value_cohort(data.subscribers, _light_logs(data)[2], data.snapshot)
    return audience.quality_elasticity(data.session_facts, users.where("_cohort"))


def external_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    data.prepare_medians("titles", "title_reviews")
    return audience.external_rating_comparison(
        data.titles, data.raw("title_ratings_ext"), data.title_reviews, data.unfilled_sessions
    )


def _write_report(spark: SparkSession, report: str, tables: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Write each table of a report and return the manifest (table, rows, path)."""
    folder = folder or new_run_dir(spark, report)
    rows = []
    for name, df in tables.items():
        path = write_parquet(df, f"{folder}/{name}")
        rows.append((report, name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, table_name string, row_count bigint, path string")


def content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the content report from one set of facts; returns the manifest."""
    ensure_checkpoint_dir(spark)
    data = ServiceData(spark, data_dir)
    sessions, titles = data.session_facts.checkpoint(), data.title_facts.checkpoint()
    return _write_report(spark, "content_report", _content_tables(sessions, titles))


def _content_tables(sessions: DataFrame, titles: DataFrame) -> dict[str, DataFrame]:
    """The tables of the content report.

    The sidebar narrows the session tables; title tables stay unfiltered.
    An empty selection stops the report after the unfiltered tables.
    """
    tables = {
        "session_facts": sessions,
        "title_facts": titles,
        "kpis": content.content_kpis(titles, sessions),
        "filter_options": content.filter_options(sessions),
        "box_stats": content.box_stats(titles),
        "rating_vs_yield": content.rating_vs_yield(titles),
        "yield": content.audience_yield(titles),
        "top_titles": content.top_titles(titles),
        "title_count_pivot": content.title_count_pivot(titles),
    }
    filtered = content.filter_sessions(sessions, REPORT_GENRES, REPORT_PLANS, REPORT_ORIGIN)
    if not filtered.isEmpty():
        tables.update({
            "quality_origin": content.quality_by_origin(filtered),
            "quality_pivot": content.quality_pivot(filtered),
            "subscriber_health": content.subscriber_health(filtered),
            "active_by_bucket": content.active_by_bucket(filtered),
            "genre_origin": content.genre_by_origin(filtered),
            "genre_gap": content.genre_gap(filtered),
        })
    else:
        log.warning("content report: the sidebar selection holds no sessions")
    return tables


def rating_bucket_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return content.rating_bucket_sentiment(data.title_reviews, data.titles)


def trending_titles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return content.trending_titles_weekly(data.unfilled_sessions, data.movie_ids)


def highly_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.highly_rated_titles(ServiceData(spark, data_dir).titles)


# ----------------------------------------------------------------- diagnosis

def diag_search_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return diagnosis.search_failure_by_label(data.search_events, data.features)


def diag_failed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return diagnosis.failed_queries_of_churners(data.search_events, data.features)


def diag_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.tenure_churn(ServiceData(spark, data_dir).features)


def diag_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return diagnosis.bounce_by_genre(data.watch_sessions, data.titles, data.features)


def _diagnosis_parts(data: ServiceData):
    return (
        diagnosis.tenure_churn(data.features),
        diagnosis.bounce_by_genre(data.watch_sessions, data.titles, data.features),
        diagnosis.search_failure_by_label(data.search_events, data.features),
    )


def churn_diagnosis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the diagnosis report; returns the manifest."""
    ensure_checkpoint_dir(spark)
    data = ServiceData(spark, data_dir)
    data.use_stored("features", data.features.checkpoint())
    return _write_report(spark, "churn_diagnosis_report", _diagnosis_tables(data))


def _diagnosis_tables(data: ServiceData) -> dict[str, DataFrame]:
    tenure, bounce, search_failure = _diagnosis_parts(data)
    tables = {
        "search_failure": search_failure,
        "failed_queries": diagnosis.failed_queries_of_churners(data.search_events, data.features),
        "tenure": tenure,
        "bounce": bounce,
        "summary": diagnosis.diagnosis_summary(tenure, bounce, search_failure),
        "bounce_reference": diagnosis.bounce_reference(bounce),
    }
    folder = _latest_training_run(data.spark, data.data_dir)
    tables["top_drivers"] = diagnosis.importance_top(modelling.stored_importances(data.spark, folder))
    return tables


def dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build every table that the dashboards read and replace the last set as a whole.

    All tables come from the files that the exports consist of at the start, and
    each is built from the stored copies of those before it. The target list of
    the stored churn model is published with them. ``current_set`` names the
    folder that readers use; a run that fails leaves it as it was. Returns the
    rows of each table; for the two reports, their number of tables.
    """
    data = ServiceData(spark, data_dir)
    for name in (*CLEANED_TABLES, "title_ratings_ext"):
        data.raw(name)
    new = TableSet(spark, root or _published(spark, "dashboard_refresh", data_dir))
    data.prepare_medians("titles", "watch_sessions", "rec_events", "search_events", "title_reviews")
    names = {f"clean_{table}": table for table in CLEANED_TABLES} | {
        "build_churn_features": "features", "churn_labels": "labels",
        "content_sessions": "session_facts", "content_titles": "title_facts",
    }
    stored = {name: data.use_stored(part, new.write(name, getattr(data, part))) for name, part in names.items()}
    reports = {
        "content_report": _content_tables(data.session_facts, data.title_facts),
        "churn_diagnosis_report": _diagnosis_tables(data),
    }
    for name, tables in reports.items():
        stored[name] = new.write(name, _write_report(spark, name, tables, f"{new.folder}/{name}_tables"))
    new.write("churn_targets", targeting.target_filter(modelling.score_users(data.features, _latest_artifacts(spark, data_dir)), 85.0))
    rows = [(name, table.count()) for name, table in stored.items()]
    new.commit()
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def _light_logs(data: ServiceData):
    """Deduplicated logs with parsed dates, for analyses that need no parent checks."""
    search = cleaning.drop_repeats(nan_as_null(data.raw("search_events")), "search_events").withColumn(
        "search_date", iso_date("search_date")
    )
    recs = cleaning.drop_repeats(nan_as_null(data.raw("rec_events")), "rec_events").withColumn(
        "recommendation_date", iso_date("recommendation_date")
    )
    watch = cleaning.dedupe_watch_sessions(data.raw("watch_sessions")).withColumn("watch_date", iso_date("watch_date"))
    return search, recs, watch


def search_rec_dropoff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    search, recs, watch = _light_logs(ServiceData(spark, data_dir))
    return diagnosis.feature_dropoff_matrix(search, recs, watch)


def failed_queries_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    search, _, _ = _light_logs(data)
    return diagnosis.failed_queries_per_feature(search, data.raw("subscribers").select("user_id"))


def top_value_cohort_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    _, _, watch = _light_logs(data)
    return targeting.top_value_cohort_exposure(data.subscribers, watch, data.snapshot)


def diag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.diagnosis_summary(*_diagnosis_parts(ServiceData(spark, data_dir)))


def diag_bounce_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return diagnosis.bounce_reference(diagnosis.bounce_by_genre(data.watch_sessions, data.titles, data.features))


# ----------------------------------------------------------------- targeting

def _stand_in_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = targeting.stand_in_scores(ServiceData(spark, data_dir).features)
    return targeting.target_filter(scored)


def target_filter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in_targets(spark, data_dir)


def target_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.target_kpis(_stand_in_targets(spark, data_dir))


def target_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    targets = targeting.target_filter(targeting.stand_in_scores(data.features))
    return targeting.revenue_by_plan(targets, data.raw("plan_catalog"))


def target_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.probability_histogram(_stand_in_targets(spark, data_dir))


def target_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.segment_counts(_stand_in_targets(spark, data_dir))


def target_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.target_preview(_stand_in_targets(spark, data_dir))


def retention_offer_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    targets = targeting.target_filter(targeting.stand_in_scores(data.features))
    return targeting.simulate_offers(targets, data.raw("plan_catalog"))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.threshold_predictions(ServiceData(spark, data_dir).features)


# ------------------------------------------------------------- exploration

def _raw_children(data: ServiceData) -> dict[str, DataFrame]:
    return {name: data.raw(name) for name in ("watch_sessions", "rec_events", "search_events", "title_reviews")}


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return exploration.user_activity_summary(
        data.raw("subscribers"), data.raw("titles"), data.raw("watch_sessions"), data.raw("rec_events"),
        data.raw("search_events"), data.raw("title_reviews"),
    )


def auto_depth1_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return exploration.auto_depth1_features(data.raw("subscribers"), _raw_children(data))


def sample_users_with_children(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Seeded user sample; writes the sampled accounts and their child rows."""
    data = ServiceData(spark, data_dir)
    sample = exploration.sample_users(data.raw("subscribers"), n, seed).checkpoint(eager=True)
    children = _raw_children(data)
    folder = new_run_dir(spark, "sample_users_with_children")
    write_parquet(data.raw("subscribers").join(F.broadcast(sample), "user_id", "left_semi"), f"{folder}/subscribers")
    for name, df in exploration.sampled_children(sample, children).items():
        write_parquet(df, f"{folder}/{name}")
    return exploration.sample_child_counts(sample, children)


def dense_session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return exploration.dense_session_index(ServiceData(spark, data_dir).raw("watch_sessions"))


def legacy_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return exploration.legacy_engagement_features(data.subscribers, data.titles, data.watch_sessions)


def generic_clean_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return exploration.generic_clean_joined(data.raw("titles"), data.raw("watch_sessions"))


# ----------------------------------------------------------------- approximate

def approx_title_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_title_unique_viewers(ServiceData(spark, data_dir).raw("watch_sessions"))


def approx_median_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return approx.approx_median_fills({t: data.raw(t) for t, _ in approx.MEDIAN_FILL_COLUMNS})


def approx_genre_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    return approx.approx_genre_watch_quantiles(data.watch_sessions, data.titles)


def approx_top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_search_queries(ServiceData(spark, data_dir).raw("search_events"))


# ------------------------------------------------------------------- models

def one_hot_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _stored_features(spark, data_dir)
    return one_hot_long(feats, "user_id", ["gender", "primary_device", "subscription_plan"])


def gap_free_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that every user has, in long form; the dropped ones are stored beside the matrix."""
    matrix, dropped = gap_free_matrix(_stored_features(spark, data_dir))
    folder = new_run_dir(spark, "gap_free_model_matrix")
    log.info("features dropped for their missing values: %s", dropped)
    report = spark.createDataFrame(list(dropped.items()), "feature string, missing_values long")
    write_csv(report, f"{folder}/dropped_features_csv")
    return spark.read.parquet(write_parquet(matrix, f"{folder}/matrix"))


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, checkpointed: fits read it many times, the raw logs only once."""
    ensure_checkpoint_dir(spark)
    return ServiceData(spark, data_dir).features.checkpoint()


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored features; the fitted means and deviations are stored beside them."""
    scaled, stats = modelling.standardized_features(_stored_features(spark, data_dir))
    stats_frame(spark, stats).write.parquet(f"{new_run_dir(spark, 'standardized_features')}/scaler")
    return scaled


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.stratified_split(ServiceData(spark, data_dir).labels)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.class_weights(ServiceData(spark, data_dir).labels)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    data = ServiceData(spark, data_dir)
    data.use_stored("features", data.features.checkpoint())
    scaled, _ = modelling.standardized_features(data.features)
    rows = scaled.join(data.labels.select("user_id", "churn_risk"), "user_id")
    return smote(rows, modelling.STANDARDIZED_FEATURES, "churn_risk", "user_id", ratio=0.2, k=5, seed=42)


def segment_users_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per user; the scaler, centres and segment order are stored.

    The feature table (one row per user) is checkpointed once, so the scaler,
    the k-means fit and the assignment read it instead of each rebuilding it
    from the raw logs.
    """
    ensure_checkpoint_dir(spark)
    feats = _stored_features(spark, data_dir)
    model = segments.fit_segments(feats, k=4, seed=42)
    model.save(spark, new_run_dir(spark, "segment_users_kmeans"))
    return model.assign(zero_fill_numeric(feats))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    feats = _stored_features(spark, data_dir)
    model = segments.fit_segments(feats, k=4, seed=42)
    profile = segments.segment_profile(model.assign(zero_fill_numeric(feats)), feats)
    path = write_parquet(profile, f"{new_run_dir(spark, 'segment_profile')}/segment_profile")
    write_csv(spark.read.parquet(path).orderBy("segment"), f"{path}_csv")
    return spark.read.parquet(path)


def segment_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.elbow_curve(_stored_features(spark, data_dir))


def segment_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.pca_projection(_stored_features(spark, data_dir))


TRAINING_JOB = "train_churn_model"


COMPLETE = "complete"


def _exports_digest(spark: SparkSession, data_dir: str) -> str:
    """A check sum over all rows of the exports that the features are built from, in any order."""
    data = ServiceData(spark, data_dir)
    sums = [
        data.raw(name).select(F.xxhash64(*data.raw(name).columns).cast("decimal(20,0)").alias("h"))
        .agg(F.lit(name).alias("name"), F.count("h").alias("n"), F.sum("h").alias("h"))
        for name in CLEANED_TABLES
    ]
    return hashlib.sha1(repr(sorted(map(tuple, reduce(DataFrame.union, sums).collect()))).encode()).hexdigest()


def _train(spark: SparkSession, data_dir: str, folder: str, n_trees: int = 1000) -> DataFrame:
    """Train into ``folder``. The mark of completion, which names the exports' state, is
    written last, so that a run which stopped halfway is never scored with."""
    state = _exports_digest(spark, data_dir)
    metrics = modelling.train_churn_model(_stored_features(spark, data_dir), folder, n_trees=n_trees).metrics
    spark.createDataFrame([(state,)], "exports string").coalesce(1).write.parquet(f"{folder}/{COMPLETE}")
    return metrics


def train_churn_model(spark: SparkSession, data_dir: str, n_trees: int = 1000, out_dir: str | None = None) -> DataFrame:
    """The whole training job; artifacts go to a new run folder."""
    return _train(spark, data_dir, out_dir or new_run_dir(spark, _per_data(TRAINING_JOB, data_dir)), n_trees)


def _latest_training_run(spark: SparkSession, data_dir: str, up_to_date: bool = False) -> str:
    """Folder of the newest stored training run; trains one first when none exists yet.

    With ``up_to_date``, a run on exports that have changed since does not count.
    """
    folder = latest_run(spark, _published(spark, TRAINING_JOB, data_dir), marker=COMPLETE)
    if folder and up_to_date:
        mark = spark.read.parquet(f"{folder}/{COMPLETE}").first()
        if mark[0] != _exports_digest(spark, data_dir):
            folder = None
    if folder is None:
        folder = new_run_dir(spark, _per_data(TRAINING_JOB, data_dir))
        _train(spark, data_dir, folder)
    return folder


def _latest_artifacts(spark: SparkSession, data_dir: str, up_to_date: bool = False) -> modelling.ChurnArtifacts:
    return modelling.load_artifacts(spark, _latest_training_run(spark, data_dir, up_to_date))


def score_churn_targets(
    spark: SparkSession, data_dir: str, threshold: float = 85.0, artifacts_dir: str | None = None
) -> DataFrame:
    """Score current features with the stored models, keep high-risk users, export a dated list."""
    arts = modelling.load_artifacts(spark, artifacts_dir) if artifacts_dir else _latest_artifacts(spark, data_dir)
    scored = modelling.score_users(_stored_features(spark, data_dir), arts)
    targets = targeting.target_filter(scored, threshold)
    path = write_parquet(targets, f"{new_run_dir(spark, 'score_churn_targets')}/targets")
    written = spark.read.parquet(path)
    export_dated_csv(written, f"{path}_export", "churn_targets")
    return written


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = _latest_artifacts(spark, data_dir, up_to_date=True)
    return modelling.permutation_importance(arts, arts.test_matrix(spark))


def importance_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metrics to four decimals and importances ranked 1..n, as one table."""
    folder = _latest_training_run(spark, data_dir, up_to_date=True)
    metrics = spark.read.parquet(f"{folder}/metrics").select(
        F.lit("metric").alias("table"), F.col("metric").alias("name"),
        F.format_string("%.4f", "value").alias("value"), F.lit(None).cast("int").alias("rank"),
    )
    imps = modelling.stored_importances(spark, folder)
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = imps.select(
        F.lit("importance").alias("table"), F.col("feature").alias("name"),
        F.format_string("%.4f", "importance").alias("value"), F.row_number().over(order).cast("int").alias("rank"),
    )
    return metrics.unionByName(ranked)


def diag_importance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _latest_training_run(spark, data_dir, up_to_date=True)
    return diagnosis.importance_top(modelling.stored_importances(spark, folder))


def logistic_enet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = modelling.prepared_parts(_stored_features(spark, data_dir))
    return modelling.logistic_enet(train, test)


def logistic_inactive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    data = ServiceData(spark, data_dir)
    data.use_stored("features", data.features.checkpoint())
    return modelling.logistic_inactive(data.features, data.labels)


def boosted_trees_churn(spark: SparkSession, data_dir: str, rounds: int = 500) -> DataFrame:
    train, test = modelling.prepared_parts(_stored_features(spark, data_dir))
    return modelling.boosted_trees(train, test, rounds=rounds)


def boosted_churn_contributions(spark: SparkSession, data_dir: str, rounds: int = 500) -> DataFrame:
    """How much each feature moves each test user's score; the means per feature are stored beside it."""
    train, test = modelling.prepared_parts(_stored_features(spark, data_dir))
    folder = new_run_dir(spark, "boosted_churn_contributions")
    leaves = read_leaves(modelling.fit_boosted_trees(train, rounds=rounds), f"{folder}/model", spark)
    found = feature_contributions(spread_rows(test), modelling.KEY, modelling.MODEL_FEATURES, leaves)
    found = spark.read.parquet(write_parquet(found, f"{folder}/contributions"))
    strength = found.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_contribution"))
    write_csv(strength.orderBy(F.desc("mean_contribution"), "feature"), f"{folder}/mean_contributions_csv")
    return found


def select_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three kinds of churn model and store the best."""
    train, test = modelling.unscaled_parts(_stored_features(spark, data_dir))
    return select_model(train, test, new_run_dir(spark, "select_churn_model"))


def mlp_inactive_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return modelling.inactive_mlp(user_activity_summary(spark, data_dir).checkpoint())


def inactive_forest_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return modelling.inactive_forest(user_activity_summary(spark, data_dir).checkpoint())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ServiceData(spark, data_dir)
    preds = targeting.threshold_predictions(data.features)
    joined = data.labels.select("user_id", "churn_risk").join(preds, "user_id")
    return modelling.classification_metrics(joined, "churn_risk", "predicted")


# ----------------------------------------------------------------- streaming

def _watch_stream(spark: SparkSession, data_dir: str) -> WatchStream:
    ensure_checkpoint_dir(spark)
    stream = WatchStream(spark, new_run_dir(spark, "watch_stream"))
    stream.run(table_path(data_dir, "watch_sessions"))
    return stream


def stream_watch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewing log into the session store; returns the stored sessions."""
    return _watch_stream(spark, data_dir).stored_sessions()


def stream_daily_title_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watch_stream(spark, data_dir).daily_result()


def stream_user_engagement_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watch_stream(spark, data_dir).user_state()


def stream_search_failure_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    stream = SearchFailureStream(spark, new_run_dir(spark, "search_failure_stream"))
    stream.run(table_path(data_dir, "search_events"))
    return stream.result()


def stream_rec_ctr_by_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    stream = RecClickThroughStream(spark, new_run_dir(spark, "rec_ctr_stream"))
    stream.run(table_path(data_dir, "rec_events"))
    return stream.result()


def refresh_churn_features_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold newly arrived events into the feature state and store the current table."""
    ensure_checkpoint_dir(spark)
    data = ServiceData(spark, data_dir)
    refresh = ChurnFeatureRefresh(
        spark, root or new_run_dir(spark, "churn_feature_refresh"), data.subscribers, data.movie_ids,
        data.snapshot,
    )
    refresh.run(data_dir)
    return spark.read.parquet(refresh.materialize())

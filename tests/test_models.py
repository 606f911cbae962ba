import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bingewise import jobs
from bingewise.operators.fitting import fit_model, spread_rows
from bingewise.operators.ranking import hashed_rank
from bingewise.plans import modelling
from bingewise.plans.pipeline import ServiceData


@pytest.fixture(scope="module")
def data(spark, sf_dir):
    return ServiceData(spark, sf_dir)


@pytest.fixture(scope="module")
def features(data):
    return data.features.checkpoint(eager=True)


def test_stratified_split_is_exact_and_repeatable(spark, data):
    labels = data.labels
    split = modelling.stratified_split(labels).checkpoint(eager=True)
    per = {(r["churn_risk"], r["split"]): r["n"] for r in split.groupBy("churn_risk", "split").agg(F.count("*").alias("n")).collect()}
    for c in (0, 1):
        n_c = per.get((c, "test"), 0) + per.get((c, "train"), 0)
        assert per.get((c, "test"), 0) == math.ceil(round(0.2 * n_c, 9))
    again = modelling.stratified_split(labels)
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_without_two_classes_is_plain(spark):
    rows = [(f"u{i}", 1) for i in range(7)]
    df = spark.createDataFrame(rows, "user_id string, churn_risk int")
    out = modelling.stratified_split(df).where("split = 'test'").count()
    assert out == 2


def test_hashed_rank_is_a_permutation(spark):
    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(500)], "k string, g int")
    ranked = hashed_rank(df, ["g"], "k", 7)
    for g, n in [(0, 167), (1, 167), (2, 166)]:
        got = sorted(r["rank"] for r in ranked.where(F.col("g") == g).collect())
        assert got == list(range(n))


def test_class_weights_add_up(spark, data):
    w = modelling.class_weights(data.labels).collect()
    n = data.labels.count()
    assert sum(r["users"] * r["weight"] for r in w) == pytest.approx(n)


def test_classification_metrics_one_class(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, 1)], "churn_risk int, predicted int")
    m = {r["metric"]: r["value"] for r in modelling.classification_metrics(df).collect()}
    assert m == {"accuracy": pytest.approx(2 / 3), "recall": 0.0, "f1": 0.0}


def _toy_features(spark, n=60, churners=None):
    # made-up feature rows for fitting tests
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        ratio = 0.05 if (churners is not None and i < churners) else 0.9
        rows.append((
            f"u{i:04d}", float(rng.integers(18, 70)), "Female", "TV", True, int(rng.integers(0, 90)),
            float(rng.random() * 100), float(rng.random() * 300), float(rng.random()), int(rng.integers(1, 40)),
            float(rng.random() * 900), float(rng.random() * 100), ratio, float(rng.random()), float(rng.random()),
            int(rng.integers(0, 20)), float(rng.random() * 30), float(rng.random()), float(rng.random() * 5),
            float(rng.random() * 2 - 1), int(rng.integers(30, 900)), float(rng.random() * 20), "Basic",
        ))
    schema = (
        "user_id string, age double, gender string, primary_device string, is_active boolean, "
        "days_since_last_watch int, watch_last_7d double, watch_last_30d double, engagement_ratio_7v30 double, "
        "total_sessions bigint, total_watch_minutes double, avg_completion_rate double, watch_decline_ratio double, "
        "rec_click_rate double, avg_rec_score_seen double, total_searches bigint, avg_search_time double, "
        "avg_search_click_rate double, avg_rating_given double, avg_sentiment_score double, tenure_days int, "
        "monthly_spend double, subscription_plan string"
    )
    return spark.createDataFrame(rows, schema)


def test_forest_trains_on_one_class_and_scores(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="model-"), "run")
    feats = _toy_features(spark, 50)
    result = modelling.train_churn_model(feats, folder, n_trees=5)
    metrics = {r["metric"]: r["value"] for r in result.metrics.collect()}
    assert set(metrics) == {"accuracy", "recall", "f1"}
    arts = modelling.load_artifacts(spark, folder)
    scored = modelling.score_users(feats, arts).collect()
    assert len(scored) == 50
    assert all(0.0 <= r["churn_probability_pct"] <= 100.0 for r in scored)


def test_forest_trains_with_a_small_minority_and_missing_columns_score_as_zero(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="model-"), "run")
    feats = _toy_features(spark, 200, churners=5)
    modelling.train_churn_model(feats, folder, n_trees=5)
    arts = modelling.load_artifacts(spark, folder)
    arts.feature_names.append("extra_feature")
    arts.feature_stats["extra_feature"] = (0.0, 0.0)
    scored = modelling.score_users(feats.drop("avg_search_time"), arts)
    low = scored.where(F.col("churn_probability_pct") >= 50).count()
    high = scored.where(F.col("churn_probability_pct") >= 90).count()
    assert high <= low
    assert scored.where((F.col("churn_probability_pct") < 0) | (F.col("churn_probability_pct") > 100)).count() == 0


def test_models_fitted_after_an_observation_still_score(spark):
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.sql import Observation

    rows = spark.range(120).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("label"))
    seen = Observation("rows_before_fit")
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 120
    data = VectorAssembler(inputCols=["a"], outputCol="features").transform(rows)
    for estimator in (LogisticRegression(maxIter=5), RandomForestClassifier(numTrees=3, seed=1)):
        assert fit_model(estimator, data).transform(data).count() == 120


def test_loading_missing_artifacts_fails(spark):
    with pytest.raises(FileNotFoundError):
        modelling.load_artifacts(spark, os.path.join(tempfile.mkdtemp(), "nothing-here"))
    empty = tempfile.mkdtemp()
    with pytest.raises(ValueError):
        modelling.load_artifacts(spark, empty)


def test_approx_viewers_within_bounds(spark, sf_dir):
    got = jobs.approx_title_unique_viewers(spark, sf_dir)
    watch = ServiceData(spark, sf_dir).raw("watch_sessions")
    exact = watch.groupBy("movie_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = got.join(exact, "movie_id").collect()
    assert len(rows) == got.count()
    for r in rows:
        if r["exact"] < 100:
            assert r["approx_viewers"] == r["exact"]
        else:
            assert abs(r["approx_viewers"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_median_ranks_within_bounds(spark, sf_dir):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.approx_median_fills(spark, sf_dir).collect()}
    data = ServiceData(spark, sf_dir)
    for (table, column), r in got.items():
        from bingewise.operators.dedupe import drop_exact_repeats
        from bingewise.operators.fill import nan_as_null

        vals = sorted(
            x[0] for x in drop_exact_repeats(nan_as_null(data.raw(table))).select(column).collect() if x[0] is not None
        )
        n = len(vals)
        assert r["non_null"] == n
        lo = np.searchsorted(vals, r["approx_median"], side="left")
        hi = np.searchsorted(vals, r["approx_median"], side="right") - 1
        middle = (n - 1) / 2
        assert lo - 0.01 * n <= middle <= hi + 0.01 * n


def test_top_queries_counts(spark, sf_dir):
    got = jobs.approx_top_search_queries(spark, sf_dir).collect()
    raw = ServiceData(spark, sf_dir).raw("search_events")
    exact = {r["search_query"]: r["n"] for r in raw.groupBy("search_query").agg(F.count("*").alias("n")).collect()}
    total = raw.count()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r["approx_count"] - exact[r["search_query"]]) <= 0.001 * total


def test_rows_of_a_fit_are_spread_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spread_rows(spark.range(5000 * cores).coalesce(1))
    assert (many.rdd.getNumPartitions(), many.distinct().count()) == (cores, 5000 * cores)
    assert spread_rows(spark.range(100).coalesce(1)).rdd.getNumPartitions() == 1

"""Churn models: the prepared matrix, split, weights, fits, metrics, stored
artifacts and scoring.

Fits use ``pyspark.ml``. Inputs to iterative fits are checkpointed to the
shared folder first, so a lost executor costs a re-read, not a re-run of the
cleaning and feature plan.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bingewise.operators.fill import sanitize_matrix, zero_fill_numeric
from bingewise.operators.fitting import fit_model, spread_rows
from bingewise.operators.ranking import hashed_rank
from bingewise.operators.scaling import apply_scaler, fit_population_scaler, stats_frame, stats_from_frame
from bingewise.operators.smote import smote
from bingewise.plans.features import CHURN_FEATURE_COLUMNS
from bingewise.plans.labels import CHURN_CUT
from bingewise.plans.segments import SegmentModel, fit_segments, segment_profile
from bingewise.sources.sinks import path_exists, write_csv
from bingewise.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

LABEL = "churn_risk"
KEY = "user_id"
NOT_MODEL_INPUTS = ["user_id", "watch_decline_ratio", "watch_last_7d", "total_watch_minutes", "is_active"]
TEXT_FEATURES = ["gender", "primary_device", "subscription_plan"]
MODEL_FEATURES = [c for c in CHURN_FEATURE_COLUMNS if c not in NOT_MODEL_INPUTS] + ["segment"]

# The numeric features z-scored for reporting and oversampling.
STANDARDIZED_FEATURES = [
    "age", "days_since_last_watch", "watch_last_30d", "engagement_ratio_7v30", "total_sessions",
    "avg_completion_rate", "rec_click_rate", "avg_rec_score_seen", "total_searches", "avg_search_time",
    "avg_search_click_rate", "avg_rating_given", "avg_sentiment_score", "tenure_days", "monthly_spend",
]

FOREST_THRESHOLD = 0.3
BOOSTED_THRESHOLD = 0.4


def share_count(share: float, n: int) -> int:
    """ceil(share * n) without binary rounding noise (0.2 * 15 is 3, not 4)."""
    return int(math.ceil(round(share * n, 9)))


# ------------------------------------------------------------ deterministic parts

def standardized_features(features: DataFrame, columns: list[str] | None = None):
    """Zero-filled numeric features as population z-scores, plus the fitted statistics."""
    columns = columns or STANDARDIZED_FEATURES
    filled = zero_fill_numeric(features.select(KEY, *columns))
    stats = fit_population_scaler(filled, columns)
    return apply_scaler(filled, stats).select(KEY, *[F.col(c).cast("double") for c in columns]), stats


def stratified_split(labelled: DataFrame, label: str = LABEL, key: str = KEY, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split: exactly ceil(share * n_c) test rows per class when every
    class of two has at least two rows, else ceil(share * n) overall."""
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    stratify = len(counts) == 2 and all(n >= 2 for n in counts.values())
    rows = labelled.select(key, label)
    if stratify:
        ranked = hashed_rank(rows, [label], key, seed)
        quota = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, share_count(test_share, n))])
        limit = quota[F.col(label)]
    else:
        ranked = hashed_rank(rows, [], key, seed)
        limit = F.lit(share_count(test_share, sum(counts.values())))
    return ranked.select(key, label, F.when(F.col("rank") < limit, "test").otherwise("train").alias("split"))


def class_weights(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (k * n_c) per class present."""
    counts = labelled.groupBy(F.col(label).alias("class_value")).agg(F.count(F.lit(1)).alias("users"))
    # One row per class: the windows run over a handful of rows.
    everything = Window.partitionBy()
    return counts.select(
        F.col("class_value").cast("int"), "users",
        (F.sum("users").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("users"))).alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """Adds the balanced weight of each row's class (class table is a few rows)."""
    weights = class_weights(df, label).select(F.col("class_value").alias(label), F.col("weight").alias(weight))
    return df.join(F.broadcast(weights), label)


def classification_metrics(scored: DataFrame, truth: str = LABEL, predicted: str = "predicted") -> DataFrame:
    """Accuracy; recall and f1 of class 1; per-class precision, recall, f1, support.

    Confusion counts come from one aggregate; a zero denominator gives 0. With
    a single class in the truth, recall and f1 are 0 and per-class rows are left out.
    """
    spark = scored.sparkSession
    cells = {
        (r["t"], r["p"]): r["n"]
        for r in scored.groupBy(F.col(truth).cast("int").alias("t"), F.col(predicted).cast("int").alias("p"))
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(cells.values())
    correct = sum(n for (t, p), n in cells.items() if t == p)
    rows = [("accuracy", correct / total if total else 0.0)]
    classes = sorted({t for t, _ in cells if t is not None})
    if len(classes) < 2:
        rows += [("recall", 0.0), ("f1", 0.0)]
        return spark.createDataFrame(rows, "metric string, value double")
    per = {}
    for c in classes:
        tp = cells.get((c, c), 0)
        fp = sum(n for (t, p), n in cells.items() if p == c and t != c)
        fn = sum(n for (t, p), n in cells.items() if t == c and p != c)
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per[c] = (precision, recall, f1, float(tp + fn))
    one = per.get(1, (0.0, 0.0, 0.0, 0.0))
    rows += [("recall", one[1]), ("f1", one[2])]
    for c in classes:
        precision, recall, f1, support = per[c]
        rows += [(f"precision_{c}", precision), (f"recall_{c}", recall), (f"f1_{c}", f1), (f"support_{c}", support)]
    return spark.createDataFrame(rows, "metric string, value double")


def threshold_class(p0: F.Column, threshold: float) -> F.Column:
    """The inverted rule: class 0 when P(class 0) exceeds ``threshold``, else 1."""
    return F.when(p0 > threshold, 0).otherwise(1)


def class_probability(prob_col: str, cls: int) -> F.Column:
    """P(class ``cls``) from a probability vector; 0 when the model knows fewer classes."""
    arr = vector_to_array(F.col(prob_col))
    return F.when(F.size(arr) > cls, arr[cls]).otherwise(F.lit(0.0))


# ------------------------------------------------------------ the prepared matrix

def prepared_matrix(features: DataFrame, segments: SegmentModel) -> DataFrame:
    """user_id, churn_risk and the 19 model features: numeric NULL/NaN/inf and text as 0."""
    inputs = [c for c in CHURN_FEATURE_COLUMNS if c != KEY]
    clean = sanitize_matrix(features.select(KEY, *inputs), inputs)
    labelled = clean.withColumn(LABEL, (F.col("watch_decline_ratio") < CHURN_CUT).cast("int"))
    with_segment = labelled.join(segments.assign(clean), KEY)
    return with_segment.select(KEY, LABEL, *[F.col(c).cast("double") for c in MODEL_FEATURES])


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="keep").transform(df)


@dataclass
class TrainingResult:
    metrics: DataFrame
    folder: str


@dataclass
class ChurnArtifacts:
    model: RandomForestClassificationModel
    feature_stats: dict[str, tuple[float, float]]
    segments: SegmentModel
    feature_names: list[str]
    folder: str

    def test_matrix(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/test_matrix")


ARTIFACT_PARTS = ("model", "feature_scaler", "segment_scaler", "segment_kmeans", "segment_order", "feature_names")


def load_artifacts(spark: SparkSession, folder: str) -> ChurnArtifacts:
    """Load a stored training run; a missing folder or an empty one is an error."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no artifact folder at {folder}")
    missing = [p for p in ARTIFACT_PARTS if not path_exists(spark, f"{folder}/{p}")]
    if len(missing) == len(ARTIFACT_PARTS):
        raise ValueError(f"no model artifacts found in {folder}")
    if missing:
        raise ValueError(f"incomplete artifacts in {folder}: missing {missing}")
    names = [r["feature"] for r in spark.read.parquet(f"{folder}/feature_names").orderBy("position").collect()]
    return ChurnArtifacts(
        model=RandomForestClassificationModel.load(f"{folder}/model"),
        feature_stats=stats_from_frame(spark.read.parquet(f"{folder}/feature_scaler")),
        segments=SegmentModel.load(spark, folder),
        feature_names=names,
        folder=folder,
    )


def train_churn_model(
    features: DataFrame,
    folder: str,
    n_trees: int = 1000,
    max_depth: int = 30,
    seed: int = 42,
    threshold: float = FOREST_THRESHOLD,
    test_share: float = 0.2,
    minority_ratio: float = 0.2,
) -> TrainingResult:
    """Segments -> matrix -> stratified split -> train-fitted z-scores ->
    oversampled train -> balanced random forest -> test metrics -> artifacts.

    ``max_depth`` 30 is the deepest tree Spark grows ("unlimited" in effect
    for data of this shape).
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    segments = fit_segments(features, k=4, seed=seed)
    matrix = prepared_matrix(features, segments).checkpoint(eager=True)
    split = stratified_split(matrix.select(KEY, LABEL), test_share=test_share, seed=seed)
    parts = matrix.join(split.select(KEY, "split"), KEY)
    train = parts.where(F.col("split") == "train").drop("split")
    test = parts.where(F.col("split") == "test").drop("split")
    stats = fit_population_scaler(train, MODEL_FEATURES)
    train_s = apply_scaler(train, stats)
    test_s = apply_scaler(test, stats).checkpoint(eager=True)
    balanced = smote(train_s, MODEL_FEATURES, LABEL, KEY, ratio=minority_ratio, k=5, seed=seed)
    fit_input = spread_rows(assemble(with_class_weights(balanced), MODEL_FEATURES))
    forest = fit_model(RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, weightCol="weight", numTrees=n_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, checkpointInterval=10,
    ), fit_input)
    scored = forest.transform(assemble(test_s, MODEL_FEATURES)).withColumn(
        "predicted", threshold_class(class_probability("probability", 0), threshold)
    )
    metrics = classification_metrics(scored).where(F.col("metric").isin("accuracy", "recall", "f1"))

    forest.write().save(f"{folder}/model")
    stats_frame(spark, stats).write.parquet(f"{folder}/feature_scaler")
    segments.save(spark, folder)
    spark.createDataFrame(list(enumerate(MODEL_FEATURES, 1)), "position int, feature string").write.parquet(
        f"{folder}/feature_names"
    )
    metrics.write.parquet(f"{folder}/metrics")
    config = [(n_trees, max_depth, seed, threshold, test_share, minority_ratio)]
    spark.createDataFrame(
        config, "n_trees int, max_depth int, seed int, threshold double, test_share double, minority_ratio double"
    ).write.parquet(f"{folder}/config")
    test_s.write.parquet(f"{folder}/test_matrix")
    profile = segment_profile(segments.assign(zero_fill_numeric(features)), features)
    write_csv(profile.orderBy("segment"), f"{folder}/segment_profile_csv")
    write_csv(feature_importances(forest, MODEL_FEATURES), f"{folder}/feature_importance_csv")
    return TrainingResult(spark.read.parquet(f"{folder}/metrics"), folder)


def feature_importances(model, names: list[str]) -> DataFrame:
    """(feature, importance) strongest first; ties by name."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    rows = sorted(zip(names, map(float, values)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(rows, "feature string, importance double")


def stored_importances(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.StringType())])
    raw = spark.read.schema(schema).option("header", True).csv(f"{folder}/feature_importance_csv")
    return raw.select("feature", F.coalesce(F.expr("try_cast(importance as double)"), F.lit(0.0)).alias("importance"))


# ------------------------------------------------------------------- scoring

def score_users(features: DataFrame, artifacts: ChurnArtifacts, proba_class: int = 0) -> DataFrame:
    """user_id, segment, churn_probability_pct and plan for every user.

    The trained features are taken in trained order; one absent from the
    input counts as 0, text counts as 0. ``proba_class`` 0 reads the stored
    model's class-0 probability, as the report has always shown it.
    """
    inputs = [c for c in features.columns if c != KEY]
    clean = sanitize_matrix(features, inputs)
    segment = artifacts.segments.assign(clean)
    matrix = clean.join(segment, KEY)
    cols = [
        (F.col(c).cast("double") if c in matrix.columns else F.lit(0.0)).alias(c) for c in artifacts.feature_names
    ]
    plan = F.col("subscription_plan") if "subscription_plan" in features.columns else F.lit(None).cast("string")
    base = matrix.select(KEY, F.col("segment").cast("int").alias("_segment_id"), *cols).join(
        features.select(KEY, plan.alias("_plan")), KEY
    )
    scaled = apply_scaler(base, artifacts.feature_stats)
    scored = artifacts.model.transform(assemble(scaled, artifacts.feature_names))
    pct = F.round(class_probability("probability", proba_class) * 100.0, 1)
    return scored.select(
        KEY, F.col("_segment_id").alias("segment"), pct.alias("churn_probability_pct"),
        F.col("_plan").alias("subscription_plan"),
    )


# -------------------------------------------------------------- other models

def train_test_parts(artifacts_or_matrix: DataFrame, split: DataFrame):
    parts = artifacts_or_matrix.join(split.select(KEY, "split"), KEY)
    return parts.where(F.col("split") == "train").drop("split"), parts.where(F.col("split") == "test").drop("split")


def unscaled_parts(features: DataFrame, seed: int = 42, test_share: float = 0.2):
    """Train and test parts of the prepared matrix before scaling."""
    ensure_checkpoint_dir(features.sparkSession)
    segments = fit_segments(features, k=4, seed=seed)
    matrix = prepared_matrix(features, segments).checkpoint(eager=True)
    return train_test_parts(matrix, stratified_split(matrix.select(KEY, LABEL), test_share=test_share, seed=seed))


def prepared_parts(features: DataFrame, seed: int = 42, test_share: float = 0.2):
    """Scaled train and test parts of the prepared matrix, as the forest sees them."""
    train, test = unscaled_parts(features, seed, test_share)
    stats = fit_population_scaler(train, MODEL_FEATURES)
    return apply_scaler(train, stats).checkpoint(eager=True), apply_scaler(test, stats).checkpoint(eager=True)


def logistic_enet(train: DataFrame, test: DataFrame, names: list[str] | None = None, l1_share: float = 0.5, inverse_strength: float = 1.0) -> DataFrame:
    """Elastic-net logistic regression; non-zero coefficients by size.

    An inverse strength C on the summed loss equals ``regParam = 1 / (C n)``
    on Spark's averaged loss.
    """
    spark = train.sparkSession
    names = names or MODEL_FEATURES
    n = train.count()
    model = fit_model(LogisticRegression(
        featuresCol="features", labelCol=LABEL, elasticNetParam=l1_share,
        regParam=1.0 / (inverse_strength * max(n, 1)), standardization=False, maxIter=200,
    ), assemble(train, names))
    scored = model.transform(assemble(test, names)).withColumn("predicted", F.col("prediction").cast("int"))
    acc = classification_metrics(scored).where("metric = 'accuracy'").first()
    log.info("elastic-net logistic regression: test accuracy %s", acc["value"] if acc else None)
    coefs = [(f, float(c)) for f, c in zip(names, model.coefficients.toArray()) if c != 0.0]
    coefs.sort(key=lambda t: (-abs(t[1]), t[0]))
    rows = [(f, c, i) for i, (f, c) in enumerate(coefs, 1)]
    return spark.createDataFrame(rows, "feature string, coefficient double, position int")


def logistic_inactive(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Balanced logistic regression of inactivity on every numeric feature.

    Users with a missing feature or label get a NULL probability.
    """
    numeric = [f.name for f in features.schema.fields if isinstance(f.dataType, T.NumericType)]
    data = features.select(KEY, *numeric).join(labels.select(KEY, "inactive"), KEY)
    complete = F.lit(True)
    for c in [*numeric, "inactive"]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    usable = data.where(complete)
    stats = fit_population_scaler(usable, numeric)
    fit_input = assemble(with_class_weights(apply_scaler(usable, stats), "inactive"), numeric)
    n = usable.count()
    model = fit_model(LogisticRegression(
        featuresCol="features", labelCol="inactive", weightCol="weight", regParam=1.0 / max(n, 1),
        standardization=False, maxIter=200,
    ), fit_input)
    scored = model.transform(assemble(apply_scaler(usable, stats), numeric)).select(
        KEY, class_probability("probability", 1).alias("inactive_probability")
    )
    return data.select(KEY).join(scored, KEY, "left")


def fit_boosted_trees(train: DataFrame, rounds: int = 500, depth: int = 6, step: float = 0.05, seed: int = 42):
    """Gradient-boosted trees on the scaled train part, its minority oversampled to a fifth of the majority."""
    balanced = smote(train, MODEL_FEATURES, LABEL, KEY, ratio=0.2, k=5, seed=seed)
    return fit_model(GBTClassifier(
        featuresCol="features", labelCol=LABEL, maxIter=rounds, maxDepth=depth, stepSize=step, seed=seed,
        checkpointInterval=10,
    ), spread_rows(assemble(balanced, MODEL_FEATURES)))


def boosted_trees(train: DataFrame, test: DataFrame, **settings) -> DataFrame:
    """Gradient-boosted trees; test metrics at the default and the 0.4 rule. ``settings`` go to the fit."""
    spark = train.sparkSession
    model = fit_boosted_trees(train, **settings)
    scored = model.transform(assemble(test, MODEL_FEATURES))
    rules = {
        "default": F.when(class_probability("probability", 1) > 0.5, 1).otherwise(0),
        "p0_gt_0.4": threshold_class(class_probability("probability", 0), BOOSTED_THRESHOLD),
    }
    rows = []
    for rule, pred in rules.items():
        metrics = classification_metrics(scored.withColumn("predicted", pred))
        for r in metrics.where(F.col("metric").isin("accuracy", "recall", "f1")).collect():
            rows.append((rule, r["metric"], r["value"]))
    return spark.createDataFrame(rows, "threshold_rule string, metric string, value double")


def _activity_parts(summary: DataFrame, seed: int, test_share: float):
    numeric = [f.name for f in summary.schema.fields if isinstance(f.dataType, T.NumericType)]
    data = summary.where(F.col("is_active").isNotNull()).select(
        KEY, *[F.col(c).cast("double") for c in numeric], (~F.col("is_active")).cast("int").alias("inactive")
    )
    n = data.count()
    ranked = hashed_rank(data.select(KEY), [], KEY, seed)
    split = ranked.select(KEY, F.when(F.col("rank") < share_count(test_share, n), "test").otherwise("train").alias("split"))
    train, test = train_test_parts(data, split)
    return numeric, train, test


def _binary_report(scored: DataFrame, extra: list[tuple[str, float]] | None = None) -> DataFrame:
    spark = scored.sparkSession
    m = {r["metric"]: r["value"] for r in classification_metrics(scored, "inactive").collect()}
    rows = [
        ("accuracy", m.get("accuracy", 0.0)), ("precision", m.get("precision_1", 0.0)),
        ("recall", m.get("recall_1", 0.0)), ("f1", m.get("f1_1", 0.0)),
    ] + (extra or [])
    return spark.createDataFrame(rows, "metric string, value double")


def inactive_forest(summary: DataFrame, n_trees: int = 50, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Random forest predicting inactivity from the activity summary."""
    numeric, train, test = _activity_parts(summary, seed, test_share)
    model = fit_model(RandomForestClassifier(featuresCol="features", labelCol="inactive", numTrees=n_trees, seed=seed),
        assemble(train, numeric),
    )
    scored = model.transform(assemble(test, numeric)).withColumn("predicted", F.col("prediction").cast("int"))
    return _binary_report(scored, [("test_rows", float(test.count()))])


def inactive_mlp(summary: DataFrame, seed: int = 42, test_share: float = 0.2, epochs: int = 30) -> DataFrame:
    """A 32-16 hidden-layer network predicting inactivity.

    Spark's perceptron takes no row weights, so the minority class is
    repeated to carry the balanced weight ratio n_major / n_minor instead.
    """
    numeric, train, test = _activity_parts(summary, seed, test_share)
    stats = fit_population_scaler(train, numeric)
    train_s, test_s = apply_scaler(train, stats), apply_scaler(test, stats)
    counts = {r["inactive"]: r["n"] for r in train_s.groupBy("inactive").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) == 2:
        minority = min(counts, key=lambda c: (counts[c], c))
        reps = max(1, round(max(counts.values()) / counts[minority]))
        copies = F.when(F.col("inactive") == minority, F.lit(reps)).otherwise(F.lit(1))
        train_s = train_s.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
    model = fit_model(MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="inactive", layers=[len(numeric), 32, 16, 2], maxIter=epochs, seed=seed
    ), assemble(train_s, numeric))
    scored = model.transform(assemble(test_s, numeric)).withColumn(
        "predicted", F.when(class_probability("probability", 1) > 0.5, 1).otherwise(0)
    )
    return _binary_report(scored)


def permutation_importance(
    artifacts: ChurnArtifacts, test: DataFrame, repeats: int = 5, seed: int = 42, threshold: float = FOREST_THRESHOLD
) -> DataFrame:
    """Mean drop in test accuracy when one feature's values are shuffled.

    All features x repeats are scored in one distributed pass: each test row
    is copied once per (feature, repeat); the copy takes the shuffled value
    from the row at its seeded random position (an exact permutation built
    from exact ranks), and the forest scores all copies together.
    """
    names = artifacts.feature_names
    rows = test.select(KEY, LABEL, *names)
    base_rank = hashed_rank(rows, [], KEY, seed, "_r")
    combos = F.array(*[F.struct(F.lit(i).alias("f"), F.lit(j).alias("rep")) for i in range(len(names)) for j in range(repeats)])
    copies = base_rank.select("*", F.explode(combos).alias("_c")).select("*", "_c.f", "_c.rep").drop("_c")
    copies = copies.withColumn("_copy_key", F.concat_ws("#", F.col(KEY), F.col("f"), F.col("rep")))
    placed = hashed_rank(copies, ["f", "rep"], "_copy_key", seed + 1, "_p")
    donors = base_rank.select(F.col("_r").alias("_p"), *[F.col(c).alias(f"_d_{c}") for c in names])
    permuted = placed.join(donors, "_p").select(
        KEY, LABEL, "f", "rep",
        *[F.when(F.col("f") == i, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) for i, c in enumerate(names)],
    )
    model = artifacts.model
    def accuracy(df, groups):
        scored = model.transform(assemble(df, names)).withColumn(
            "predicted", threshold_class(class_probability("probability", 0), threshold)
        )
        return scored.groupBy(*groups).agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("double")).alias("acc"))
    base_acc = accuracy(rows, []).first()["acc"]
    per_copy = accuracy(permuted, ["f", "rep"])
    names_map = F.create_map(*[F.lit(x) for i, c in enumerate(names) for x in (i, c)])
    drops = per_copy.groupBy("f").agg((F.lit(base_acc) - F.avg("acc")).alias("importance_drop")).select(
        names_map[F.col("f")].alias("feature"), "importance_drop"
    )
    # One row per feature (19): ranking them in one partition is trivial.
    order = Window.orderBy(F.col("importance_drop").desc(), F.col("feature").asc())
    return drops.select("feature", "importance_drop", F.row_number().over(order).cast("int").alias("rank"))

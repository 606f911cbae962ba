"""Toxicity classifier: boosted trees over a few dense features of a text.

The lexicon is learned: beginnings of words that far more toxic than clean
texts contain, which also covers inflected forms. Features are the density of
lexicon words, how many stand near a second-person word, and the rates of
capitals, marks and letters replaced by signs. The trees' output is calibrated
by isotonic regression on texts left out of their fit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.llm.boosting import BoostedTrees, fit_boosted_trees
from bingewise.llm.labelled import labelled_sample
from bingewise.llm.mapping import map_texts
from bingewise.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
REPLACED = re.compile(r"[A-Za-z][0-9@$*!]+[A-Za-z]")
CAPITAL = re.compile(r"[A-Z]")
MARK = re.compile(r"[!?]")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú usted ustedes vosotros".split()
)
STEM_LENGTHS = range(3, 8)
MAX_CACHED = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: BoostedTrees | None
    calibration: IsotonicRegressionModel | None


class LexiconWords(dict):
    """Weight of the heaviest lexicon entry that begins a word, remembered while there is room."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_CACHED:
            self.clear()
        found = self[word] = max(self.lexicon.get(word[:n], 0.0) for n in STEM_LENGTHS)
        return found


def text_features(text: str | None, known: LexiconWords) -> list[float]:
    """Dense features of the whole text; all 0 for an empty or null one."""
    text = text or ""
    words = WORD.findall(text.lower())
    size = max(1, len(words))
    weights = list(map(known.__getitem__, words))
    hits = [i for i, weight in enumerate(weights) if weight]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
    return [
        sum(weights) / size, len(hits) / size, float(len(hits)), max(weights, default=0.0), near / size,
        len(CAPITAL.findall(text)) / size, len(MARK.findall(text)) / size, len(REPLACED.findall(text)) / size,
    ]


def learn_lexicon(sample: DataFrame, max_entries: int = 5_000, least_score: float = 4.0) -> dict[str, float]:
    """Beginnings of words whose log odds of being in a toxic text are clearly high, with these odds.

    ``least_score`` counts standard errors above even odds. Only counts per beginning are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(WORD.findall((text or "").lower()))
                found[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        for label in (0, 1):
            if found[label]:  # an empty column would have no text type
                yield pd.DataFrame({"stem": list(found[label]), "label": label, "n": list(found[label].values())})

    texts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    if not clean or not toxic:
        return {}
    counts = sample.select("text", "label").mapInPandas(count, "stem string, label int, n long").groupBy("stem").agg(
        (F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)) + 0.5).alias("toxic"),
        (F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)) + 0.5).alias("clean"),
    )
    odds = F.log(F.col("toxic") / F.col("clean")) - math.log(toxic / clean)
    scored = counts.select("stem", odds.alias("odds"), (odds / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))).alias("score"))
    best = scored.where(F.col("score") >= least_score).orderBy(F.desc("score"), "stem").limit(max_entries)
    return {row["stem"]: row["odds"] for row in best.collect()}


def add_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``text`` replaced by an array ``features`` of the whole text."""

    def start() -> Callable:
        known = LexiconWords(lexicon)
        return lambda texts: [text_features(text, known) for text in texts]

    return map_texts(docs, "features", "array<double>", pa.list_(pa.float64()), start)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled texts; columns ``key``, ``text`` and ``key``, ``label``."""
    ensure_checkpoint_dir(docs.sparkSession)
    fold = F.pmod(F.xxhash64("key", F.lit(3)), F.lit(4)).alias("fold")
    sample = labelled_sample(docs, labels, max_rows).select("text", "label", fold).repartition(8).checkpoint()
    # The lexicon must not know the texts that the trees learn from, or it would look surer than it is.
    lexicon = learn_lexicon(sample.where("fold < 2"))
    rows = add_features(sample.where("fold >= 2"), lexicon).checkpoint()
    trees = fit_boosted_trees(rows.where("fold = 2"), "features", "label")
    if trees is None:
        return ToxicityModel(lexicon, None, None)
    left_out = rows.where("fold = 3").select(
        trees.probability(F.col("features")).alias("raw"), F.col("label").cast("double").alias("label")
    )
    if left_out.isEmpty():
        return ToxicityModel(lexicon, trees, None)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(left_out)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(key, score)`` per row of ``docs``: the calibrated probability of label 1.

    Without trees (one label only was seen) every score is 0.
    """
    if model.trees is None:
        return docs.select("key", F.lit(0.0).alias("score"))
    raw = add_features(docs.select("key", "text"), model.lexicon).select(
        "key", model.trees.probability(F.col("features")).alias("raw")
    )
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "score")
    return model.calibration.transform(raw).select("key", "score")

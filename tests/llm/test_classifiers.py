"""Held-out accuracy of the text classifiers on made-up texts."""

import random

import pytest

from bingewise.llm import quality_model, toxicity
from bingewise.llm.labelled import in_fold


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: label 1 of ``insult`` holds made-up abuse, of ``good`` has no marks."""
    draw = random.Random(5)
    rows = []
    for key in range(1200):
        words = [draw.choice(["river", "house", "you", "green", "walks", "table"]) + draw.choice(["", "s"]) for _ in range(40)]
        insult, good = int(key % 3 == 0), int(key % 4 != 0)
        if insult:
            words[::9] = ["blorfing"] * len(words[::9])
        rows.append((key, " ".join(words if good else [w + "$$" for w in words]), insult, good))
    rows += [(5001, None, None, None), (5002, "", None, None)]
    frame = spark.createDataFrame(rows, "key long, text string, insult int, good int")
    return frame.withColumn("held_out", in_fold(frame["key"], 4, 1))


def accuracy(scores, labelled, label):
    joined = scores.join(labelled.where(f"held_out and {label} is not null"), "key").select("score", label).collect()
    return sum((row["score"] >= 0.5) == bool(row[label]) for row in joined) / len(joined)


def test_quality_model(labelled):
    docs = labelled.select("key", "text")
    labels = labelled.where("not held_out").selectExpr("key", "good as label")
    scores = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels))
    assert scores.count() == 1202
    assert scores.where("score between 0 and 1").count() == 1202
    assert accuracy(scores, labelled, "good") > 0.95


def test_toxicity_model(labelled):
    docs = labelled.select("key", "text")
    labels = labelled.where("not held_out").selectExpr("key", "insult as label")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    assert scores.where("score between 0 and 1").count() == 1202
    assert accuracy(scores, labelled, "insult") > 0.95


def test_lexicon_from_parts_that_lack_a_label(spark):
    # two texts made up for the test, in parts of their own
    rows = [("a kind letter", 0), ("a rude letter", 1)]
    sample = spark.createDataFrame(rows, "text string, label int").repartition(8)
    assert set(toxicity.learn_lexicon(sample, least_score=0.5)) == {"rud", "rude"}

"""Quality rules: an interpretable decision list learned from text statistics.

Sequential covering learns the list from labelled rows. Each rule grows as a
conjunction of thresholds, is pruned on rows left out of the growing, and is
kept while it is precise there; the rows that it covers then leave the search.
The list becomes one ordered Spark conditional. Learning only moves counts per
feature and bin to the driver, whatever the number of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bingewise.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BINS = 32


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns but ``text``, and the statistics of the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur twice or more)
    and ``n_capitals``; a null text counts as empty. They replace columns of
    the same names.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # Each step is a column of its own, so that it is computed once.
    words = docs.withColumn("__text", value).withColumn(
        "__words", F.array_remove(F.split("__text", f"[{SPACES}]+"), "")
    )

    def at(i: Column) -> Column:
        return F.get(F.col("__words"), i)

    windows = F.transform(
        F.sequence(F.lit(0), F.size("__words") - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2))
    )
    words = words.withColumn("__windows", F.when(F.size("__words") >= 3, windows).otherwise(F.array().cast("array<long>")))
    # Equal windows are neighbours once sorted; most texts have none and skip this.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.sort_array(F.transform("__windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    words = words.withColumn("__placed", F.when(repeats, placed))

    def twin(w: Column, i: Column) -> Column:
        return F.coalesce(F.get(F.col("__placed"), i)["window"] == w["window"], F.lit(False))

    repeated = F.filter("__placed", lambda w, i: twin(w, i - 1) | twin(w, i + 1))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length("__text") - _count_chars(F.col("__text"), SPACES),
        "n_symbols": _count_chars(F.col("__text"), SYMBOLS),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)),
        "n_capitals": _count_chars(F.col("__text"), CAPITALS),
    }
    stats = words.withColumn("__lines", lines).withColumns({name: n.cast("long") for name, n in counts.items()})
    return stats.drop("__text", "__words", "__windows", "__placed", "__lines", text)


def rule_features() -> dict[str, Column]:
    """What rules may test: sizes, and shares that do not depend on the length."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions that reject a text; the first that holds decides."""

    rules: tuple[tuple[Condition, ...], ...]

    def deciding_rule(self) -> Column:
        """Number of the rule that rejects the row, from 1; 0 when it is kept."""
        if not self.rules:
            return F.lit(0)
        chain = F
        for number, rule in enumerate(self.rules, 1):
            chain = chain.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(number))
        return chain.otherwise(F.lit(0))


def _bin(value: Column, thresholds: list[float]) -> Column:
    """Number of thresholds below the value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: value > t))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The threshold with the largest information gain for label 0 (FOIL's measure)."""
    counts = (
        rows.select("bad", F.posexplode("bins").alias("feature", "bin"))
        .groupBy("feature", "bin").agg(F.sum("bad"), F.count("*")).collect()
    )
    table: dict[int, dict[int, tuple[int, int]]] = {}
    for feature, at, bad, n in counts:
        table.setdefault(feature, {})[at] = (bad, n)
    best, best_gain = None, 0.0
    for feature, name in enumerate(thresholds):
        found = table.get(feature, {})
        bad_all, n_all = (sum(x[i] for x in found.values()) for i in (0, 1))
        if not bad_all:
            continue
        bad_low = n_low = 0
        for at, threshold in enumerate(thresholds[name]):
            bad_low, n_low = (a + b for a, b in zip((bad_low, n_low), found.get(at, (0, 0)), strict=True))
            for above, bad, n in ((False, bad_low, n_low), (True, bad_all - bad_low, n_all - n_low)):
                if bad and (gain := bad * (log2(bad / n) - log2(bad_all / n_all))) > best_gain:
                    best, best_gain = Condition(name, above, threshold), gain
    return best, best_gain


def learn_rules(
    stats: DataFrame, label: str, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.9
) -> DecisionList:
    """Learn when to reject (label 0) from rows of ``text_statistics`` with a label.

    A rule is taken when at least ``precision`` of the left-out rows that it
    rejects bear label 0. Rows without a label are left out; without any of
    label 0, the list is empty and rejects nothing.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    features = rule_features()
    bad = (F.col(label) == 0).cast("int").alias("bad")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    rows = stats.where(F.col(label).isNotNull()).select(bad, *names)
    shares = [i / BINS for i in range(BINS)]
    # Quantiles of all rows and of the rejected ones, as bad texts lie at the ends.
    cuts = rows.agg(
        *(F.percentile_approx(value, shares, 1000).alias(name) for name, value in features.items()),
        *(F.percentile_approx(F.when(F.col("bad") == 1, value), shares, 1000) for value in features.values()),
    ).first()
    thresholds = {
        name: sorted({*(cuts[i] or []), *(cuts[i + len(features)] or [])}) for i, name in enumerate(features)
    }
    bins = F.array(*(_bin(value, thresholds[name]) for name, value in features.items()))
    fold = F.pmod(F.xxhash64(*names), F.lit(3))
    rows = rows.select("*", bins.alias("bins"), fold.alias("fold")).checkpoint()
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        grown: list[Condition] = []
        covered = rows.where("fold > 0")
        while len(grown) < max_conditions:
            condition, _ = _best_condition(covered, thresholds)
            if condition is None:
                break
            grown.append(condition)
            covered = covered.where(condition.column())
        if not grown:
            break
        # Pruning: the shortest beginning of the rule that is precise enough.
        held = [reduce(lambda a, b: a & b, (c.column() for c in grown[:n])) for n in range(1, len(grown) + 1)]
        left_out = rows.where("fold = 0").agg(
            *(F.sum(F.when(h, F.col("bad"))) for h in held), *(F.sum(h.cast("int")) for h in held)
        ).first()
        shown = [(left_out[i] or 0, left_out[i + len(held)] or 0) for i in range(len(held))]
        fit = [i for i, (hits, n) in enumerate(shown) if hits and hits >= precision * n]
        if not fit:
            break
        rules.append(tuple(grown[: fit[0] + 1]))
        rows = rows.where(~held[fit[0]])
    return DecisionList(tuple(rules))


def fails_basic_limits() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_quality_rules(stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn from ``text_statistics`` with a column ``key`` and labels ``(key, label)``."""
    return learn_rules(stats.join(labels.select("key", "label"), "key"), "label")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its statistics, ``base_failed`` and ``rule``.

    ``docs`` and ``labels`` have a column ``key``. ``rule`` is the number of the
    learned rule that rejects the text, 0 for none. Every labelled text takes
    part in the learning.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs).checkpoint()
    rules = fit_quality_rules(stats, labels)
    return stats.select("*", fails_basic_limits().alias("base_failed"), rules.deciding_rule().alias("rule"))

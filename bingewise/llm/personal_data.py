"""Personal data: strict rules, and boosted trees that judge looser candidates.

Strict rules find addresses and numbers of known form. Two generators with high
recall propose further, overlapping spans. Boosted trees score each proposal by
its format and the words before it; they learn from the texts themselves, where
the strict rules mark which proposals are real. A proposal is kept when its
score passes a threshold that is calibrated on texts left out of the fit.

Everything but the fit happens inside the row of its text, with DataFrame
expressions only, so neither hot sources nor copies meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bingewise.llm.boosting import BoostedTrees, fit_boosted_trees
from bingewise.llm.spans import Rule, find_spans, in_order, replace_spans
from bingewise.operators.fitting import spread_rows
from bingewise.session import ensure_checkpoint_dir

BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check sum of payment cards: every second digit from the right counts double."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


# A mail address starts where a run of its characters starts, or right behind
# the previous match; trying each later place of a run would find nothing more.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"), sign="."),
    Rule(
        "card", r"[0-9](?:[\x20-]?[0-9]){13,}+",
        lambda m: (F.length(_digits(m)) <= 19) & _passes_luhn(_digits(m)),
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), sign="+"),
)

# Addresses with spelled-out signs, and any longer number.
GENERATORS = (
    Rule(
        "likely_mail",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++"
        r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    ),
    Rule("likely_number", r"[+(]?[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+"),
)
CONTEXT = {
    "phone": r"(?i)(phone|tel|call|fax|mobile)",
    "card": r"(?i)(card|visa|account|payment)",
    "mail": r"(?i)(mail|contact|write)",
    "host": r"(?i)(host|server|address|\bip\b)",
}


@dataclass(frozen=True)
class SpanModel:
    """Scores proposals; those of ``threshold`` and more are kept."""

    trees: BoostedTrees
    threshold: float


def _features(text: Column, span: Column) -> Column:
    """Format and context of a proposed span as an array of numbers."""
    value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    digits = _digits(value)
    numbers = [
        F.concat(F.right(before, F.lit(1)), after).rlike("[A-Za-z0-9]").cast("int"),
        F.length(value), F.length(digits), F.regexp_count(value, F.lit("[0-9]+")),
        F.regexp_count(value, F.lit(r"\.")), F.regexp_count(value, F.lit("[ -]")),
        value.startswith("+").cast("int"), F.contains(value, F.lit("@")).cast("int"),
        (_passes_luhn(digits) & (F.length(digits) > 0)).cast("int"),
        *(before.rlike(words).cast("int") for words in CONTEXT.values()),
    ]
    return F.array(*(F.coalesce(n.cast("double"), F.lit(0.0)) for n in numbers))


def _proposals(text: Column) -> Column:
    return F.concat(*(find_spans(text, rule, len(BASE_RULES) + i) for i, rule in enumerate(GENERATORS)))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _base_spans(text: Column) -> Column:
    return in_order(*(find_spans(text, rule, rank) for rank, rule in enumerate(BASE_RULES)))


def fit_span_model(docs: DataFrame, text: str = "text", precision: float = 0.98) -> SpanModel | None:
    """Fit the trees on the proposals of all texts.

    Proposals that look the same to the trees are counted, not kept apart, so
    the rows to learn from are few however many texts there are. A quarter of
    the texts, by their hash, is left out of the fit and sets the threshold: the
    lowest score at which ``precision`` of the proposals from there up are real.
    None when the texts hold no such threshold or only one kind of proposal.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text")).where("text is not null").select(
        "text", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)).alias("fold"),
        _base_spans(F.col("text")).alias("base"), _proposals(F.col("text")).alias("proposals"),
    )
    labelled = F.transform(
        "proposals",
        lambda s: F.struct(_features(F.col("text"), s).alias("features"), _overlaps(s, F.col("base")).alias("real")),
    )
    kinds = texts.select((F.col("fold") > 0).alias("learn"), F.inline(labelled)).groupBy("learn", "features", "real")
    rows = spread_rows(kinds.agg(F.count("*").alias("n")))
    trees = fit_boosted_trees(rows.where("learn"), "features", "real", weight="n")
    if trees is None:
        return None
    score = F.floor(trees.probability(F.col("features")) * 100)
    counts = rows.where("not learn").groupBy(score.alias("score")).agg(F.sum(F.col("real").cast("int") * F.col("n")), F.sum("n"))
    real = kept = 0
    threshold = None
    for at, hits, n in sorted(counts.collect(), reverse=True):
        real, kept = real + hits, kept + n
        if real >= precision * kept:
            threshold = at / 100
    return None if threshold is None else SpanModel(trees, threshold)


def find_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with a column ``out``: the spans of personal data, by start.

    Strict spans always stay; a proposal is added when the model keeps it and
    it touches no strict span. A null or empty text has no spans. A column that
    has the name ``out`` already is replaced; all others stay as they are.
    """
    base = _base_spans(F.col(text))
    if model is None:
        return docs.withColumn(out, base)
    found = docs.withColumns({"__base": base, "__proposals": _proposals(F.col(text))})
    added = F.filter(
        "__proposals",
        lambda s: ~_overlaps(s, F.col("__base"))
        & (model.trees.probability(_features(F.col(text), s)) >= model.threshold),
    )
    return found.withColumn(out, in_order(F.col("__base"), added)).drop("__base", "__proposals")


def redact(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    found = find_personal_data(docs, model, text, "__spans")
    return found.withColumn(text, replace_spans(F.col(text), F.col("__spans"))).drop("__spans")

"""Finding and replacing character spans with Spark's own regular expressions.

A span is a struct ``(start, rank, end, kind)``: positions in code points, the
end exclusive, and the rank a number that orders spans of different kinds with
one start. Spark has no function that returns match positions, so they are
summed up from the lengths of the matches and of the text between them.

Patterns must not match the empty string. Long repeats are written possessive
(``++``): Java then loops instead of recursing, so very long runs of matching
characters neither overflow the stack nor take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """One kind of span: a pattern, and a condition that each match must pass.

    Matches are leftmost and do not overlap; one that fails the condition is
    dropped and the search goes on behind it. ``sign`` is a text that every
    match contains; texts without it are passed over quickly.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    sign: str = ""


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Array of the spans of one rule in ``text``; empty for a null text."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(between.alias("gap"), found.alias("hit"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        kept = piece["hit"].isNotNull()
        if rule.accept is not None:
            kept = kept & rule.accept(piece["hit"])
        span = F.struct(
            start.cast("int").alias("start"), F.lit(rank).alias("rank"),
            end.cast("int").alias("end"), F.lit(rule.kind).alias("kind"),
        )
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    spans = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(F.contains(text, F.lit(rule.sign)) & text.rlike(rule.pattern), spans).otherwise(no_spans())


def in_order(*spans: Column) -> Column:
    """All given spans in one array, by start, then rank."""
    return F.sort_array(F.concat(*spans))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, e.g. ``[email]``.

    Spans that overlap are replaced together, under the kind of the first.
    """

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]")))
            .otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(
        in_order(spans), start, step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)

"""A trigram index over texts that tells which texts a pattern could match.

Every regular expression implies literal pieces that its matches contain, and
so trigrams that a matching text must have. A pattern becomes a Boolean query:
alternatives, each a set of trigrams that must all occur. The index holds one
row per text and trigram; a query intersects the rows of its trigrams. Letters
are folded to lower case in the index and the queries, so that the answer holds
every match of case-sensitive and case-insensitive patterns alike.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = "\0"
MAX_ALTERNATIVES = 64
# Each trigram of a query costs a search of every text; a few narrow it enough.
MAX_TRIGRAMS = 4

Query = frozenset[frozenset[str]]


def _class_members(items: list) -> set[str]:
    """Literal outcomes of a character class; any character where it is wide."""
    found: set[str] = set()
    for op, value in items:
        if op is ops.LITERAL:
            found.add(chr(value).lower())
        elif op is ops.RANGE and value[1] - value[0] < 8:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return {GAP}
    return found if len(found) <= 8 else {GAP}


def _outcomes(parsed) -> set[str]:
    """Strings that stand for all matches; ``GAP`` stands for any text."""
    whole = {""}
    for op, value in parsed:
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN:
            part = _class_members(value)
        elif op is ops.BRANCH:
            part = set().union(*(_outcomes(branch) for branch in value[1]))
        elif op is ops.SUBPATTERN:
            part = _outcomes(value[-1])
        elif op is ops.ATOMIC_GROUP:
            part = _outcomes(value)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1):
                part = _outcomes(inner) | {""}
            elif least == 0:
                part = {GAP}
            else:
                part = {x + GAP * (most > 1) for x in _outcomes(inner)}
        elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            part = {""}
        else:
            part = {GAP}
        if len(whole) * len(part) > MAX_ALTERNATIVES:
            part = {GAP}
        whole = {a + b for a, b in product(whole, part)}
    return whole


def trigram_query(pattern: str) -> Query:
    """Alternatives of trigrams that a text must have for ``pattern`` to match.

    Empty when the pattern implies no trigram: then every text has to be read.
    """
    alternatives = set()
    for outcome in _outcomes(_parser.parse(pattern)):
        grams = sorted({piece[i : i + 3] for piece in outcome.split(GAP) for i in range(len(piece) - 2)})
        alternatives.add(frozenset(grams[:: max(1, -(-len(grams) // MAX_TRIGRAMS))]))
    if frozenset() in alternatives:
        return frozenset()
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def build_postings(texts: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The index: one row ``(key, trigram)`` for each listed trigram a text holds."""
    folded = texts.select(F.col(key), F.lower(text).alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in trigrams)))
    return folded.select(key, F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, key: str, queries: dict[str, Query]) -> DataFrame:
    """One row ``(key, names)`` for each text that some query may match.

    A key gathers each trigram of the queries once at most, so its group stays
    small however often the key occurs.
    """
    held = postings.groupBy(key).agg(F.collect_set("trigram").alias("held"))
    matched = {
        name: reduce(
            lambda a, b: a | b,
            (F.size(F.array_except(F.array(*map(F.lit, sorted(need))), F.col("held"))) == 0 for need in query),
        )
        for name, query in queries.items()
    }
    names = F.array_compact(F.array(*(F.when(hit, F.lit(name)) for name, hit in matched.items())))
    return held.select(key, names.alias("names")).where(F.size("names") > 0)

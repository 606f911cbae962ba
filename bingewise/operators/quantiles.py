"""Exact quantiles of a numeric column without gathering it in one place.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which for a high-cardinality column of a huge log means one
task holding the whole column. Here values are first counted per distinct
value on the executors, giving a (value, count) table. Only a window of at
most ``max_collect`` distinct values around the wanted ranks ever reaches
the driver: while the window is wider than that, approximate percentiles of
its distinct values give about a thousand pivots, ``Bucketizer`` assigns
each value to a pivot interval, and the exact row counts per interval
(a thousand rows) locate the interval holding the wanted ranks. Each round
shrinks the window about a thousandfold, and the counts keep ranks exact.
The same routine serves (value, count) histograms kept by incremental jobs.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_COLLECT = 200_000
PIVOTS = 1000


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(v, c): each distinct non-NULL, non-NaN value and its number of rows."""
    v = F.col(column).cast("double")
    return df.where(v.isNotNull() & ~F.isnan(v)).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))


def _pick(window: list[tuple[float, int]], below: int, ranks: list[int]) -> dict[int, float]:
    found: dict[int, float] = {}
    wanted = sorted(set(ranks))
    i = 0
    start = below
    for value, count in window:
        end = start + count
        while i < len(wanted) and wanted[i] < end:
            found[wanted[i]] = value
            i += 1
        if i == len(wanted):
            break
        start = end
    return found


def values_at_ranks(counts: DataFrame, ranks: list[int], max_collect: int = MAX_COLLECT, max_rounds: int = 8) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the rows described by a (v, c) table."""
    window = counts
    below = 0
    for _ in range(max_rounds):
        rows = window.orderBy("v").limit(max_collect + 1).collect()
        if len(rows) <= max_collect:
            return _pick([(r["v"], r["c"]) for r in rows], below, ranks)
        cuts = window.agg(F.percentile_approx("v", [i / PIVOTS for i in range(1, PIVOTS)], 10 * PIVOTS)).first()[0]
        splits = sorted(set(cuts))
        splits = [-math.inf, *splits, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="_b").transform(window)
        per = {int(r["_b"]): r["n"] for r in bucketed.groupBy("_b").agg(F.sum("c").alias("n")).collect()}
        starts, total = {}, below
        for b in sorted(per):
            starts[b] = total
            total += per[b]
        lo_rank, hi_rank = min(ranks), max(ranks)
        chosen = [b for b in sorted(per) if starts[b] <= hi_rank and starts[b] + per[b] > lo_rank]
        first, last = chosen[0], chosen[-1]
        below = starts[first]
        low, high = splits[first], splits[last + 1]
        cond = F.col("v") >= low
        cond = cond & ((F.col("v") < high) if last + 1 < len(splits) - 1 else F.lit(True))
        window = window.where(cond)
    return _walk_in_chunks(window, below, ranks, max_collect)


def _walk_in_chunks(window: DataFrame, below: int, ranks: list[int], chunk: int) -> dict[int, float]:
    """Last resort: walk the sorted distinct values ``chunk`` at a time."""
    found: dict[int, float] = {}
    floor_value = None
    while len(found) < len(set(ranks)):
        part = window if floor_value is None else window.where(F.col("v") > floor_value)
        rows = part.orderBy("v").limit(chunk).collect()
        if not rows:
            break
        pairs = [(r["v"], r["c"]) for r in rows]
        found.update(_pick(pairs, below, [r for r in ranks if r not in found]))
        below += sum(c for _, c in pairs)
        floor_value = pairs[-1][0]
    return found


def quantiles_from_counts(counts: DataFrame, probs: list[float], n: int | None = None, **kwargs) -> list[float | None]:
    """Quantiles, linear interpolation at position ``p * (n - 1)``, of a (v, c) table."""
    if n is None:
        n = counts.agg(F.sum("c")).first()[0] or 0
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    at = values_at_ranks(counts, ranks, **kwargs)
    out: list[float | None] = []
    for x in positions:
        lo_r, hi_r = int(math.floor(x)), int(math.ceil(x))
        low, high = at[lo_r], at[hi_r]
        out.append(low if lo_r == hi_r else low + (x - lo_r) * (high - low))
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float], **kwargs) -> list[float | None]:
    """Quantiles of a column, NULL and NaN skipped; ``None`` for an empty column.

    The median of an even count is the midpoint of the two middle values.
    """
    return quantiles_from_counts(value_counts(df, column), probs, **kwargs)


def exact_median(df: DataFrame, column: str, **kwargs) -> float | None:
    return exact_quantiles(df, column, [0.5], **kwargs)[0]


def most_frequent(df: DataFrame, column: str):
    """Most frequent non-NULL value; ties go to the smallest value.

    Counting is a distributed aggregate; only the single winning row is taken.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    row = counts.orderBy(F.col("c").desc(), F.col(column).asc()).limit(1).collect()
    return row[0][column] if row else None



def exact_medians(
    df: DataFrame, columns: list[str], max_collect: int = MAX_COLLECT, weight: str | None = None
) -> dict[str, float | None]:
    """Exact median of several columns of one table from one pass over it.

    With ``weight``, a column of whole numbers, each row counts that many times.
    """
    return exact_medians_of([(c, df, c) for c in columns], max_collect, weight=weight)


def exact_medians_of(
    specs: list[tuple[str, DataFrame, str]],
    max_collect: int = MAX_COLLECT,
    modes: list[tuple[str, DataFrame, str]] | None = None,
    weight: str | None = None,
) -> dict:
    """Exact medians of (label, table, column) specs, all tables in one pass.

    Every column of every table is counted per distinct value in a single
    aggregate over the union of (label, value) pairs (persisted for the
    follow-up reads); labels whose distinct values fit ``max_collect`` are
    finished from one bounded collect, wider ones go through the narrowing
    search of ``values_at_ranks``. ``modes`` adds text columns whose most
    frequent value (ties to the smallest) is wanted, counted in the same pass.
    """
    parts = []
    times = (F.col(weight) if weight else F.lit(1)).cast("long").alias("w")
    for label, df, column in specs:
        v = F.col(column).cast("double")
        parts.append(df.select(F.lit(label).alias("name"), v.alias("v"), F.lit(None).cast("string").alias("s"), times)
                     .where(v.isNotNull() & ~F.isnan(v)))
    for label, df, column in modes or []:
        parts.append(df.select(F.lit(label).alias("name"), F.lit(None).cast("double").alias("v"),
                               F.col(column).cast("string").alias("s"), times).where(F.col(column).isNotNull()))
    if not parts:
        return {}
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    labels = [label for label, _, _ in specs]
    mode_labels = [label for label, _, _ in modes or []]
    counts = long.groupBy("name", "v", "s").agg(F.sum("w").alias("c")).persist()
    try:
        stats = {r["name"]: (r["d"], r["n"]) for r in counts.groupBy("name").agg(
            F.count(F.lit(1)).alias("d"), F.sum("c").alias("n")).collect()}
        small = [c for c in labels if c in stats and stats[c][0] <= max_collect]
        by_name: dict[str, list[tuple[float, int]]] = {c: [] for c in small}
        out: dict = {}
        if small or mode_labels:
            top = Window.partitionBy("name").orderBy(F.col("c").desc(), F.col("s").asc())
            best = counts.where(F.col("name").isin(mode_labels)).withColumn("_r", F.row_number().over(top))
            wanted = counts.where(F.col("name").isin(small)).withColumn("_r", F.lit(1))
            for r in wanted.unionByName(best.where(F.col("_r") == 1)).orderBy("name", "v").collect():
                if r["name"] in mode_labels:
                    out[r["name"]] = r["s"]
                else:
                    by_name[r["name"]].append((r["v"], r["c"]))
        for label in mode_labels:
            out.setdefault(label, None)
        for label in labels:
            if label not in stats:
                out[label] = None
                continue
            n = stats[label][1]
            pos = 0.5 * (n - 1)
            ranks = sorted({int(math.floor(pos)), int(math.ceil(pos))})
            if label in by_name:
                at = _pick(by_name[label], 0, ranks)
            else:
                at = values_at_ranks(counts.where(F.col("name") == label).select("v", "c"), ranks, max_collect)
            low, high = at[ranks[0]], at[ranks[-1]]
            out[label] = low if ranks[0] == ranks[-1] else low + (pos - ranks[0]) * (high - low)
        return out
    finally:
        counts.unpersist()

"""How many rows each cleaning rule removes.

Every row of an export carries the first rule that removes it, so one grouped
pass per table counts all its rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bingewise.functions.columns import nan_to_null
from bingewise.plans.cleaning import TABLE_KEYS, normalize_column_names

RANGE_RULES = {"age": "> 0", "household_size": "> 0", "monthly_spend": ">= 0"}
PARENTS = {
    "watch_sessions": ["user_id", "movie_id"],
    "rec_events": ["user_id", "movie_id"],
    "search_events": ["user_id"],
    "title_reviews": ["user_id", "movie_id"],
}


def _first_rule(broken: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(is_broken, F.lit(rule)) for rule, is_broken in broken.items()), F.lit("kept"))


def _in_range(column: str) -> Column:
    return F.coalesce(F.expr(f"`{column}` {RANGE_RULES[column]}"), F.lit(False))


def _rule_counts(rows: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """``rows`` holds ``rule`` with ``n`` rows each; the result has a row for every rule, in order."""
    of = F.map_from_entries(F.collect_list(F.struct("rule", "n")))
    counts = rows.groupBy("rule").agg(F.sum("n").alias("n")).agg(of.alias("of"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    removed = [F.coalesce(F.try_element_at("of", F.lit(rule)), F.lit(0)) for rule in rules]
    before = [F.col("total") - sum(removed[:at], F.lit(0)) for at in range(len(rules))]
    lines = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(at + 1).alias("position"),
            before[at].cast("long").alias("rows_before"), removed[at].cast("long").alias("removed_rows"),
        )
        for at, rule in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*lines)))


def removed_rows(raw: Callable[[str], DataFrame]) -> DataFrame:
    """``(table_name, rule, position, rows_before, removed_rows)`` for all six exports.

    ``raw`` gives an export by name. Rules apply in order, each to what the
    ones before left: repeats, then the ranges of accounts or the parents of
    events. Events are counted per user and title before they meet their
    parents, so that a hit title is one row.
    """
    def counted(table: str, *columns: Column | str) -> DataFrame:
        """One row per key with its copies; copies agree in the columns asked for."""
        key = TABLE_KEYS.get(table, ["session_id"])[0]
        rows = normalize_column_names(raw(table)).select(key, *columns)
        return rows.groupBy(key).agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in rows.columns if c != key))

    def with_repeats(rows: DataFrame) -> DataFrame:
        """``(rule, first, copies)`` as counts per rule: all but one of the copies are repeats."""
        lines = F.array(
            F.struct(F.lit("repeated").alias("rule"), (F.col("copies") - F.col("keys")).alias("n")),
            F.struct(F.col("rule"), F.col("keys").alias("n")),
        )
        return rows.select(F.inline(lines))

    accounts = counted("subscribers", *(nan_to_null(c).alias(c) for c in RANGE_RULES))
    accounts = accounts.withColumn("rule", _first_rule({c: ~_in_range(c) for c in RANGE_RULES}))
    titles = counted("titles").withColumn("rule", F.lit("kept"))
    parents = {
        "user_id": accounts.where("rule = 'kept'").select("user_id", F.lit(True).alias("known_user_id")),
        "movie_id": titles.select("movie_id", F.lit(True).alias("known_movie_id")),
    }
    keys = F.count("*").alias("keys"), F.sum("copies").alias("copies")
    found = _rule_counts(with_repeats(accounts.groupBy("rule").agg(*keys)), "subscribers", ["repeated", *RANGE_RULES])
    found = found.unionByName(_rule_counts(with_repeats(titles.groupBy("rule").agg(*keys)), "titles", ["repeated"]))
    for table, names in PARENTS.items():
        rows = counted(table, *names).groupBy(*names).agg(*keys)
        for name in names:
            rows = rows.join(parents[name], name, "left")
        rows = rows.withColumn("rule", _first_rule({name: F.col(f"known_{name}").isNull() for name in names}))
        found = found.unionByName(_rule_counts(with_repeats(rows), table, ["repeated", *names]))
    return found

"""Which missing values the cleaning fills, and with what.

Each column has either a rule of its own or falls to the catch-all that ends
the cleaning run: the median for numbers, 'Unknown' for text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bingewise.operators.fill import fill_constants, nan_as_null
from bingewise.operators.quantiles import exact_medians_of
from bingewise.plans.cleaning import (
    COPY_KEYS,
    MEDIAN_COLUMNS,
    TITLE_COLUMNS,
    WATCH_COLUMNS,
    dedupe_table,
    dedupe_watch_sessions,
    normalize_column_names,
    valid_subscriber,
)

OWN_CONSTANTS = {
    "subscribers": {"gender": "Unknown"},
    "titles": {"genre_secondary": "None"},
    "title_reviews": {"helpful_votes": 0.0, "total_votes": 0.0, "review_text": ""},
}
OWN_MODES = {"rec_events": ["algorithm_version"]}
OWN_MEDIANS = {**MEDIAN_COLUMNS, "titles": []}  # a title's missing duration has no rule of its own
CATCH_ALL_TEXT = "Unknown"

# Dates are parsed, not filled, and the catalogue's rating has a report of its own.
NOT_FILLED = {
    "subscription_start_date", "added_date", "watch_date", "recommendation_date", "search_date", "review_date", "imdb_rating",
}
REPLACED_BY_FLAGS = {"clicked_result_position"}
READ_BY_RULES = {"age", "household_size", "monthly_spend"}

REPORT_SCHEMA = "table_name string, column_name string, rule string, filled long, fill_number double, fill_text string"


@dataclass(frozen=True)
class Fill:
    """One column of a cleaned table in which missing values were found."""

    table_name: str
    column_name: str
    rule: str
    filled: int
    fill_number: float | None
    fill_text: str | None


def _kept_rows(raw: Callable[[str], DataFrame], table: str) -> DataFrame:
    """Rows of an export that the cleaning keeps before it checks parents, with the columns that it may fill."""
    if table == "watch_sessions":
        rows = dedupe_watch_sessions(raw(table))
    else:
        rows = dedupe_table(raw(table), table)
    if table == "subscribers":
        rows = rows.where(valid_subscriber())
    kept = {"titles": TITLE_COLUMNS, "watch_sessions": WATCH_COLUMNS}.get(table, rows.columns)
    may_fill = [
        f.name for f in rows.schema.fields
        if f.name in kept and f.name not in NOT_FILLED | REPLACED_BY_FLAGS and isinstance(f.dataType, (T.DoubleType, T.StringType))
    ]
    return rows.select(may_fill)


def _marked_values(rows: DataFrame, table: str) -> DataFrame:
    """An export with an empty text or zero in place of each value: all that counting gaps takes to the shuffle of the keys."""
    rows = nan_as_null(normalize_column_names(rows))
    marks = {"string": "", "double": 0.0}
    return rows.withColumns({
        name: F.when(F.col(name).isNotNull(), F.lit(marks[kind])) for name, kind in rows.dtypes
        if kind in marks and name not in READ_BY_RULES.union(COPY_KEYS[table])
    })


def _gaps(rows: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, filled)`` for each column."""
    counts = rows.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns))
    cells = (F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in rows.columns)
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))


def find_fills(
    raw: Callable[[str], DataFrame], tables: list[str], known: dict[str, dict[str, float | str | None]] | None = None
) -> list[Fill]:
    """All fills of the named tables, by table and column; ``raw`` gives an export by name.

    The first pass counts the gaps of all columns. The second finds medians and
    most frequent values, only for columns with gaps, and not for those whose value
    is ``known`` from ``cleaning_medians``. A column without any value has no median
    and stays as it is.
    """
    known = known or {}
    rows = {table: _kept_rows(raw, table) for table in tables}
    marked = (_kept_rows(lambda name: _marked_values(raw(name), name), table) for table in tables)
    gaps = reduce(DataFrame.unionByName, map(_gaps, marked, tables)).where("filled > 0").collect()
    medians, modes, constants = [], [], {}
    for table, column, _ in gaps:
        label, is_text = f"{table}.{column}", isinstance(rows[table].schema[column].dataType, T.StringType)
        if column in known.get(table, {}):
            constants[label] = known[table][column]
        elif column in OWN_CONSTANTS.get(table, {}):
            constants[label] = OWN_CONSTANTS[table][column]
        elif column in OWN_MODES.get(table, []):
            modes.append((label, rows[table], column))
        elif is_text:
            constants[label] = CATCH_ALL_TEXT
        else:
            medians.append((label, rows[table], column))
    values = constants | exact_medians_of(medians, modes=modes)

    fills = []
    for table, column, filled in sorted(gaps):
        value = values[f"{table}.{column}"]
        own = {*OWN_CONSTANTS.get(table, {}), *OWN_MODES.get(table, []), *OWN_MEDIANS.get(table, [])}
        is_text = isinstance(value, str)
        if value is not None:
            fills.append(Fill(
                table, column, "own" if column in own else "catch-all", filled,
                None if is_text else value, value if is_text else None,
            ))
    return fills


def fill_caught(df: DataFrame, table: str, fills: list[Fill]) -> DataFrame:
    """The catch-all that ends the cleaning of a table: fills what no rule of its own has filled."""
    caught = [fill for fill in fills if fill.table_name == table and fill.rule == "catch-all"]
    return fill_constants(df, {f.column_name: f.fill_number if f.fill_text is None else f.fill_text for f in caught})

"""Filling missing values and deriving presence flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bingewise.functions.columns import nan_to_null
from bingewise.operators.quantiles import exact_medians, most_frequent


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in every floating-point column becomes NULL."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """NULL in the named columns becomes the given constant; absent columns are skipped."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def fill_text(df: DataFrame, value: str = "Unknown", skip: tuple[str, ...] = ()) -> DataFrame:
    """NULL in every remaining string column becomes ``value``."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    return fill_constants(df, {c: value for c in text})


def median_values(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column (NULL and NaN skipped), one distributed pass for all."""
    return exact_medians(df, columns)


def fill_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """NULL becomes the given median; the median is a literal, so no join is needed."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType)) for c, m in medians.items() if m is not None}
    )


def fill_mode(df: DataFrame, column: str) -> DataFrame:
    """NULL becomes the most frequent value (ties to the smallest)."""
    top = most_frequent(df, column)
    return df if top is None else fill_constants(df, {column: top})


def presence_flag(df: DataFrame, flag: str, sources: list[str], drop: bool = True) -> DataFrame:
    """``flag`` = 1 when any source column holds a value, else 0.

    An absent source column counts as all missing. The sources are dropped
    afterwards unless ``drop`` is false; an existing ``flag`` is kept as is.
    """
    if flag in df.columns:
        return df
    present = [c for c in sources if c in df.columns]
    test: Column = F.lit(False)
    for c in present:
        test = test | F.col(c).isNotNull()
    out = df.withColumn(flag, test.cast("int"))
    return out.drop(*present) if drop else out


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the named columns that exist."""
    return df.drop(*[c for c in columns if c in df.columns])


def zero_fill_numeric(df: DataFrame) -> DataFrame:
    """NULL and NaN in every numeric column become 0; other columns are untouched."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    cols = []
    for c in df.columns:
        if c in numeric:
            dtype = df.schema[c].dataType
            value = nan_to_null(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.col(c)
            cols.append(F.coalesce(value, F.lit(0).cast(dtype)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def sanitize_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Model input: each column as double; text -> 0; NULL, NaN and infinities -> 0."""
    out = []
    for c in df.columns:
        if c in columns:
            x = F.col(c)
            dtype = df.schema[c].dataType
            if isinstance(dtype, T.StringType):
                x = F.lit(0.0)
            elif isinstance(dtype, T.BooleanType):
                x = x.cast("int").cast("double")
            else:
                x = x.cast("double")
            bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
            out.append(F.when(bad, F.lit(0.0)).otherwise(x).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_remaining(df: DataFrame, skip: tuple[str, ...] = (), text: str = "Unknown") -> tuple[DataFrame, bool]:
    """Catch-all: missing numbers take their column's exact median, missing text ``text``.

    Columns in ``skip`` are left alone (for example a rating filled by a later
    step). Returns the filled frame and whether any value was missing.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in skip]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    gaps = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in numeric + strings]).first() if numeric + strings else None
    caught = [c for c in numeric + strings if gaps and (gaps[c] or 0) > 0]
    medians = exact_medians(df, [c for c in numeric if c in caught])
    out = fill_medians(df, medians)
    out = fill_constants(out, {c: text for c in strings if c in caught})
    return out, bool(caught)


def drop_incomplete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Listwise deletion: rows with a NULL (or NaN) in any of ``columns`` go."""
    return df.na.drop(how="any", subset=columns)


def drop_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Columns holding any NULL are dropped (one aggregate pass to find them)."""
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns]).first()
    return df.drop(*[c for c in df.columns if (counts[c] or 0) > 0])

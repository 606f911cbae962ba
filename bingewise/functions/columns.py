"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string shapes of the date formats the apps write.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_DATE_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
DOTTED_DATE_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"

# A plain decimal number: digits with an optional fractional part.
PLAIN_DECIMAL_SHAPE = r"^[0-9]+(\.[0-9]+)?$"

# Rating buckets, right-closed except the first, which includes 0.
RATING_BUCKETS = (
    (0.0, 5.0, "0-5"),
    (5.0, 6.0, "5-6"),
    (6.0, 7.0, "6-7"),
    (7.0, 8.0, "7-8"),
    (8.0, 9.0, "8-9"),
    (9.0, 10.0, "9-10"),
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons and means treat it as missing."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, numeric: bool) -> Column:
    c = col_(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def strict_date(c: str | Column, shape: str, fmt: str) -> Column:
    """Calendar-valid date written exactly in ``fmt``; anything else is NULL."""
    c = col_(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def iso_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text, NULL for malformed or impossible dates."""
    return strict_date(c, ISO_DATE_SHAPE, "yyyy-MM-dd")


def multi_format_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``dd.MM.yyyy`` text."""
    return F.coalesce(
        strict_date(c, ISO_DATE_SHAPE, "yyyy-MM-dd"),
        strict_date(c, SLASH_DATE_SHAPE, "yyyy/MM/dd"),
        strict_date(c, DOTTED_DATE_SHAPE, "dd.MM.yyyy"),
    )


def plain_decimal(c: str | Column) -> Column:
    """Trimmed text parsed as a number when it is a plain decimal, else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_DECIMAL_SHAPE), t.cast("double"))


def rating_bucket(c: str | Column) -> Column:
    """Right-closed rating bucket label; NULL outside [0, 10] or when missing."""
    r = col_(c)
    low, high, label = RATING_BUCKETS[0]
    expr = F.when((r >= low) & (r <= high), label)
    for low, high, label in RATING_BUCKETS[1:]:
        expr = expr.when((r > low) & (r <= high), label)
    return expr


def origin_label(c: str | Column = "is_original") -> Column:
    """'Original' for own productions, 'Licensed' otherwise (NULL included)."""
    return F.when(F.coalesce(col_(c), F.lit(False)), "Original").otherwise("Licensed")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def flag(c: str | Column) -> Column:
    """Boolean as 0/1 integer, NULL kept."""
    return col_(c).cast("int")


def id_number(c: str | Column = "user_id") -> Column:
    """The integer written by the digits after an id's leading letter."""
    return F.expr(f"try_cast(substring({_name(c)}, 2) as bigint)")


def _name(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def snapshot_date(value: str) -> Column:
    return F.lit(value).cast("date")

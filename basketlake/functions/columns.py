"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlake.schemas import WEEKDAY_NAMES

# \z is the very end of the text; $ would also match before a final line break.
_INT_TEXT = r"^[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_name(c: str | Column) -> Column:
    """Outer spaces removed, then lower-cased; null stays null, blank becomes ''."""
    return F.lower(F.trim(col_of(c)))


def int_from_text(c: str | Column) -> Column:
    """The 32-bit integer a text holds, or null.

    Valid text, after removing outer spaces, is an optional sign and decimal digits
    only, within the 32-bit signed range. ``'8.0'``, ``'1e1'``, ``'x85'``, ``''`` and
    null give null. The pattern states the rule explicitly; ``try_cast`` then turns
    values outside the 32-bit range into null instead of raising.
    """
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast("int"))


def invalid_int_flag(c: str | Column) -> Column:
    """1 when the text is null or not a valid 32-bit integer, else 0."""
    return int_from_text(c).isNull().cast("int")


def weekday_name(c: str | Column) -> Column:
    """Weekday label for 0 (Sunday) to 6; null for any other or null value."""
    c = col_of(c)
    labels = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(c.between(0, 6), F.get(labels, c))


def nulls_last_key(cols: list[str], descending: tuple[str, ...] = ()) -> list[Column]:
    """Sort expressions: ascending (or descending) values, nulls last in both cases."""
    out = []
    for name in cols:
        c = F.col(name)
        out.append(c.desc_nulls_last() if name in descending else c.asc_nulls_last())
    return out


def differs(left: Column, right: Column, null_safe: bool) -> Column:
    """The change test of an upsert.

    With ``null_safe`` a null on one side and a value on the other is a change; without
    it the plain ``!=`` is used, so a null on either side is never a change.
    """
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))

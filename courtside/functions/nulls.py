"""Aggregate and scalar builders with explicit missing-value rules.

Spark's ``sum`` and ``avg`` skip nulls.  The player-match metrics instead treat
one missing input as an unknown total, so these builders carry a null counter
next to the value and decide at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strict_sum(x: Column | str, cond: Column | None = None) -> Column:
    """Sum that is null when any covered row has a null ``x``.

    ``cond`` restricts the rows covered; rows outside it are ignored entirely.
    """
    x = _col(x)
    covered = F.lit(True) if cond is None else cond
    return F.when(F.count_if(covered & x.isNull()) == 0, F.sum(F.when(covered, x)))


def strict_mean(x: Column | str, cond: Column | None = None) -> Column:
    """Mean that is null when any covered row has a null ``x``."""
    x = _col(x)
    covered = F.lit(True) if cond is None else cond
    return F.when(F.count_if(covered & x.isNull()) == 0, F.avg(F.when(covered, x)))


def null_if(x: Column | str, sentinel) -> Column:
    """Turns a sentinel value (such as 0 for "not measured") into null."""
    return F.nullif(_col(x), F.lit(sentinel))


def null_if_all_columns(df: DataFrame, sentinel, columns: Iterable[str] | None = None) -> DataFrame:
    """Applies :func:`null_if` to every named (default: every numeric) column."""
    if columns is None:
        numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
        columns = [name for name, dtype in df.dtypes if dtype in numeric or dtype.startswith("decimal")]
    return df.withColumns({c: null_if(c, sentinel) for c in columns})


def null_where(df: DataFrame, columns: Iterable[str], predicate) -> DataFrame:
    """Blanks the values of ``columns`` that meet ``predicate(column)``."""
    return df.withColumns({c: F.when(~predicate(F.col(c)), F.col(c)) for c in columns})


def if_else(cond: Column, yes, no) -> Column:
    """Two-way choice where a null condition gives null (unlike ``otherwise``)."""
    return F.when(cond, yes).when(~cond, no)


def mask_when_all_null(x: Column | str, witnesses: Iterable[Column | str]) -> Column:
    """Null when every witness column is null, else ``x``."""
    return F.when(F.coalesce(*[_col(w) for w in witnesses]).isNotNull(), _col(x))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Real division that yields null instead of failing or giving NaN/Inf on 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def substring_inclusive(x: Column | str, start: int, stop: int) -> Column:
    """1-based slice from ``start`` to ``stop`` inclusive."""
    return F.substring(_col(x), start, stop - start + 1)

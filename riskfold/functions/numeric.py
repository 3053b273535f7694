"""Helpers for missing values, infinities and rounding.

Helpers that are applied to dozens of columns take a column name and build one SQL expression,
which costs a single call into the JVM instead of one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier; encoded category columns can contain dashes and dots."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a double as a SQL literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def double_array_sql(values: Iterable[float]) -> str:
    """Format doubles losslessly as a SQL array constant that is one plan node at any length."""
    values_csv = ",".join(repr(float(value)) for value in values)
    array_sql = f"split('{values_csv}', ',')" if values_csv else "array()"
    return f"CAST({array_sql} AS ARRAY<DOUBLE>)"


def number_sql(name: str) -> str:
    """Return the SQL expression for :func:`number`."""
    return f"nanvl(double({quoted(name)}), NULL)"


def number(name: str) -> Column:
    """Cast the column to double and normalize NaN to null."""
    return expr(number_sql(name))


def numeric_array(names: Iterable[str]) -> Column:
    """Return an array of the columns, each converted as in :func:`number`."""
    return expr(f"array({', '.join(map(number_sql, names))})")


def finite_or(name: str, replacement: float | None) -> Column:
    """Replace positive and negative infinity in the column with ``replacement``."""
    value = quoted(name)
    return expr(f"if(abs({value}) = {INFINITY}, {double_sql(replacement)}, {value})")


def round_half_even(name: str, decimals: int) -> Column:
    """Round half to even in binary floating point, matching NumPy. Infinities are preserved."""
    factor = double_sql(10.0**decimals)
    return expr(f"rint({number_sql(name)} * {factor}) / {factor}")


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or an operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip_column(name: str, lower: float, upper: float) -> Column:
    """Clip the column to ``[lower, upper]``. Missing values stay null."""
    value = number_sql(name)
    clipped = f"least(greatest({value}, {double_sql(lower)}), {double_sql(upper)})"
    return expr(f"nvl2({value}, {clipped}, NULL)")

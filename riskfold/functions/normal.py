"""The standard normal quantile (inverse CDF), which Spark SQL lacks, as native SQL arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskfold.functions.numeric import double_sql, quoted

# Coefficients of P. J. Acklam's rational approximation of the standard normal quantile, highest
# power first. Its relative error is below 1.2e-9.
_CENTRE_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRE_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def to_normal_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace probabilities strictly between 0 and 1 with their standard normal quantiles."""
    temp_cols, quantiles = {}, {}
    for i, name in enumerate(columns):
        prob = quoted(name)
        offset = f"({prob} - 0.5D)"
        tail = f"least({prob}, 1 - {prob})"
        in_tail = f"{tail} < {double_sql(_TAIL_PROBABILITY)}"
        # Put the polynomial argument in its own non-nullable column. Otherwise codegen inlines it,
        # with null checks, for every term and exceeds the JVM's method size limit for compilation.
        x = f"_argument_{i}"
        temp_cols[x] = expr(
            f"nvl(if({in_tail}, sqrt(-2 * ln({tail})), pow({offset}, 2)), 0D)"
        )
        quantiles[name] = expr(
            f"""if({in_tail},
                -sign({offset}) * {_rational_function_sql(_TAIL_NUMERATOR, _TAIL_DENOMINATOR, x)},
                {offset} * {_rational_function_sql(_CENTRE_NUMERATOR, _CENTRE_DENOMINATOR, x)})"""
        )
    return df.withColumns(temp_cols).withColumns(quantiles).drop(*temp_cols)


def _rational_function_sql(
    numerator: Sequence[float], denominator: Sequence[float], x: str
) -> str:
    def polynomial_sql(coefficients: Sequence[float]) -> str:
        return reduce(
            lambda acc, coef: f"({acc} * {x} + {coef})", map(double_sql, coefficients)
        )

    return f"({polynomial_sql(numerator)} / {polynomial_sql(denominator)})"

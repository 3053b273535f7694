"""Financial ratios and company-register features derived from a company's attributes.

A zero denominator is meaningful rather than an error: a company without short-term debt has
infinite liquidity. A nonzero value divided by zero therefore gives infinity with the numerator's
sign, while 0/0 and any expression with a missing operand give null.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskfold.functions.numeric import INFINITY
from riskfold.schema import ATTRIBUTES


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that never raises; 0/0 evaluates to NaN."""
    return f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, ({numerator}) / ({denominator}))"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, using this module's rules for zeros and missing values."""
    return expr(f"nanvl({ratio_sql(numerator, denominator)}, NULL)")


# Balance-sheet totals shared by several ratios.
_ASSETS = "ab_own_capital + ab_borrowed_capital"
_LIABILITIES = (
    "ab_long_term_liabilities + ab_other_borrowings + ab_short_term_borrowing"
)
_CURRENT_DEBT = "ab_short_term_borrowing + ab_accounts_payable + ab_other_borrowings"
_LIQUID_ASSETS = "ab_accounts_receivable + ab_cash_and_securities"

# Derived feature definitions, keyed by the feature names that saved models depend on.
# Turnover ratios use one month's share (1/12) of the balance. There is no r_14_a.
_FORMULAS = {
    "r_1_a": ratio_sql("ar_revenue", "ab_accounts_receivable / 12"),
    "r_2_a": ratio_sql("ar_sale_cost", "ab_inventory / 12"),
    "r_3_a": ratio_sql("ar_selling_expenses", "ar_total_expenses / 12"),
    "r_4_a": f"{ratio_sql('ar_revenue', _ASSETS)} - ({_LIABILITIES})",
    "r_5_a": ratio_sql("ar_revenue", "ab_immobilized_assets / 12"),
    "r_6_a": ratio_sql(
        "ar_revenue", "ab_mobile_current_assets + ab_cash_and_securities"
    ),
    "r_7_a": ratio_sql("ar_sale_profit", "ar_revenue"),
    "r_8_a": ratio_sql("ar_profit_before_tax", "ar_revenue"),
    "r_9_a": ratio_sql("ar_net_profit", "ar_revenue"),
    "r_10_a": ratio_sql("ab_short_term_borrowing", _CURRENT_DEBT),
    "r_11_a": ratio_sql("ab_accounts_payable", _CURRENT_DEBT),
    "r_12_a": ratio_sql("ab_inventory", "ar_revenue"),
    "r_13_a": ratio_sql("ab_long_term_liabilities", "ar_revenue"),
    "r_15_a": ratio_sql("ar_taxes", "ar_revenue"),
    "r_16_a": ratio_sql("ab_inventory", "ab_borrowed_capital"),
    "r_17_a": ratio_sql("ab_inventory", "ab_mobile_current_assets"),
    "r_18_a": ratio_sql("ab_inventory", "ab_accounts_payable"),
    "r_19_a": ratio_sql("ab_accounts_receivable", _LIQUID_ASSETS),
    "r_20_a": ratio_sql("ab_cash_and_securities", "ab_borrowed_capital"),
    "r_21_a": ratio_sql("ab_cash_and_securities", "ab_short_term_borrowing"),
    "r_22_a": ratio_sql(
        "ab_cash_and_securities", "ab_short_term_borrowing + ab_accounts_payable"
    ),
    "r_23_a": ratio_sql("ab_cash_and_securities", _CURRENT_DEBT),
    "r_24_a": ratio_sql("ar_profit_before_tax", "ar_net_profit"),
    "r_25_a": ratio_sql(_LIABILITIES, _ASSETS),
    "r_26_a": ratio_sql(_LIQUID_ASSETS, _ASSETS),
    "r_27_a": ratio_sql("ab_mobile_current_assets", "ab_short_term_borrowing"),
    "r_28_a": ratio_sql(
        "ab_mobile_current_assets - ab_inventory", "ab_short_term_borrowing"
    ),
    "r_29_a": ratio_sql("ar_sale_profit", _ASSETS),
    "r_30_a": ratio_sql("ar_revenue", _LIQUID_ASSETS),
    "r_31_a": ratio_sql("ar_revenue", f"{_LIQUID_ASSETS} + ab_inventory"),
    "n_1": "ogrn_age * ogrn_age - adr_actual_age * adr_actual_age",
    "n_2": ratio_sql("ul_capital_sum", "ul_founders_cnt"),
}
DERIVED_FEATURES = tuple(_FORMULAS)


def get_derivable_features(columns: Collection[str]) -> list[str]:
    """Return the derived features whose input attributes are all in ``columns``."""
    missing = set(ATTRIBUTES).difference(columns)
    return [
        name
        for name, sql in _FORMULAS.items()
        if missing.isdisjoint(re.findall(r"\w+", sql))
    ]


def derived_feature(name: str) -> Column:
    """Return the expression for the named derived feature, with NaN converted to null."""
    return expr(f"nanvl({_FORMULAS[name]}, NULL)")

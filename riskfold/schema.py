"""Column names and schema definitions for the company data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_ID = "record_id"
LABEL = "default_12m"
OUTCOME = "outcome_class"
TARGET = "target"
TEST_FLAG = "test_flg"
REVENUE = "ar_revenue"
STAFF_RANGE = "ul_staff_range"

# The outcome classes are paid, overdue and defaulted.
OUTCOME_CLASSES = 3

# The 35 company attributes, in source file column order.
INCOME_STATEMENT = (
    "ar_revenue",
    "ar_total_expenses",
    "ar_sale_cost",
    "ar_selling_expenses",
    "ar_management_expenses",
    "ar_sale_profit",
    "ar_balance_of_rvns_and_expns",
    "ar_profit_before_tax",
    "ar_taxes",
    "ar_other_profit_and_losses",
    "ar_net_profit",
)
BALANCE_SHEET = (
    "ab_immobilized_assets",
    "ab_mobile_current_assets",
    "ab_inventory",
    "ab_accounts_receivable",
    "ab_other_current_assets",
    "ab_cash_and_securities",
    "ab_losses",
    "ab_own_capital",
    "ab_borrowed_capital",
    "ab_long_term_liabilities",
    "ab_short_term_borrowing",
    "ab_accounts_payable",
    "ab_other_borrowings",
)
AGES = ("bus_age", "ogrn_age", "adr_actual_age", "head_actual_age", "cap_actual_age")
REGISTER = (
    "ul_staff_range",
    "ul_capital_sum",
    "ul_founders_cnt",
    "ul_branch_cnt",
    "ul_strategic_flg",
    "ul_systematizing_flg",
)
ATTRIBUTES = (*INCOME_STATEMENT, *BALANCE_SHEET, *AGES, *REGISTER)
NUMERIC_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != STAFF_RANGE)
ATTRIBUTE_TYPES = {
    name: "string" if name == STAFF_RANGE else "double" for name in ATTRIBUTES
}

# Canonical staff range values, in ascending order of company size.
STAFF_RANGES = ("[1-100]", "(100-500]", "> 500")

# Companies with and without financial statements are modelled separately, using these features.
FIN = "fin"
NO_FIN = "no_fin"
FIN_INPUTS = (
    "ul_capital_sum",
    "ul_founders_cnt",
    "ogrn_age",
    "ab_other_current_assets",
    "ab_cash_and_securities",
    "ab_own_capital",
    "adr_actual_age",
    "r_25_a",
    "ab_inventory",
    "r_1_a",
    "ab_other_borrowings",
    "r_2_a",
    "ar_profit_before_tax",
    "ar_balance_of_rvns_and_expns",
    "r_26_a",
)
NO_FIN_INPUTS = ("ul_capital_sum", "ul_founders_cnt", "ogrn_age", "adr_actual_age")
SEGMENT_INPUTS = {FIN: FIN_INPUTS, NO_FIN: NO_FIN_INPUTS}

# Composite key, because a record id is unique only within the train or test set.
RECORD_KEY = (TEST_FLAG, RECORD_ID)

# Composite key that identifies a fold model.
MODEL_KEY = ("segment", "repeat_no", "fold")

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Return :func:`make_schema` keyword arguments that declare ``names`` as doubles."""
    return dict.fromkeys(names, DOUBLE)


def fields_from_type_names(type_names: Mapping[str, str]) -> dict[str, DataType]:
    """Convert ``double`` and ``string`` type names to :func:`make_schema` keyword arguments."""
    supported = {"double": DOUBLE, "string": STRING}
    if unsupported := set(type_names.values()) - supported.keys():
        raise ValueError(
            f"An attribute is 'double' or 'string', not {sorted(unsupported)}."
        )
    return {name: supported[type_name] for name, type_name in type_names.items()}


_PROFILE_FIELDS = fields_from_type_names(ATTRIBUTE_TYPES)

TEST_COMPANIES_SCHEMA = make_schema(record_id=LONG, **_PROFILE_FIELDS)
TRAIN_COMPANIES_SCHEMA = make_schema(record_id=LONG, **_PROFILE_FIELDS, default_12m=INT)
SUBMISSION_SCHEMA = make_schema(id=LONG, predict=INT)
FOLD_SCORES_SCHEMA = make_schema(
    record_id=LONG, segment=STRING, repeat_no=INT, fold=INT, score=DOUBLE
)
TREE_NODES_TYPE = ArrayType(
    make_schema(
        feature=STRING,
        threshold=DOUBLE,
        missing_left=BOOLEAN,
        left_child=INT,
        right_child=INT,
        gain=DOUBLE,
        cover=LONG,
        leaf_value=DOUBLE,
    )
)

TABLE_SCHEMAS = {
    "train_companies": TRAIN_COMPANIES_SCHEMA,
    "test_companies": TEST_COMPANIES_SCHEMA,
    "row_settings": make_schema(
        record_id=LONG,
        fit_weight=DOUBLE,
        score_weight=DOUBLE,
        in_mask=BOOLEAN,
        kicked=BOOLEAN,
        outcome_class=INT,
    ),
    "company_file_lines": make_schema(file_name=STRING, line_no=LONG, line_text=STRING),
    "applications": make_schema(
        application_id=LONG,
        company_id=LONG,
        submitted_at=TimestampType(),
        **_PROFILE_FIELDS,
        remark=STRING,
    ),
    "model_trees": make_schema(
        segment=STRING, repeat_no=INT, fold=INT, tree_no=INT, nodes=TREE_NODES_TYPE
    ),
    "heldout_sets": make_schema(
        row_id=LONG,
        segment=STRING,
        repeat_no=INT,
        fold=INT,
        **double_fields(FIN_INPUTS),
    ),
    "past_labels": make_schema(
        record_id=LONG, default_12m=INT, weight=DOUBLE, in_mask=BOOLEAN
    ),
    "oof_scores": FOLD_SCORES_SCHEMA,
    "test_scores": FOLD_SCORES_SCHEMA,
    "holdout_scores": make_schema(
        record_id=LONG, run_name=STRING, default_12m=INT, score=DOUBLE
    ),
    "segment_submissions": make_schema(id=LONG, predict=INT, segment=STRING),
}

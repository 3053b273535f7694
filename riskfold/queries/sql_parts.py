"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries.

They favour simplicity over scalability, and share no logic with the Spark code that is tested
against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskfold.schema import ATTRIBUTES, FIN_INPUTS, NUMERIC_ATTRIBUTES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def present(expr: str) -> str:
    """Build a SQL expression that converts NaN in ``expr`` to null."""
    return f"if(isnan({expr}), NULL, {expr})"


def _divide_sql(numerator: str, denominator: str) -> str:
    return f"""(CASE WHEN {denominator} <> 0 THEN ({numerator}) / ({denominator})
        WHEN {denominator} = 0 AND {numerator} > 0 THEN 'inf'::DOUBLE
        WHEN {denominator} = 0 AND {numerator} < 0 THEN '-inf'::DOUBLE END)"""


_TOTALS_SQL = """ab_own_capital + ab_borrowed_capital AS assets,
    ab_long_term_liabilities + ab_other_borrowings + ab_short_term_borrowing AS liabilities,
    ab_short_term_borrowing + ab_accounts_payable + ab_other_borrowings AS debt,
    ab_accounts_receivable + ab_cash_and_securities AS liquid"""

_DERIVED_FEATURE_EXPRS = f"""
    {_divide_sql("ar_revenue", "ab_accounts_receivable / 12")} AS r_1_a,
    {_divide_sql("ar_sale_cost", "ab_inventory / 12")} AS r_2_a,
    {_divide_sql("ar_selling_expenses", "ar_total_expenses / 12")} AS r_3_a,
    {_divide_sql("ar_revenue", "assets")} - liabilities AS r_4_a,
    {_divide_sql("ar_revenue", "ab_immobilized_assets / 12")} AS r_5_a,
    {_divide_sql("ar_revenue", "ab_mobile_current_assets + ab_cash_and_securities")} AS r_6_a,
    {_divide_sql("ar_sale_profit", "ar_revenue")} AS r_7_a,
    {_divide_sql("ar_profit_before_tax", "ar_revenue")} AS r_8_a,
    {_divide_sql("ar_net_profit", "ar_revenue")} AS r_9_a,
    {_divide_sql("ab_short_term_borrowing", "debt")} AS r_10_a,
    {_divide_sql("ab_accounts_payable", "debt")} AS r_11_a,
    {_divide_sql("ab_inventory", "ar_revenue")} AS r_12_a,
    {_divide_sql("ab_long_term_liabilities", "ar_revenue")} AS r_13_a,
    {_divide_sql("ar_taxes", "ar_revenue")} AS r_15_a,
    {_divide_sql("ab_inventory", "ab_borrowed_capital")} AS r_16_a,
    {_divide_sql("ab_inventory", "ab_mobile_current_assets")} AS r_17_a,
    {_divide_sql("ab_inventory", "ab_accounts_payable")} AS r_18_a,
    {_divide_sql("ab_accounts_receivable", "liquid")} AS r_19_a,
    {_divide_sql("ab_cash_and_securities", "ab_borrowed_capital")} AS r_20_a,
    {_divide_sql("ab_cash_and_securities", "ab_short_term_borrowing")} AS r_21_a,
    {_divide_sql("ab_cash_and_securities", "ab_short_term_borrowing + ab_accounts_payable")} AS r_22_a,
    {_divide_sql("ab_cash_and_securities", "debt")} AS r_23_a,
    {_divide_sql("ar_profit_before_tax", "ar_net_profit")} AS r_24_a,
    {_divide_sql("liabilities", "assets")} AS r_25_a,
    {_divide_sql("liquid", "assets")} AS r_26_a,
    {_divide_sql("ab_mobile_current_assets", "ab_short_term_borrowing")} AS r_27_a,
    {_divide_sql("ab_mobile_current_assets - ab_inventory", "ab_short_term_borrowing")} AS r_28_a,
    {_divide_sql("ar_sale_profit", "assets")} AS r_29_a,
    {_divide_sql("ar_revenue", "liquid")} AS r_30_a,
    {_divide_sql("ar_revenue", "liquid + ab_inventory")} AS r_31_a,
    ogrn_age * ogrn_age - adr_actual_age * adr_actual_age AS n_1,
    {_divide_sql("ul_capital_sum", "ul_founders_cnt")} AS n_2"""


def profiles_sql(table: str) -> str:
    """Build a subquery that converts NaN to null and adds ``segment`` and the derived features."""
    return f"""(
        SELECT *, if(ar_revenue IS NULL, 'no_fin', 'fin') AS segment, {_TOTALS_SQL}, {_DERIVED_FEATURE_EXPRS}
        FROM (SELECT * REPLACE ({expand_template(present("@") + " AS @", NUMERIC_ATTRIBUTES)}) FROM {table})
    )"""


ATTRIBUTES_SQL = ", ".join(ATTRIBUTES)
GROUP_COLUMNS_SQL = (
    f"{expand_template('coalesce(@, -1)', NUMERIC_ATTRIBUTES)}, ul_staff_range"
)
PREDICTION_SQL = (
    "coalesce(score > if(segment = 'fin', 0.05, 0.1015)::DOUBLE, false)::INT"
)

TRAIN_SQL = profiles_sql("train_companies")
TEST_SQL = profiles_sql("test_companies")
COMPANIES_SQL = profiles_sql("""(
    SELECT 0 AS test_flg, * FROM train_companies
    UNION ALL BY NAME SELECT 1 AS test_flg, * FROM test_companies
)""")

LABELLED_SCORES_SQL = f"""(
    SELECT scores.*, default_12m, coalesce({present("weight")}, 1) AS weight, in_mask
    FROM (SELECT DISTINCT * FROM oof_scores WHERE NOT isnan(score)) AS scores
    JOIN past_labels USING (record_id)
)"""


def grouped_auc_sql(table: str, group_by: str) -> str:
    """Build a subquery for the ``auc`` per group from ``score``, ``default_12m`` and ``weight``."""
    return f"""(
        SELECT {group_by}, sum(bad * (good_so_far - good / 2)) / nullif(sum(bad) * sum(good), 0) AS auc
        FROM (
            SELECT {group_by}, sum(weight * default_12m) AS bad, sum(weight * (1 - default_12m)) AS good,
                sum(good) OVER (PARTITION BY {group_by} ORDER BY score) AS good_so_far
            FROM {table} GROUP BY {group_by}, score
        ) GROUP BY {group_by}
    )"""


def group_folds_sql(table: str, partition_by: str) -> str:
    """Build a subquery adding ``group_size`` and a ``fold`` assigned greedily per partition."""
    return f"""(
        WITH RECURSIVE members AS MATERIALIZED (
            SELECT *, {partition_by} AS population, count(*) OVER company AS group_size,
                min(record_id) OVER company AS first_id
            FROM {table} WINDOW company AS (PARTITION BY {GROUP_COLUMNS_SQL})
        ), queue AS MATERIALIZED (
            SELECT population, first_id, group_size,
                row_number() OVER (PARTITION BY population ORDER BY -group_size, first_id) AS turn
            FROM members WHERE record_id = first_id
        ), deal AS (
            SELECT population, turn, [0, 0, 0, 0, 0]::BIGINT[] AS loads, 1 AS fold
            FROM queue WHERE turn = 1
            UNION ALL
            SELECT population, turn + 1,
                [{expand_template("loads[@] + if(fold = @, group_size, 0)", "12345")}] AS grown,
                list_position(grown, list_min(grown))
            FROM deal JOIN queue USING (population, turn)
        )
        SELECT members.*, fold
        FROM deal JOIN queue USING (population, turn) JOIN members USING (first_id)
    )"""


def round_inputs_sql(table: str) -> str:
    """Build a subquery that rounds the model inputs to six decimals (round half to even)."""
    scaled = "(@ * 1e6)"
    rounded = f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled}))"
    return f"(SELECT * REPLACE ({expand_template(f'{rounded} / 1e6 AS @', FIN_INPUTS)}) FROM {table})"


TREE_NODES_SQL = """(
    SELECT segment, repeat_no, fold, tree_no, (generate_subscripts(nodes, 1) - 1)::INT AS node_no,
        unnest(nodes, recursive := true)
    FROM model_trees
)"""


def leaf_values_sql(
    table: str, row_key: str, join_keys: Sequence[str] = ("segment",)
) -> str:
    """Build a subquery for each row's ``leaf_value`` in every tree matched on ``join_keys``."""
    return f"""(
        WITH RECURSIVE tree_nodes AS MATERIALIZED {TREE_NODES_SQL}, examples AS MATERIALIZED (
            SELECT {row_key} AS row_key, * FROM {table}
        ), walk AS (
            SELECT row_key, tree_nodes.* FROM examples JOIN tree_nodes USING ({", ".join(join_keys)})
            WHERE node_no = 0
            UNION ALL
            SELECT row_key, tree_nodes.*
            FROM (
                SELECT row_key, walk.segment, walk.repeat_no, walk.fold, tree_no,
                    CASE feature {expand_template("WHEN '@' THEN @", FIN_INPUTS, " ")} END AS x,
                    if(coalesce({present("x")} <= threshold, missing_left),
                        left_child, right_child) AS node_no
                FROM walk JOIN examples USING (row_key)
            ) JOIN tree_nodes USING (segment, repeat_no, fold, tree_no, node_no)
        )
        SELECT row_key, segment, repeat_no, fold, tree_no, leaf_value
        FROM walk WHERE feature IS NULL
    )"""


def mean_score_sql(
    table: str, row_key: str, join_keys: Sequence[str] = ("segment",)
) -> str:
    """Build a subquery adding the count and mean score of the models matched on ``join_keys``."""
    return f"""(
        WITH judged AS MATERIALIZED (FROM {table}), by_model AS (
            SELECT row_key, 1 / (1 + exp(-sum(leaf_value))) AS score
            FROM {leaf_values_sql("judged", row_key, join_keys)} GROUP BY row_key, repeat_no, fold
        )
        SELECT judged.*, coalesce(models, 0)::INT AS models, score
        FROM judged LEFT JOIN (
            SELECT row_key, count(*) AS models, avg(score) AS score FROM by_model GROUP BY row_key
        ) ON row_key = {row_key}
    )"""

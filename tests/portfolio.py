"""Synthetic companies, applications and decision trees for tests."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfold.schema import (
    AGES,
    ATTRIBUTES,
    BALANCE_SHEET,
    INCOME_STATEMENT,
    NUMERIC_ATTRIBUTES,
    SEGMENT_INPUTS,
    STAFF_RANGES,
    TABLE_SCHEMAS,
    TREE_NODES_TYPE,
)

Record = dict[str, Any]

NAN, INF = math.nan, math.inf
EDGE_CASE_STAFF_RANGES = (None, "", "[1-100] ", "[1–100]", 'so; "many"')


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table_name: str, rows: Sequence[Record]) -> None:
    """Write rows to a single Parquet file using the named standard table's schema."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: Sequence[Record]) -> str:
    """Write standard tables to Parquet and return the folder path as the string queries expect."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def generate_company_profile(rng: random.Random) -> Record:
    """Generate a company with heavy-tailed amounts, zeros, nulls, NaNs and malformed categories."""
    profile: Record = dict.fromkeys(ATTRIBUTES)
    if rng.random() < 0.6:
        for name in (*INCOME_STATEMENT, *BALANCE_SHEET):
            profile[name] = rng.choice([0, -1, *[1] * 8]) * float(
                round(rng.lognormvariate(8, 2))
            )
    profile |= {name: float(rng.randint(-1, 120)) for name in AGES}
    profile["ul_capital_sum"] = rng.choice(
        [10_000.0, float(round(rng.lognormvariate(10, 2)))]
    )
    for name in (
        "ul_founders_cnt",
        "ul_branch_cnt",
        "ul_strategic_flg",
        "ul_systematizing_flg",
    ):
        profile[name] = float(rng.randint(0, 1))
    profile["ul_staff_range"] = rng.choice([*STAFF_RANGES * 8, *EDGE_CASE_STAFF_RANGES])
    missing_columns = [name for name in NUMERIC_ATTRIBUTES if rng.random() < 0.02]
    return profile | {name: rng.choice([None, NAN]) for name in missing_columns}


def is_young(company: Mapping[str, Any]) -> bool:
    """Return whether the company is known to have registered less than 30 months ago."""
    return company["ogrn_age"] is not None and company["ogrn_age"] < 30


def generate_default_label(rng: random.Random, company: Mapping[str, Any]) -> int:
    """Sample a default label, with higher risk for young companies (best ROC AUC is about 0.84)."""
    return int(rng.random() < (0.4 if is_young(company) else 0.02))


def generate_tree(
    rng: random.Random, inputs: Sequence[str], depth: int
) -> list[Record]:
    """Generate a random tree, which may split on the same feature more than once per path."""
    nodes: list[Record] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        node = dict.fromkeys(TREE_NODES_TYPE.elementType.names)
        nodes.append(node)
        if not remaining_depth or (node_index and rng.random() < 0.2):
            node |= {"cover": rng.randint(1, 500), "leaf_value": rng.gauss(-0.7, 0.5)}
            return node_index
        right = build_subtree(remaining_depth - 1)
        left = build_subtree(remaining_depth - 1)
        node |= {
            "feature": rng.choice(inputs),
            "threshold": rng.choice([0.0, 1.0, 30.0, 60.0, 10_000.0]),
            "missing_left": rng.random() < 0.5,
            "left_child": left,
            "right_child": right,
            "gain": rng.random(),
            "cover": nodes[left]["cover"] + nodes[right]["cover"],
        }
        return node_index

    build_subtree(depth)
    return nodes


class Portfolio:
    """Synthetic standard tables, available as in-memory rows and as Parquet files in ``folder``."""

    def __init__(self, folder: Path):
        rng = random.Random(7)
        sparse_profile = dict.fromkeys(ATTRIBUTES) | {
            "ogrn_age": 40.0,
            "ul_staff_range": "[1-100]",
        }
        profiles = [generate_company_profile(rng) for _ in range(1500)]
        profiles += (
            [sparse_profile] * 150 + profiles[:100] + [dict.fromkeys(ATTRIBUTES)]
        )
        rng.shuffle(profiles)
        self.train = [
            {
                "record_id": 3 * i,
                **company,
                "default_12m": generate_default_label(rng, company),
            }
            for i, company in enumerate(profiles)
        ]
        unseen_profiles = [
            generate_company_profile(rng) | {"ul_staff_range": "huge"}
            for _ in range(60)
        ]
        self.test = [
            {"record_id": i, **company}
            for i, company in enumerate(
                [*profiles[:80], *unseen_profiles, *unseen_profiles[:10]]
            )
        ]
        self.settings = [
            _generate_row_settings(rng, row) for row in self.train if rng.random() < 0.9
        ]
        self.models = {
            (segment, repeat_no, fold): [
                generate_tree(rng, features, depth) for depth in (4, 0, 3, 5)
            ]
            for segment, features in _INPUTS_IN_TREES.items()
            for repeat_no, fold in ((2, 1), (1, 2), (1, 3))
        }
        tree_rows = [
            dict(zip(TABLE_SCHEMAS["model_trees"].names, (*model_key, tree_no, nodes)))
            for model_key, model in self.models.items()
            for tree_no, nodes in enumerate(model)
        ]
        self.heldout = [
            _generate_heldout_row(rng, row_id, model_key)
            for model_key in [*self.models, ("fin", 9, 9)]
            for row_id in range(25)
        ]
        applicant_profiles = [*profiles[:60], *profiles[:20], dict.fromkeys(ATTRIBUTES)]
        self.applications = [
            _generate_application(rng, i, profile)
            for i, profile in enumerate(applicant_profiles)
        ]
        self.folder = write_tables(
            folder,
            train_companies=self.train,
            test_companies=self.test,
            row_settings=self.settings,
            model_trees=rng.sample(tree_rows, len(tree_rows)),
            heldout_sets=self.heldout,
            applications=self.applications + self.applications[:15],
        )


_INPUTS_IN_TREES = {
    "fin": ("ogrn_age", "ab_inventory", "r_1_a", "r_25_a", "ul_capital_sum"),
    "no_fin": ("ogrn_age", "adr_actual_age", "ul_capital_sum"),
}


def _generate_row_settings(rng: random.Random, row: Record) -> Record:
    overdue = int((row["ogrn_age"] or 0) < 50 and rng.random() < 0.5)
    return {
        "record_id": row["record_id"],
        "fit_weight": rng.choice([None, NAN, 0.0, 0.5, 1.0, 2.0]),
        "score_weight": rng.choice([None, NAN, 0.5, 1.5]),
        "in_mask": rng.choice([None, True, False]),
        "kicked": rng.choice([None, True, *[False] * 8]),
        "outcome_class": rng.choice(
            [None, *[2 if row["default_12m"] else overdue] * 9]
        ),
    }


def _generate_heldout_row(
    rng: random.Random, row_id: int, model_key: tuple[str, int, int]
) -> Record:
    feature_values = {
        name: rng.choice(
            [None, NAN, INF, -INF, 0.0, 30.0, *[rng.lognormvariate(3, 3)] * 6]
        )
        for name in SEGMENT_INPUTS[model_key[0]]
    }
    return {
        "row_id": row_id,
        "segment": model_key[0],
        "repeat_no": model_key[1],
        "fold": model_key[2],
        **feature_values,
    }


def _generate_application(
    rng: random.Random, application_id: int, profile: Record
) -> Record:
    submitted_at = datetime(2025, 1, 1, 23, tzinfo=UTC) + timedelta(
        hours=rng.choice([0, 1, 1, 30])
    )
    return {
        "application_id": application_id,
        "company_id": rng.choice([None, *range(12)]),
        "submitted_at": rng.choice([None, *[submitted_at] * 9]),
        **profile,
        "remark": "made up",
    }

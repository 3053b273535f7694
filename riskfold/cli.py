"""CLI for training, merging, scoring and explaining, for ``spark-submit`` and schedulers."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from riskfold.documents import from_document
from riskfold.plans.config import PRESETS, Dataset, load_config
from riskfold.plans.model_folders import ModelFolder
from riskfold.plans.saved_runs import SavedRun
from riskfold.plans.submissions import merge_submission_files
from riskfold.plans.training import resume, train_both_segments, train_grid
from riskfold.session import build_session
from riskfold.sources.model_files import list_model_names


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output paths."""
    options = vars(_build_parser().parse_args(argv))
    for path in options.pop("job")(build_session(), **options):
        print(path)


def _run_train(
    spark: SparkSession, config: str, settings: list, grid: list
) -> list[str]:
    runs = train_grid(
        spark, load_config(spark, config).override(dict(settings)), dict(grid)
    )
    return [run.folder for run in runs]


def _run_train_both(spark: SparkSession, output: str, settings: list) -> list[str]:
    train_both_segments(spark, dict(settings), output)
    return [output]


def _run_resume(spark: SparkSession, run: str) -> list[str]:
    return [resume(spark, run).folder]


def _run_merge(spark: SparkSession, first: str, second: str, output: str) -> list[str]:
    merge_submission_files(spark, first, second, output)
    return [output]


def _score(spark: SparkSession, run: str, companies: str, output: str) -> list[str]:
    if list_model_names(spark, run):
        scores = ModelFolder(spark, run).score(Dataset().read(spark, companies))
    else:
        saved_run = SavedRun.load(spark, run)
        scores = saved_run.decide(saved_run.config.dataset.read(spark, companies))
    scores.write.parquet(output)
    return [output]


def _run_explain(spark: SparkSession, run: str, output: str) -> list[str]:
    models = (
        ModelFolder(spark, run)
        if list_model_names(spark, run)
        else SavedRun.load(spark, run)
    )
    models.explain(output)
    return [output]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskfold", description="Default-risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Any, path_args: str, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for arg_name in path_args.split():
            subparser.add_argument(arg_name)
        return subparser

    train = add_command(
        "train",
        _run_train,
        "config",
        f"run a JSON or YAML file, or {', '.join(PRESETS)}",
    )
    train_both = add_command(
        "train-both", _run_train_both, "output", "run both segments into one submission"
    )
    add_command(
        "resume",
        _run_resume,
        "run",
        "finish the run in a folder, reusing its saved models",
    )
    add_command(
        "merge",
        _run_merge,
        "first second output",
        "merge two submissions, ascending by id",
    )
    add_command(
        "score",
        _score,
        "run companies output",
        "score by a run or a folder of *.model files",
    )
    add_command(
        "explain", _run_explain, "run output", "explain a boosted run or such a folder"
    )

    setting_kwargs = {"action": "append", "default": [], "type": _parse_setting}
    for subparser in (train, train_both):
        subparser.add_argument(
            "--set", dest="settings", metavar="NAME=VALUE", **setting_kwargs
        )
    train.add_argument(
        "--grid", metavar="NAME=[VALUES]", help="run each combination", **setting_kwargs
    )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``dotted.name=value``, reading the value as JSON and falling back to plain text."""
    name, value = text.split("=", 1)
    try:
        return name, from_document(json.loads(value))
    except json.JSONDecodeError:
        return name, value

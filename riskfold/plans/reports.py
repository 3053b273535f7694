"""Run reports. Scores are aggregated in Spark and the summary metrics are written as JSON."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from riskfold.functions.decisions import DEFAULT_CUTOFF, SEGMENT_CUTOFFS, lookup_cutoff
from riskfold.operators.classification import (
    class_report,
    confusion_counts,
    decision_metrics,
)
from riskfold.operators.fold_scores import (
    average_repeats,
    compute_fold_metrics,
    summarize_folds,
    join_labels,
)
from riskfold.operators.metrics import Metric, roc_auc
from riskfold.schema import LABEL, RECORD_ID, STRING, double_fields, make_schema
from riskfold.session import run_concurrently
from riskfold.sources.storage import write_json
from riskfold.sources.tables import create_small_df

REPORT_FILE = "report.json"

_HOLDOUT_METRICS = ("accuracy", "balanced_accuracy", "precision", "recall", "f1")

# Maps cross-validation summary columns to report field names.
_SUMMARY_NAMES = {
    "metric_avg": "cv_score",
    "metric_full": "train_score",
    "folds_std": "train_score_std",
}
_RUN_REPORT_SCHEMA = make_schema(
    run_name=STRING, **double_fields([*_HOLDOUT_METRICS, *_SUMMARY_NAMES.values()])
)

# Sentinel repeat number for scores averaged over all repeats.
_ALL_REPEATS = 0


def build_holdout_report(scored_df: DataFrame, cutoff: float) -> dict[str, Any]:
    """Compute confusion counts, metrics and the per-class report from ``score`` and ``label``."""
    confusion_df = confusion_counts(scored_df, [], cutoff)
    counts_df = create_small_df(
        scored_df.sparkSession, confusion_df.collect(), confusion_df.schema
    )
    class_metrics = [row.asDict() for row in class_report(counts_df, []).collect()]
    return {
        "cutoff": cutoff,
        **decision_metrics(counts_df).first().asDict(),
        "class_report": class_metrics,
    }


def build_cross_validation_report(
    oof_df: DataFrame, metric: Metric = roc_auc
) -> dict[str, Any]:
    """Summarize out-of-fold scores that have ``label``, ``weight`` and ``in_mask`` columns.

    Top-level fields describe the scores averaged over repeats: ``fold_scores``, their mean
    (``cv_score``) and standard deviation (``train_score_std``), and the pooled ``train_score``.
    ``repeats`` holds the same fields for each repeat. ``masked`` holds the same report for the
    ``in_mask`` rows, or ``None`` if there are none.
    """
    record_columns = oof_df.drop(RECORD_ID, "repeat_no", "fold", "score").columns
    averaged_df = average_repeats(oof_df, record_columns)
    mask_flags = expr("explode(if(in_mask, array(false, true), array(false)))")
    scored_df = oof_df.unionByName(
        averaged_df.withColumn("repeat_no", lit(_ALL_REPEATS)), allowMissingColumns=True
    ).withColumn("masked", mask_flags)
    group_keys = ["masked", "repeat_no"]
    summary_df = summarize_folds(
        compute_fold_metrics(scored_df, group_keys, metric, pooled=True), group_keys
    )

    sections: dict[bool, dict[str, Any]] = {False: {}}
    for row in sorted(summary_df.collect(), key=lambda row: row.repeat_no):
        summary = _build_fold_summary(row)
        if row.repeat_no == _ALL_REPEATS:
            sections[row.masked] = {**summary, "repeats": []}
        else:
            sections[row.masked]["repeats"].append(
                {"repeat_no": row.repeat_no, **summary}
            )
    return {**sections[False], "masked": sections.get(True)}


def build_segment_reports(scored_df: DataFrame) -> dict[str, dict[str, Any]]:
    """Compute unweighted AUCs per segment from each record's ``score``, ``fold`` and ``label``."""
    metrics_df = compute_fold_metrics(
        scored_df.withColumn("weight", lit(1.0)), ["segment"], pooled=True
    )
    return {
        row.segment: _build_fold_summary(row)
        for row in summarize_folds(metrics_df, ["segment"]).collect()
    }


def rebuild_run_reports(
    holdout_scores: DataFrame,
    oof_scores: DataFrame,
    labels: DataFrame,
    segments: Mapping[str, str],
    folder: str,
) -> DataFrame:
    """Rebuild the unweighted reports of past runs from their saved scores.

    ``segments`` maps each run to its segment. Writes ``<folder>/<run>/report.json`` and returns one
    row per run, with null metrics where scores are missing.
    """
    spark = labels.sparkSession
    cutoffs = {run: SEGMENT_CUTOFFS[segment] for run, segment in segments.items()}
    cutoff = lookup_cutoff("run_name", cutoffs, DEFAULT_CUTOFF)
    holdout_df = holdout_scores.filter(col("run_name").isin(*segments))
    counts_df = confusion_counts(
        holdout_df.withColumnRenamed(LABEL, "label"), ["run_name"], cutoff
    )

    oof_df = oof_scores.filter(col("segment").isin(*segments.values()))
    averaged_df = average_repeats(oof_df, ["segment"])
    metrics_by_run, summaries_by_segment = run_concurrently(
        spark,
        lambda: {
            row.run_name: row.asDict() for row in decision_metrics(counts_df).collect()
        },
        lambda: build_segment_reports(join_labels(averaged_df, labels)),
    )
    reports = []
    for run, segment in segments.items():
        holdout_metrics, summary = metrics_by_run.get(
            run, {}
        ), summaries_by_segment.get(segment, {})
        report = {
            "run_name": run,
            **{name: holdout_metrics.get(name) for name in _HOLDOUT_METRICS},
            **{name: summary.get(name) for name in _SUMMARY_NAMES.values()},
        }
        write_json(spark, report, posixpath.join(folder, run, REPORT_FILE))
        reports.append(list(report.values()))
    return create_small_df(spark, reports, _RUN_REPORT_SCHEMA)


def _build_fold_summary(row: Row) -> dict[str, Any]:
    summary = {name: row[column] for column, name in _SUMMARY_NAMES.items()}
    return summary | {
        "fold_scores": {str(fold): value for fold, value in row.fold_metrics}
    }

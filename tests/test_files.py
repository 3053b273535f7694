"""Test delimited file I/O, submissions and shared storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from riskfold.plans.reports import rebuild_run_reports
from riskfold.schema import LONG, TABLE_SCHEMAS, double_fields, make_schema
from riskfold.sources.delimited import read_delimited, write_delimited
from riskfold.sources.storage import (
    materialize,
    write_atomically,
    scratch_folder,
    get_shared_folder,
    write_if_absent,
)
from tests.portfolio import INF, create_df


def read_submission_lines(folder: Path) -> list[str]:
    """Return the data lines of a submission's part files in file name order."""
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("part-*"))]
    assert all(part[0] == "id;predict" for part in parts)
    return [line for part in parts for line in part[1:]]


@pytest.mark.parametrize("multiline", [False, True])
def test_delimited_files_round_trip(spark, tmp_path, multiline):
    texts = [
        None,
        "",
        " a ",
        'so; "many"',
        "[1–100]\\",
        "two\nlines" if multiline else "#",
    ]
    rows = list(zip(range(6), [INF, -INF, None, 0.1 + 0.2, 5e-324, -1.0], texts))
    df = create_df(spark, rows, "id long, `x-1.5` double, text string")
    write_delimited(df, str(tmp_path / "rows"))
    result_df = read_delimited(
        spark, str(tmp_path / "rows"), df.schema, multiline=multiline
    )
    assert sorted(result_df.collect()) == rows


def test_resolves_columns_by_header_and_reports_missing_columns(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(";x;extra;id\n0;N/A;a;1\n1;2.5;b;2\n")
    result_df = read_delimited(
        spark, str(path), make_schema(id=LONG, **double_fields("x"))
    )
    assert result_df.collect() == [(1, None), (2, 2.5)]
    with pytest.raises(ValueError, match=r"lacks the columns \['y'\]"):
        read_delimited(spark, str(path), make_schema(**double_fields("xy")))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n")
    (tmp_path / "b.csv").write_text("y;x\n2;1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(
            spark, str(tmp_path), make_schema(**double_fields("xy"))
        ).collect()


def test_rebuilds_report_when_fold_scores_are_missing(spark, tmp_path):
    holdout_df = create_df(spark, [(1, "old", 1, 0.5)], TABLE_SCHEMAS["holdout_scores"])
    empty_dfs = [
        create_df(spark, [], TABLE_SCHEMAS[name])
        for name in ("oof_scores", "past_labels")
    ]
    (row,) = rebuild_run_reports(
        holdout_df, *empty_dfs, {"old": "fin"}, str(tmp_path)
    ).collect()
    assert (row.recall, row.cv_score) == (1.0, None)
    assert json.loads((tmp_path / "old" / "report.json").read_text()) == row.asDict()


def test_writes_are_atomic_and_never_overwrite(spark, tmp_path):
    output_path = tmp_path / "result"

    def fail_after_partial_write(path):
        Path(path).write_text("half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_atomically(spark, str(output_path), fail_after_partial_write)
    assert not output_path.exists()
    write_if_absent(
        spark, str(output_path), lambda path: Path(path).write_text("whole")
    )
    write_if_absent(spark, str(output_path), fail_after_partial_write)
    with pytest.raises(FileExistsError):
        write_atomically(spark, str(output_path), fail_after_partial_write)
    assert output_path.read_text() == "whole"


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_folder_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(2), "earlier")
    shared_dir = Path(get_shared_folder(spark))
    with pytest.raises(InterruptedError), scratch_folder(spark, "passing"):
        assert materialize(existing_df, "inner").count() == 2
        assert len(list(shared_dir.glob("passing-*/inner-*"))) == 1
        raise InterruptedError
    assert materialize(existing_df, "later").count() == 2
    assert not list(shared_dir.glob("passing-*"))

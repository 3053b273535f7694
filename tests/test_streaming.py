"""Test that streaming results are unaffected by row order, duplicates, batching and restarts."""

import random
from pathlib import Path

import pytest
from riskfold.operators.fold_scores import decide_from_scores
from riskfold.schema import TABLE_SCHEMAS
from riskfold.sources.tables import read_stream
from riskfold.streaming.sinks import AppendTable, UpsertTable, process_available
from tests.expected import assert_same_rows, records
from tests.portfolio import NAN, create_df, write_rows


def run_stream_with_crash(spark, tmp_path, table_name, rows, transform, key_cols):
    """Stream shuffled rows in two overlapping batches, simulating a crash after the first."""
    rows, offset = random.Random(1).sample(rows, len(rows)), len(rows) // 3
    source_dir = tmp_path / "inbox"
    sink_dir = tmp_path / "table"
    table = (
        UpsertTable(str(sink_dir), key_cols) if key_cols else AppendTable(str(sink_dir))
    )
    source_dir.mkdir()

    write_rows(source_dir / "first.parquet", table_name, rows[:-offset])
    process_available(
        transform(read_stream(spark, str(source_dir), TABLE_SCHEMAS[table_name])), table
    )
    # Simulate a crash between the sink write and the checkpoint commit, so the batch is replayed.
    for commit_file in (sink_dir / "progress" / "commits").iterdir():
        commit_file.unlink()

    write_rows(source_dir / "second.parquet", table_name, rows[offset:])
    return process_available(
        transform(read_stream(spark, str(source_dir), TABLE_SCHEMAS[table_name])), table
    )


def test_restarted_score_stream_matches_batch_result(spark, tmp_path):
    rows = [
        {
            "record_id": record_id,
            "segment": "fin",
            "repeat_no": 1,
            "fold": fold,
            "score": score,
        }
        for record_id in range(6)
        for fold, score in enumerate([record_id / 50, 0.05, 0.05, None, NAN])
    ]
    streamed_df = run_stream_with_crash(
        spark, tmp_path, "test_scores", rows, decide_from_scores, ["id", "segment"]
    )
    batch_df = decide_from_scores(create_df(spark, rows, TABLE_SCHEMAS["test_scores"]))
    assert_same_rows(streamed_df, records(batch_df))


def test_upsert_table_needs_only_latest_generation_after_compaction(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["id"], compact_every=2)
    batches = {0: [(1, "old"), (2, "old"), (3, "old")], 1: [(2, "new")], 2: [(3, None)]}
    for batch_id in (0, 1, 2, 2):
        updates_df = create_df(spark, batches[batch_id], "id int, state string")
        table.upsert(updates_df, batch_id)
    for part_file in min((tmp_path / "rows").iterdir()).iterdir():
        part_file.unlink()
    current_df = table.read(spark, updates_df.schema)
    assert sorted(current_df.collect()) == [(1, "old"), (2, "new"), (3, None)]

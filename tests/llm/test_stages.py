"""Test pipeline stage outputs, scratch cleanup and resuming after a failure."""

import pytest

from riskfold.llm.corpus import store
from riskfold.llm.stages import validate_or_record_inputs, run_stages
from riskfold.sources.storage import list_folder, get_shared_folder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


def make_filter_stage(condition):
    return lambda spark, docs, tables: store(docs, "copy").filter(condition)


def test_failed_run_resumes_after_last_completed_stage_and_cleans_up_scratch(
    spark, tmp_path
):
    docs = spark.range(12).toDF("doc_id")
    output_dir = str(tmp_path)
    initial_listing = list_folder(spark, get_shared_folder(spark))
    failing_stage = make_filter_stage("isnull(assert_true(doc_id < 6, 'stopped'))")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            [("even", make_filter_stage("doc_id % 2 = 0")), ("thirds", failing_stage)],
            docs,
            "",
            output_dir,
        )
    assert list_folder(spark, output_dir) == ["1-even"]

    result_df = run_stages(
        [("even", failing_stage), ("thirds", make_filter_stage("doc_id % 3 = 0"))],
        docs,
        "",
        output_dir,
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 6]
    assert list_folder(spark, output_dir) == ["1-even", "2-thirds"]
    assert list_folder(spark, get_shared_folder(spark)) == initial_listing


@pytest.mark.parametrize(
    "changed", [[], EDGE_CASE_DOCUMENTS * 2, [(9001, ""), *EDGE_CASE_DOCUMENTS[1:]]]
)
def test_input_validation_accepts_reordered_rows_and_rejects_changed_rows(
    spark, tmp_path, changed
):
    for rows in (EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[::-1]):
        validate_or_record_inputs(
            spark, str(tmp_path), {"documents": documents(spark, rows)}
        )
    with pytest.raises(ValueError, match="other rows"):
        validate_or_record_inputs(
            spark, str(tmp_path), {"documents": documents(spark, changed)}
        )

"""End-to-end tests of the corpus pipeline, with injected documents for each filter to reject."""

import pytest

import corpus_pipeline
from riskfold.llm.corpus import store
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_kept_documents,
    generate_text,
    create_partitioned_df,
)

QUESTION = generate_text(1000, 12)
CLEAN_DOCUMENTS = [(i, generate_text(i, 600 if i < 3 else 40)) for i in range(120)]

# The toxic term is a placeholder for testing.
REJECTED_BY_STAGE = {
    "toxicity": [(i, f"{generate_text(i, 40)} grubby") for i in range(200, 260)],
    "exact_dedup": [
        (300, CLEAN_DOCUMENTS[0][1].replace(" ", "\t")),
        (9002, ""),
        (None, None),
    ],
    "simhash_near_dedup": [
        (400, CLEAN_DOCUMENTS[1][1] + " more"),
        EDGE_CASE_DOCUMENTS[2],
    ],
    "benchmark_decontamination": [(500, f"{generate_text(500, 40)} {QUESTION}")],
}
CORPUS = [
    *CLEAN_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS,
    *(set(sum(REJECTED_BY_STAGE.values(), [])) - set(EDGE_CASE_DOCUMENTS)),
]


def write_tables(spark, folder, corpus):
    labels = [
        (doc_id, int(doc_id >= 200))
        for doc_id, _ in CLEAN_DOCUMENTS + REJECTED_BY_STAGE["toxicity"][:45]
    ]
    tables = {
        "documents": documents(spark, corpus),
        "labels": create_partitioned_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_partitioned_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, CORPUS)
    docs_df, remaining = documents(spark, CORPUS), set(CORPUS)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, input_dir), name)
        remaining -= set(REJECTED_BY_STAGE[name])
        assert set(collect_kept_documents(docs_df, input_df)) == remaining
    first_pieces = pack(spark, docs_df, input_dir).filter("piece = 0").collect()
    assert sorted(str(row.doc_id) for row in first_pieces) == sorted(
        str(doc_id) for doc_id, _ in remaining
    )


def test_rerun_reuses_output_only_for_unchanged_inputs(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "tables", CLEAN_DOCUMENTS[:5])
    output_dir = str(tmp_path / "output")
    first_df, second_df = (
        corpus_pipeline.run(spark, input_dir, output_dir) for _ in range(2)
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    assert {row.doc_id for row in second_df.collect()} == set(range(5))
    with pytest.raises(ValueError, match=r"other rows of \['documents'\]"):
        corpus_pipeline.run(
            spark,
            write_tables(spark, tmp_path / "later", CLEAN_DOCUMENTS[1:6]),
            output_dir,
        )


@pytest.mark.parametrize(("corpus", "lengths"), [([], []), ([(None, None)] * 2, [1])])
def test_handles_empty_and_all_null_corpus(spark, tmp_path, corpus, lengths):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, corpus))
    assert [row.length for row in packed_df.collect()] == lengths

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. The first four only filter rows and leave
the remaining rows and their columns unchanged. Null text is treated as empty, duplicate rows are
kept once, and empty input produces no sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm import queries
from riskfold.llm.decontamination import drop_contaminated
from riskfold.llm.exact_dedup import drop_exact_duplicates
from riskfold.llm.packing import pack_pieces
from riskfold.llm.simhash import drop_near_duplicates
from riskfold.llm.stages import validate_or_record_inputs, run_stages
from riskfold.llm.toxicity import drop_toxic
from riskfold.session import build_session
from riskfold.sources.storage import new_temp_path

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark phrase."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a training sequence."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    Results go to ``output_dir``, or to a new temporary directory. A rerun with the same
    ``output_dir`` resumes after the last completed stage, and fails if the inputs have changed.
    """
    if output_dir:
        input_tables = {
            name: queries.read_table(spark, sf_dir, name) for name in INPUTS
        }
        validate_or_record_inputs(spark, output_dir, input_tables)
    docs = queries.read_documents(spark, sf_dir)
    return run_stages(
        STAGES, docs, sf_dir, output_dir or new_temp_path(spark, "corpus")
    )


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help=f"the folder of the Parquet tables {', '.join(INPUTS)}"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()

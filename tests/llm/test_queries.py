"""Test the built-in corpus queries on sample tables using reference SQL or held-out metrics."""

import duckdb
import pytest

from riskfold.llm import queries, sql
from riskfold.sources.tables import table_path
from tests.expected import assert_same_rows

SQL_BY_QUERY = {
    queries.benchmark_decontamination: sql.BENCHMARK_DECONTAMINATION_SQL,
    queries.exact_dedup: sql.EXACT_DEDUP_SQL,
    queries.substring_dedup: sql.SUBSTRING_DEDUP_SQL,
    queries.url_filters: sql.URL_FILTERS_SQL,
}


@pytest.fixture(scope="module")
def database(sample_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_tables, name)}'"
            )
        yield connection


@pytest.fixture
def ask(spark, sample_tables, database):
    """Return a helper that registers a query's output as ``result`` and fetches one row via SQL."""

    def run_check(query, check_sql):
        database.register("result", query(spark, sample_tables).toArrow())
        return database.sql(check_sql).fetchall()[0]

    return run_check


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, database, query):
    expected_rows = database.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, sample_tables), expected_rows)


def test_packing_wastes_less_than_one_percent_of_sequence_capacity(ask):
    check_sql = """SELECT count(DISTINCT doc_id) = (SELECT count(*) FROM documents),
        max("offset" + length), sum(length) / count(DISTINCT sequence_id) / 1024 FROM result"""
    all_packed, max_length, fill_ratio = ask(queries.best_fit_packing, check_sql)
    assert all_packed and max_length == 1024 and fill_ratio > 0.99


def test_toxicity_meets_held_out_recall_and_false_positive_thresholds(ask):
    check_sql = """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out"""
    recall, false_positive_rate = ask(queries.toxicity_scores, check_sql)
    assert recall > 0.5 and false_positive_rate < 0.02


def test_class_based_model_beats_unigram_baseline_on_held_out_documents(ask):
    check_sql = """SELECT
        sum(score - base_score) FILTER (held_out) / sum(n_tokens) FILTER (held_out),
        sum(n_known) FILTER (NOT held_out) = max(train_tokens) FROM result"""
    gain_per_token, all_counted = ask(queries.language_model_scores, check_sql)
    assert gain_per_token > 0.2 and all_counted


def test_license_is_detected_iff_document_has_notice(ask):
    check_sql = """SELECT
        bool_and((len(licenses) > 0) = regexp_matches(text, '[Ll]icense|rights res')),
        count(DISTINCT licenses[1]) FROM result JOIN documents USING (doc_id)"""
    assert ask(queries.license_scans, check_sql) == (True, 5)


def test_chat_formatting_preserves_all_turns_of_distinct_conversations(ask):
    check_sql = "SELECT sum(n_turns * copies) = (SELECT count(*) FROM conversations) FROM result"
    assert ask(queries.chat_formatting, check_sql) == (True,)

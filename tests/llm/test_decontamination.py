"""Test the FM-index and benchmark decontamination against brute-force search."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold.llm.decontamination import (
    PhraseSearchConfig,
    drop_contaminated,
    find_contamination,
)
from riskfold.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_kept_documents,
    lower,
    generate_text,
    create_partitioned_df,
)

SYMBOL_SEQUENCES = st.lists(st.integers(1, 5), max_size=150)

QUESTION_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS[:20])),
    (10, " ".join(QUESTION_WORDS[8:])),
    (10, "Same, row"),
    (3, " ".join(QUESTION_WORDS[:20])),
    (None, "quite another"),
    (4, "la " * 10),
    (5, None),
    (6, "?!"),
    (7, "É ß"),
    (8, "one twice"),
    (9, generate_text(2, 40)),
]
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    (
        1,
        f"{generate_text(3, 20)} {', '.join(QUESTION_WORDS).replace('w', 'W')}. {generate_text(4, 9)}",
    ),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:18])),
    (4, "\n".join(QUESTION_WORDS[:10] + ["gap"] + QUESTION_WORDS[20:])),
    (5, "la " * 500),
    (6, f"{generate_text(5, 400_000)} {' '.join(QUESTION_WORDS[15:25])}"),
    *[(i, generate_text(i, 60)) for i in range(10, 30)],
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_partitioned_df(spark, items, "item_id long, text string")


def brute_force_contamination(doc_id, text):
    def find_words(text):
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    matches = find_words(text)
    hit_positions = set()
    matched_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = [match[0] for match in find_words(item_text)]
        n = min(len(item_words), 10)
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i, window in enumerate(zip(*(words[offset:] for offset in range(n)))):
            if window in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (r[0], r[-1] + 1, matches[r[0]].start(), matches[r[-1]].end()) for r in runs
    ]
    clean_text = text or ""
    for _, _, start, end in reversed(spans):
        clean_text = clean_text[:start] + clean_text[end:]
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return doc_id, len(words), len(hit_positions), item_ids, tuple(spans), clean_text


@pytest.fixture(scope="module")
def expected():
    return [brute_force_contamination(*document) for document in CORPUS]


@given(SYMBOL_SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    terminated = [*symbols, 0]
    expected_order = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_order


@settings(deadline=None)
@given(
    SYMBOL_SEQUENCES,
    st.lists(st.integers(1, 5), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, phrase, sample_interval):
    symbols = [*symbols, 5]
    index = FmIndex(np.array(symbols), sample_interval)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected_positions = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected_positions


@pytest.mark.parametrize(
    "search",
    [
        PhraseSearchConfig(),
        PhraseSearchConfig(shard_bytes=200, sample_every=3, benchmark_block_bytes=300),
    ],
)
def test_contamination_is_independent_of_shard_and_block_size(spark, expected, search):
    actual = find_contamination(
        documents(spark, CORPUS), create_benchmark_df(spark), search
    ).collect()
    rows = [
        (*row[:3], tuple(row.item_ids), tuple(map(tuple, row.spans)), row[5])
        for row in actual
    ]
    assert Counter(rows) == Counter(expected)


def test_drops_contaminated_documents(spark, expected):
    docs_df = documents(spark, CORPUS)
    clean_docs = Counter(
        document for document, result in zip(CORPUS, expected) if not result[2]
    )
    assert (
        collect_kept_documents(
            drop_contaminated(docs_df, create_benchmark_df(spark)), docs_df
        )
        == clean_docs
    )


def test_empty_inputs_return_no_hits(spark):
    actual = find_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), create_benchmark_df(spark, [])
    ).collect()
    assert [row.n_hit for row in actual] == [0] * len(EDGE_CASE_DOCUMENTS)
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    (null_text_row,) = find_contamination(
        documents(spark, [(1, None)]), create_benchmark_df(spark)
    ).collect()
    assert null_text_row == (1, 0, 0, [], [], "")

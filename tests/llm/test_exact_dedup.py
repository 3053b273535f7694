"""Test Patricia tries and exact deduplication against dict-based reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskfold.llm.exact_dedup import (
    MAX_TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskfold.llm.patricia import PatriciaTrie
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    collect_kept_documents,
    generate_text,
)

LONG_TEXT = generate_text(1, 400_000)
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *[(i, generate_text(i % 25, 12)) for i in range(60)],
    *[(i, "the text with most copies") for i in range(100, 140)],
    *enumerate(
        ["a b", "a  b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a b", "a"], 200
    ),
    *enumerate([LONG_TEXT, LONG_TEXT + "!", LONG_TEXT.replace(" ", "\n")], 300),
]


def group_duplicates(corpus):
    groups = defaultdict(list)
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups


@given(
    st.lists(
        st.tuples(
            st.text("ab", max_size=6).map(str.encode), st.none() | st.integers(-9, 9)
        )
    ),
    st.integers(1, 30),
)
def test_key_is_never_split_between_trie_and_spill(rows, max_keys):
    trie, spilled = PatriciaTrie(), []
    for key, doc_id in rows:
        if not trie.insert(key, doc_id, 1):
            spilled.append((key, doc_id, 1))
        while trie.keys > max_keys:
            spilled += trie.spill()
    in_memory = list(trie.entries())
    assert (
        len(in_memory)
        == trie.keys
        == len({key for key, _, _ in in_memory})
        >= min(len(rows), 1)
    )
    assert not {key for key, _, _ in in_memory} & {key for key, _, _ in spilled}
    for key, count in Counter(key for key, _ in rows).items():
        key_entries = [entry for entry in in_memory + spilled if entry[0] == key]
        assert sum(entry[2] for entry in key_entries) == count
        input_ids = {doc_id for row_key, doc_id in rows if row_key == key} - {None}
        stored_ids = {entry[1] for entry in key_entries} - {None}
        assert min(stored_ids, default=None) == min(input_ids, default=None)


@pytest.mark.parametrize("trie_bytes", [MAX_TRIE_BYTES, 2500])
def test_maps_duplicates_to_min_id_with_and_without_spill(spark, trie_bytes):
    expected = Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            doc_id == rows[0][0],
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_duplicates(CORPUS).items()
        for doc_id, _ in rows
    )
    assert (
        to_multiset(find_exact_duplicates(documents(spark, CORPUS), trie_bytes), "*")
        == expected
    )


def test_keeps_one_row_per_distinct_text(spark, large_table_paths):
    docs_df = documents(spark, CORPUS)
    expected = Counter(rows[0] for rows in group_duplicates(CORPUS).values())
    assert collect_kept_documents(drop_exact_duplicates(docs_df), docs_df) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()

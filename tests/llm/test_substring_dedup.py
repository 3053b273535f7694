"""Test substring deduplication against a brute-force reference that tracks every window."""

from collections import Counter

import pytest

from riskfold.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words

SHARED_PASSAGE = generate_text(1, 60)
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *[
        (i, f"{generate_text(i, i)}\n{SHARED_PASSAGE} {generate_text(-i, i % 7, 9000)}")
        for i in range(10, 40)
    ],
    (1, " ".join(SHARED_PASSAGE.split()[:19])),
    (2, " ".join(SHARED_PASSAGE.split()[30:50])),
    (3, "again " * 70),
    (4, f"{generate_text(50, 25)} " * 3),
    (5, SHARED_PASSAGE.upper()),
    (6, generate_text(51, 45)),
    (6, generate_text(51, 45)),
    (None, generate_text(51, 30)),
    (7, f"{generate_text(52, 400_000)} {generate_text(52, 30)}"),
]

# With a three-word vocabulary, most short n-grams repeat and few long ones do.
REPETITIVE_CORPUS = [(i, generate_text(i, 5 * i, 3)) for i in range(30)]


def brute_force_dedup(corpus, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(corpus), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(
            zip(*(words[offset:] for offset in range(window)))
        ):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        clean_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(words), len(removed_positions), clean_text)
    return Counter(results[document] for document in corpus)


@pytest.mark.parametrize(
    ("corpus", "window", "first_length"),
    [
        (CORPUS, 20, 5),
        (REPETITIVE_CORPUS, 9, 2),
        (REPETITIVE_CORPUS, 1, 1),
        (EDGE_CASE_DOCUMENTS, 20, 5),
        ([], 20, 5),
    ],
    ids=["passages", "monotonous", "single words", "no candidates", "no documents"],
)
def test_removes_only_later_occurrences_of_repeated_windows(
    spark, corpus, window, first_length
):
    result_rows = remove_repeated_passages(
        documents(spark, corpus), window, first_length
    ).collect()
    actual = [(*row[:3], " ".join(split_words(row.clean_text))) for row in result_rows]
    assert Counter(actual) == brute_force_dedup(corpus, window)


def test_spans_use_character_offsets_and_remaining_whitespace_is_preserved(spark):
    docs = documents(spark, [(1, "b c d"), (2, "é\tb  c\nd\n\nf")])
    (row,) = remove_repeated_passages(docs, 3, 3).filter("doc_id = 2").collect()
    assert row.spans == [(1, 4, 2, 8)] and row.clean_text == "é\t\n\nf"

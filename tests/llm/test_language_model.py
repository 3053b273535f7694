"""Test the class-based bigram model and exchange clustering against brute-force token counts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskfold.llm.language_model import ClassBigramLearner, _get_suffix_units
from riskfold.llm.word_classes import (
    BOUNDARY_ID,
    compute_exchange_gains,
    log_likelihood,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower,
    generate_text,
    split_words,
)

END_TOKEN = None
GRAMMAR = [
    ["The", "a", "some"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "hears", "likes"],
]


def generate_sentences(seed):
    choice = random.Random(seed).choice
    return " ".join(choice(words) for words in GRAMMAR * (1 + seed % 6))


TRAINING_CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *[(i, generate_sentences(i)) for i in range(150)],
    *[(i, generate_text(i, 4, 30)) for i in range(150, 160)],
]
UNSEEN_CORPUS = [
    (200, generate_sentences(203)),
    (201, generate_text(1, 400_000, 60)),
    *[(202, "never seen")] * 2,
]


def tokenize(text):
    return [*split_words(lower(text)), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    learner = ClassBigramLearner(classes=5, endings=3, listed_words=15)
    return learner.fit(documents(spark, TRAINING_CORPUS))


def get_word_classes(model, words):
    unit_by_word = {bytes(row.word): row.unit for row in model.vocabulary.collect()}
    encoded_words = [word.encode() for word in words]
    suffix_units = _get_suffix_units(
        pa.array(encoded_words, pa.large_binary()), model.lexicon.endings
    )
    units = [
        unit_by_word.get(word, suffix_unit)
        for word, suffix_unit in zip(encoded_words, suffix_units)
    ]
    return dict(zip(words, model.class_of[units].tolist())) | {END_TOKEN: BOUNDARY_ID}


def test_counts_and_scores_match_per_token_reference(spark, model):
    train_tokens = [tokenize(text) for _, text in TRAINING_CORPUS]
    eval_corpus = TRAINING_CORPUS + UNSEEN_CORPUS
    counts = Counter(token for tokens in train_tokens for token in tokens)
    word_classes = get_word_classes(
        model, list({w for _, text in eval_corpus for w in split_words(lower(text))})
    )
    bigram_counts = Counter(
        (word_classes[a], word_classes[b])
        for tokens in train_tokens
        for a, b in pairwise([END_TOKEN, *tokens])
    )
    class_counts = [0] * 6
    smoothed_counts = [0, *[0.5] * 5]
    for token, count in counts.items():
        class_counts[word_classes[token]] += count
        smoothed_counts[word_classes[token]] += count + 0.5
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    expected = []
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in eval_corpus:
        tokens, base_score, score = tokenize(text), 0, 0
        for prev_token, token in pairwise([END_TOKEN, *tokens]):
            a, b = word_classes[prev_token], word_classes[token]
            transition_prob = (
                bigram_counts[a, b] + 6 * smoothed_counts[b] / sum(smoothed_counts)
            ) / (class_counts[a] + 6)
            score += math.log10(
                transition_prob * (counts[token] + 0.5) / smoothed_counts[b]
            )
            base_score += math.log10((counts[token] + 0.5) / smoothed_total)
        expected.append(
            (doc_id, len(tokens), sum(t in counts for t in tokens), base_score, score)
        )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), row[1], row[3]))

    actual = model.score(documents(spark, eval_corpus)).collect()
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert row[:3] == expected_row[:3] and row[3:5] == pytest.approx(
            expected_row[3:], rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_model_separates_parts_of_speech_and_prefers_grammatical_order(spark, model):
    pos_classes = [
        {*get_word_classes(model, [*map(lower, words)]).values()} - {BOUNDARY_ID}
        for words in GRAMMAR
    ]
    assert sum(map(len, pos_classes)) == len(set.union(*pos_classes))
    grammatical_text = generate_sentences(1001)
    docs_df = documents(
        spark,
        [(1, grammatical_text), (2, " ".join(reversed(grammatical_text.split())))],
    )
    forward_row, reversed_row = sorted(model.score(docs_df).collect())
    assert (
        forward_row.score > forward_row.base_score + 5
        and reversed_row.score < reversed_row.base_score
    )


def test_exchange_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(1)
    units = rng.integers(8, size=300)
    left = units
    right = np.roll(units, -1)
    unit_classes = rng.integers(4, size=8)

    def count_class_bigrams(classes):
        return (
            np.bincount(classes[left] * 4 + classes[right], minlength=16).reshape(4, 4)
            * 1.0
        )

    successor_counts = np.bincount(
        unit_classes[right[(left == 5) & (right != 5)]], minlength=4
    )
    predecessor_counts = np.bincount(
        unit_classes[left[(right == 5) & (left != 5)]], minlength=4
    )
    bigram_counts = count_class_bigrams(unit_classes)
    self_loop_count = np.sum((left == 5) & (right == 5))
    reassignments = [
        np.where(np.arange(8) == 5, target, unit_classes) for target in range(4)
    ]
    deltas = [
        log_likelihood(count_class_bigrams(classes)) - log_likelihood(bigram_counts)
        for classes in reassignments
    ]
    assert compute_exchange_gains(
        bigram_counts,
        unit_classes[5],
        successor_counts,
        predecessor_counts,
        self_loop_count,
    ) == pytest.approx(deltas)


def test_model_fit_on_empty_corpus_scores_unknown_tokens(spark):
    empty_model = ClassBigramLearner().fit(documents(spark, []))
    (row,) = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, empty_model.tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and -math.inf < row.score <= 0
    assert empty_model.score(documents(spark, [])).isEmpty()


def test_long_frequent_word_is_stored_in_lexicon_to_avoid_shuffle(spark):
    url = "https://example.com/" + "path/" * 1000
    docs_df = documents(spark, [(i, f"{url} {url}{i}") for i in range(30)])
    model = ClassBigramLearner(classes=2, listed_words=1).fit(docs_df)
    assert model.lexicon.counts.tolist() == [30] and model.lexicon.words.nbytes < 100
    assert model.distinct_tokens == 32
    assert {row.n_known for row in model.score(docs_df).collect()} == {3}


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    texts = [f"the n{i}on sleeps" if i % 2 else f"we v{i}on it" for i in range(5000)]
    model = ClassBigramLearner(listed_words=100).fit(
        documents(spark, [*enumerate(texts * 2)])
    )
    swapped_texts = [
        f"we n{i}on it" if i % 2 else f"the v{i}on sleeps" for i in range(5000)
    ]
    scored_rows = sorted(
        model.score(documents(spark, [*enumerate(texts + swapped_texts)])).collect()
    )
    scores = [row.score for row in scored_rows]
    assert min(scores[:5000]) > max(scores[5000:])
    words = [text.split()[1] for text in texts]
    verb_classes, noun_classes = (
        {*get_word_classes(model, words[start::2]).values()} for start in (0, 1)
    )
    assert verb_classes & noun_classes == {BOUNDARY_ID}


def test_zero_tolerance_converges_to_local_optimum(spark):
    rows = [(i, generate_text(i, 30, 40)) for i in range(40)]
    model = ClassBigramLearner(classes=4, tolerance=0).fit(documents(spark, rows))
    bigrams = [
        bigram for _, text in rows for bigram in pairwise([END_TOKEN, *tokenize(text)])
    ]
    counts = Counter(word for word, _ in bigrams if word is not END_TOKEN)
    fitted_classes = get_word_classes(model, list(counts))

    def score_clustering(word_classes):
        flat_indices = [
            word_classes[left] * 5 + word_classes[right] for left, right in bigrams
        ]
        return log_likelihood(np.bincount(flat_indices, minlength=25).reshape(5, 5))

    moves = [
        {word: target} for word in counts if counts[word] > 1 for target in range(1, 5)
    ]
    assert (
        max(score_clustering(fitted_classes | move) for move in moves)
        < score_clustering(fitted_classes) + 1e-5
    )

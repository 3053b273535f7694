"""Test the factorization machine and evaluate toxicity scores on held-out rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskfold.llm.factorization import (
    FactorizationMachine,
    FeatureSets,
    FactorizationMachineLearner,
)
from riskfold.llm.text import sizes_to_offsets
from riskfold.llm.toxicity import ToxicityLearner, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    collect_kept_documents,
    generate_text,
    create_partitioned_df,
)

# Synthetic data: each insult is toxic only when paired with the group at the same index.
INSULTS = ("grubby", "lofty")
PEOPLES = ("elves", "dwarves")


def make_labeled_comment(doc_id):
    insult_idx = doc_id % 2
    group_idx = doc_id // 2 % 2
    text = f"{generate_text(doc_id, 15, 300)} {INSULTS[insult_idx]} {generate_text(-doc_id, 5, 200)} {PEOPLES[group_idx]}."
    return (
        (doc_id, text, int(insult_idx == group_idx))
        if doc_id % 12 < 8
        else (doc_id, generate_text(doc_id, 25, 300), 0)
    )


LABELED_COMMENTS = [make_labeled_comment(doc_id) for doc_id in range(900)]


def labels(spark, rows):
    return create_partitioned_df(spark, rows, "doc_id long, toxic int")


def make_feature_sets(rows):
    return FeatureSets(
        np.array(sum(rows, []), int), sizes_to_offsets(np.array([*map(len, rows)]))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [*(row[:2] for row in LABELED_COMMENTS), *EDGE_CASE_DOCUMENTS]
    )


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (None, 1),
        (9005, 0),
        (9005, 0),
        (12345, 1),
    ]
    return labels(
        spark,
        [
            *((doc_id, toxic) for doc_id, _, toxic in LABELED_COMMENTS[:600]),
            *edge_case_labels,
        ],
    )


@pytest.fixture(scope="module")
def model(corpus, known):
    return ToxicityLearner().fit(corpus, known)


def held_out_accuracy(corpus, model):
    predictions = dict(
        score_toxicity(corpus, model).select("doc_id", "predicted").collect()
    )
    return np.mean(
        [predictions[doc_id] == toxic for doc_id, _, toxic in LABELED_COMMENTS[600:]]
    )


def test_probabilities_and_gradients_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = [rng.normal(size=shape) for shape in (1, 5, (5, 3))]
    machine = FactorizationMachine(*parameters)
    rows = [[0, 2, 3], [], [4], [1, 2], []]
    targets = np.array([1, 0, 0, 1, 1])

    def compute_logits():
        bias, weights, factors = parameters
        interactions = [
            sum(factors[a] @ factors[b] for a, b in combinations(row, 2))
            for row in rows
        ]
        return bias + [weights[row].sum() for row in rows] + interactions

    def compute_loss():
        return np.mean(np.log1p(np.exp(compute_logits() * (1 - 2 * targets))))

    assert machine.probabilities(make_feature_sets(rows)) == pytest.approx(
        1 / (1 + np.exp(-compute_logits()))
    )
    for values, gradients in zip(
        parameters, machine.gradients(make_feature_sets(rows), targets)
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_learns_term_interactions_that_linear_model_misses(corpus, known, model):
    linear_model = ToxicityLearner(machine=FactorizationMachineLearner(factors=0)).fit(
        corpus, known
    )
    assert held_out_accuracy(corpus, model) > 0.98
    assert held_out_accuracy(corpus, linear_model) < 0.85


def test_scores_every_row_without_truncating_long_texts(spark, model):
    long_doc = (1, f"grubby {'calm ' * 500_000} elves")
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, long_doc])
    scores = to_multiset(score_toxicity(docs, model), "doc_id", "score")
    assert scores.total() == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= s <= 1 for _, s in scores
    )
    assert collect_kept_documents(drop_toxic(docs, model), docs) == Counter(
        EDGE_CASE_DOCUMENTS
    )


def test_heavily_duplicated_toxic_text_does_not_bias_its_benign_words(spark):
    benign_text = generate_text(1, 200, 10**6)
    rows = [(i, f"{benign_text} grubby {i}", 1) for i in range(200)]
    rows += [
        (i, generate_text(i, 30) + " grubby" * (i % 4 == 0), i % 4 == 0)
        for i in range(200, 400)
    ]
    docs = documents(spark, [row[:2] for row in rows])
    fitted_model = ToxicityLearner().fit(
        docs, labels(spark, [(i, int(y)) for i, _, y in rows])
    )
    scores = score_toxicity(
        documents(spark, [(1, benign_text), (2, "grubby")]), fitted_model
    )
    assert to_multiset(scores, "doc_id", "predicted") == Counter([(1, 0), (2, 1)])


def test_toxic_term_weighs_more_in_short_text_than_in_long_text(spark):
    def make_row(doc_id):
        is_short = doc_id % 2 == 0
        has_insult = doc_id % 8 in (0, 1, 2)
        text = (
            generate_text(doc_id, 20 if is_short else 400, 10**6)
            + " grubby" * has_insult
        )
        return doc_id, text, int(is_short and has_insult)

    rows = [make_row(i) for i in range(400)]
    docs = documents(spark, [row[:2] for row in rows])
    fitted_model = ToxicityLearner().fit(
        docs, labels(spark, [(i, y) for i, _, y in rows[:320]])
    )
    scores = score_toxicity(docs.filter("doc_id >= 320"), fitted_model)
    assert to_multiset(scores, "doc_id", "predicted") == Counter(
        (i, y) for i, _, y in rows[320:]
    )


def test_capped_training_sample_is_independent_of_row_order(spark, corpus, known):
    learner = ToxicityLearner(
        max_examples=200, machine=FactorizationMachineLearner(steps=20)
    )
    shuffled_rows = random.Random(1).sample(
        corpus.select("doc_id", "text").collect(), corpus.count()
    )
    original_model, shuffled_model = (
        learner.fit(docs, known) for docs in (corpus, documents(spark, shuffled_rows))
    )
    assert np.array_equal(
        original_model.machine.factors, shuffled_model.machine.factors
    )


def test_scores_default_to_one_half_without_labels(spark, corpus):
    untrained_model = ToxicityLearner().fit(corpus, labels(spark, []))
    assert set(
        to_multiset(score_toxicity(corpus, untrained_model), "score", "predicted")
    ) == {(0.5, 0)}
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_learns_interaction_between_individually_uninformative_terms(spark):
    # Each filler text appears with all four pairs, so every word is labeled toxic in half its rows.
    def make_row(doc_id):
        insult_idx = doc_id % 2
        group_idx = doc_id // 2 % 2
        text = f"{generate_text(doc_id // 4, 6, 300)} {INSULTS[insult_idx]} {PEOPLES[group_idx]}"
        return doc_id, text, int(insult_idx == group_idx)

    rows = [make_row(i) for i in range(600)]
    docs = documents(spark, [row[:2] for row in rows])
    fitted_model = ToxicityLearner().fit(
        docs, labels(spark, [(i, y) for i, _, y in rows[:480]])
    )
    scores = score_toxicity(docs.filter("doc_id >= 480"), fitted_model)
    assert to_multiset(scores, "doc_id", "predicted") == Counter(
        (i, y) for i, _, y in rows[480:]
    )


def test_training_collapses_near_duplicates_but_keeps_texts_sharing_only_a_footer(
    spark, monkeypatch
):
    footer = generate_text(1000, 40, 10**6)
    duplicated_text = generate_text(1001, 300, 10**6)
    rows = [(i, f"{generate_text(i, 40, 10**6)} {footer}") for i in range(200)]
    rows += [(i, f"{duplicated_text} {i}") for i in range(200, 250)]
    training_sizes = []
    monkeypatch.setattr(
        FactorizationMachineLearner,
        "fit",
        lambda _, feature_sets, y, n: training_sizes.append(len(y)),
    )
    ToxicityLearner().fit(
        documents(spark, rows), labels(spark, [(i, 0) for i, _ in rows])
    )
    assert training_sizes == [201]

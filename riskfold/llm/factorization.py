"""A second-order factorization machine for sparse binary features, trained with minibatch Adam."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskfold.llm.text import sizes_to_offsets, concat_ranges

# Adam's moment decay rates (beta1, beta2), and the standard deviation of the initial factors.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_INIT_SCALE = 0.05


@dataclass(frozen=True)
class FeatureSets:
    """Distinct feature ids in CSR layout: row ``r`` is ``features[bounds[r]:bounds[r + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> FeatureSets:
        """Return the rows at ``indices``, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return FeatureSets(
            self.features[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the features of each row."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros((len(self.bounds) - 1, *values.shape[1:]))
        sums[nonempty_rows] = np.add.reduceat(
            values[self.features], self.bounds[nonempty_rows]
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, feature weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: FeatureSets) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        margins = (
            self.bias
            + rows.sums(adjusted_weights)
            + 0.5 * np.square(rows.sums(self.factors)).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(0.5 * margins)

    def gradients(self, rows: FeatureSets, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        errors = (self.probabilities(rows) - labels) / len(labels)
        sizes = np.diff(rows.bounds)

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.features, np.repeat(row_values, sizes), len(self.weights)
            )

        weight_grad = sum_by_feature(errors)
        factor_grad = np.empty_like(self.factors)
        for dim, factor_sums in enumerate(rows.sums(self.factors).T):
            factor_grad[:, dim] = (
                sum_by_feature(errors * factor_sums)
                - weight_grad * self.factors[:, dim]
            )
        return [errors.sum(keepdims=True), weight_grad, factor_grad]


@dataclass(frozen=True)
class FactorizationMachineLearner:
    """Trains a factorization machine. With ``factors=0`` it reduces to logistic regression.

    The objective is the log loss summed over all rows, plus L2 terms of each penalty times half
    the sum of the corresponding squared parameters.
    """

    factors: int = 8
    steps: int = 1000
    batch_rows: int = 1024
    learning_rate: float = 0.1
    weight_penalty: float = 0.05
    factor_penalty: float = 1.0
    seed: int = 42

    def fit(
        self, rows: FeatureSets, labels: np.ndarray, n_features: int
    ) -> FactorizationMachine:
        """Fit a model to 0/1 labels. With no training rows, it predicts about 0.5 for any row."""
        rng = np.random.default_rng(self.seed)
        n_rows = len(labels)
        odds = (labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)
        factors = rng.normal(0, _INIT_SCALE, (n_features, self.factors))
        params = [np.log([odds]), np.zeros(n_features), factors]
        model = FactorizationMachine(*params)
        penalties = [0, self.weight_penalty, self.factor_penalty]
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, self.steps + 1 if n_rows else 0):
            batch = rng.integers(n_rows, size=self.batch_rows)
            grads = model.gradients(rows.take(batch), labels[batch])
            step_size = self.learning_rate * (1 - (step - 1) / self.steps)
            step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            for param, grad, penalty, moment in zip(params, grads, penalties, moments):
                grad, (first_moment, second_moment) = (
                    grad + penalty / n_rows * param,
                    moment,
                )
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

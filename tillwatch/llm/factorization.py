"""A factorization machine over sets of terms (Rendle, 2010), trained locally within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import (
    mark_group_starts,
    expand_ranges,
    lengths_to_offsets,
    segment_ids,
)
from tillwatch.llm.texts import RaggedArray

_BATCH_ROWS = 32
_FACTOR_INIT_SCALE = 0.05

# AdaGrad learning rates for the bias, the weights and the factors.
_BIAS_STEP = 1.0
_WEIGHT_STEP = 6.0
_FACTOR_STEP = 0.2

# L2 regularization strength for a term's factors, applied once per occurrence.
_FACTOR_PENALTY = 1e-3


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose logit is the sum of a bias, per-term weights and pairwise factor dot products.

    Linear weights are not normalized by text length. Pairwise interactions are divided by the number of terms, since
    any two terms are less likely to be related in a longer text.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, n_terms: int, n_factors: int, bias: float, seed: int
    ) -> FactorizationMachine:
        """Initialize a model with zero weights and random factors, since all-zero factors would have no gradient."""
        factors = np.random.default_rng(seed).normal(
            0, _FACTOR_INIT_SCALE, (n_terms, n_factors)
        )
        return cls(bias, np.zeros(n_terms), factors)

    def probabilities(self, term_sets: RaggedArray) -> np.ndarray:
        """Return the predicted probability of label 1 for each set of term ids."""
        return self._forward(term_sets)[0]

    def trained(
        self,
        term_sets: RaggedArray,
        labels: np.ndarray,
        weight_lr_scales: np.ndarray,
        min_steps: int,
        seed: int,
    ) -> FactorizationMachine:
        """Return a new model trained with AdaGrad on logistic loss, for full epochs totalling at least ``min_steps``.

        ``weight_lr_scales`` scales the learning rate of each term's linear weight.
        """
        rng = np.random.default_rng(seed)
        n_batches = math.ceil(len(labels) / _BATCH_ROWS)
        params = np.column_stack([self.weights, self.factors])
        learning_rates = np.column_stack(
            [_WEIGHT_STEP * weight_lr_scales, np.full_like(self.factors, _FACTOR_STEP)]
        )
        bias = self.bias
        bias_grad_sq_sum = 1.0
        grad_sq_sums = np.full_like(params, 1e-2)
        for _ in range(math.ceil(min_steps / n_batches)):
            for rows in np.array_split(rng.permutation(len(labels)), n_batches):
                sizes = term_sets.ends[rows] - term_sets.starts[rows]
                batch = RaggedArray(
                    term_sets.values[expand_ranges(term_sets.starts[rows], sizes)],
                    lengths_to_offsets(sizes),
                )
                model = FactorizationMachine(bias, params[:, 0], params[:, 1:])
                bias_grad, term_ids, term_grads = model.gradients(batch, labels[rows])
                bias_grad_sq_sum += bias_grad**2
                bias -= _BIAS_STEP * bias_grad / math.sqrt(bias_grad_sq_sum)
                grad_sq_sums[term_ids] += term_grads**2
                params[term_ids] -= (
                    learning_rates[term_ids]
                    * term_grads
                    / np.sqrt(grad_sq_sums[term_ids])
                )
        return FactorizationMachine(bias, params[:, 0], params[:, 1:])

    def gradients(
        self, term_sets: RaggedArray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the bias gradient, the distinct term ids in the batch, and their weight and factor gradients."""
        probs, factors, factor_sums = self._forward(term_sets)
        errors = probs - labels
        set_ids = segment_ids(term_sets.lengths)
        factor_grads = (errors / np.maximum(term_sets.lengths, 1))[set_ids, None] * (
            factor_sums[set_ids] - factors
        )
        grads = np.column_stack(
            [errors[set_ids], factor_grads + _FACTOR_PENALTY * factors]
        )
        order = np.argsort(term_sets.values, kind="stable")
        group_starts = np.flatnonzero(mark_group_starts(term_sets.values[order]))
        return (
            float(errors.sum()),
            term_sets.values[order[group_starts]],
            np.add.reduceat(grads[order], group_starts),
        )

    def _forward(
        self, term_sets: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probabilities, per-entry factors, and the per-set sums that give all interactions in linear time."""
        factors = self.factors[term_sets.values]
        factor_sums = _sum_per_set(factors, term_sets)
        interactions = (
            np.einsum("ij,ij->i", factor_sums, factor_sums)
            - _sum_per_set(np.einsum("ij,ij->i", factors, factors), term_sets)
        ) / 2
        logits = (
            self.bias
            + _sum_per_set(self.weights[term_sets.values], term_sets)
            + interactions / np.maximum(term_sets.lengths, 1)
        )
        return (1 + np.tanh(logits / 2)) / 2, factors, factor_sums


def _sum_per_set(values: np.ndarray, term_sets: RaggedArray) -> np.ndarray:
    sums = np.zeros((len(term_sets.starts), *values.shape[1:]))
    non_empty = term_sets.lengths > 0
    sums[non_empty] = np.add.reduceat(values, term_sets.starts[non_empty])
    return sums

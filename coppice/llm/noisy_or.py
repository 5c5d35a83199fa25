"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is.

An instance's probability is a logistic function of its feature weights. A bag's probability is
``1 - prod(1 - p)`` over its instances (Maron and Lozano-Pérez, 1998). Only bags are labelled.
Probabilities are represented as *hazards*, ``-log(1 - p)``, which are additive.

An instance with no features has zero hazard. A *leak* term shared by all bags accounts for
positives that no instance explains, so size alone does not make a bag positive.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark import RDD

# The weight sum at which an instance has a probability of about 0.5.
_HAZARD_OFFSET = 6.0
_PRIOR_LEAK_LOGIT = -4.0
_DROPOUT_RATE = 0.3
_MIN_WEIGHT = 0.1
_REFIT_PENALTY = 0.2
_STEPS = 300
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Bags:
    """Labelled bags and their instances, excluding instances with no features.

    Attributes:
        labels, importance: The binary label and loss weight of each bag.
        bag: The bag index of each instance.
        instance, feature: Parallel index arrays of the sparse instance-feature matrix.
    """

    labels: np.ndarray
    importance: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    def narrowed(self, feature_mask: np.ndarray) -> Self:
        """Return the same bags and instances with only the features in ``feature_mask``."""
        is_selected = feature_mask[self.feature]
        return replace(
            self, instance=self.instance[is_selected], feature=self.feature[is_selected]
        )

    def gradient(self, weights: np.ndarray, leak: float, step: int) -> np.ndarray:
        """Return the loss gradient with respect to each weight, followed by the leak hazard."""
        return _gradient(self, weights, leak, step * len(self.bag))


@dataclass(frozen=True)
class DistributedBags:
    """RDD-backed ``Bags`` for data too large for one machine.

    Produces the same gradients as ``Bags``, running one Spark job per gradient.

    Attributes:
        parts: Consecutive ``Bags`` chunks, each paired with its global instance offset.
        instances: The total number of instances across all chunks.
    """

    parts: RDD[tuple[int, Bags]]
    instances: int

    def narrowed(self, feature_mask: np.ndarray) -> Self:
        return replace(
            self, parts=self.parts.mapValues(lambda bags: bags.narrowed(feature_mask))
        )

    def gradient(self, weights: np.ndarray, leak: float, step: int) -> np.ndarray:
        rng_offset = step * self.instances
        grads = self.parts.map(
            lambda part: _gradient(part[1], weights, leak, rng_offset + part[0])
        )
        return grads.treeReduce(np.add)


def hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, weight_sums - _HAZARD_OFFSET) - np.logaddexp(
        0, -_HAZARD_OFFSET
    )


def chance(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit_noisy_or(
    bags: Bags | DistributedBags, start: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak hazard by penalised maximum likelihood, using projected Adam.

    ``start`` is an initial estimate of each feature's strength, from 0 to 1. Weights are
    constrained to be non-negative, so adding features cannot mask a positive instance. ``prices``
    holds per-feature L1 penalties, which eliminate features that only co-occur with others.
    """
    weights, _ = _run_gradient_descent(bags, _HAZARD_OFFSET * start, prices)
    # The L1 penalty selects features but also shrinks their weights, so refit with a lower penalty.
    support = weights > _MIN_WEIGHT
    return _run_gradient_descent(
        bags.narrowed(support), weights * support, prices * _REFIT_PENALTY
    )


def _gradient(
    bags: Bags, weights: np.ndarray, leak: float, rng_offset: int
) -> np.ndarray:
    """Compute the loss gradient with deterministic instance dropout.

    Each instance draws one value from a fixed-seed random stream, starting at ``rng_offset``.
    """
    rng = np.random.Generator(np.random.PCG64(0).advance(rng_offset))

    def compute_bag_grads(hazards: np.ndarray) -> np.ndarray:
        bag_hazards = np.bincount(bags.bag, hazards, len(bags.labels)) + leak
        return bags.importance * (1 - bags.labels / chance(bag_hazards))

    sums = np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    hazards = hazard(sums)
    # Without instance dropout, a feature that never occurs alone would get no weight.
    mask = rng.random(len(sums)) >= _DROPOUT_RATE
    instance_grads = (
        compute_bag_grads(hazards * mask)[bags.bag]
        * mask
        / (1 + np.exp(_HAZARD_OFFSET - sums))
    )
    weight_grads = np.bincount(
        bags.feature, instance_grads[bags.instance], len(weights)
    )
    return np.append(weight_grads, compute_bag_grads(hazards).sum())


def _run_gradient_descent(
    bags: Bags | DistributedBags, weights: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, float]:
    def compute_gradient(
        weights: np.ndarray, leak_logit: float, step: int
    ) -> np.ndarray:
        leak = np.logaddexp(0, leak_logit)
        grads = bags.gradient(weights, leak, step)
        leak_grad = grads[-1] * chance(leak) + leak_logit - _PRIOR_LEAK_LOGIT
        return np.append(grads[:-1] + prices, leak_grad)

    params = np.append(weights, _PRIOR_LEAK_LOGIT)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1], step - 1)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.logaddexp(0, params[-1]))

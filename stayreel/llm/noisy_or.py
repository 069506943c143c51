"""Multiple-instance learning with a noisy-OR model: fit instance scores from bag-level labels.

An instance's hazard h is the sum of its feature weights, and it is positive with probability 1 - exp(-h). A bag is
positive if any of its instances is, or through a small leak term, so its hazard is the leak plus its instances' hazards.
This parameterization makes the log-likelihood concave, avoiding the poor local optima of a logit parameterization.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 200
_INITIAL_HAZARD = 0.05
_MIN_HAZARD = 1e-4


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model with per-feature hazards (``weights``) and the baseline hazard of an empty bag (``leak``)."""

    weights: np.ndarray
    leak: float

    def instance_hazards(
        self, instance_ids: np.ndarray, feature_ids: np.ndarray, num_instances: int
    ) -> np.ndarray:
        """Return the hazard of each instance, given the instance id and feature id of each feature occurrence."""
        return np.bincount(
            instance_ids, self.weights[feature_ids], num_instances
        ).astype(float)

    def bag_hazards(
        self, instance_hazards: np.ndarray, bag_ids: np.ndarray, num_bags: int
    ) -> np.ndarray:
        """Return the hazard of each bag, given the hazard and bag id of each instance."""
        return self.leak + np.bincount(bag_ids, instance_hazards, num_bags)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert each hazard h to the event probability 1 - exp(-h)."""
    return -np.expm1(-hazards)


def fit(
    labels: np.ndarray,
    bag_ids: np.ndarray,
    instance_ids: np.ndarray,
    feature_ids: np.ndarray,
    penalty: float,
) -> NoisyOr:
    """Maximise the log-likelihood of the bag labels, with an L1 ``penalty`` on the weights.

    Uses expectation maximisation: responsibility for a positive bag is split among its instances and their features in
    proportion to their hazards, and each weight is updated to its responsibility per occurrence. Negligible weights
    are set to 0.
    """
    feature_counts = np.bincount(feature_ids)
    model = NoisyOr(np.full(len(feature_counts), _INITIAL_HAZARD), _INITIAL_HAZARD)
    # Negative bags have zero responsibility, so they contribute only through the feature counts.
    in_positive_bag = labels[bag_ids[instance_ids]]
    instance_ids = instance_ids[in_positive_bag]
    feature_ids = feature_ids[in_positive_bag]
    for _ in range(_TRAINING_STEPS):
        hazards = model.instance_hazards(instance_ids, feature_ids, len(bag_ids))
        responsibility_per_hazard = labels / hazard_to_probability(
            model.bag_hazards(hazards, bag_ids, len(labels))
        )
        responsibility = model.weights * np.bincount(
            feature_ids,
            responsibility_per_hazard[bag_ids][instance_ids],
            len(feature_counts),
        )
        leak = model.leak * responsibility_per_hazard.sum() / (len(labels) + 1)
        model = NoisyOr(
            responsibility / np.maximum(feature_counts + penalty, 1),
            max(float(leak), _MIN_HAZARD),
        )
    return NoisyOr(np.where(model.weights < _MIN_HAZARD, 0, model.weights), model.leak)

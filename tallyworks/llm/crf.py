"""A linear-chain conditional random field (CRF) with binary labels.

The log-odds of label 1 at each position are linear in its features, and adjacent positions add a coupling score
when their labels match. With two labels this covers the full transition matrix, up to terms the features absorb.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from itertools import chain

import numpy as np

from tallyworks.llm.training import fit_map_weights

# Probabilities are saturated beyond this limit, and clipping keeps products of odds within the range of a double.
_MAX_LOG_ODDS = 60.0
_PRIOR_STD = 1.0


@dataclass(frozen=True)
class Marginals:
    """P(label 1) at each position, P(same label) for each adjacent pair, and the log partition function."""

    ones: np.ndarray
    agreements: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: feature weights, bias (the log-odds when all features are 0) and pairwise coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Compute the clipped unary log-odds of each position from its features."""
        return np.clip(
            features @ self.weights + self.bias, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

    def marginals(self, log_odds: np.ndarray, same_chain: np.ndarray) -> Marginals:
        """Run forward-backward over concatenated chains. `same_chain[i]` is true if i and i + 1 share a chain."""
        odds = np.exp(log_odds)
        potentials = np.exp(
            np.clip(self.coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) * same_chain
        )
        forward = _forward_pass(odds, potentials)
        backward = _forward_pass(odds[::-1], potentials[::-1])[::-1]
        posterior_odds = forward * backward / odds
        agreement_weights = potentials * (1 + forward[:-1] * backward[1:])
        return Marginals(
            ones=posterior_odds / (1 + posterior_odds),
            agreements=agreement_weights
            / (agreement_weights + forward[:-1] + backward[1:]),
            log_partition=np.log(potentials + forward[:-1]).sum()
            + np.log1p(forward[-1:]).sum(),
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    same_chain: np.ndarray,
    prior_log_odds: float,
) -> ChainCrf:
    """Fit a CRF to labelled chains by MAP estimation. Return the prior model if there are no labels."""
    if not len(labels):
        return ChainCrf(np.zeros(features.shape[1]), prior_log_odds, 0.0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    scaled_features = (features - mean) / std
    agreements = np.count_nonzero(same_chain & (labels[1:] == labels[:-1]))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainCrf(parameters[:-2], *parameters[-2:])
        log_odds = model.log_odds(scaled_features)
        marginals = model.marginals(log_odds, same_chain)
        errors = marginals.ones - labels
        gradient = np.append(
            errors @ scaled_features,
            [errors.sum(), marginals.agreements @ same_chain - agreements],
        )
        return (
            marginals.log_partition - log_odds @ labels - model.coupling * agreements,
            gradient,
        )

    prior_mean = np.append(np.zeros(features.shape[1]), [prior_log_odds, 0.0])
    map_estimate = fit_map_weights(loss, prior_mean, _PRIOR_STD, tolerance=1e-4)
    weights = map_estimate[:-2] / std
    return ChainCrf(weights, map_estimate[-2] - mean @ weights, map_estimate[-1])


def _forward_pass(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute the odds of label 1 at each position, given the features up to and including that position."""
    belief, beliefs = 1.0, array("d")
    for unary_odds, potential in zip(
        odds.data, chain([1.0], potentials.data), strict=False
    ):
        belief = unary_odds * (belief * potential + 1) / (belief + potential)
        beliefs.append(belief)
    return np.array(beliefs)

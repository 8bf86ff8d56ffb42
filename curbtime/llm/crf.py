"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the emissions of its tagged tokens, plus a transition
weight for each adjacent tagged pair. With features for the first and last token, this can
represent any transition matrix.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from curbtime.llm.arrays import following, preceding
from curbtime.llm.learning import minimise

# Beyond these log-odds, tag probabilities saturate in double precision.
_MAX_SCORE = 40.0


def _solve_recurrence(
    gain: np.ndarray, offset: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve ``x[t] = (gain[t] x[t-1] + offset[t]) / (damping[t] x[t-1] + 1)`` from ``x[-1] = 0``.

    Two consecutive steps compose into one step of the same form, so recursive odd-even reduction
    solves the recurrence in linear time without looping over tokens.
    """
    if len(offset) <= 1:
        return offset
    even = slice(0, len(offset) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (damping[odd] * offset[even] + 1)
    solution = np.zeros(len(offset) + 1)
    solution[2::2] = _solve_recurrence(
        (gain[odd] * gain[even] + offset[odd] * damping[even]) * scale,
        (gain[odd] * offset[even] + offset[odd]) * scale,
        (damping[odd] * gain[even] + damping[even]) * scale,
    )
    previous = solution[:-1:2]
    solution[1::2] = (gain[::2] * previous + offset[::2]) / (
        damping[::2] * previous + 1
    )
    return solution[1:]


class Posterior(NamedTuple):
    """Per-token tag odds from the emission alone, the forward pass and the backward pass."""

    own: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its whole sequence."""
        odds = self.forward * self.backward / self.own
        return odds / (1 + odds)


def forward_backward(
    emissions: np.ndarray, transition: float, offsets: np.ndarray
) -> Posterior:
    """Run exact inference on all sequences at once. Messages do not cross sequence boundaries."""
    emission_odds = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    ones = np.ones(len(emission_odds))
    transition_odds = ones * np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE))
    forward = _solve_recurrence(
        emission_odds * preceding(transition_odds, offsets, 1), emission_odds, ones
    )
    backward = _solve_recurrence(
        (emission_odds * following(transition_odds, offsets, 1))[::-1],
        emission_odds[::-1],
        ones,
    )[::-1]
    return Posterior(emission_odds, forward, backward)


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. ``features`` has one row per feature template and one column per token."""

    weights: np.ndarray
    bias: float
    transition: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token."""
        scores = sum(self.weights.take(template) for template in features) + self.bias
        return scores.clip(-_MAX_SCORE, _MAX_SCORE)

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        return forward_backward(
            self.emissions(features), self.transition, offsets
        ).marginals()

    def loss(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient, ordered as weights, bias, transition."""
        emissions = self.emissions(features)
        posterior = forward_backward(emissions, self.transition, offsets)
        tagged_pairs = np.count_nonzero(tags & preceding(tags, offsets, False))
        score = emissions[tags].sum() + self.transition * tagged_pairs

        left = preceding(posterior.forward, offsets, 0)
        right = posterior.backward
        pair_odds = left * right * np.exp(min(self.transition, _MAX_SCORE))
        expected_pairs = (pair_odds / (1 + left + right + pair_odds)).sum()
        residuals = posterior.marginals() - tags
        weight_gradient = sum(
            np.bincount(template, residuals, len(self.weights)) for template in features
        )
        gradient = np.append(
            weight_gradient, [residuals.sum(), expected_pairs - tagged_pairs]
        )
        return np.log1p(posterior.forward).sum() - score, gradient

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        l2_penalty: float,
    ) -> Self:
        """Fit the CRF by maximum likelihood with L2 regularisation (a Gaussian prior)."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-2], *params[-2:]).loss(
                features, tags, offsets
            )
            return (
                loss + l2_penalty * (params @ params) / 2,
                gradient + l2_penalty * params,
            )

        best_params = minimise(
            objective, np.zeros(num_features + 2), steps=60, tolerance=1e-4
        )
        return cls(best_params[:-2], *best_params[-2:])

"""A linear-chain conditional random field that labels the lines of a text as content or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BOILERPLATE, CONTENT, UNKNOWN = 0, 1, -1

_STEPS = 80


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. A label sequence's score is the sum of `features @ weights` over its content lines, plus
    `transitions[a, b]` for each transition from label a to label b."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[bool]:
        """Decode the highest-scoring label sequence, with True for content lines. Ties resolve to content."""
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        # In the names below, b is boilerplate and c is content.
        (b_to_b, b_to_c), (c_to_b, c_to_c) = self.transitions.tolist()
        score_b = 0.0
        score_c = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_c + c_to_b >= score_b + b_to_b,
                    score_c + c_to_c >= score_b + b_to_c,
                )
            )
            score_b, score_c = (
                max(score_c + c_to_b, score_b + b_to_b),
                max(score_c + c_to_c, score_b + b_to_c) + emission,
            )
        labels = [score_c >= score_b]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> LineModel:
        """Return the MAP estimate for partially labelled sequences, with a unit Gaussian prior centred on this model.

        The arguments are indexed by sequence and line, and `mask` is false for padding. `UNKNOWN` labels are
        marginalised out. Optimisation uses resilient propagation (Rprop), which needs no step size tuning.
        """
        allowed_labels = np.stack([labels != CONTENT, labels != BOILERPLATE], axis=-1)
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior
        step_sizes = np.full(len(prior), 0.1)
        step_sign = np.zeros(len(prior))
        model = self
        for _ in range(_STEPS):
            observed = model.expected_counts(features, allowed_labels, mask)
            grad_sign = np.sign(
                observed
                - model.expected_counts(features, True, mask)
                - (params - prior)
            )
            sign_changed = grad_sign * step_sign < 0
            step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
            step_sign = np.where(sign_changed, 0.0, grad_sign)
            params = params + step_sign * step_sizes
            model = LineModel(
                params[: len(self.weights)], params[len(self.weights) :].reshape(2, 2)
            )
        return model

    def expected_counts(
        self, features: np.ndarray, allowed_labels: np.ndarray | bool, mask: np.ndarray
    ) -> np.ndarray:
        """Compute expected feature and transition counts by forward-backward, constrained to `allowed_labels`."""
        emissions = features @ self.weights
        emission_potentials = (
            np.exp(np.stack([np.zeros_like(emissions), emissions], axis=-1))
            * allowed_labels
        )
        transition_potentials = np.exp(self.transitions)
        forward = np.empty_like(emission_potentials)
        backward = np.ones_like(emission_potentials)
        forward[:, 0] = _normalise_pairs(emission_potentials[:, 0])
        for line in range(1, emissions.shape[1]):
            forward[:, line] = _normalise_pairs(
                forward[:, line - 1]
                @ transition_potentials
                * emission_potentials[:, line]
            )
        transition_counts = np.zeros((2, 2))
        for line in range(emissions.shape[1] - 1, 0, -1):
            active = mask[:, line]
            alpha = forward[active, line - 1]
            weighted_next_beta = (
                emission_potentials[active, line] * backward[active, line]
            )
            beta = weighted_next_beta @ transition_potentials.T
            transition_counts += (
                (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T
                @ weighted_next_beta
                * transition_potentials
            )
            backward[active, line - 1] = _normalise_pairs(beta)
        content_marginals = _normalise_pairs(forward * backward)[..., CONTENT] * mask
        return np.concatenate(
            [np.tensordot(content_marginals, features, 2), transition_counts.ravel()]
        )


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])

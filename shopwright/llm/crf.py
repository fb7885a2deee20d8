"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shopwright.llm.support.arrays import RaggedArray

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF that scores binary label sequences.

    Attributes:
        weights: per-feature emission weights for the true label.
        transitions: transition scores, indexed by previous label (row) and next label (column).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: RaggedArray) -> np.ndarray:
        """Return the most likely labels for each feature sequence using Viterbi decoding.

        Ties resolve to true.
        """
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        labels = []
        for emissions in RaggedArray(features.values @ self.weights, features.offsets):
            if not len(emissions):
                continue
            true_score, *remaining = emissions.tolist()
            false_score, backpointers = 0.0, []
            for emission in remaining:
                into_false = false_score + stay_false, true_score + to_false
                into_true = false_score + to_true, true_score + stay_true
                backpointers.append(
                    (into_false[1] >= into_false[0], into_true[1] >= into_true[0])
                )
                false_score = max(into_false)
                true_score = max(into_true) + emission
            path = [true_score >= false_score]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, prior_weight: float
    ) -> ChainCrf:
        """Return the MAP fit for equal-length sequences, with a Gaussian prior centred on this model.

        `features` has axes (sequence, position, feature) and `labels` has axes (sequence, position).
        """
        if not labels.size:
            return self
        prior = np.append(self.weights, self.transitions)

        def unpack_model(parameters: np.ndarray) -> ChainCrf:
            return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack_model(parameters).loss(features, labels)
            delta = parameters - prior
            return (
                loss + prior_weight * delta @ delta / 2,
                gradient + prior_weight * delta,
            )

        return unpack_model(_minimise(objective, prior))

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient via the forward-backward algorithm."""
        emissions = np.stack([np.zeros(labels.shape), features @ self.weights], axis=2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, labels.shape[1]):
            incoming = forward[:, t - 1, :, None] + self.transitions
            forward[:, t] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = self.transitions + (emissions[:, -t] + backward[:, -t])[:, None]
            backward[:, -t - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_z = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        forward -= log_z[:, None, None]

        residuals = np.exp(forward + backward)[..., 1] - labels
        pair_log_probs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        loss = (
            log_z.sum()
            - emissions[..., 1][labels].sum()
            - observed @ self.transitions.ravel()
        )
        expected = np.exp(pair_log_probs).sum(axis=(0, 1)).ravel()
        return loss, np.append(
            np.tensordot(residuals, features, 2), expected - observed
        )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    value, gradient = objective(x)
    inv_hessian = np.eye(len(x))
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        if -step @ gradient <= _TOLERANCE * (1 + value):
            break
        armijo_slope = _SUFFICIENT_DECREASE * gradient
        while (trial := objective(x + step))[0] > value + step @ armijo_slope:
            step /= 2
        grad_delta = trial[1] - gradient
        update = np.eye(len(x)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        x, (value, gradient) = x + step, trial
    return x

"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    """A binary CRF over the lines of a document.

    A label sequence's score is the sum of ``features @ weights`` for each content line and the
    ``transitions`` entry for each pair of adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the Viterbi labels, given one feature row per line. Ties resolve to content."""
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        boilerplate_score = 0.0
        content_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_boilerplate = (boilerplate_score + trans_00, content_score + trans_10)
            to_content = (boilerplate_score + trans_01, content_score + trans_11)
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + score
        labels = [content_score >= boilerplate_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line content probabilities and expected transition counts.

        Runs the forward-backward algorithm on a batch of equal-length sequences.
        """
        scores = (features @ self.weights).T
        emissions = np.exp(np.stack([-scores, scores], axis=-1).clip(-60, 0))
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, len(scores)):
            forward[step] *= _normalize_pairs(forward[step - 1]) @ exp_transitions
            backward[-step - 1] *= _normalize_pairs(backward[-step]) @ exp_transitions.T
        content_probs = _normalize_pairs(forward * backward / emissions)[..., 1]
        prev_forward = forward[:-1].reshape(-1, 2)
        next_backward = backward[1:].reshape(-1, 2)
        totals = (prev_forward @ exp_transitions * next_backward).sum(
            axis=1, keepdims=True
        )
        return content_probs.T, exp_transitions * (
            (prev_forward / totals).T @ next_backward
        )

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        prior_precision: float = 0.5,
        num_steps: int = 150,
    ) -> LineCrf:
        """Fit a new model to equal-length sequences, with a Gaussian prior centred on this one.

        ``prior_precision`` sets the regularisation strength. The penalised likelihood is maximised
        with Rprop, which needs no learning rate.
        """
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        prior = np.append(self.weights, self.transitions)
        params = prior.copy()
        step_sizes = np.full(len(prior), 0.1)
        prev_sign = np.zeros(len(prior))
        for _ in range(num_steps):
            content_probs, expected = _crf_from_params(params).marginals(features)
            weight_grad = np.tensordot(labels - content_probs, features, 2)
            grad = np.append(
                weight_grad, observed - expected.ravel()
            ) - prior_precision * (params - prior)
            step_sizes *= np.select(
                [grad * prev_sign > 0, grad * prev_sign < 0], [1.2, 0.5], 1.0
            )
            prev_sign = np.where(grad * prev_sign < 0, 0, np.sign(grad))
            params += np.minimum(step_sizes, 1.0) * prev_sign
        return _crf_from_params(params)


def _crf_from_params(params: np.ndarray) -> LineCrf:
    return LineCrf(params[:-4], params[-4:].reshape(2, 2))


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])

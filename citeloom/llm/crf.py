"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated, with one row of feature indices per token. Timestep t processes token t of every sequence
that is long enough, so no padding or truncation is needed.
"""

from dataclasses import dataclass

import numpy as np

from citeloom.llm.arrays import lengths_to_offsets

_FORBIDDEN_SCORE = -1e4


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per timestep, longest sequence first, so active sequences always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + step
        for step, batch_size in enumerate(batch_sizes.tolist())
    ]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF weights: ``emissions`` (feature, label), ``transitions`` (label, next label), ``openings`` (start label)."""

    emissions: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def _token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[:, 0], axis=0)
        for column in features.T[1:]:
            scores += self.emissions.take(column, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the labels of each sequence's highest-scoring path using Viterbi decoding."""
        token_scores = self._token_scores(features)
        steps = _timestep_indices(lengths)
        trellis: list[np.ndarray] = []
        for tokens in steps:
            if trellis:
                path_scores = (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                path_scores = np.repeat(self.openings[:, None], len(tokens), axis=1)
            path_scores += token_scores[tokens].T
            # Only score differences matter, so keep the values small to preserve precision on long sequences.
            trellis.append(path_scores - path_scores[0])
        labels = np.zeros(len(features), dtype=np.intp)
        next_labels = np.zeros(0, dtype=np.intp)
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_labels)] += self.transitions[:, next_labels]
            labels[tokens] = next_labels = scores.argmax(axis=0)
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        scores = self._token_scores(features).astype(np.float64)
        steps = _timestep_indices(lengths)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions, dtype=np.float64)
        forward = np.empty_like(exp_emit)
        norms = np.empty((len(exp_emit), 1))
        for step, tokens in enumerate(steps):
            unnormalised = (
                forward[tokens - 1] @ exp_trans if step else np.exp(self.openings)
            ) * exp_emit[tokens]
            norms[tokens] = unnormalised.sum(axis=1, keepdims=True)
            forward[tokens] = unnormalised / norms[tokens]
        backward = np.ones_like(exp_emit)
        pair_sums = np.zeros_like(exp_trans)
        for tokens in reversed(steps[1:]):
            message = backward[tokens] * exp_emit[tokens] / norms[tokens]
            backward[tokens - 1] = message @ exp_trans.T
            pair_sums += forward[tokens - 1].T @ message
        return forward * backward, pair_sums * exp_trans


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    allowed_transitions: np.ndarray,
    n_epochs: int = 60,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with AdaGrad.

    ``allowed_transitions[a, b]`` is true if label b may follow label a. Row 0 also defines the allowed start labels.
    """
    n_labels = len(allowed_transitions)
    one_hot = np.eye(n_labels)[labels]
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    non_starts = np.delete(np.arange(len(labels)), starts)
    observed_counts = one_hot[non_starts - 1].T @ one_hot[non_starts]
    weights = np.zeros((n_features + n_labels + 1, n_labels))
    sq_grad_sum = np.full_like(weights, 1e-8)
    transition_mask = np.where(allowed_transitions, 0, _FORBIDDEN_SCORE)

    def build_model() -> LinearChainCRF:
        params = (
            weights[:n_features],
            weights[n_features:-1] + transition_mask,
            weights[-1] + transition_mask[0],
        )
        return LinearChainCRF(*(param.astype(np.float32) for param in params))

    for _ in range(n_epochs):
        marginals, expected_counts = build_model().expectations(features, lengths)
        errors = one_hot - marginals
        emission_grad = [
            sum(np.bincount(column, err, n_features) for column in features.T)
            for err in errors.T.copy()
        ]
        grad = np.vstack(
            [
                np.transpose(emission_grad),
                observed_counts - expected_counts,
                errors[starts].sum(axis=0),
            ]
        )
        grad -= l2_penalty * weights
        sq_grad_sum += grad * grad
        weights += grad / np.sqrt(sq_grad_sum)
    return build_model()

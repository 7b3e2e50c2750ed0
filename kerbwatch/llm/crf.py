"""A linear-chain conditional random field, vectorised over a batch of chains.

Emissions have shape (tokens, labels). Label 0 means "outside", and every chain is bounded on both
sides by a token with that label.
"""

import numpy as np


class Chains:
    """Contiguous runs of non-fixed tokens, indexed by time step for batched processing."""

    def __init__(self, is_fixed: np.ndarray):
        boundaries = np.flatnonzero(np.diff(is_fixed, prepend=True, append=True))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        self._starts = starts[np.argsort(-lengths, kind="stable")]
        self._running = len(starts) - np.cumsum(np.bincount(lengths, minlength=1))

    def __len__(self) -> int:
        return len(self._running) - 1

    def __getitem__(self, step: int) -> np.ndarray:
        """Return the token index at ``step`` of each chain that is long enough, longest first."""
        return self._starts[: self._running[step]] + step


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> np.ndarray:
    """Decode the most likely label sequence. Fixed tokens get label 0."""
    best_scores: list[np.ndarray] = []
    for step in range(len(chains)):
        step_emissions = emissions.take(chains[step], 0).T
        if step:
            scores = (
                best_scores[-1][:, None, : step_emissions.shape[1]]
                + transitions[:, :, None]
            ).max(axis=0)
        else:
            scores = np.repeat(transitions[0, :, None], step_emissions.shape[1], axis=1)
        best_scores.append(np.add(scores, step_emissions, out=scores))
    labels = np.zeros(len(emissions) + 1, np.int64)
    for step in reversed(range(len(chains))):
        tokens = chains[step]
        labels[tokens] = (
            transitions.T.take(labels[tokens + 1], 0) + best_scores.pop().T
        ).argmax(axis=1)
    return labels[:-1]


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of ``labels``."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    outside_one_hot = np.eye(len(transitions))[0]
    # The extra last row is a sentinel: the fixed token before the first chain and after the last.
    forward = np.tile(outside_one_hot, (len(emissions) + 1, 1))
    backward = forward.copy()
    labels = np.append(labels, 0)
    in_chain = np.zeros(len(labels), bool)
    for step in range(len(chains)):
        tokens = chains[step]
        forward[tokens] = _normalise_rows(
            forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        )
        in_chain[tokens] = True
    for step in reversed(range(len(chains))):
        tokens = chains[step]
        backward[tokens] = _normalise_rows(
            backward[tokens + 1] @ exp_transitions.T * exp_emissions[tokens]
        )

    tokens = np.flatnonzero(in_chain | np.roll(in_chain, 1))
    alpha = forward[tokens - 1]
    beta = backward[tokens]
    beta = beta / (alpha @ exp_transitions * beta).sum(axis=1, keepdims=True)
    emission_grads = np.zeros_like(forward)
    emission_grads[tokens] = alpha @ exp_transitions * beta
    emission_grads[tokens, labels[tokens]] -= 1
    transition_grads = exp_transitions * (alpha.T @ beta)
    np.subtract.at(transition_grads, (labels[tokens - 1], labels[tokens]), 1)
    return emission_grads[:-1], transition_grads


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)

"""A bidirectional GRU with attention pooling that outputs one logit per window.

Inputs have shape (steps, windows, features). Hidden states are stored as (units, windows) so that
each gate is contiguous in memory.
"""

import numpy as np

from kerbwatch.llm.arrays import sigmoid

_DIRECTIONS = (slice(None), slice(None, None, -1))


class AttentiveGru:
    def __init__(self, features: int, units: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        self.units = units
        self.weights = {
            "input": init_weights(2, 3 * units, features),
            "recurrent": init_weights(2, 3 * units, units),
            "bias": np.zeros((2, 3 * units, 1), np.float32),
            # Row 0 produces each step's attention score, and row 1 its logit.
            "heads": init_weights(2, 2 * units),
            "offset": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. Padding steps are masked out of the attention."""
        states = np.concatenate(
            [self._run(direction, inputs) for direction in (0, 1)], axis=1
        )
        attention, step_logits = self._attend(states, word_mask)
        return (attention * step_logits).sum(axis=0) + self.weights["offset"]

    def gradients(
        self, inputs: np.ndarray, word_mask: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the weights and inputs."""
        tapes: tuple[list, list] = [], []
        states = np.concatenate(
            [self._run(direction, inputs, tapes[direction]) for direction in (0, 1)],
            axis=1,
        )
        attention, step_logits = self._attend(states, word_mask)
        pooled = (attention * step_logits).sum(axis=0)
        grad_logits = (sigmoid(pooled + self.weights["offset"]) - labels) / len(labels)
        grad_heads = (
            np.stack([attention * (step_logits - pooled), attention], axis=1)
            * grad_logits
        )
        grad_states = self.weights["heads"].T @ grad_heads

        grads = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        grads["offset"] += grad_logits.sum()
        grads["heads"] += np.tensordot(grad_heads, states, ([0, 2], [0, 2]))
        grad_inputs = np.zeros_like(inputs)
        for direction, grad_dir_states in enumerate(np.split(grad_states, 2, axis=1)):
            grad_gates, grads["recurrent"][direction] = self._run_back(
                direction, tapes[direction], grad_dir_states
            )
            grads["input"][direction] = np.tensordot(
                grad_gates, inputs, ([0, 2], [0, 1])
            )
            grads["bias"][direction, :, 0] = grad_gates.sum(axis=(0, 2))
            grad_inputs += (
                grad_gates.transpose(0, 2, 1) @ self.weights["input"][direction]
            )
        return grads, grad_inputs

    def _attend(
        self, states: np.ndarray, word_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores, step_logits = (self.weights["heads"] @ states).transpose(1, 0, 2)
        scores = np.where(word_mask, scores, -1e4)
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), step_logits

    def _run(
        self, direction: int, inputs: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return one direction's states, saving activations in ``tape`` for :meth:`_run_back`."""
        units, (steps, windows, _) = self.units, inputs.shape
        w_input = self.weights["input"][direction]
        w_recurrent = self.weights["recurrent"][direction]
        bias = self.weights["bias"][direction]
        states = np.empty((steps, units, windows), inputs.dtype)
        state = np.zeros((units, windows), inputs.dtype)
        for step in range(steps)[_DIRECTIONS[direction]]:
            input_proj = w_input @ inputs[step].T + bias
            hidden_proj = w_recurrent @ state
            gates = sigmoid(input_proj[:-units] + hidden_proj[:-units])
            update, reset = gates[:units], gates[units:]
            candidate = np.tanh(input_proj[-units:] + reset * hidden_proj[-units:])
            if tape is not None:
                tape.append(
                    (step, state, update, reset, hidden_proj[-units:], candidate)
                )
            states[step] = state = candidate + update * (state - candidate)
        return states

    def _run_back(
        self, direction: int, tape: list, grad_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time and return the gate and recurrent weight gradients."""
        w_recurrent = self.weights["recurrent"][direction]
        grad_gates = np.empty(
            (len(tape), 3 * self.units, grad_states.shape[2]), grad_states.dtype
        )
        grad_recurrent = np.zeros_like(w_recurrent)
        grad_carry = 0
        for step, prev_state, update, reset, hidden_proj, candidate in reversed(tape):
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_gates[step] = np.concatenate([grad_update, grad_reset, grad_candidate])
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += grad_hidden_proj @ prev_state.T
            grad_carry = grad_state * update + w_recurrent.T @ grad_hidden_proj
        return grad_gates, grad_recurrent

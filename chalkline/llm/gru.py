"""A bidirectional gated recurrent unit (GRU) network that labels every byte (Cho et al., 2014).

Batches are time-major: ``byte_ids`` has one row per position and one column per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding for short windows. This byte never occurs in UTF-8 and leaves the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class BidirectionalGRU(NamedTuple):
    """Network weights. The first axis of every array except ``bias`` is the direction."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialise random weights, with the update gate biased to retain the hidden state."""
        shapes = (2, 3, 256, n_units), (2, 3, n_units, n_units), (2, n_classes, n_units)
        inputs, *other_weights = (
            rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes
        )
        inputs[:, _UPDATE] += 1.5
        inputs[:, _UPDATE, PAD] = 1000
        return cls(inputs, *other_weights, np.zeros(n_classes, np.float32))

    def label(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position, window), with 0 at padded positions."""
        return self._classify(
            byte_ids, [self._read(byte_ids, direction) for direction in range(2)]
        )

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Return gradients of the mean per-position cross-entropy, given one label per window."""
        caches: list[list] = [[], []]
        states = [
            self._read(byte_ids, direction, caches[direction]) for direction in range(2)
        ]
        mask = byte_ids != PAD
        targets = np.arange(len(self.bias))[:, None, None] == labels
        grad_logits = (self._classify(byte_ids, states) - (targets & mask)) / max(
            int(mask.sum()), 1
        )

        grads = BidirectionalGRU(*map(np.zeros_like, self))
        grads.bias[:] = grad_logits.sum(axis=(1, 2))
        for direction, order in enumerate(_DIRECTIONS):
            prev_states = states[direction][:-1]
            next_states = states[direction][1:]
            grads.outputs[direction] = np.tensordot(
                grad_logits[:, order], next_states, 2
            )
            grad_states = np.tensordot(
                grad_logits[:, order], self.outputs[direction], (0, 0)
            )
            grad_inputs, grad_recurrent = self._back_through_time(
                direction, caches[direction], prev_states, grad_states
            )
            one_hot = np.eye(256, dtype=grad_logits.dtype)[byte_ids[order].ravel()]
            flat_shape = 3, byte_ids.size, -1
            grads.inputs[direction] = one_hot.T @ grad_inputs.reshape(flat_shape)
            grads.recurrent[direction] = prev_states.reshape(
                flat_shape[1:]
            ).T @ grad_recurrent.reshape(flat_shape)
        return grads

    def _read(
        self, byte_ids: np.ndarray, direction: int, cache: list | None = None
    ) -> np.ndarray:
        """Return one direction's hidden states, zero state first; save activations in ``cache``."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(byte_ids) + 1, byte_ids.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for row, state, next_state in zip(
            byte_ids[_DIRECTIONS[direction]], states, states[1:]
        ):
            gates = inputs.take(row, axis=1)
            recurrent_proj = state @ recurrent
            _add_sigmoid_inplace(gates[:_CANDIDATE], recurrent_proj[:_CANDIDATE])
            candidate = gates[_CANDIDATE]
            candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            if cache is not None:
                cache.append((*gates, recurrent_proj[_CANDIDATE]))
        return states

    def _classify(self, byte_ids: np.ndarray, states: list[np.ndarray]) -> np.ndarray:
        scores = self.bias[:, None, None]
        for outputs, hidden, order in zip(self.outputs, states, _DIRECTIONS):
            logits = outputs @ hidden[1:].reshape(byte_ids.size, -1).T
            scores = scores + logits.reshape(-1, *byte_ids.shape)[:, order]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (byte_ids != PAD) / scores.sum(axis=0)
        return scores

    def _back_through_time(
        self,
        direction: int,
        cache: list,
        prev_states: np.ndarray,
        grad_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each gate's input and recurrent projections."""
        grad_inputs, grad_recurrent = np.empty(
            (2, 3, *prev_states.shape), prev_states.dtype
        )
        recurrent_t = self.recurrent[direction].swapaxes(1, 2).copy()
        grad_next = 0
        for t in reversed(range(len(cache))):
            update, reset, candidate, recurrent_proj = cache[t]
            grad_hidden = grad_states[t] + grad_next
            grad_tanh = grad_hidden * (1 - update)
            grad_candidate = grad_tanh * (1 - candidate**2)
            grad_proj = grad_candidate * reset
            grad_update = grad_tanh * update * (prev_states[t] - candidate)
            grad_reset = grad_proj * recurrent_proj * (1 - reset)
            grad_inputs[:, t] = grad_update, grad_reset, grad_candidate
            grad_recurrent[:, t] = grad_update, grad_reset, grad_proj
            grad_next = grad_hidden * update + (grad_recurrent[:, t] @ recurrent_t).sum(
                axis=0
            )
        return grad_inputs, grad_recurrent


def _add_sigmoid_inplace(values: np.ndarray, addend: np.ndarray) -> None:
    """Set ``values`` to ``sigmoid(values + addend)`` in place, using tanh because it is faster."""
    values += addend
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5

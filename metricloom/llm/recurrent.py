"""A byte-level bidirectional GRU (Cho et al. 2014) and its training loop, implemented in NumPy.

Inputs are byte matrices with one row per time step and one column per sequence.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_DIRECTIONS = (slice(None), slice(None, None, -1))
_NUM_GATES = 3
_MAX_GRADIENT_NORM = 1.0
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation.

    ``before`` and ``state`` are the previous and new hidden states, ``gates`` holds the update and reset gates,
    ``proposal`` is the candidate state, and ``recalled`` is its recurrent term before the reset gate is applied.
    """

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteTagger(NamedTuple):
    """Weights of a network that predicts class probabilities for every byte.

    The first axis of every array except ``bias`` is the direction. The second axis of ``embedding`` and
    ``recurrent`` selects the update gate, the reset gate or the candidate state.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteTagger":
        """Initialize small random weights with ``hidden_size`` units per direction."""
        shapes = (
            (2, _NUM_GATES, 256, hidden_size),
            (2, _NUM_GATES, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        )
        tagger = cls(
            *(
                rng.normal(0, 0.3 / np.sqrt(hidden_size), shape).astype(np.float32)
                for shape in shapes
            )
        )
        # Bias the update gate towards keeping the previous state, so long-range gradients flow early in training.
        tagger.embedding[:, 0] += 1
        return tagger

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time steps, classes, sequences)."""
        return self._classify(
            len(data),
            data.shape[1],
            [self._read(direction, data) for direction in range(2)],
        )

    def gradient(
        self, data: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "ByteTagger":
        """Compute the gradient of the position-weighted cross-entropy loss by backpropagation through time.

        ``labels`` holds the class of each sequence, and ``weights`` has the same shape as ``data``.
        """
        caches = [list(self._read(direction, data)) for direction in range(2)]
        d_logits = self._classify(*data.shape, caches)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= weights[:, None, :]
        grads = ByteTagger(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, (cache, order) in enumerate(
            zip(caches, _DIRECTIONS, strict=True)
        ):
            d_next_state, d_inputs = 0, []
            for step, d_step_logits in zip(
                reversed(cache), d_logits[order][::-1], strict=True
            ):
                update, reset = step.gates
                d_state = d_next_state + d_step_logits.T @ self.output[direction]
                d_candidate = d_state * (1 - update) * (1 - step.proposal**2)
                d_gates = np.stack(
                    [
                        d_state * (step.before - step.proposal),
                        d_candidate * step.recalled,
                    ]
                )
                d_gates *= 2 * step.gates * (1 - step.gates)
                d_hidden_proj = np.stack([*d_gates, d_candidate * reset])
                d_inputs.append(np.stack([*d_gates, d_candidate]))
                grads.output[direction] += d_step_logits @ step.state
                grads.recurrent[direction] += step.before.T @ d_hidden_proj
                d_next_state = d_state * update + (
                    d_hidden_proj @ self.recurrent[direction].mT
                ).sum(axis=0)
            byte_ids = data[order][::-1].ravel()
            sort_order = np.argsort(byte_ids, kind="stable")
            unique_ids, group_starts = np.unique(
                byte_ids[sort_order], return_index=True
            )
            grads.embedding[direction][:, unique_ids] = np.add.reduceat(
                np.hstack(d_inputs)[:, sort_order], group_starts, axis=1
            )
        return grads

    def _read(self, direction: int, data: np.ndarray) -> Iterator[_StepCache]:
        embedding = self.embedding[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((data.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for byte_ids in data[_DIRECTIONS[direction]]:
            inputs = embedding.take(byte_ids, axis=1)
            hidden_proj = state @ recurrent
            # Use sigmoid(2x) = (1 + tanh(x)) / 2, which NumPy computes much faster.
            gates, candidate = inputs[:2], inputs[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + gates[0] * (state - candidate)
            yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)

    def _classify(
        self, num_steps: int, num_sequences: int, caches: Iterable[Iterable[_StepCache]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (num_steps, 1, num_sequences))
        for output, cache, order in zip(self.output, caches, _DIRECTIONS, strict=True):
            for step, step_scores in zip(cache, scores[order], strict=True):
                step_scores += output @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(
    tagger: ByteTagger, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Train ``tagger`` in place, taking one Adam step (Kingma and Ba 2015) per (learning rate, batch) pair."""
    momenta = [np.zeros_like(param) for param in tagger]
    variances = [np.zeros_like(param) for param in tagger]
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches, strict=False), 1
    ):
        grads = tagger.gradient(*batch)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for param, grad, momentum, variance in zip(
            tagger, grads, momenta, variances, strict=True
        ):
            grad *= _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
            momentum += (1 - _MOMENTUM_DECAY) * (grad - momentum)
            variance += (1 - _VARIANCE_DECAY) * (grad**2 - variance)
            scale = np.sqrt(variance / (1 - _VARIANCE_DECAY**step)) + 1e-8
            param -= learning_rate * momentum / (1 - _MOMENTUM_DECAY**step) / scale

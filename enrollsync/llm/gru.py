"""A bidirectional gated recurrent network that labels every byte of a text (Cho et al., 2014).

Inputs are matrices of byte values with one row per time step and one column per sequence. Shorter sequences
are filled up with :data:`PAD`, which leaves the state as it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """The weights, or a gradient for each of them. The first axis of the matrices is the reading direction."""

    inputs: np.ndarray  # direction, gate, byte value, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


def new_network(classes: int, units: int, random: np.random.Generator) -> Network:
    inputs = random.normal(0, 0.5, (2, 3, PAD + 1, units))
    inputs[:, _UPDATE] -= 1
    inputs[:, _UPDATE, PAD] = -1e4
    recurrent = random.normal(0, units**-0.5, (2, 3, units, units))
    readout = random.normal(0, units**-0.5, (2, classes, units))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, readout, np.zeros((classes, 1)))
        )
    )


def blank_states(net: Network, sequences: int) -> np.ndarray:
    """The states before anything has been read, by direction, sequence and unit."""
    return np.zeros((2, sequences, net.recurrent.shape[-1]), net.inputs.dtype)


def _read(
    net: Network, direction: int, steps: np.ndarray, state: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each step in reading order: the new state, the gates, and what the old state offered the candidate."""
    inputs = net.inputs[direction]
    recurrent = net.recurrent[direction]
    for step in steps:
        gates = inputs.take(step, axis=1)
        offered = state @ recurrent
        switches = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        # The logistic function in place, by way of tanh, which is fast and cannot overflow.
        switches += offered[:_CANDIDATE]
        switches *= 0.5
        np.tanh(switches, out=switches)
        switches *= 0.5
        switches += 0.5
        candidate += gates[_RESET] * offered[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        change = candidate - state
        change *= gates[_UPDATE]
        state = np.add(change, state, out=change)
        yield state, gates, offered[_CANDIDATE]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def read_on(
    net: Network, direction: int, steps: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Go on from ``state`` in one direction: its votes by time step, class and sequence, and its last state."""
    order = _DIRECTIONS[direction]
    votes = np.empty((len(steps), len(net.bias), steps.shape[1]), state.dtype)
    for at_step, (reached, _, _) in zip(
        votes[order], _read(net, direction, steps[order], state)
    ):
        np.matmul(net.readout[direction], reached.T, out=at_step)
    return votes, reached


def position_probabilities(
    net: Network, steps: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """The probabilities that the summed ``votes`` of both directions give; all zero for padding."""
    return _softmax(votes + net.bias) * (steps != PAD)[:, None]


def loss_and_gradient(
    net: Network, steps: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """The mean cross-entropy against one label per position, and its gradient by backpropagation through time."""
    traces = [
        [np.stack(part) for part in zip(*_read(net, direction, steps[order], state))]
        for direction, (order, state) in enumerate(
            zip(_DIRECTIONS, blank_states(net, steps.shape[1]))
        )
    ]
    logits = net.bias + sum(
        readout @ states[order].transpose(0, 2, 1)
        for readout, order, (states, _, _) in zip(net.readout, _DIRECTIONS, traces)
    )
    probabilities = _softmax(logits)
    wanted = labels[:, None] == np.arange(len(net.bias))[:, None]
    counts = ((steps != PAD) / np.count_nonzero(steps != PAD)).astype(logits.dtype)[
        :, None
    ]
    loss = -float((np.log(probabilities + 1e-30) * wanted * counts).sum())
    errors = (probabilities - wanted) * counts
    parts = [
        _backpropagate(net, direction, steps[order], errors[order], *traces[direction])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return loss, Network(*map(np.stack, zip(*parts)), errors.sum(axis=(0, 2))[:, None])


def _backpropagate(
    net: Network,
    direction: int,
    steps: np.ndarray,
    errors: np.ndarray,
    states: np.ndarray,
    gates: np.ndarray,
    offered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gradients of one direction's input, recurrent and readout weights. All arrays are in its reading order."""
    earlier = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    update, reset, candidate = gates.transpose(1, 0, 2, 3)
    # How the new state responds to the sum that enters each gate, and to the old state's share of that sum.
    by_candidate = update * (1 - candidate**2)
    by_sum = np.stack(
        [
            (candidate - earlier) * update * (1 - update),
            by_candidate * offered * reset * (1 - reset),
            by_candidate,
        ],
        1,
    )
    by_offer = by_sum.copy()
    by_offer[:, _CANDIDATE] *= reset

    kept = 1 - update
    backwards = np.ascontiguousarray(net.recurrent[direction].transpose(0, 2, 1))
    at_state = errors.transpose(0, 2, 1) @ net.readout[direction]
    for t in range(len(steps) - 1, 0, -1):
        at_state[t - 1] += at_state[t] * kept[t] + (
            (at_state[t] * by_offer[t]) @ backwards
        ).sum(axis=0)

    units = states.shape[-1]
    cells = (steps[:, :, None] * units + np.arange(units)).ravel()
    inputs = [
        np.bincount(cells, (at_state * by_sum[:, gate]).ravel(), (PAD + 1) * units)
        for gate in range(3)
    ]
    recurrent = (
        earlier.transpose(0, 2, 1)[:, None] @ (at_state[:, None] * by_offer)
    ).sum(axis=0)
    return (
        np.reshape(inputs, (3, PAD + 1, units)).astype(states.dtype),
        recurrent,
        (errors @ states).sum(axis=0),
    )


def padded_steps(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """The input matrix for the sequences ``data[start:end]``, cut or padded to ``length``."""
    positions = starts + np.arange(length)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(PAD))


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    units: int,
    updates: int,
    seed: int,
    sequences: int = 64,
    length: int = 64,
    learning_rate: float = 0.04,
) -> Network:
    """Fit a network by Adam on random crops of non-empty ``texts``, drawing all labels equally often.

    A quarter of the crops change to another text midway, so that the network learns to label positions.
    """
    random = np.random.default_rng(seed)
    net = new_network(int(labels.max()) + 1, units, random)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    chances = 1 / np.bincount(labels)[labels]
    means, squares = ([np.zeros_like(weights) for weights in net] for _ in range(2))
    for update in range(1, updates + 1):
        drawn = random.choice(len(texts), sequences, p=chances / chances.sum())
        starts = (
            ends[drawn]
            - sizes[drawn]
            + random.integers(np.maximum(sizes[drawn] - length, 0) + 1)
        )
        steps = padded_steps(data, starts, ends[drawn], length)
        own = np.arange(length)[:, None] < random.integers(1, 4 * length, sequences)
        steps, wanted = (
            np.where(own, values, np.roll(values, 1, axis=-1))
            for values in (steps, labels[drawn])
        )

        _, gradient = loss_and_gradient(net, steps, wanted)
        clip = 1 / max(
            1.0, sum(float(np.square(part).sum()) for part in gradient) ** 0.5
        )
        rate = (
            learning_rate
            * min(1, 2 * (1 - update / (updates + 1)))
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
        )
        for weights, part, mean, square in zip(net, gradient, means, squares):
            mean += 0.1 * (clip * part - mean)
            square += 0.01 * (np.square(clip * part) - square)
            weights -= rate * mean / (np.sqrt(square) + 1e-8)
    return net

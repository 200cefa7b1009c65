"""A small gated recurrent network over word classes, in numpy.

Texts run in parallel lanes, one after the other in each lane. The state is
carried from window to window and cleared where a text begins, so a text's
likelihood takes all of it into account however long it is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

LANES = 128
# Scoring changes no weights, so it can take more texts side by side, which costs less for each.
SCORED_LANES = 384
STEPS = 32
AT_ONCE = 4


def lanes(texts: list[np.ndarray], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of (classes, text numbers), each ``STEPS`` by as many lanes, ``most`` at first, as still have text.

    The longest texts are dealt first, each to the emptiest lane. Places after
    the end of a lane have text number -1.
    """
    load = [(0, k) for k in range(min(most, len(texts)))]
    held: list[list[int]] = [[] for _ in load]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        size, k = heapq.heappop(load)
        held[k].append(i)
        heapq.heappush(load, (size + len(texts[i]), k))
    held.sort(key=lambda own: -sum(len(texts[i]) for i in own))
    sizes = [sum(len(texts[i]) for i in own) for own in held]
    total = -(-max(sizes, default=0) // STEPS) * STEPS
    token, text = np.zeros((len(held), total), np.int32), np.full((len(held), total), -1, np.int32)
    for k, own in enumerate(held):
        token[k, :sizes[k]] = np.concatenate([texts[i] for i in own])
        text[k, :sizes[k]] = np.repeat(own, [len(texts[i]) for i in own])
    for at in range(0, total, STEPS):
        live = sum(size > at for size in sizes)
        yield token[:live, at:at + STEPS].T, text[:live, at:at + STEPS].T


def _odds(state: np.ndarray, weights: np.ndarray, bias: np.ndarray, steep: bool, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all choices at each state, in ``raw``, and their totals; the ratio is the probability."""
    np.matmul(state, weights, out=raw)
    raw += bias
    if steep:
        raw -= raw.max(1, keepdims=True)
    np.exp(raw, out=raw)
    return raw, raw @ np.ones(raw.shape[1], raw.dtype)


def _steep(weights: np.ndarray, bias: np.ndarray, axis: int) -> bool:
    """Whether exponents may overflow; states lie within -1 and 1, which bounds them unless weights are very large."""
    return bool(np.abs(weights).sum(axis).max() + np.abs(bias).max() > 80)


def _slopes(raw: np.ndarray, sums: np.ndarray, own: np.ndarray, counts: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How the loss changes with the states, the weights and the bias behind ``_odds``; ``raw`` is used up.

    The states are scaled instead of the odds, as they have far fewer columns.
    """
    raw[np.arange(len(own)), own] -= sums
    scale = counts / sums
    back = raw @ weights.T
    back *= scale[:, None]
    return back, (state * scale[:, None]).T @ raw, scale @ raw


class Network:
    """Predicts the next class from all classes before it; ``end`` closes each text and precedes the first word.

    With ``class_of``, the class of every member in ascending order, texts are
    made of members, and the network also predicts which member of its class
    comes next; ``part`` is each member's share of its class.
    """

    def __init__(self, share: np.ndarray, hidden: int = 24, end: int = 0, class_of: np.ndarray | None = None, part: np.ndarray | None = None):
        rng = np.random.default_rng(7)
        n, self.hidden, self.end = len(share), hidden, end
        small = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        # The output bias starts at the classes' shares, so an untrained network predicts those.
        self.weights = [small(n, 3 * hidden), small(hidden, 3 * hidden), small(hidden, n) * 0, np.log(share).astype(np.float32)]
        self.class_of = np.arange(n) if class_of is None else class_of
        bounds = np.searchsorted(self.class_of, np.arange(n + 1)).tolist()
        self.first, self.size = np.array(bounds[:-1]), np.diff(bounds)
        self.blocks = [(k, a, b) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b - a > 1]
        if self.blocks:
            self.weights += [small(len(self.class_of), hidden) * 0, np.log(part).astype(np.float32)]
        self.moments = [np.zeros_like(w) for w in self.weights * 2]
        self.updates = 0
        self.held: dict[str, np.ndarray] = {}

    def _space(self, name: str, *shape: int) -> np.ndarray:
        """An array that keeps its memory from call to call; getting new memory costs as much as the arithmetic."""
        size = math.prod(shape)
        if name not in self.held or self.held[name].size < size:
            self.held[name] = np.empty(size, np.float32)
        return self.held[name][:size].reshape(shape)

    def _by_gate(self, weights: np.ndarray) -> np.ndarray:
        """Weights as gates by inputs by units, so that each gate's numbers lie together."""
        return np.ascontiguousarray(weights.reshape(len(weights), 3, self.hidden).swapaxes(0, 1))

    def _forward(self, before: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> list[np.ndarray]:
        """States before and after every step, gates, and what the reset gate scales; steps by lanes by units.

        The arrays hold until the next call.
        """
        # The logistic function is a hyperbolic tangent of half the input, so the inputs of its two gates are halved here.
        half = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        h, across = self.hidden, self._by_gate(self.weights[1]) * half
        given = self._space("given", 3, *before.shape, h)
        for k, weights in enumerate((self._by_gate(self.weights[0]) * half).astype(np.float32)):
            np.take(weights, before, axis=0, out=given[k], mode="clip")
        old, new, mixed = (self._space(name, *before.shape, h) for name in ("old", "new", "mixed"))
        gates = self._space("gates", len(before), 3, before.shape[1], h)
        for t in range(len(before)):
            old[t] = state
            old[t, fresh[t]] = 0
            carried = old[t] @ across
            carried[:2] += given[:2, t]
            np.tanh(carried[:2], out=gates[t, :2])
            gates[t, :2] *= np.float32(0.5)
            gates[t, :2] += np.float32(0.5)
            mixed[t] = carried[2]
            gates[t, 2] = np.tanh(given[2, t] + gates[t, 1] * mixed[t])
            new[t] = state = gates[t, 2] + gates[t, 0] * (old[t] - gates[t, 2])
        return [old, new, gates, mixed]

    def _output(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of all classes and their totals; the arrays hold until the next call."""
        state, (weights, bias) = state.reshape(-1, self.hidden), self.weights[2:4]
        return _odds(state, weights, bias, _steep(weights, bias, 0), self._space("output", len(state), len(bias)))

    def _by_class(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """The places whose class has several members, class by class, which member is at each,
        and for every class that occurs its part of the places and its members.
        """
        classes = self.class_of[token].astype(np.uint16)
        places = np.flatnonzero(self.size[classes] > 1)
        places = places[np.argsort(classes[places], kind="stable")]
        own = classes[places]
        ends = np.searchsorted(own, np.arange(len(self.size) + 1)).tolist()
        parts = [(slice(ends[k], ends[k + 1]), slice(a, b)) for k, a, b in self.blocks if ends[k] < ends[k + 1]]
        return places, token[places] - self.first[own], parts

    def _within(self, states: np.ndarray, parts: list[tuple[slice, slice]]) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Each of ``parts`` with the weights of its members and their totals, which hold until the next part."""
        weights, bias = self.weights[4:] or (np.zeros((1, 1)), np.zeros(1))
        steep = _steep(weights, bias, 1)
        for part, members in parts:
            held = self._space("within", part.stop - part.start, members.stop - members.start)
            yield part, members, *_odds(states[part], weights[members].T, bias[members], steep, held)

    def gradient(self, token: np.ndarray, before: np.ndarray, fresh: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Of the mean negative log-likelihood over a window, cut off at its start; and the last state."""
        into, across, out, bias = self.weights[:4]
        h = self.hidden
        old, new, gates, mixed = self._forward(before, fresh, state)
        back, d_out, d_bias = self._space("back", *new.shape), np.zeros_like(out), np.zeros_like(bias)
        counts = real.astype(np.float32) / np.float32(max(1, real.sum()))
        # A few steps at a time, so that the probabilities stay in the processor's cache.
        for t in range(0, len(token), AT_ONCE):
            part = slice(t, t + AT_ONCE)
            down, d_weights, d_start = _slopes(*self._output(new[part]), self.class_of[token[part].ravel()], counts[part].ravel(), new[part].reshape(-1, h), out)
            back[part] = down.reshape(-1, *state.shape)
            d_out += d_weights
            d_bias += d_start
        d_members = [np.zeros_like(w) for w in self.weights[4:]]
        places, at, parts = self._by_class(token.ravel())
        if parts:
            states, down, counts = new.reshape(-1, h)[places], self._space("down", len(places), h), counts.ravel()[places]
            for part, members, raw, sums in self._within(states, parts):
                down[part], d_weights, d_members[1][members] = _slopes(raw, sums, at[part], counts[part], states[part], self.weights[4][members].T)
                d_members[0][members] = d_weights.T
            back.reshape(-1, h)[places] += down
        z, r, n = gates[:, 0], gates[:, 1], gates[:, 2]
        # How a change of the state after a step acts on what goes into its gates; only the sum over steps is sequential.
        # The reset gate scales what the last gate takes from the state before, but not what it takes from the input.
        moved = self._space("moved", 4, *before.shape, h)
        moved[3] = (1 - z) * (1 - n * n)
        moved[0] = (old - n) * z * (1 - z)
        moved[2] = moved[3] * r
        moved[1] = moved[2] * mixed * (1 - r)
        down = np.ascontiguousarray(self._by_gate(across).swapaxes(1, 2))
        carry = np.zeros_like(state)
        for t in range(len(token))[::-1]:
            back[t] += carry
            moved[:, t] *= back[t]
            carry = back[t] * z[t]
            for from_gate in moved[:3, t] @ down:
                carry += from_gate
            carry[fresh[t]] = 0
        moved = moved.reshape(4, -1, h)
        d_across = np.concatenate([old.reshape(-1, h).T @ gate for gate in moved[:3]], axis=1)
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        same = before.ravel()[order]
        first = np.flatnonzero(np.diff(same, prepend=-1))
        d_into = np.zeros_like(into)
        d_into[same[first]] = np.concatenate([np.add.reduceat(moved[k][order], first, axis=0) for k in (0, 1, 3)], axis=1)
        return [d_into, d_across, d_out, d_bias, *d_members], new[-1]

    def _windows(self, texts: list[np.ndarray], most: int) -> Iterator[tuple]:
        """The windows of ``lanes`` with the class before each place and where texts begin."""
        last = None
        for token, text in lanes(texts, most):
            k = token.shape[1]
            last = (np.full(k, self.end), np.full(k, -2)) if last is None else (last[0][:k], last[1][:k])
            fresh = text != np.vstack([last[1], text[:-1]])
            before = np.where(fresh, self.end, np.vstack([last[0], self.class_of[token[:-1]]]))
            last = self.class_of[token[-1]], text[-1]
            yield token, before, fresh, text

    def train(self, texts: list[np.ndarray], rate: float = 0.01) -> None:
        """One pass of truncated backpropagation through time, with Adam."""
        state = np.zeros((min(LANES, len(texts)), self.hidden), np.float32)
        for token, before, fresh, text in self._windows(texts, LANES):
            slopes, state = self.gradient(token, before, fresh, text >= 0, state[:token.shape[1]])
            self.updates += 1
            step = rate * (1 - 0.999**self.updates) ** 0.5 / (1 - 0.9**self.updates)
            for w, m, v, g in zip(self.weights, self.moments, self.moments[len(self.weights):], slopes):
                change = np.subtract(g, m, out=self._space("change", *w.shape))
                change *= 0.1
                m += change
                g *= g
                g -= v
                g *= 0.001
                v += g
                np.sqrt(v, out=change)
                change += 1e-8
                np.divide(m, change, out=change)
                change *= step
                w -= change

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 likelihood of every text."""
        out = np.zeros(len(texts) + 1)
        state = np.zeros((min(SCORED_LANES, len(texts)), self.hidden), np.float32)
        for token, before, fresh, text in self._windows(texts, SCORED_LANES):
            new = self._forward(before, fresh, state[:token.shape[1]])[1]
            state = new[-1]
            chance = np.empty(token.size, np.float32)
            for t in range(0, len(token), AT_ONCE):
                own = self.class_of[token[t:t + AT_ONCE].ravel()]
                raw, sums = self._output(new[t:t + AT_ONCE])
                chance[t * token.shape[1]:][:len(own)] = raw[np.arange(len(own)), own] / sums
            places, at, parts = self._by_class(token.ravel())
            for part, _, raw, sums in self._within(new.reshape(-1, self.hidden)[places], parts):
                chance[places[part]] *= raw[np.arange(len(sums)), at[part]] / sums
            out += np.bincount(text.ravel() + 1, np.log10(np.maximum(chance, 1e-30, dtype=np.float64)), len(out))
        return out[1:]

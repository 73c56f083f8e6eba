"""A gated recurrent language model in numpy.

One layer of gated recurrent units reads token numbers, the most frequent tokens first.
The output softmax is factored: first the class of the next token, then the token within
its class.  The first tokens are classes by themselves, and classes grow with the number
of their tokens, so the more frequent a token is, the fewer others it is weighed against.
Training is truncated backpropagation through time; the state runs on from window to
window, in training and in scoring, and starts anew with every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

#: Number of the token that ends every document.
END = 0
#: Tokens that are a class by themselves, the most frequent ones.
SINGLE = 8
#: Sizes of an exponent that single precision sums up safely.
_SAFE_EXPONENT = 60.0


def _chosen_log_softmax(x: np.ndarray, chosen: np.ndarray, is_safe: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-probability of the chosen row in each column; ``x`` becomes the unscaled probabilities, with their sums.

    Choices lie along the first axis, so that sums run over whole rows at a time.  Values
    that are not ``is_safe`` to exponentiate are lowered by their largest first.
    """
    if not is_safe:
        x -= x.max(axis=0)
    found = x[chosen, np.arange(x.shape[1])]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    return found - np.log(total), x, total


def _softmax_error(x: np.ndarray, total: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    x *= 1 / (total * n)
    x[chosen, np.arange(x.shape[1])] -= 1 / n
    return x


def _is_safe(weights: np.ndarray, bias: np.ndarray) -> bool:
    """Whether no state, whose values lie between -1 and 1, gives a large exponent."""
    return float((np.abs(weights).sum(axis=1) + np.abs(bias)).max(initial=0)) < _SAFE_EXPONENT


def _class_starts(vocabulary: int) -> np.ndarray:
    """The first token of each class, and the end of the last one."""
    starts = list(range(min(vocabulary, SINGLE) + 1))
    while starts[-1] < vocabulary:
        starts.append(min(vocabulary, starts[-1] + math.isqrt(36 * starts[-1])))
    return np.array(starts)


def _sums_by_token(rows: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows between ``starts`` once they are in ``order``."""
    rows = rows.reshape(-1, rows.shape[-1]).take(order, axis=0)
    # Two neighbouring numbers are added at once as the parts of a complex one.
    pairs = rows.view(np.result_type(rows, np.complex64)) if rows.shape[1] % 2 == 0 else rows
    return np.add.reduceat(pairs, starts).view(rows.dtype)


class _Adam:
    """Steps against the gradient, scaled by its running mean and size.

    Input weights move only for the tokens that were read.
    """

    #: Weights that move at once, few enough for the processor's cache.
    PART = 16_384

    def __init__(self, weights: dict[str, np.ndarray]):
        # Ten times the mean and a hundred times the square, which saves scaling each gradient.
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}
        self.steps = 0

    def move(self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray], rate: float, tokens: np.ndarray) -> None:
        self.steps += 1
        read = np.flatnonzero(np.bincount(tokens.reshape(-1)))
        gradients = gradients | {"input": gradients["input"][read]}
        norm = math.sqrt(sum(float(np.vdot(g, g)) for g in gradients.values()))
        part = np.float32(1 / max(1.0, norm))
        scale = np.float32(rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
        for k, gradient in gradients.items():
            here = read if k == "input" else slice(None)
            held = [x[k][here] for x in (weights, self.mean, self.square)]
            flat = [x.reshape(-1) for x in (*held, gradient)]
            for first in range(0, gradient.size, self.PART):
                self._move_part(*(x[first : first + self.PART] for x in flat), part, scale)
            if k == "input":
                weights[k][read], self.mean[k][read], self.square[k][read] = held

    @staticmethod
    def _move_part(weights, mean, square, gradient, part, scale) -> None:
        if part < 1:
            gradient = gradient * part
        mean *= np.float32(0.9)
        mean += gradient
        square *= np.float32(0.99)
        x = gradient * gradient
        square += x
        np.sqrt(square, out=x)
        x += np.float32(1e-7)
        np.divide(mean, x, out=x)
        x *= scale
        weights -= x


class RecurrentModel:
    """Parameters, scoring and training for tokens 0 .. ``vocabulary`` - 1."""

    def __init__(self, vocabulary: int, hidden: int = 32, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.vocabulary = vocabulary
        self.starts = _class_starts(vocabulary)
        self.classes = len(self.starts) - 1
        self.class_of = np.repeat(np.arange(self.classes), np.diff(self.starts))
        grouped = max(vocabulary - SINGLE, 0)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / math.sqrt(hidden), shape).astype(np.float32)

        self.weights = {
            "input": start(vocabulary, 3 * hidden),
            "state": start(hidden, 3 * hidden),
            "class": start(self.classes, hidden) * np.float32(0.1),
            "class_bias": np.zeros(self.classes, np.float32),
            "word": start(grouped, hidden) * np.float32(0.1),
            "word_bias": np.zeros(grouped, np.float32),
        }

    def _by_gate(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights of inputs and states with each gate's numbers side by side, for :meth:`_step`."""
        parts = [self.weights[k].reshape(-1, 3, self.hidden).transpose(1, 0, 2).copy() for k in ("input", "state")]
        return parts[0], parts[1]

    def _step(self, tokens: np.ndarray, state: np.ndarray, by_gate: tuple | None = None) -> tuple[np.ndarray, ...]:
        of_input, of_state = by_gate or self._by_gate()
        read, kept = of_input.take(tokens, axis=1), np.matmul(state, of_state)
        gates = read[:2]
        gates += kept[:2]
        # The logistic function by way of the hyperbolic tangent.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        (update, reset), new = gates, read[2]
        new += reset * kept[2]
        np.tanh(new, out=new)
        after = state - new
        after *= update
        after += new
        return after, update, reset, new, kept[2]

    def _are_safe(self) -> tuple[bool, bool]:
        """Whether values for classes, and for words within them, are safe to exponentiate."""
        return tuple(_is_safe(self.weights[k], self.weights[f"{k}_bias"]) for k in ("class", "word"))

    def _log_probability(
        self, states: np.ndarray, tokens: np.ndarray, gradients: dict | None = None,
        are_safe: tuple[bool, bool] | None = None,
    ):
        """Natural log-probability of each token after each state; adds gradients of the mean if asked."""
        w = self.weights
        is_class_safe, is_word_safe = are_safe or self._are_safe()
        of_class = self.class_of[tokens]
        x = w["class"] @ states.T
        x += w["class_bias"][:, None]
        found, x, total = _chosen_log_softmax(x, of_class, is_class_safe)
        out, back = found.astype(np.float64), None
        if gradients is not None:
            error = _softmax_error(x, total, of_class, len(tokens))
            gradients["class"], gradients["class_bias"] = error @ states, error.sum(axis=1)
            gradients["word"], gradients["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
            back = error.T @ w["class"]
        # Tokens of one class lie together from here on; those that are a class by themselves are done.
        order = np.flatnonzero(tokens >= SINGLE)
        order = order[np.argsort(of_class[order].astype(np.min_scalar_type(self.classes)), kind="stable")]
        own_states, place = states.take(order, axis=0), tokens[order]
        within, own_back = np.empty(len(order), found.dtype), np.empty_like(own_states)
        ends = np.cumsum(np.bincount(of_class[order], minlength=self.classes)).tolist()
        for c in range(SINGLE, self.classes):
            a, b = ends[c - 1], ends[c]
            if a == b:
                continue
            members = slice(self.starts[c] - SINGLE, self.starts[c + 1] - SINGLE)
            own, chosen, weights = own_states[a:b], place[a:b] - self.starts[c], w["word"][members]
            x = weights @ own.T
            x += w["word_bias"][members, None]
            within[a:b], x, total = _chosen_log_softmax(x, chosen, is_word_safe)
            if gradients is not None:
                error = _softmax_error(x, total, chosen, len(tokens))
                np.matmul(error, own, out=gradients["word"][members])
                error.sum(axis=1, out=gradients["word_bias"][members])
                np.matmul(error.T, weights, out=own_back[a:b])
        out[order] += within
        if back is not None:
            back[order] += own_back
        return out, back

    def score(self, documents: list[np.ndarray], window: int = 16, together: int = 1024) -> np.ndarray:
        """Natural log-probability of each token sequence as a whole.

        Documents of similar length advance ``together``, few enough for the processor's
        cache to hold what they need.
        """
        order = np.argsort([-len(d) for d in documents], kind="stable")
        out = np.empty(len(order))
        for first in range(0, len(order), together):
            group = order[first : first + together]
            out[group] = self._score_group([documents[i] for i in group], window)
        return out

    def _score_group(self, documents: list[np.ndarray], window: int) -> np.ndarray:
        """Scores of documents given longest first, so that those that end leave the batch at its tail."""
        lengths = np.array([len(d) for d in documents], dtype=int)
        starts = np.cumsum(lengths) - lengths
        flat = np.concatenate(documents)
        total = np.zeros(len(documents))
        state, by_gate = np.zeros((int((lengths > 0).sum()), self.hidden), np.float32), self._by_gate()
        are_safe = self._are_safe()
        for first in range(0, int(lengths[0]), window):
            states, tokens, active = [], [], []
            for t in range(first, min(first + window, int(lengths[0]))):
                n = int(np.searchsorted(-lengths, -t, side="left"))
                token = flat[starts[:n] + t]
                state = state[:n]
                states.append(state)
                tokens.append(token)
                active.append(n)
                state = self._step(token, state, by_gate)[0]
            found, _ = self._log_probability(np.concatenate(states), np.concatenate(tokens), are_safe=are_safe)
            for n, part in zip(active, np.split(found, np.cumsum(active)[:-1])):
                total[:n] += part
        return total

    def train(self, documents: list[np.ndarray], steps: int, streams: int = 64, window: int = 16,
              rate: float = 4e-3, seed: int = 1) -> None:
        """Truncated backpropagation over ``streams`` running texts, with Adam steps."""
        rng = np.random.default_rng(seed)
        flat = np.concatenate([documents[i] for i in rng.permutation(len(documents))])
        at = np.arange(streams) * len(flat) // streams
        state = np.zeros((streams, self.hidden), np.float32)
        adam = _Adam(self.weights)
        for step in range(1, steps + 1):
            tokens = flat[(at[:, None] + np.arange(window)) % len(flat)]
            at = (at + window) % len(flat)
            gradients, state = self._backpropagate(tokens, state)
            adam.move(self.weights, gradients, rate * (1 - step / (steps + 1)), tokens)

    def read_through(self, blocks: Iterable[np.ndarray], streams: int = 256, window: int = 16, rate: float = 2e-3) -> np.ndarray:
        """Learn from every token of every block once; returns how often each token came.

        A block is cut into running texts of equal length, fewer of them if it is short.
        """
        seen = np.zeros(self.vocabulary)
        adam = _Adam(self.weights)
        for block in blocks:
            seen += np.bincount(block, minlength=len(seen))
            n = min(streams, len(block) // (64 * window) + 1)
            at = np.arange(n) * len(block) // n
            state = np.zeros((n, self.hidden), np.float32)
            for first in range(0, -(-len(block) // n), window):
                tokens = block[(at[:, None] + np.arange(first, first + window)) % len(block)]
                gradients, state = self._backpropagate(tokens, state)
                adam.move(self.weights, gradients, rate, tokens)
        return seen

    def _taught_by(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """For each weight, the number of tokens that it learns from."""
        of_class = np.bincount(self.class_of, seen, self.classes)[self.class_of[SINGLE:]]
        part = {"input": seen[:, None], "word": of_class[:, None], "word_bias": of_class}
        return {k: np.broadcast_to(part.get(k, seen.sum()), w.shape) for k, w in self.weights.items()}

    def as_sum(self, seen: np.ndarray) -> np.ndarray:
        """The weights times the tokens they learnt from, as numbers that add up over copies."""
        taught = self._taught_by(seen)
        return np.concatenate([seen, *((taught[k] * w).reshape(-1) for k, w in self.weights.items())])

    def take_mean(self, total: np.ndarray) -> None:
        """Set the weights to their mean over the copies whose ``as_sum`` add up to ``total``.

        A copy counts for a weight by the tokens that taught it, so a word that few
        copies met keeps what they learnt.  Weights that no token taught stay.
        """
        seen, rest = np.split(total, [self.vocabulary])
        for k, taught in self._taught_by(seen).items():
            part, rest = np.split(rest, [taught.size])
            mean = part.reshape(taught.shape) / np.maximum(taught, 1)
            self.weights[k] = np.where(taught > 0, mean, self.weights[k]).astype(np.float32)

    def _backpropagate(self, tokens: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        k, (n, window), by_gate = self.hidden, tokens.shape, self._by_gate()
        before, seen = np.empty((window, n, k), state.dtype), []
        read, ends = tokens.T.reshape(-1), (tokens == END).T
        for t in range(window):
            before[t] = state
            state, *parts = self._step(tokens[:, t], state, by_gate)
            seen.append(parts)
            state[ends[t]] = 0
        gradients: dict[str, np.ndarray] = {}
        _, back = self._log_probability(before.reshape(-1, k), read, gradients)
        back = back.reshape(window, n, k)
        # What reaches each gate's input from the state, and the new value's from the token.
        through, of_new = np.empty((3, window, n, k), state.dtype), np.empty((window, n, k), state.dtype)
        later, to_state = np.zeros_like(state), by_gate[1].transpose(0, 2, 1)
        for t in range(window - 1, -1, -1):
            update, reset, new, kept = seen[t]
            later[ends[t]] = 0
            passed = later * update
            later -= passed
            # The share of the new value, ``later * (1 - update)``, is left in ``later``.
            by_update = before[t] - new
            by_update *= update
            np.multiply(later, by_update, out=through[0, t])
            new *= new
            np.subtract(1, new, out=new)
            np.multiply(later, new, out=of_new[t])
            np.multiply(of_new[t], reset, out=through[2, t])
            np.subtract(1, reset, out=reset)
            reset *= kept
            np.multiply(through[2, t], reset, out=through[1, t])
            later = np.matmul(through[:, t], to_state).sum(axis=0)
            later += passed
            later += back[t]
        gradients["state"] = np.concatenate(np.matmul(before.transpose(0, 2, 1), through).sum(axis=1), axis=1)
        order = np.argsort(read.astype(np.min_scalar_type(self.vocabulary)), kind="stable")
        ordered = read[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        gradients["input"] = np.zeros_like(self.weights["input"])
        sums = [_sums_by_token(part, order, starts) for part in (through[0], through[1], of_new)]
        gradients["input"][ordered[starts]] = np.concatenate(sums, axis=1)
        return gradients, state

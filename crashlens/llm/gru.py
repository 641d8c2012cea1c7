"""A small gated recurrent language model in numpy.

The output is factored: a softmax over classes of like frequency, then one over
the words and groups of the class.
Training runs backwards through windows of a few steps (truncated
backpropagation); the hidden state is carried from window to window and starts
anew with each document, in training as in scoring.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

HIDDEN, WINDOW = 32, 16
#: Parts of a stream that training reads side by side.
LANES = 512
#: Words or groups in one output class.
CLASS_WORDS = 40
#: Symbol 0 ends a document and begins the next.
END = 0


@dataclass
class Layout:
    """Symbols: 0 the end mark, then ``words`` frequent words, then ``groups`` groups of rare words."""

    words: int
    groups: int

    @property
    def words_and_groups(self) -> int:
        return self.words + self.groups

    @property
    def symbols(self) -> int:
        return 1 + self.words_and_groups

    @property
    def classes(self) -> int:
        return 1 + -(-self.words_and_groups // CLASS_WORDS)

    def class_of(self) -> np.ndarray:
        """The output class of each symbol; the end mark stands alone."""
        return np.append(0, 1 + np.arange(self.words_and_groups) // CLASS_WORDS).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedModel:
    """Parameters in one flat vector, so that models can be averaged."""

    def __init__(self, layout: Layout, flat: np.ndarray):
        self.layout, self.flat, self.class_of = layout, flat, layout.class_of()
        self.parts, at = {}, 0
        for name, shape in self.shapes(layout).items():
            size = int(np.prod(shape))
            self.parts[name] = flat[at : at + size].reshape(shape)
            at += size

    @staticmethod
    def shapes(layout: Layout) -> dict[str, tuple[int, ...]]:
        return {"input": (layout.symbols, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
                "class": (HIDDEN, layout.classes), "class_bias": (layout.classes,),
                "word": (HIDDEN, layout.words_and_groups), "word_bias": (layout.words_and_groups,)}

    @classmethod
    def start(cls, layout: Layout, frequency: np.ndarray) -> GatedModel:
        """An untrained model that predicts each symbol by its frequency."""
        random = np.random.default_rng(7)
        size = sum(int(np.prod(shape)) for shape in cls.shapes(layout).values())
        model = cls(layout, np.zeros(size, dtype=np.float32))
        for name in ("input", "state"):
            model.parts[name][:] = random.normal(0, 0.15, model.parts[name].shape)
        classes = np.bincount(model.class_of, weights=frequency, minlength=layout.classes)
        model.parts["class_bias"][:] = np.log(classes + 1e-9)
        model.parts["word_bias"][:] = np.log(frequency[1:] + 1e-9)
        return model

    def step(self, symbols: np.ndarray, state: np.ndarray):
        """The next state, and what the backward step needs."""
        state = state * (symbols != END)[:, None]
        given, held = self.parts["input"][symbols], state @ self.parts["state"]
        gates = sigmoid(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
        return new + keep * (state - new), (symbols, state, held[:, 2 * HIDDEN :], keep, reset, new)

    def _choose(self, states: np.ndarray, kind: str, columns: slice, chosen: np.ndarray, gradient: GatedModel | None):
        """A softmax over some columns: log probability of the chosen one, and the slope at the states."""
        weights, places = self.parts[kind][:, columns], np.arange(states.shape[1])
        scores = weights.T @ states
        scores += self.parts[kind + "_bias"][columns, None]
        scores -= scores.max(axis=0)
        out = scores[chosen, places]
        np.exp(scores, out=scores)
        total = scores.sum(axis=0)
        out -= np.log(total)
        if gradient is None:
            return out, None
        scores /= total
        scores[chosen, places] -= 1
        gradient.parts[kind][:, columns] += states @ scores.T
        gradient.parts[kind + "_bias"][columns] += scores.sum(axis=1)
        return out, weights @ scores

    def log_prob(self, states: np.ndarray, targets: np.ndarray, gradient: GatedModel | None = None):
        """Natural-log probability of each target; with ``gradient``, also the slope at the states."""
        order = np.argsort(self.class_of[targets].astype(np.uint16), kind="stable")  # short integers sort fastest
        back = np.empty(len(order), dtype=np.int64)
        back[order] = np.arange(len(order))
        # A column for each state: sums over the classes are then sums of whole rows, which numpy does faster.
        states, targets = np.ascontiguousarray(states[order].T), targets[order]
        classes = self.class_of[targets]
        out, slope = self._choose(states, "class", slice(None), classes, gradient)
        cuts = np.searchsorted(classes, np.arange(1, self.layout.classes + 1))
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            mine = slice(cuts[number], cuts[number + 1])
            words = slice(number * CLASS_WORDS, (number + 1) * CLASS_WORDS)
            inner, inner_slope = self._choose(states[:, mine], "word", words, targets[mine] - 1 - words.start, gradient)
            out[mine] += inner
            if gradient is not None:
                slope[:, mine] += inner_slope
        return out[back], None if slope is None else slope.T[back]

    def train(self, stream: np.ndarray, steps: int, lanes: int = LANES, rate: float = 0.01, begin: int = 0) -> None:
        """Adam over ``steps`` windows of a stream of documents, each ended by ``END``, from window ``begin`` on."""
        length = max(1, -(-len(stream) // lanes))
        grid = np.resize(stream, (lanes, length))
        state = np.zeros((lanes, HIDDEN), dtype=np.float32)
        before = np.full(lanes, END)
        mean, square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        for turn in range(1, steps + 1):
            at = (np.arange(WINDOW) + (begin + turn - 1) * WINDOW) % length
            targets = grid[:, at].T.astype(np.int64)
            saved, states = [], []
            for row in targets:
                state, kept = self.step(before, state)
                saved.append(kept)
                states.append(state)
                before = row
            gradient = GatedModel(self.layout, np.zeros_like(self.flat))
            _, slope = self.log_prob(np.concatenate(states), targets.ravel(), gradient)
            self._go_back(saved, slope.reshape(WINDOW, lanes, HIDDEN), gradient)
            g = gradient.flat
            g /= WINDOW * lanes
            g *= min(1.0, 1 / (float(np.linalg.norm(g)) + 1e-9))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.flat -= (rate / (1 - 0.9**turn)) * mean / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)

    def _go_back(self, saved: list[tuple], slope: np.ndarray, gradient: GatedModel) -> None:
        """Add the gradient of the recurrent weights over a window, given the slope at each step's state."""
        back, given = np.zeros_like(slope[0]), np.empty((*slope.shape[:2], 3 * HIDDEN), dtype=np.float32)
        held_slope = np.empty_like(given)
        for k in reversed(range(len(saved))):
            symbols, old, held, keep, reset, new = saved[k]
            back = back + slope[k]
            d_new = back * (1 - keep) * (1 - new * new)
            given[k, :, :HIDDEN] = back * (old - new) * keep * (1 - keep)
            given[k, :, HIDDEN : 2 * HIDDEN] = d_new * held * reset * (1 - reset)
            given[k, :, 2 * HIDDEN :] = d_new
            held_slope[k] = given[k]
            held_slope[k, :, 2 * HIDDEN :] *= reset
            back = (back * keep + held_slope[k] @ self.parts["state"].T) * (symbols != END)[:, None]
        gradient.parts["state"][:] += np.concatenate([kept[1] for kept in saved]).T @ held_slope.reshape(-1, 3 * HIDDEN)
        symbols = np.concatenate([kept[0] for kept in saved])
        order = np.argsort(symbols.astype(np.uint16), kind="stable")
        used, first = np.unique(symbols[order], return_index=True)
        gradient.parts["input"][used] += np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], first, axis=0)

    def score(self, symbols: np.ndarray, first: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Natural-log probability of each document, its end included.

        ``symbols`` holds the words of all documents, ``first`` where each
        starts (and the last one ends). Documents are read side by side in
        lanes of about equal length, each from its first word to its last.
        """
        counts = np.diff(first) + 1
        lanes = max(1, min(lanes, len(counts)))
        loads, order = [(0, lane) for lane in range(lanes)], np.argsort(-counts, kind="stable")
        lane_of, begin = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
        for doc in order.tolist():
            load, lane = heapq.heappop(loads)
            lane_of[doc], begin[doc] = lane, load
            heapq.heappush(loads, (load + int(counts[doc]), lane))
        length = np.zeros(lanes, dtype=np.int64)
        for load, lane in loads:
            length[lane] = load
        rank = np.empty(lanes, dtype=np.int64)
        rank[np.argsort(-length, kind="stable")] = np.arange(lanes)
        length = np.sort(length)[::-1]
        docs = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(docs)) - (np.cumsum(counts) - counts)[docs]
        # The lanes lie one after the other, longest first, so short ones take no room beside a long text.
        lane_start = np.cumsum(length) - length
        place = lane_start[rank[lane_of[docs]]] + begin[docs] + inner
        targets, owner = np.full(len(docs), END, dtype=np.int32), np.empty(len(docs), dtype=np.int32)
        targets[place[inner < counts[docs] - 1]] = symbols
        owner[place] = docs
        del docs, inner, place
        totals = np.zeros(len(counts))
        state, before = np.zeros((lanes, HIDDEN), dtype=np.float32), np.full(lanes, END)
        for start in range(0, int(length[0]) if len(counts) else 0, WINDOW):
            active = int(np.searchsorted(-length, -start, side="left"))
            state, before, states = state[:active], before[:active], []
            steps = start + np.arange(WINDOW)[:, None]
            real = steps < length[:active]
            at = np.where(real, lane_start[:active] + steps, 0)
            for row in np.where(real, targets[at], END):
                state, _ = self.step(before, state)
                states.append(state)
                before = row
            logs, _ = self.log_prob(np.stack(states)[real], targets[at[real]].astype(np.int64))
            totals += np.bincount(owner[at[real]], weights=logs, minlength=len(totals))
        return totals

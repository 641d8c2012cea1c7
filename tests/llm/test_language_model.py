"""The recurrent model against a plain word-by-word loop, and its memory with long texts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from crashlens.llm.gru import CLASS_WORDS, END, HIDDEN, GatedModel, Layout


def made_up_model():
    layout, random = Layout(95, 9), np.random.default_rng(8)
    model = GatedModel.start(layout, np.full(layout.symbols, 1 / layout.symbols))
    model.flat[:] = random.normal(0, 0.3, len(model.flat))
    return model, random


def plain_score(model, words):
    """Reads one word after the other, with a softmax over the classes and one over the class."""
    p, state, before, total = model.parts, np.zeros(HIDDEN), END, 0.0
    for word in [*words, END]:
        state = state * (before != END)
        given, held = p["input"][before], state @ p["state"]
        keep = 1 / (1 + np.exp(-given[:HIDDEN] - held[:HIDDEN]))
        reset = 1 / (1 + np.exp(-given[HIDDEN : 2 * HIDDEN] - held[HIDDEN : 2 * HIDDEN]))
        state = keep * state + (1 - keep) * np.tanh(given[2 * HIDDEN :] + reset * held[2 * HIDDEN :])
        classes = np.exp(state @ p["class"] + p["class_bias"])
        if word == END:
            total += np.log(classes[0] / classes.sum())
        else:
            number = (word - 1) // CLASS_WORDS
            mine = slice(number * CLASS_WORDS, (number + 1) * CLASS_WORDS)
            inner = np.exp(state @ p["word"][:, mine] + p["word_bias"][mine])
            total += np.log(classes[1 + number] / classes.sum()) + np.log(inner[word - 1 - mine.start] / inner.sum())
        before = word
    return total


def test_scores_match_a_word_by_word_loop():
    model, random = made_up_model()
    texts = [random.integers(1, model.layout.symbols, n) for n in [0, 1, 15, 16, 17, 400, 0, 33, *range(40)]]
    first = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    want = [plain_score(model, text.tolist()) for text in texts]
    for lanes in (1, 7, 512):
        assert np.allclose(model.score(np.concatenate(texts), first, lanes), want, rtol=1e-4)
    assert model.score(np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)).tolist() == []


def test_probabilities_of_all_symbols_add_up_to_one():
    model, random = made_up_model()
    state = np.repeat(random.normal(0, 1, (1, HIDDEN)), model.layout.symbols, axis=0)
    assert np.isclose(np.exp(model.log_prob(state, np.arange(model.layout.symbols))[0]).sum(), 1)


def test_slopes_match_small_steps():
    model, random = made_up_model()
    stream, steps = random.integers(0, model.layout.symbols, (16, 3)), []
    exact = GatedModel(model.layout, model.flat.astype(np.float64))

    def loss(model, gradient=None):
        state, before, states, saved = np.zeros((3, HIDDEN)), np.zeros(3, dtype=np.int64), [], []
        for row in stream:
            state, kept = model.step(before, state)
            states.append(state)
            saved.append(kept)
            before = row
        logs, slope = model.log_prob(np.concatenate(states), stream.ravel(), gradient)
        if gradient is not None:
            model._go_back(saved, slope.reshape(16, 3, HIDDEN), gradient)
        return -logs.sum()

    gradient = GatedModel(model.layout, np.zeros(len(exact.flat)))
    loss(exact, gradient)
    for place in random.choice(len(exact.flat), 150, replace=False):
        value = exact.flat[place]
        exact.flat[place] = value + 1e-4
        above = loss(exact)
        exact.flat[place] = value - 1e-4
        steps.append((above - loss(exact)) / 2e-4 - gradient.flat[place])
        exact.flat[place] = value
    assert np.abs(steps).max() < 1e-3


def test_a_long_text_among_short_ones_takes_little_memory():
    model, random = made_up_model()
    first = np.concatenate([[0], np.cumsum([200_000] + [20] * 1000)])
    words = random.integers(1, model.layout.symbols, first[-1])
    tracemalloc.start()
    model.score(words, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20

"""A bidirectional LSTM in numpy that labels the blocks of a page.

Every block is the weighted sum of its features' vectors.  One LSTM reads the
page's blocks forwards and one backwards; both states decide about a block, so
each decision rests on the whole page.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np

from csvtide.llm.html_blocks import FEATURES, SIZES, WORDS, Block, features, split_page
from csvtide.llm.practice_pages import MAIN, invent_words, practice_page

VECTOR, HIDDEN = 24, 24
PRACTICE_PAGES, EPOCHS, BATCH = 5000, 2, 16
Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _flat(found: list[tuple[list[int], list[float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of many blocks in one array, their weights, and where each block's start."""
    starts = np.cumsum([0] + [len(ids) for ids, _ in found[:-1]])
    return np.concatenate([ids for ids, _ in found]), np.concatenate([w for _, w in found]).astype("f4"), starts


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each block: its page, its place from the start, and that from the end."""
    page = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(page)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return page, place, lengths[page] - 1 - place


def _run(w: Weights, vectors: np.ndarray, lengths: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Both LSTMs' states for every block; ``keep`` takes what training needs."""
    page, ahead, back = _places(lengths)
    x = np.zeros((lengths.max(), 2, len(lengths), VECTOR), "f4")
    x[ahead, 0, page], x[back, 1, page] = vectors, vectors
    h = c = np.zeros((2, len(lengths), HIDDEN), "f4")
    states = np.empty((len(x), 2, len(lengths), HIDDEN), "f4")
    for t, now in enumerate(x):
        z = now @ w["in"] + h @ w["state"] + w["bias"]
        gates, new = _sigmoid(z[..., : 3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN :])
        old, c = c, gates[..., HIDDEN : 2 * HIDDEN] * c + gates[..., :HIDDEN] * new
        if keep is not None:
            keep.append((now, h, old, gates, new, c))
        h = states[t] = gates[..., 2 * HIDDEN :] * np.tanh(c)
    return np.concatenate([states[ahead, 0, page], states[back, 1, page]], 1)


def _gradients(w: Weights, ids: np.ndarray, weights: np.ndarray, starts: np.ndarray, lengths: np.ndarray, main: np.ndarray) -> Weights:
    """Of the mean cross entropy of all blocks."""
    steps: list = []
    states = _run(w, np.add.reduceat(w["vectors"][ids] * weights[:, None], starts), lengths, steps)
    wrong = ((_sigmoid(states @ w["out"] + w["out_bias"]) - main) / len(main)).astype("f4")
    grads = {name: np.zeros_like(value) for name, value in w.items()} | {"out": states.T @ wrong, "out_bias": wrong.sum(keepdims=True)}
    page, ahead, back = _places(lengths)
    from_out, to_states = np.zeros((len(steps), 2, len(lengths), HIDDEN), "f4"), wrong[:, None] * w["out"]
    from_out[ahead, 0, page], from_out[back, 1, page] = to_states[:, :HIDDEN], to_states[:, HIDDEN:]
    to_vectors = np.zeros((len(steps), 2, len(lengths), VECTOR), "f4")
    dh = dc = 0
    for t in range(len(steps) - 1, -1, -1):
        now, h, old, gates, new, c = steps[t]
        dh, squashed = dh + from_out[t], np.tanh(c)
        taken, kept, shown = np.split(gates, 3, -1)
        dc = dc + dh * shown * (1 - squashed**2)
        dz = np.concatenate([np.concatenate([dc * new, dc * old, dh * squashed], -1) * gates * (1 - gates), dc * taken * (1 - new**2)], -1)
        grads["in"] += now.transpose(0, 2, 1) @ dz
        grads["state"] += h.transpose(0, 2, 1) @ dz
        grads["bias"] += dz.sum(1, keepdims=True)
        to_vectors[t] = dz @ w["in"].transpose(0, 2, 1)
        dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * kept
    per_block = to_vectors[ahead, 0, page] + to_vectors[back, 1, page]
    np.add.at(grads["vectors"], ids, per_block[np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))] * weights[:, None])
    return grads


def _example(page: str, rng: random.Random) -> list[tuple[tuple[list[int], list[float]], bool]]:
    """Each block's features, and whether it is main text.

    Some blocks are shown without their words, so that a word never decides alone.
    """
    found = []
    for block in split_page(page):
        ids, weights = features(block._replace(text=block.text.lstrip(MAIN)))
        plain = sum(id < WORDS or id >= SIZES for id in ids) if rng.random() < 0.5 else len(ids)
        found.append(((ids[:plain], weights[:plain]), block.text.startswith(MAIN)))
    return found


@lru_cache(1)
def train(pages: int = PRACTICE_PAGES, seed: int = 1) -> Weights:
    """Learn from practice pages, by Adam; the same weights in every process."""
    rng, shapes = random.Random(seed), {
        "vectors": (FEATURES, VECTOR), "in": (2, VECTOR, 4 * HIDDEN), "state": (2, HIDDEN, 4 * HIDDEN), "bias": (2, 1, 4 * HIDDEN),
        "out": (2 * HIDDEN,), "out_bias": (1,)}
    start = np.random.default_rng(seed)
    w = {name: (start.standard_normal(shape) * (0 if "bias" in name else 0.2)).astype("f4") for name, shape in shapes.items()}
    w["bias"][..., HIDDEN : 2 * HIDDEN] = 1  # remember at first
    words = invent_words(rng)
    data = [_example(practice_page(rng, words), rng) for _ in range(pages)]
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(data)
        batches = [sorted(data[i : i + 32 * BATCH], key=len)[j : j + BATCH] for i in range(0, len(data), 32 * BATCH) for j in range(0, 32 * BATCH, BATCH)]
        for batch in filter(None, rng.sample(batches, len(batches))):
            found, main = zip(*[block for page in batch for block in page])
            grads, step = _gradients(w, *_flat(found), np.array([len(page) for page in batch]), np.array(main, "f4")), step + 1
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = 0.01 * max(0.01, 1 - step * BATCH / len(data) / EPOCHS) / (1 - 0.9**step)
                if name == "vectors":
                    w[name] *= 0.998  # forget chance findings about rare words
                w[name] -= rate * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return w


def main_blocks(w: Weights, pages: list[list[Block]]) -> list[list[str]]:
    """The texts of each page's main blocks, in order."""
    found: list[list[str]] = [[] for _ in pages]
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length are read together, with at most so many places for blocks.
        longest = len(pages[order[-1]])
        group, order = order[-max(1, 8192 // longest) :], order[: -max(1, 8192 // longest)]
        vectors = np.array([np.asarray(weights, "f4") @ w["vectors"][ids] for i in group for ids, weights in map(features, pages[i])])
        states = _run(w, vectors, np.array([len(pages[i]) for i in group]))
        chosen = iter((states @ w["out"] + w["out_bias"] > 0).tolist())
        for i in group:
            found[i] = [block.text for block in pages[i] if next(chosen)]
    return found

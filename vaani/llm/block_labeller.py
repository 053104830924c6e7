"""A recurrent network that tells a page's main text from everything around it.

A bidirectional LSTM reads the blocks of a page in order, each as a vector of
its tag path and one of its words, so that every block is judged with the
whole page in view.
"""

from __future__ import annotations

import re
import zlib
from typing import Sequence

import numpy as np

from vaani.llm.page_blocks import Block

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 128, 64, 16
WORD = re.compile(r"\w+")
# How much an element weighs against one nested directly in it.
DECAY = np.float32(0.7)
# Steps times pages that one pass of the network holds.
PASS_STEPS = 50_000


class Features:
    """Turns blocks into vectors: each name and word adds or takes 1 at the place its hash gives."""

    def __init__(self):
        self.places: dict[tuple[str, int], tuple[int, float]] = {}

    def _add(self, vector: np.ndarray, names: Sequence[str]) -> np.ndarray:
        places, size = self.places, len(vector)
        for name in names:
            if (name, size) not in places:
                if len(places) > 200_000:
                    places.clear()
                code = zlib.crc32(name.encode("utf-8", "replace"))
                places[name, size] = code % size, 1.0 if code >> 31 else -1.0
            place, sign = places[name, size]
            vector[place] += sign
        return vector

    def page(self, blocks: Sequence[Block]) -> np.ndarray:
        """One row per block; word vectors have length 1, so long and short blocks weigh alike."""
        paths: dict[int, np.ndarray] = {}
        rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE), dtype=np.float32)
        for row, block in zip(rows, blocks):
            chain, path = [], block.path
            while path and id(path) not in paths:
                chain.append(path)
                path = path[0]
            vector = paths[id(path)] if path else np.zeros(PATH_SIZE, dtype=np.float32)
            for path in reversed(chain):
                vector = paths[id(path)] = self._add(vector * DECAY, path[1])
            row[:PATH_SIZE] = vector
            words = WORD.findall(block.text.lower())
            traits = [f"length {len(words).bit_length()}", f"linked {round(4 * block.linked)}"]
            found = self._add(row[PATH_SIZE:], words)
            found /= max(1.0, float(np.linalg.norm(found)))
            self._add(found, traits)
        return rows


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (step, page, feature), and the same with each page's own steps reversed."""
    forward = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
    backward = np.zeros_like(forward)
    for i, page in enumerate(pages):
        forward[:len(page), i], backward[:len(page), i] = page, page[::-1]
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Lstm:
    """One direction of the network."""

    def __init__(self, inputs: int, rng: np.random.Generator):
        self.weights = [rng.normal(0, 0.1, (inputs, 4 * HIDDEN_SIZE)).astype(np.float32),
                        rng.normal(0, 0.2, (HIDDEN_SIZE, 4 * HIDDEN_SIZE)).astype(np.float32),
                        np.repeat(np.float32([0, 1, 0, 0]), HIDDEN_SIZE)]

    def run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """The state after every step, and what ``gradients`` needs of each."""
        w, u, b = self.weights
        given = x @ w + b
        h = c = np.zeros((x.shape[1], HIDDEN_SIZE), dtype=np.float32)
        states, steps = np.empty((*x.shape[:2], HIDDEN_SIZE), dtype=np.float32), []
        for t in range(len(x)):
            gates = given[t] + h @ u
            admit, keep, show = np.split(sigmoid(gates[:, :3 * HIDDEN_SIZE]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN_SIZE:])
            before, c = c, keep * c + admit * new
            steps.append((h, before, admit, keep, show, new, np.tanh(c)))
            h = states[t] = show * steps[-1][-1]
        return states, steps

    def gradients(self, x: np.ndarray, steps: list, wanted: np.ndarray) -> list[np.ndarray]:
        """How the loss changes with the weights, given how it changes with each state."""
        _, u, _ = self.weights
        at_gates = np.empty((*x.shape[:2], 4 * HIDDEN_SIZE), dtype=np.float32)
        dh = dc = np.zeros_like(wanted[0])
        for t in reversed(range(len(x))):
            h, before, admit, keep, show, new, shown = steps[t]
            dh = dh + wanted[t]
            dc = dc + dh * show * (1 - shown ** 2)
            at_gates[t] = np.concatenate([dc * new * admit * (1 - admit), dc * before * keep * (1 - keep),
                                          dh * shown * show * (1 - show), dc * admit * (1 - new ** 2)], axis=1)
            dh, dc = at_gates[t] @ u.T, dc * keep
        flat = at_gates.reshape(-1, 4 * HIDDEN_SIZE)
        earlier = np.stack([step[0] for step in steps]).reshape(-1, HIDDEN_SIZE)
        return [x.reshape(-1, x.shape[2]).T @ flat, earlier.T @ flat, flat.sum(0)]


class BlockLabeller:
    def __init__(self, seed: int = 7):
        self.rng = np.random.default_rng(seed)
        self.sides = [Lstm(PATH_SIZE + WORD_SIZE, self.rng) for _ in range(2)]
        self.output = [self.rng.normal(0, 0.2, 2 * HIDDEN_SIZE).astype(np.float32), np.zeros(1, dtype=np.float32)]

    def fit(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], passes: int = 12, batch: int = 64,
            rate: float = 0.02) -> None:
        """Learn from the feature rows of pages and a 0 or 1 for each row (Adam, logistic loss)."""
        weights = [*self.sides[0].weights, *self.sides[1].weights, *self.output]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        order = np.argsort([len(page) for page in pages], kind="stable")
        batches = [order[i:i + batch] for i in range(0, len(order), batch)]
        for step, at in enumerate((i for _ in range(passes) for i in self.rng.permutation(len(batches))), 1):
            chosen = [pages[i] for i in batches[at]]
            sizes = np.array([len(page) for page in chosen])
            inputs = padded(chosen)
            (ahead, seen_ahead), (back, seen_back) = (side.run(x) for side, x in zip(self.sides, inputs))
            error = [np.zeros(ahead.shape[:2], dtype=np.float32) for _ in range(2)]
            slope = [np.zeros_like(w) for w in self.output]
            for i, (page, size) in enumerate(zip(batches[at], sizes)):
                both = np.concatenate([ahead[:size, i], back[:size, i][::-1]], axis=1)
                off = (sigmoid(both @ self.output[0] + self.output[1]) - labels[page]) / sizes.sum()
                slope[0] += off @ both
                slope[1] += off.sum()
                error[0][:size, i], error[1][:size, i] = off, off[::-1]
            halves = np.split(self.output[0], 2)
            changes = [g for side, x, steps, off, half in zip(self.sides, inputs, (seen_ahead, seen_back), error, halves)
                       for g in side.gradients(x, steps, off[:, :, None] * half)] + slope
            for w, g, m, s in zip(weights, changes, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def main_blocks(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        found: list = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            many = max(1, PASS_STEPS // len(pages[order[-1]]))
            chosen, order = order[-many:], order[:-many]
            ahead, back = (side.run(x)[0] for side, x in zip(self.sides, padded([pages[i] for i in chosen])))
            for column, i in enumerate(chosen):
                size = len(pages[i])
                both = np.concatenate([ahead[:size, column], back[:size, column][::-1]], axis=1)
                found[i] = both @ self.output[0] + self.output[1] > 0
        return found

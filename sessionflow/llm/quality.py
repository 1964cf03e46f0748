"""Text quality by a small convolutional network over bytes, in numpy.

A text's UTF-8 bytes are laid out in blocks, and every two neighbouring blocks
form a chunk, so chunks overlap by half and cover the whole text. Each filter
looks at eight consecutive bytes; its weights are a table by place and byte
value, so applying it is a sum of looked-up rows. The strongest answer of each
filter in a chunk gives the chunk's evidence, and the mean evidence and the
worst chunk's together give the text's probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import labelled_sample

WIDTH = 8
FILTERS = 16
BLOCK = 512
# Blocks convolved at once, so that the intermediate values stay in cache.
_SLAB = 64
# Bounds of the labelled sample that the network is trained on.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 16_000_000
EPOCHS = 12
_CHUNKS_PER_TEXT = 4


@dataclass
class Network:
    """Filter tables (place, byte, filter), and what their answers weigh."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float
    combine: np.ndarray


def _blocks(text: str) -> np.ndarray:
    """Rows of ``BLOCK`` bytes, each with the start of the next one; zeros
    follow the text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-len(data) // BLOCK))
    padded = np.zeros(count * BLOCK + WIDTH, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, BLOCK + WIDTH)[::BLOCK]


def _answers(blocks: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Every filter at every place of the blocks: (block, place, filter)."""
    out = filters[0][blocks[:, :BLOCK]]
    for k in range(1, WIDTH):
        out += filters[k][blocks[:, k : BLOCK + k]]
    return out


def _strongest(blocks: np.ndarray, filters: np.ndarray) -> np.ndarray:
    parts = [_answers(blocks[i : i + _SLAB], filters).max(axis=1) for i in range(0, len(blocks), _SLAB)]
    return np.concatenate(parts)


def _evidence(texts: Sequence[str], net: Network) -> np.ndarray:
    """Mean and least evidence over each text's chunks."""
    blocks = [_blocks(t) for t in texts]
    ends = np.cumsum([len(b) for b in blocks])
    pooled = _strongest(np.concatenate(blocks), net.filters)
    out, start = np.empty((len(texts), 2)), 0
    for i, end in enumerate(ends):
        own = pooled[start:end]
        chunks = np.maximum(own[:-1], own[1:]) if len(own) > 1 else own
        logits = np.tanh((chunks @ net.weights + net.bias) / 4) * 4
        out[i] = logits.mean(), logits.min()
        start = end
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def predict(texts: Sequence[str], net: Network) -> np.ndarray:
    """Probability that each text is of good quality."""
    out, start, size = np.empty(len(texts)), 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 1 << 20 or i == len(texts) - 1:
            seen = _evidence(texts[start : i + 1], net)
            out[start : i + 1] = _sigmoid(seen @ net.combine[:2] + net.combine[2])
            start, size = i + 1, 0
    return out


class _Adam:
    def __init__(self, shape: tuple[int, ...], rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = np.zeros(shape), np.zeros(shape)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        return self.rate * mean / (np.sqrt(square) + 1e-8)


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 1) -> Network:
    """Fit the filters on chunks of the texts, then how chunks combine.

    With labels of one kind only, every text gets probability one half.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.3, FILTERS), 0.0, np.zeros(3))
    labels = np.asarray(labels, np.float64)
    if len(set(labels)) < 2:
        return net
    chunks, target = [], []
    for text, label in zip(texts, labels):
        blocks = _blocks(text)
        pairs = rng.permutation(max(1, len(blocks) - 1))[:_CHUNKS_PER_TEXT]
        chunks += [np.stack([blocks[p], blocks[min(p + 1, len(blocks) - 1)]]) for p in pairs]
        target += [label] * len(pairs)
    chunks, target = np.stack(chunks), np.array(target)
    share = target.mean()
    cost = np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
    for_filters, for_weights = _Adam(net.filters.shape, 0.02), _Adam((FILTERS + 1,), 0.02)
    places, each = np.arange(WIDTH), np.arange(FILTERS)
    for _ in range(EPOCHS):
        order = rng.permutation(len(chunks))
        for start in range(0, len(order), _SLAB):
            some = order[start : start + _SLAB]
            blocks = chunks[some].reshape(-1, BLOCK + WIDTH)
            found = _answers(blocks, net.filters).reshape(len(some), -1, FILTERS)
            best = found.argmax(axis=1)
            top = np.take_along_axis(found, best[:, None], axis=1)[:, 0]
            error = (_sigmoid(top @ net.weights + net.bias) - target[some]) * cost[some] / len(some)
            # Only the bytes under a filter's strongest answer move it.
            half, at = np.divmod(best, BLOCK)
            rows = blocks.reshape(len(some), 2, -1)[np.arange(len(some))[:, None, None], half[..., None], at[..., None] + places]
            where = (places * 256 + rows) * FILTERS + each[:, None]
            moved = np.broadcast_to((error[:, None] * net.weights)[..., None], where.shape)
            gradient = np.bincount(where.ravel(), moved.ravel(), net.filters.size).reshape(net.filters.shape)
            change = for_weights.step(np.append(top.T @ error, error.sum()))
            net.filters -= for_filters.step(gradient).astype(np.float32)
            net.weights, net.bias = net.weights - change[:-1], net.bias - change[-1]
    net.combine = _fit_combination(_evidence(texts, net), labels)
    return net


def _fit_combination(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on the texts' evidence, both labels weighing the same."""
    x = np.column_stack([seen, np.ones(len(seen))])
    cost = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    w, adam = np.array([0.5, 0.5, 0.0]), _Adam((3,), 0.05)
    for _ in range(600):
        w = w - adam.step(x.T @ ((_sigmoid(x @ w) - labels) * cost) + 1e-4 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on a bounded sample of ``labels.quality``; without documents, the
    network is left untrained."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return train(list(sample["text"]), list(sample["label"]))


def quality(text: Column, net: Network) -> Column:
    """The probability of good quality of a text column; null counts as empty."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(predict(list(column), net))

    return score(F.coalesce(text, F.lit("")))

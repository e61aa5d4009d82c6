"""A small convolutional network over bytes that tells good texts from bad ones.

Learned filters look at eight bytes at every fourth byte. Their outputs are averaged
over chunks of 256 bytes that overlap by half and cover the whole text, a layer of
features judges each chunk, and the greatest value of each feature over all chunks
goes into one probability. It is trained by gradient descent on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagstats.llm.columns import with_computed
from tagstats.llm.labelled import labelled_sample
from tagstats.llm.words import text_slices

SAMPLE_TEXTS = 1200
WIDTH, STRIDE, DEPTH = 8, 4, 4
FILTERS, FEATURES = 12, 16
HALF_CHUNK = 128
ROUNDS = 16
BATCH_TEXTS = 50
RATE = 0.01
SLICE_BYTES = 1 << 20


@dataclass
class QualityNet:
    """Byte vectors, filters, chunk features and their weights, each with its constants."""

    weights: list[np.ndarray]


@dataclass
class _Layout:
    """Texts padded with zero bytes to whole half-chunks; chunk ``i`` is half-chunks ``i``
    and ``second[i]``, and text ``t`` has the chunks from ``first[t]`` on."""

    windows: np.ndarray
    second: np.ndarray
    first: np.ndarray


def _layout(data: np.ndarray, offsets: np.ndarray) -> _Layout:
    sizes = np.diff(offsets)
    halves = sizes // HALF_CHUNK + 1  # at least one zero byte ends each text
    first = np.cumsum(halves) - halves
    padded = np.zeros(int(halves.sum()) * HALF_CHUNK + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * HALF_CHUNK - offsets[:-1], sizes)] = data
    windows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[: len(padded) - WIDTH : STRIDE]
    second = np.arange(int(halves.sum())) + 1
    last = first + halves - 1
    second[last] = np.maximum(last - 1, first)
    return _Layout(windows, second, first)


def _forward(weights: list[np.ndarray], layout: _Layout) -> tuple[np.ndarray, ...]:
    vectors, filters, shift, features, offset, last = weights
    seen = np.ascontiguousarray(vectors).view(np.complex128).ravel()[layout.windows].view(np.float32)
    on = np.maximum(seen @ filters + shift, 0)
    means = on.reshape(-1, HALF_CHUNK // STRIDE, FILTERS).mean(1)
    chunks = (means + means[layout.second]) / 2
    judged = np.tanh(chunks @ features + offset)
    most = np.maximum.reduceat(judged, layout.first)
    return 1 / (1 + np.exp(-(most @ last[:-1] + last[-1]))), seen, on, chunks, judged, most


def _gradients(weights: list[np.ndarray], layout: _Layout, labels: np.ndarray) -> list[np.ndarray]:
    vectors, filters, _, features, _, last = weights
    guess, seen, on, chunks, judged, most = _forward(weights, layout)
    wrong = ((guess - labels) / len(labels)).astype(np.float32)
    d_last = np.append(most.T @ wrong, wrong.sum())
    owner = np.repeat(np.arange(len(labels)), np.diff(np.append(layout.first, len(judged))))
    d_judged = np.where(judged == most[owner], wrong[owner, None] * last[:-1], 0) * (1 - judged**2)
    d_chunks = d_judged @ features.T / 2
    d_means = d_chunks.copy()
    np.add.at(d_means, layout.second, d_chunks)
    d_on = np.repeat(d_means / (HALF_CHUNK // STRIDE), HALF_CHUNK // STRIDE, 0) * (on > 0)
    d_seen = (d_on @ filters.T).reshape(-1, DEPTH)
    spots = layout.windows.ravel()
    d_vectors = np.stack([np.bincount(spots, d_seen[:, i], 256) for i in range(DEPTH)], 1)
    return [d_vectors, seen.T @ d_on, d_on.sum(0), chunks.T @ d_judged, d_judged.sum(0), d_last]


def train_quality_net(
    documents: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id", sample: int = SAMPLE_TEXTS
) -> QualityNet:
    """Learn from at most ``sample`` whole texts, chosen by a hash of ``key`` among those
    with a ``label``: 1 for good texts and 0 for bad ones. With no labelled text the
    net is left as it starts, and its scores mean nothing."""
    chosen = labelled_sample(documents, labels, label, sample, text, key).toArrow()
    texts, labels = chosen["text"].to_pylist(), chosen["label"].to_numpy()
    random = np.random.default_rng(7)
    shapes = [(256, DEPTH), (WIDTH * DEPTH, FILTERS), (FILTERS,), (FILTERS, FEATURES), (FEATURES,), (FEATURES + 1,)]
    scales = [1.0, (WIDTH * DEPTH) ** -0.5, 0.0, 1.0, 0.1, 0.3]
    weights = [(random.normal(size=shape) * scale).astype(np.float32) for shape, scale in zip(shapes, scales)]
    steps, sizes = [np.zeros(shape) for shape in shapes], [np.zeros(shape) for shape in shapes]
    done = 0
    for turn in range(ROUNDS if len(texts) else 0):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), BATCH_TEXTS):
            picked = order[begin : begin + BATCH_TEXTS]
            parts = [texts[i].encode() for i in picked]
            layout = _layout(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
            done += 1
            rate = RATE * (1 - turn / ROUNDS)
            for i, slope in enumerate(_gradients(weights, layout, labels[picked])):
                steps[i] = 0.9 * steps[i] + 0.1 * slope
                sizes[i] = 0.99 * sizes[i] + 0.01 * slope**2
                change = steps[i] / (1 - 0.9**done) / (np.sqrt(sizes[i] / (1 - 0.99**done)) + 1e-8)
                weights[i] = (weights[i] - rate * change).astype(np.float32)
    return QualityNet(weights)


def score_quality(documents: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """The documents with ``score``, the probability from 0 to 1 that the whole text is
    good. Null texts count as empty. A column ``score`` is replaced."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [_forward(net.weights, _layout(data, offsets))[0] for _, data, offsets in text_slices(batch.column(text), SLICE_BYTES)]
        return [pa.array(np.concatenate(parts), pa.float64())]

    return with_computed(documents, "score double", compute)

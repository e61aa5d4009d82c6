"""Toxicity by a linear classifier over character n-grams.

A feature says whether a text has a certain run of four characters. It is scaled by
its naive Bayes log-count ratio: the logarithm of how much more common it is in toxic
texts than in others. Logistic regression then learns a weight for each scaled
feature. Only n-grams whose ratio stands out from chance take part; a ratio near zero
would switch the others off in any case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.llm.columns import with_computed
from tagstats.llm.labelled import labelled_sample
from tagstats.llm.words import lower_ascii, ngram_hashes, text_slices

SAMPLE_TEXTS = 8000
CHARACTERS = 4
GRAM_BITS = 18
KEPT_GRAMS = 2000
STEPS = 150
RATE = 0.02
PENALTY = 1e-4


@dataclass
class ToxicityModel:
    """The n-grams that count, each with its weight times its log-count ratio, and a constant."""

    grams: np.ndarray
    weights: np.ndarray
    constant: float


def text_grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ascending distinct n-grams, as numbers below ``2**GRAM_BITS``) of every text.
    A-Z count as a-z, and a space is set before and after the text."""
    for first, data, offsets in text_slices(column):
        data = lower_ascii(data)
        for i in range(len(offsets) - 1):
            padded = " " + data[offsets[i] : offsets[i + 1]].tobytes().decode() + " "
            points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
            grams = np.sort((ngram_hashes(points, CHARACTERS) >> np.uint64(64 - GRAM_BITS)).astype(np.int32))
            yield first + i, grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each n-gram occurs."""
    counts = np.zeros((2, 1 << GRAM_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("label").to_numpy() > 0
        for row, grams in text_grams(batch.column("text")):
            counts[int(toxic[row]), grams] += 1
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["gram", "toxic", "other"])


def _regression(texts: np.ndarray, grams: np.ndarray, ratios: np.ndarray, labels: np.ndarray, constant: float) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression with a small penalty on the weights.
    Text ``texts[i]`` has n-gram ``grams[i]``, a feature with the value ``ratios[grams[i]]``."""
    values, size = ratios[grams], len(ratios)
    weights = np.append(np.zeros(size), constant)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        sums = np.bincount(texts, values * weights[grams], len(labels)) + weights[-1]
        wrong = (1 / (1 + np.exp(-sums)) - labels) / len(labels)
        slope = np.append(np.bincount(grams, values * wrong[texts], size) + PENALTY * weights[:-1], wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(
    documents: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id", sample: int = SAMPLE_TEXTS
) -> ToxicityModel:
    """Learn from at most ``sample`` documents whose ``label`` is 1 (toxic) or 0.

    Texts stay on the executors; the numbers of the ``KEPT_GRAMS`` best n-grams that each
    text has are gathered. If no text is labelled, or all are alike, every text gets
    the same score: the share of toxic ones, drawn towards one half.
    """
    rows = labelled_sample(documents, labels, label, sample, text, key)
    total = rows.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("other")).first()
    constant = float(np.log((total["toxic"] + 1) / (total["other"] + 1)))
    if not total["toxic"] or not total["other"]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), constant)
    toxic, other = F.sum("toxic") + 1, F.sum("other") + 1
    counted = rows.mapInArrow(_count_grams, "gram long, toxic long, other long").groupBy("gram").agg(
        (F.log(toxic / (total["toxic"] + 2)) - F.log(other / (total["other"] + 2))).alias("ratio"), F.sqrt(1 / toxic + 1 / other).alias("error")
    )
    best = counted.orderBy(F.desc(F.abs("ratio") / F.col("error")), "gram").limit(KEPT_GRAMS).toArrow().sort_by("gram")
    grams, ratios = best["gram"].to_numpy(), best["ratio"].to_numpy()

    def own_grams(batch: pa.RecordBatch) -> list[pa.Array]:
        place = np.full(1 << GRAM_BITS, -1)
        place[grams] = np.arange(len(grams))
        own = [place[found] for _, found in text_grams(batch.column("text"))]
        return [pa.array([places[places >= 0] for places in own], pa.list_(pa.int32()))]

    found = with_computed(rows, "grams array<int>", own_grams).select("label", "grams").toArrow().combine_chunks()
    own = found["grams"].combine_chunks()
    texts = pc.list_parent_indices(own).to_numpy()
    weights, constant = _regression(texts, own.flatten().to_numpy(), ratios, found["label"].to_numpy() > 0, constant)
    return ToxicityModel(grams, weights * ratios, constant)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents with ``score``, the probability from 0 to 1 that the whole text is
    toxic. Null texts count as empty. A column ``score`` is replaced."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        weights = np.zeros(1 << GRAM_BITS)
        weights[model.grams] = model.weights
        sums = np.array([weights[grams].sum() for _, grams in text_grams(batch.column(text))])
        return [pa.array(1 / (1 + np.exp(-(sums + model.constant))), pa.float64())]

    return with_computed(documents, "score double", compute)

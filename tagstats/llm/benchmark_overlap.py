"""Documents that quote benchmark items.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one window
as a whole. Texts are compared by winnowing: of the word k-grams in each window,
the one with the least hash is its fingerprint, so equal windows have equal
fingerprints and a text needs a look-up only where its fingerprint changes. Where
a document's fingerprint is also one of the benchmark, the whole windows around
it are compared.

The benchmark is a set of queries. It is read in blocks of bounded size, each of
which is broadcast and passes over all documents in the same stage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstats.llm.columns import with_computed
from tagstats.llm.words import Slice, alphanumeric, contains, ngram_hashes, word_slices

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 16 << 20
CONTAMINATED_SHARE = 0.05
ADDED = "n_words long, hit_spans array<struct<start:int,end:int>>, hit_items array<string>"


@dataclass
class Windows:
    """The item windows of one length: their fingerprints and hashes, ascending, and
    the items of window ``i``, which are ``items[bounds[i]:bounds[i + 1]]``."""

    length: int
    prints: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words, the least hash of its k-grams."""
    size = min(GRAM, length)
    least, width, wanted = ngram_hashes(words, size), 1, length - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        width += step
    return least


def _positions(part: Slice, length: int) -> np.ndarray:
    """The words from which ``length`` words of the same text follow."""
    last = np.repeat(part.bounds[1:], np.diff(part.bounds))
    return np.flatnonzero(np.arange(len(last)) + length <= last)


def item_windows(texts: pa.Array) -> list[Windows]:
    """The windows of all items, by length."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for part in word_slices(texts, alphanumeric, lower=True):
        words, sizes = part.hashes(), np.diff(part.bounds)
        for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            at = _positions(part, length)
            item = np.searchsorted(part.bounds, at, side="right") - 1
            right = np.minimum(sizes[item], WINDOW) == length
            at, item = at[right], item[right]
            found.setdefault(length, []).append((fingerprints(words, length)[at], ngram_hashes(words, length)[at], item + part.first))
    result = []
    for length, parts in sorted(found.items()):
        prints, hashes, items = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort([items, hashes])
        keys, first = np.unique(hashes[order], return_index=True)
        result.append(Windows(length, np.unique(prints), keys, np.append(first, len(order)), items[order]))
    return result


def _matches(part: Slice, words: np.ndarray, known: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Words at which an item's window starts, and the number of that window."""
    prints = fingerprints(words, known.length)
    if not len(prints):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    hit = np.repeat(contains(known.prints, prints[runs]), np.diff(np.append(runs, len(prints))))
    at = np.flatnonzero(hit)
    last = part.bounds[np.searchsorted(part.bounds, at, side="right")]
    at = at[at + known.length <= last]
    hashes = ngram_hashes(words, known.length)[at]
    right = contains(known.keys, hashes)
    return at[right], np.searchsorted(known.keys, hashes[right])


def find_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``hit_spans`` (runs of words, counted from 0 and
    without their end, that lie in benchmark windows) and ``hit_items`` (the distinct
    items quoted, as text, in the order of text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case. Null and empty texts have no words and quote nothing; items without
    a word are never quoted. Columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    result = documents.withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_spans": F.lit(None).cast("array<struct<start:int,end:int>>"), "hit_items": F.lit(None).cast("array<string>")}
    )
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        known = spark.sparkContext.broadcast((own["item"].to_pylist(), item_windows(own["text"])))
        result = with_computed(result, ADDED, lambda batch, known=known: _marked(batch, text, *known.value))
    return result


def _marked(batch: pa.RecordBatch, text: str, names: list[str], windows: list[Windows]) -> list[pa.Array]:
    """The added columns, with what earlier blocks of the benchmark found joined in."""
    sizes, spans, quoted = [], [], []
    old_spans, old_items = batch.column("hit_spans"), batch.column("hit_items")
    for part in word_slices(batch.column(text), alphanumeric, lower=True):
        words = part.hashes()
        change = np.zeros(len(words) + 1, np.int32)
        rows, items = [], []
        for known in windows:
            at, key = _matches(part, words, known)
            np.add.at(change, at, 1)
            np.add.at(change, at + known.length, -1)
            many = known.bounds[key + 1] - known.bounds[key]
            places = np.repeat(known.bounds[key] - np.cumsum(many) + many, many) + np.arange(many.sum())
            rows.append(np.repeat(np.searchsorted(part.bounds, at, side="right") - 1, many))
            items.append(known.items[places])
        covered = np.cumsum(change[:-1]) > 0
        pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)], 1), axis=0) if rows else np.zeros((0, 2), int)
        cuts = np.searchsorted(pairs[:, 0], np.arange(len(part) + 1))
        sizes.append(np.diff(part.bounds))
        for i in range(len(part)):
            before = old_items[part.first + i].as_py() or []
            if cuts[i] == cuts[i + 1] and not before:
                spans.append([])
                quoted.append([])
                continue
            own = covered[part.bounds[i] : part.bounds[i + 1]].copy()
            for span in old_spans[part.first + i].as_py() or []:
                own[span["start"] : span["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            quoted.append(sorted({*before, *(names[k] for k in pairs[cuts[i] : cuts[i + 1], 1])}))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(np.concatenate(sizes), pa.int64()), pa.array(spans, kind), pa.array(quoted, pa.list_(pa.string()))]


def hit_words() -> Column:
    """The words of a document that lie in its ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated(share: float = CONTAMINATED_SHARE) -> Column:
    """Whether at least ``share`` of a document's words, and one at least, are quoted."""
    return (hit_words() > 0) & (hit_words() >= F.lit(share) * F.col("n_words"))

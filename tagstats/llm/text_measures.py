"""Counts that describe the form of a text: symbols, repeated lines, repeated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagstats.llm.columns import with_computed
from tagstats.llm.words import Slice, hash_spans, ngram_hashes, word_slices

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: np.ndarray) -> int:
    """Words in windows that occur twice or more in the text."""
    grams = ngram_hashes(words, REPEAT_WINDOW)
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(grams, again))
    change = np.zeros(len(words) + 1, np.int32)
    change[at] += 1
    change[at + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def _repeated_lines(part: Slice) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.union1d(part.offsets[:-1][np.diff(part.offsets) > 0], breaks + 1)
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends = ends - (part.data[ends - 1] == 10)
    worded = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends = starts[worded], ends[worded]
    hashes = hash_spans(part.data, starts, ends)
    cuts = np.searchsorted(starts, part.offsets)
    return np.array([b - a - len(np.unique(hashes[a:b])) if b - a > 1 else 0 for a, b in zip(cuts[:-1], cuts[1:])], np.int64)


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with these counts of each whole text:

    * ``n_words``: runs of anything but ASCII white space
    * ``word_chars``: characters in words
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in runs of five words that occur twice or more

    All are 0 for null and empty texts. Columns named like these are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for part in word_slices(batch.column(text)):
            words, bounds = part.hashes(), part.bounds
            # All characters but those of white space, by their first bytes.
            counted = np.concatenate([[0], np.cumsum(((part.data & 0xC0) != 0x80) & ~((part.data == 32) | (part.data - np.uint8(9) < 5)))])
            symbols = np.concatenate([[0], np.cumsum(SYMBOLS[part.data])])
            columns[0].append(np.diff(bounds))
            columns[1].append(np.diff(counted[part.offsets]))
            columns[2].append(np.diff(symbols[part.offsets]))
            columns[3].append(_repeated_lines(part))
            columns[4].append(np.array([_repeated_words(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64))
        return [pa.array(np.concatenate(column), pa.int64()) for column in columns]

    return with_computed(documents, MEASURES, compute)

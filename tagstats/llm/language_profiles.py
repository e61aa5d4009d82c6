"""Language identification by ranked n-gram profiles.

A profile lists the most frequent byte trigrams of a language in order. A text's
own list is compared with each profile: every trigram counts the places between
its two ranks, or ``PROFILE_SIZE`` if the profile lacks it. The language with the
least sum wins. All labelled texts are counted, as whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstats.llm.columns import with_computed
from tagstats.llm.words import lower_ascii, text_slices

PROFILE_SIZE = 400
UNDETERMINED = "und"


def trigrams(data: np.ndarray) -> np.ndarray:
    """All trigrams of a text's bytes, as numbers, that have part in a word. A-Z count
    as a-z, and other ASCII characters as spaces."""
    data = lower_ascii(data)
    letter = (data - np.uint8(97) < 26) | (data > 127)
    codes = np.full(len(data) + 3, 32, np.uint32)
    codes[1:-2] = np.where(letter, data, np.uint8(32))
    grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return grams[np.append(letter, False) | np.append(False, letter)]


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, bytes) of every text."""
    for first, data, offsets in text_slices(column):
        for i in range(len(offsets) - 1):
            yield first + i, data[offsets[i] : offsets[i + 1]]


def ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent values, most frequent first and smaller ones first among equals."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(grams)))
    return grams[first[np.argsort(-counts, kind="stable")[:size]]]


def _added(one: tuple[np.ndarray, np.ndarray] | None, two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of two counts, each as (values, how many of each)."""
    if one is None:
        return two
    values, which = np.unique(np.concatenate([one[0], two[0]]), return_inverse=True)
    return values, np.bincount(which, np.concatenate([one[1], two[1]])).astype(np.int64)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The profile of every language that has texts. Rows without text or language are left out."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
            for first, data, offsets in text_slices(batch.column("text")):
                texts: dict[str, list[np.ndarray]] = {}
                for i in range(len(offsets) - 1):
                    texts.setdefault(langs[first + i], []).append(trigrams(data[offsets[i] : offsets[i + 1]]))
                for name, parts in texts.items():
                    found[name] = _added(found.get(name), np.unique(np.concatenate(parts), return_counts=True))
            for name, (grams, counts) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # A language has at most 2**24 trigrams, so one task can rank them.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(best, key=lambda row: (row["lang"], row["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the likeness from 0 to 1 of the
    text's list to that language's profile.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    no profile is known. Of equally near languages the first by name wins.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(p, np.uint32) for p in profiles.values()])) if names else np.zeros(0, np.uint32)
    far = 2 * PROFILE_SIZE
    ranks = np.full((len(known) + 1, len(names)), far)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.uint32)), k] = np.arange(len(profiles[name]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
        for row, data in _texts(batch.column(text)):
            if not names or not has_letter(data):
                continue
            own = ranked(trigrams(data))
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at[known[at] != own] = len(known)
            theirs = ranks[at]
            away = np.where(theirs == far, PROFILE_SIZE, np.minimum(np.abs(theirs - np.arange(len(own))[:, None]), PROFILE_SIZE)).sum(0)
            best = int(np.argmin(away))
            found[row], scores[row] = names[best], 1 - away[best] / (len(own) * PROFILE_SIZE)
        return [pa.array(found, pa.string()), pa.array(scores)]

    return with_computed(documents, "lang_pred string, score double", compute)


def has_letter(data: np.ndarray) -> bool:
    return bool(np.any((data | np.uint8(32)) - np.uint8(97) < 26)) or any(char.isalpha() for char in data.tobytes().decode())

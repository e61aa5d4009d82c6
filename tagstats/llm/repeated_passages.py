"""Removal of passages that an earlier document already has.

A window is a run of ``WINDOW`` words in one document. A word is removed when it
lies in a window whose words also occur, in that order, in a document with a
smaller id. Windows are judged on the input, not on what is left of it.

Hashing every window would send one hash per word of the corpus. Instead,
anchors of ``ANCHOR`` words are hashed only at positions that, modulo
``PERIOD``, belong to a difference cover: for any two positions there is a step
of less than ``PERIOD`` that moves both onto the cover. So two equal windows
always have an anchor in common at the same place inside them, and only windows
that hold an anchor known from elsewhere are hashed as a whole and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstats.llm import blocks
from tagstats.llm.words import HashIndex, Slice, distinct, ngram_hashes, repeated, word_slices

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
ANCHOR_BITS = 48


def _ends(part: Slice, n: int) -> np.ndarray:
    """For every word: whether ``n`` words from it on belong to its document."""
    last = np.repeat(part.bounds[1:], np.diff(part.bounds))
    return np.arange(len(last)) + n <= last


def _grams(part: Slice, words: np.ndarray, n: int) -> np.ndarray:
    """The hash of ``n`` words from each word on; meaningless where :func:`_ends` is false."""
    grams = np.zeros(len(words), np.uint64)
    short = ngram_hashes(words, n)
    grams[: len(short)] = short
    return grams


def _anchors(part: Slice, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover that have room for an anchor, and the anchors' hashes."""
    place = np.arange(len(words)) - np.repeat(part.bounds[:-1], np.diff(part.bounds))
    cover = np.resize(np.isin(np.arange(PERIOD), COVER), place.max(initial=0) + 1)
    at = np.flatnonzero(cover[place] & _ends(part, ANCHOR))
    return at, _grams(part, words, ANCHOR)[at] >> np.uint64(64 - ANCHOR_BITS)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``text`` reduced to what no earlier document has, and
    ``n_words`` and ``n_removed``, the words before and the words removed.

    Words are runs of anything but ASCII white space. White space after a kept
    word stays. ``doc_id`` must be numeric; rows of equal ids do not count as
    earlier than each other, and null ids are later than all others. Null texts
    stay null and have no words. Columns named like the new ones are replaced.
    """
    rows = documents.drop("n_words", "n_removed")
    columns = rows.columns
    total = blocks.text_bytes(rows, text)
    buckets = blocks.group_count(rows.sparkSession, total, blocks.BUCKET_BYTES)
    dealt = blocks.ordered_blocks(rows, doc_id, blocks.group_count(rows.sparkSession, total))

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = [_anchors(part, part.hashes())[1] for part in word_slices(table[text])]
        return blocks.parcels(table["__block"][0].as_py(), distinct(_joined(keys)), buckets, ANCHOR_BITS)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.parcels(0, np.zeros(0, np.uint64), buckets, 64)
        parts = []
        for part in word_slices(table[text]):
            words = part.hashes()
            parts.append((part, words, *_anchors(part, words)))
        own = repeated(_joined([anchors for *_, anchors in parts]))
        known, keys = HashIndex(distinct(np.concatenate([blocks.received(answers), own]))), []
        for part, words, at, anchors in parts:
            hit = np.zeros(len(words) + PERIOD, bool)
            hit[at[known.has(anchors)]] = True
            near = np.logical_or.reduce([hit[i : i + len(words)] for i in range(PERIOD)])
            keys.append(_grams(part, words, WINDOW)[near & _ends(part, WINDOW)])
        return blocks.parcels(table["__block"][0].as_py(), distinct(_joined(keys)), buckets, 64)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            none = pa.array([], pa.int64())
            return table.select(columns).append_column("n_words", none).append_column("n_removed", none)
        parts = []
        for part in word_slices(table[text]):
            at = np.flatnonzero(_ends(part, WINDOW))
            parts.append((part, at, _grams(part, part.hashes(), WINDOW)[at]))
        earlier = HashIndex(blocks.received(answers))
        local = repeated(_joined([grams for *_, grams in parts]))
        several = HashIndex(local)
        ids = table[doc_id].to_numpy(zero_copy_only=False) if not table[doc_id].null_count else np.array(
            [np.inf if x is None else x for x in table[doc_id].to_pylist()], dtype=object
        )
        rank = np.unique(ids, return_inverse=True)[1]
        first = np.full(len(local), len(rank))
        found = []
        for part, at, grams in parts:
            inside = np.flatnonzero(several.has(grams))
            owner = rank[part.first + np.searchsorted(part.bounds, at[inside], side="right") - 1]
            key = several.places(grams[inside])
            np.minimum.at(first, key, owner)
            found.append((part, at, earlier.has(grams), inside, key, owner))
        texts, n_words, n_removed = [], [], []
        for part, at, known, inside, key, owner in found:
            known[inside] |= first[key] < owner
            change = np.zeros(len(part.starts) + 1 + WINDOW, np.int32)
            change[at[known]] += 1
            change[at[known] + WINDOW] -= 1
            covered = np.cumsum(change)[: len(part.starts)] > 0
            before = np.concatenate([[0], np.cumsum(covered)])
            n_words.append(np.diff(part.bounds))
            n_removed.append(np.diff(before[part.bounds]))
            texts.append(_without(part, covered))
        out = {name: table[name] for name in columns}
        kind = table.schema.field(text).type
        out[text] = pc.if_else(table[text].is_null(), pa.scalar(None, kind), pa.chunked_array(texts).cast(kind))
        out["n_words"], out["n_removed"] = np.concatenate(n_words), np.concatenate(n_removed)
        return pa.table(out)

    schema = StructType.fromJson(rows.schema.jsonValue()).add("n_words", "long").add("n_removed", "long")
    by_block = dealt.groupBy("__block")
    anchors = blocks.keys_in_several_blocks(by_block.applyInArrow(send_anchors, blocks.PARCEL))
    windows = by_block.cogroup(anchors.groupBy("__block")).applyInArrow(send_windows, blocks.PARCEL)
    return by_block.cogroup(blocks.keys_in_earlier_blocks(windows).groupBy("__block")).applyInArrow(cut, schema)


def _without(part: Slice, covered: np.ndarray) -> pa.Array:
    """The texts without the covered words and the white space after them."""
    stops = np.minimum(
        np.append(part.starts[1:], len(part.data)), np.repeat(part.offsets[1:], np.diff(part.bounds))
    )
    change = np.zeros(len(part.data) + 1, np.int8)
    change[part.starts[covered]] += 1
    change[stops[covered]] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    removed = np.concatenate([[0], np.cumsum((stops - part.starts) * covered)])
    places = part.offsets - removed[part.bounds]
    data = part.data[kept]
    return pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])


def kept_words_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text's words joined by one space; of nothing for a null text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(spaced), 256)

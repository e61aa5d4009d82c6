"""A bigram language model whose counts live in a log-frequency Bloom filter.

Each bigram of the training texts is entered once for every power of two that its
count reaches. Asking for level 1, 2, 3 and so on until one is missing gives the
count, rounded down to a power of two. The filter has one segment for each bucket
of bigrams, with ``BITS_PER_ENTRY`` for each entry, so it is built where they are
counted, and wrong hits are as rare in a large corpus as in a small one.

Word counts are exact. Neither they nor the filter are ever gathered: each block of
documents asks the buckets for the counts of its own words and bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstats.llm.blocks import BUCKET_BYTES, group_count, text_bytes
from tagstats.llm.words import HashIndex, by_place, distinct, from_places, mixed, ngram_hashes, pack_sorted, unpack_sorted, word_slices
from tagstats.sources.scratch import scratch_path

END = mixed(np.array([0x656E64], np.uint64))[0]
BIGRAM_BITS = 48
BITS_PER_ENTRY = 12
HASHES = 4
SMOOTHING = 0.1
CONTEXT_WEIGHT = 20.0
COUNT_SLICE = 8 << 20
PARCEL = "bucket int, pairs boolean, keys binary, counts binary"
BUCKET = "bucket int, segment binary, keys binary, counts binary, tokens long"


@dataclass
class BigramModel:
    """``counts`` has a row for each bucket, with its exact word counts and its segment
    of the filter."""

    buckets: int
    counts: DataFrame
    tokens: int
    distinct: int


def _tokens(part) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes with an end after each text, and the hashes of each with the one before."""
    tokens = np.insert(part.hashes(), part.bounds[1:], END)
    return tokens, ngram_hashes(np.concatenate([[END], tokens]), 2)


def _edges(buckets: int, bits: int) -> np.ndarray:
    return np.array([(i << bits) // buckets for i in range(1, buckets)], np.uint64)


def _bits(entries: np.ndarray) -> np.ndarray:
    """For each entry, the few bits that stand for it in one word of the filter."""
    bits = np.zeros(len(entries), np.uint64)
    for i in range(HASHES):
        bits |= np.uint64(1) << (entries >> np.uint64(6 * i) & np.uint64(63))
    return bits


def _words(entries: np.ndarray, size: int) -> np.ndarray:
    """For each entry, the word of the filter that holds its bits: a remainder, which numpy
    finds sooner by way of the quotient."""
    high = entries >> np.uint64(24)
    return high - high // np.uint64(size) * np.uint64(size)


def _entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys + np.uint64(level << BIGRAM_BITS))


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text"), lower=True, size=COUNT_SLICE):
            tokens, bigrams = _tokens(part)
            for pairs, values, bits in ((False, tokens, 64), (True, bigrams >> np.uint64(64 - BIGRAM_BITS), BIGRAM_BITS)):
                keys, counts = np.unique(values, return_counts=True)
                cuts = [0, *np.searchsorted(keys, _edges(buckets, bits)).tolist(), len(keys)]
                rows = [(i, pairs, pack_sorted(keys[a:b]), pack_counts(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["bucket", "pairs", "keys", "counts"])


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts by byte position, which compresses well."""
    return by_place(counts.astype(np.int64))


def unpack_counts(packed: bytes) -> np.ndarray:
    return from_places(packed).view(np.int64)


def _summed(table: pa.Table, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys and their total counts."""
    own = table.filter(pa.compute.equal(table["pairs"], pairs))
    if not len(own):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts = [unpack_sorted(x.as_py()) for x in own["keys"]]
    keys = distinct(np.concatenate(parts))
    index, totals = HashIndex(keys), np.zeros(len(keys), np.int64)
    for part, counts in zip(parts, own["counts"]):
        totals[index.places(part)] += unpack_counts(counts.as_py())  # a part has no key twice
    return keys, totals


def _build(table: pa.Table) -> pa.Table:
    """A bucket's word counts and segment of the filter."""
    keys, counts = _summed(table, False)
    pairs, seen = _summed(table, True)
    levels = np.frexp(seen.astype(float))[1]
    size = int(levels.sum()) * BITS_PER_ENTRY // 64 + 1
    segment = np.zeros(size, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entries = _entries(pairs[levels >= level], level)
        np.bitwise_or.at(segment, _words(entries, size), _bits(entries))
    row = [table["bucket"][0].as_py()], [segment.tobytes()], [pack_sorted(keys)], [pack_counts(counts)], [int(counts.sum())]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    return pa.table([pa.array(x, kind) for x, kind in zip(row, kinds)], ["bucket", "segment", "keys", "counts", "tokens"])


def fit_bigram_model(training: DataFrame, text: str = "text") -> BigramModel:
    """Counts the words and bigrams of every training text. Null texts count as empty."""
    spark = training.sparkSession
    texts = training.select(F.col(text).alias("text"))
    buckets = group_count(spark, text_bytes(texts, "text"), BUCKET_BYTES)
    path = scratch_path(spark, "bigrams")
    counted = texts.mapInArrow(lambda batches: _count(batches, buckets), PARCEL)
    counted.groupBy("bucket").applyInArrow(_build, BUCKET).write.parquet(path)
    model = spark.read.schema(BUCKET).parquet(path)
    tokens, distinct = model.agg(F.sum("tokens"), F.sum(F.octet_length("keys") / 8)).first()
    return BigramModel(buckets, model.drop("tokens"), int(tokens or 0), int(distinct or 0))


def bigram_levels(segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many powers of two, from 1 on, the count of each bigram reaches; 0 for those not in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    live, level = np.arange(len(keys)), 1
    while len(live):
        entries = _entries(keys, level)
        bits = _bits(entries)
        hits = np.flatnonzero(segment[_words(entries, len(segment))] & bits == bits)
        live, keys = live[hits], keys[hits]
        levels[live] = level
        level += 1
    return levels


def score_texts(documents: DataFrame, model: BigramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by word counts alone) and ``score`` (log10
    probability by the bigram model).

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one
    end for each text; null texts count as empty. A word's probability after another is
    its share of what followed there, drawn towards its share of all words with the
    weight of ``CONTEXT_WEIGHT`` occurrences. ``key`` deals the rows into blocks and may
    hold nulls or repeats. Columns named like the new ones are replaced.
    """
    added = "n_tokens long, n_known long, base_score double, score double"
    fields = StructType.fromDDL(added)
    rows = documents.drop(*fields.names)
    columns, buckets = rows.columns, model.buckets
    count = group_count(rows.sparkSession, text_bytes(rows, text))
    total, unseen = model.tokens, SMOOTHING * (model.distinct + 1)
    dealt = rows.select(F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("__block"), *columns).groupBy("__block")

    def read(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The tokens and bigrams of a block in slices, each with the places where its texts begin."""
        parts = []
        for part in word_slices(table[text], lower=True):
            tokens, bigrams = _tokens(part)
            parts.append((tokens, bigrams >> np.uint64(64 - BIGRAM_BITS), part.bounds[:-1] + np.arange(len(part))))
        return parts

    def own_keys(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words and bigrams of a block, ascending."""
        words, pairs = [distinct(tokens) for tokens, _, _ in parts], [bigrams for _, bigrams, _ in parts]
        return distinct(np.concatenate([[END], *words])), distinct(np.concatenate(pairs))

    def ask(table: pa.Table) -> pa.Table:
        (words, pairs), block = own_keys(read(table)), table["__block"][0].as_py()
        parts = zip(np.split(words, np.searchsorted(words, _edges(buckets, 64))), np.split(pairs, np.searchsorted(pairs, _edges(buckets, BIGRAM_BITS))))
        asked = [(block, i, pack_sorted(own), pack_sorted(both)) for i, (own, both) in enumerate(parts) if len(own) or len(both)]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*asked), kinds)], ["__block", "bucket", "keys", "pairs"])

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        keys, counts, segment = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.uint64)
        if len(counted):
            segment = np.frombuffer(counted["segment"][0].as_py(), np.uint64)
            if counted["keys"][0].as_py():
                keys, counts = unpack_sorted(counted["keys"][0].as_py()), unpack_counts(counted["counts"][0].as_py())
        known, answers, levels = HashIndex(keys), [], []
        for packed, pairs in zip(asked["keys"], asked["pairs"]):
            wanted = unpack_sorted(packed.as_py())
            at = known.places(wanted)
            answers.append(pack_counts(np.where(keys[at] == wanted, counts[at], 0)))
            levels.append(bigram_levels(segment, unpack_sorted(pairs.as_py())).tobytes())
        return pa.table([asked["__block"], asked["bucket"], pa.array(answers, pa.binary()), pa.array(levels, pa.binary())], ["__block", "bucket", "counts", "levels"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = [[np.zeros(0)] for _ in fields.names]
        if len(table):
            parts = read(table)
            words, pairs = own_keys(parts)
            answers = answers.sort_by("bucket")
            counts = np.concatenate([unpack_counts(x.as_py()) for x in answers["counts"]])
            levels = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in answers["levels"]])
            reached = np.where(levels > 0, 2.0 ** (levels - 1.0), 0)
            words, pairs = HashIndex(words), HashIndex(pairs)
            at_start = counts[words.places(np.array([END]))]
            for tokens, bigrams, first in parts:
                seen = counts[words.places(tokens)]
                before = np.concatenate([at_start, seen[:-1]])
                alone = (seen + SMOOTHING) / (total + unseen)
                together = reached[pairs.places(bigrams)]
                after = (np.minimum(together, before) + CONTEXT_WEIGHT * alone) / (before + CONTEXT_WEIGHT)
                sizes = np.diff(first, append=len(tokens))
                for column, values in zip(out, (sizes, np.add.reduceat(seen > 0, first, dtype=np.int64), np.add.reduceat(np.log10(alone), first), np.add.reduceat(np.log10(after), first))):
                    column.append(values)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([*(table[name] for name in columns), *(pa.array(np.concatenate(x)).cast(kind) for x, kind in zip(out, kinds))], [*columns, *fields.names])

    asked = dealt.applyInArrow(ask, "__block int, bucket int, keys binary, pairs binary").groupBy("bucket")
    answers = asked.cogroup(model.counts.groupBy("bucket")).applyInArrow(answer, "__block int, bucket int, counts binary, levels binary")
    return dealt.cogroup(answers.groupBy("__block")).applyInArrow(score, StructType([*rows.schema.fields, *fields.fields]))

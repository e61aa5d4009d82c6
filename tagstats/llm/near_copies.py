"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

Two documents link when the sets of their distinct five-word shingles have a
similarity of at least 0.8, which bounds the number of shingles that only one of
them has. Candidates come from parity sketches: within a size band, shingles are
dealt over cells, and each cell holds the XOR of their hashes. Every shingle that
only one document has changes one cell at most, so among more cells than such
shingles, one at least is equal in both. Documents are joined on equal cells, the
fullest first, as those are the rarest. A second sketch of single bits, at least one
for each shingle, has a Hamming distance that is also no more than the number of
differing shingles. It drops most wrong candidates before the sets are compared.

Of documents with equal sets only the first is compared with others. A group of
documents with an equal cell is not turned into all its pairs. First one document of
it, the hub, is compared with the others. It is the one with the most shared cells,
so the many groups of a text's copies have the same hub, and are one group from then
on. Then only documents outside a group's largest component are compared with the
rest, by sketch, and likely pairs verified. The rest of a large group is dealt over
several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.llm.blocks import group_count, text_bytes
from tagstats.llm.columns import in_parts, with_computed
from tagstats.llm.words import contains, distinct, mixed, ngram_hashes, pack_sorted, unpack_sorted, word_slices
from tagstats.operators.graph import connected_components
from tagstats.sources.scratch import scratch_path

SHINGLE = 5
BAND = 1.5
SPARE_CELLS = 1.3
CELL_ROWS = 1024
COMPARED_WORDS = 1 << 20
KEY_BITS = 48
SENT_BYTES = 16 << 20  # of text whose keys are sent together
BUCKET_BYTES = 12 << 20  # of text for each bucket; its keys take several times that while they are sorted
MARKS = 1 << 26  # at most, for the documents whose sets are compared
MARKS_A_ROW = 1 << 15  # the size of Spark's bitmaps
PARCEL = "bucket int, known boolean, keys binary, docs binary"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ascending distinct shingle hashes) of every text. A text of fewer than
    five words has one shingle, all of it; one without words has none."""
    for part in word_slices(texts, lower=True):
        words = part.hashes()
        for i in range(len(part)):
            own = words[part.bounds[i] : part.bounds[i + 1]]
            grams = np.sort(ngram_hashes(own, min(SHINGLE, len(own)))) if len(own) else own
            yield part.first + i, grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def _band(size: int) -> tuple[int, int]:
    """The size band of a set, and the largest size in it."""
    band = int(np.log(size) / np.log(BAND) + 1e-9)
    return band, int(np.ceil(BAND ** (band + 1) - 1e-6)) - 1


def cell_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which two sets share one at least if their similarity is 0.8 or more.

    A pair is looked for in the band of its larger set, so a set takes part in its
    own band and in that of the largest partner it can have. Sets of sizes a and b
    differ in (a + b) / 9 shingles at most.
    """
    size = len(shingles)
    partner = size * 5 // 4
    keys = []
    for band, largest in {_band(size), _band(partner)}:
        differ = (size + min(largest, partner)) // 9
        cells = int(SPARE_CELLS * 2 * largest / 9) + 4
        cell = (shingles >> np.uint64(20)) % np.uint64(cells)
        order = np.argsort(cell.astype(np.uint16) if cells < 1 << 16 else cell, kind="stable")
        cell = cell[order]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        parity = np.bitwise_xor.reduceat(shingles[order], first)
        fill = np.minimum(np.diff(np.append(first, size)), 255).astype(np.uint64)
        name = mixed(parity ^ mixed(cell[first] + np.uint64(band << 32)))
        ranked = (np.uint64(255) - fill) << np.uint64(56) | name >> np.uint64(8)
        keys.append(np.sort(ranked)[: differ + 1])
        if len(first) <= differ:  # too few cells hold anything: empty ones may be all that is equal
            empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), cell[first])
            keys.append(mixed(empty + np.uint64((band << 32) + (1 << 48))))
    return mixed(np.concatenate(keys)) >> np.uint64(64 - KEY_BITS)


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _sign(shingles: np.ndarray) -> bytes:
    """The same for equal sets, and different for others."""
    return np.array([len(shingles), np.bitwise_xor.reduce(shingles), np.add.reduce(mixed(shingles))], np.uint64).tobytes()


def _send_keys(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys of documents, by bucket. Of documents with equal sets within a part of a batch,
    that with the least id is sent; of those that share a key within it, one goes to the
    key's bucket and all are listed as known to share it."""
    edges = np.array([(i << KEY_BITS) // buckets for i in range(1, buckets)], np.uint64)
    for batch in (part for batch in batches for part in in_parts(batch, SENT_BYTES)):
        docs = batch.column("doc").to_numpy()
        seen: dict[bytes, int] = {}
        least, keys = [], []
        for row, shingles in shingle_sets(batch.column("text")):
            if not len(shingles):
                continue
            at = seen.setdefault(_sign(shingles), len(keys))
            if at < len(keys):
                least[at] = min(least[at], docs[row])
                continue
            keys.append(cell_keys(shingles))
            least.append(docs[row])
        if not keys:
            continue
        owners = np.repeat(np.array(least, np.int64), [len(x) for x in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        first = np.append(True, keys[1:] != keys[:-1])
        shared = ~(first & np.append(first[1:], True))
        rows = []
        for known, own_keys, own_docs in ((False, keys[first], owners[first]), (True, keys[shared], owners[shared])):
            cuts = [0, *np.searchsorted(own_keys, edges).tolist(), len(own_keys)]
            # What is known needs no common bucket, so a key shared by very many is spread by document.
            spread = int(mixed(docs[:1].astype(np.uint64))[0] % np.uint64(buckets)) if known else 0
            rows += [
                ((i + spread) % buckets, known, pack_sorted(own_keys[a:b]), _planes(own_docs[a:b]))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ]
        kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["bucket", "known", "keys", "docs"])


def _shared_keys(table: pa.Table) -> pa.Table:
    """(key, doc) of all documents that share a key."""
    keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    new_keys, new_docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for known, packed, owners in zip(*(table[name].to_pylist() for name in ("known", "keys", "docs"))):
        (keys if known else new_keys).append(unpack_sorted(packed))
        (docs if known else new_docs).append(_from_planes(owners))
    every, owners = np.concatenate(new_keys), np.concatenate(new_docs)
    order = np.argsort(every)
    every, owners = every[order], owners[order]
    if len(every):
        first = np.append(True, every[1:] != every[:-1])
        shared = ~(first & np.append(first[1:], True))
        keys.append(every[shared])
        docs.append(owners[shared])
    return pa.table([pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.concatenate(docs))], ["key", "doc"])


def bit_sketch(shingles: np.ndarray) -> bytes:
    """For each value of the last few bits of a shingle's hash, whether an odd number of
    shingles has it. There are 64 bits or more, a power of two, and no fewer than shingles."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distances(sketches: list[bytes], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hamming distances of the sketches numbered ``one[i]`` and ``two[i]``. The longer of
    two sketches is folded to the length of the other, which never adds to the distance."""
    flat = np.frombuffer(b"".join(sketches), np.uint64)
    sizes = np.array([len(sketch) // 8 for sketch in sketches])
    starts, distances = np.cumsum(sizes) - sizes, np.zeros(len(one), np.int64)
    lengths = np.stack([sizes[one], sizes[two]], 1)
    for first, second in set(map(tuple, lengths.tolist())):
        own, short = np.flatnonzero((lengths == (first, second)).all(1)), min(first, second)
        step = COMPARED_WORDS // max(first, second) + 1
        for begin in range(0, len(own), step):
            rows = own[begin : begin + step]
            folded = [
                np.bitwise_xor.reduce(flat[starts[side[rows], None] + np.arange(size)].reshape(len(rows), -1, short), axis=1)
                for side, size in ((one, first), (two, second))
            ]
            distances[rows] = np.bitwise_count(folded[0] ^ folded[1]).sum(1, dtype=np.int64)
    return distances


def _facts(batch: pa.RecordBatch) -> list[pa.Array]:
    """Number of shingles, the sketch of single bits, and what only equal sets have in common."""
    sizes, sketches, signs = np.zeros(len(batch), np.int64), [b"\0" * 8] * len(batch), [b""] * len(batch)
    for row, shingles in shingle_sets(batch.column("text")):
        if len(shingles):
            sizes[row], sketches[row], signs[row] = len(shingles), bit_sketch(shingles), _sign(shingles)
    return [pa.array(sizes), pa.array(sketches, pa.binary()), pa.array(signs, pa.binary())]


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        kept = []
        for i in range(len(batch)):
            one, two = (unpack_sorted(batch.column(name)[i].as_py()) for name in ("hub_set", "doc_set"))
            both = int(np.count_nonzero(contains(one, two)))
            kept.append(100 * both >= 80 * (len(one) + len(two) - both))
        yield batch.select(["hub", "doc"]).filter(pa.array(kept, pa.bool_()))


def _pack_set(batch: pa.RecordBatch) -> list[pa.Array]:
    return [pa.array([pack_sorted(distinct(shingles >> np.uint64(16))) for _, shingles in shingle_sets(batch.column("text"))], pa.binary())]


def _marked_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The packed sets of the ``wanted`` documents, and of a few others.

    Each wanted document sets a mark, at a place that depends on its id. All tasks get
    the marks, so no text is moved to find out whether it is wanted. There are 32 marks
    or more for each wanted document, up to a limit beyond which more others come along.
    """
    marks = min(MARKS, max(MARKS_A_ROW, 1 << (32 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc"), F.lit(marks))
    rows = wanted.select(F.floor(place / MARKS_A_ROW).cast("int").alias("row"), (place % MARKS_A_ROW).alias("at")).repartition("row")
    table = np.zeros((marks // MARKS_A_ROW, MARKS_A_ROW // 8), np.uint8)
    for row, bits in rows.groupBy("row").agg(F.bitmap_construct_agg("at")).collect():
        table[row] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table.ravel())

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            yield from in_parts(batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in marked(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *_pack_set(batch)], ["doc", "set"])

    return texts.select("doc", "text", place.alias("place")).mapInArrow(pack, "doc long, set binary")


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _likely_pairs(table: pa.Table) -> pa.Table:
    """Pairs of documents of the same cell that are not known to be connected, whose
    sizes and sketches allow a similarity of 0.8. Rows that ask are compared with those
    that are at home in the cell."""
    table = table.sort_by("cell")
    cell, doc, label, size, asks, home = (table[name].to_numpy() for name in ("cell", "doc", "label", "n", "asks", "home"))
    cuts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    sketches = table["sketch"].to_pylist()
    found = [np.zeros((0, 2), np.int64)]
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        others = begin + np.flatnonzero(home[begin:end])
        asking = begin + np.flatnonzero(asks[begin:end])
        step = COMPARED_WORDS // max(len(others), 1) + 1
        for at in range(0, len(asking), step):
            some = asking[at : at + step, None]
            # Two rows that both ask meet twice, and one meeting is enough.
            open_ = (label[some] != label[others]) & (~asks[others] | (doc[others] > doc[some]))
            open_ &= 9 * np.minimum(size[some], size[others]) >= 4 * (size[some] + size[others])
            first, second = np.nonzero(open_)
            one, two = some[first, 0] - begin, others[second] - begin
            near = 9 * sketch_distances(sketches[begin:end], one, two) <= size[begin + one] + size[begin + two]
            found.append(np.sort(np.stack([doc[begin + one[near]], doc[begin + two[near]]], 1), axis=1))
    pairs = np.concatenate(found)
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["hub", "doc"])


def _open_cells(labelled: DataFrame, buckets: int) -> DataFrame:
    """The documents of all hubs whose documents are in more than one component, by cell.

    Two documents that are not connected cannot both be in the hub's largest component.
    So each document is at home in one cell of its hub, and those outside the largest
    component ask in all of them.
    """
    counted = labelled.groupBy("hub", "label").agg(F.count("*").alias("n"))
    hubs = counted.groupBy("hub").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("components")
    )
    cells = F.ceil(F.col("n") / CELL_ROWS)
    rows = labelled.join(hubs.where("components > 1").select("hub", "main", cells.alias("cells")), "hub")
    own, asks = F.pmod(F.xxhash64("doc"), F.col("cells")), F.col("label") != F.col("main")
    dealt = rows.select("hub", "doc", "label", asks.alias("asks"), own.alias("own"), F.explode(F.when(asks, F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).otherwise(F.array(own))).alias("at"))
    cell = F.xxhash64("hub", "at")
    return dealt.select("doc", "label", "asks", (F.col("at") == F.col("own")).alias("home"), cell.alias("cell"), F.pmod(cell, F.lit(buckets)).cast("int").alias("bucket"))


def _equal_sets(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of documents to the first one with an equal set, and the ids of those that have
    no other set of their own, so that the first one can stand for them."""
    signed = facts.where("doc IS NOT NULL AND n > 0").select("doc", "sign")
    firsts = signed.groupBy("sign").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    links = signed.join(firsts, "sign").where("doc != first").select("doc", "first").distinct()
    single = signed.groupBy("doc").agg(F.min("sign").alias("sign"), F.max("sign").alias("other")).where("sign = other")
    copied = single.join(firsts, "sign").where("doc != first").select("doc")
    return links.select(F.col("doc").alias("tag_a"), F.col("first").alias("tag_b")), copied


def near_copy_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    it is connected with by links, itself included.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    ``doc_id`` must be an integer column. Documents without words, null texts among
    them, link with nothing. Rows with the same id count as one document that has the
    links of all of them; rows without id are returned with a null component.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    named = texts.where(F.col("doc").isNotNull())
    buckets = group_count(spark, text_bytes(texts, "text"), BUCKET_BYTES)
    facts = _saved(with_computed(texts, "n long, sketch binary, sign binary", _facts).drop("text"), "sketches")
    copies, copied = _equal_sets(facts)
    sent = named.mapInArrow(lambda batches: _send_keys(batches, buckets), PARCEL)
    found = _saved(sent.groupBy("bucket").applyInArrow(_shared_keys, "key long, doc long"), "cells")
    # An anti join would be moved before the sum, where a document has a row for each task.
    counted = found.groupBy("doc").agg(F.count("*").alias("shared"))
    shared = _saved(counted.join(copied.withColumn("copied", F.lit(True)), "doc", "left").where("copied IS NULL").drop("copied"), "shared")
    members = found.join(shared, "doc")
    hubs = members.groupBy("key").agg(F.max_by("doc", F.struct("shared", "doc")).alias("hub"))
    stars = _saved(members.join(hubs, "key").where("doc != hub").select("hub", "doc").distinct(), "stars")
    wanted = stars.select("doc").union(stars.select("hub")).distinct()
    sets = _saved(_marked_sets(named, wanted), "shingles")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select("doc", F.col("set").alias("doc_set")), "doc").join(
            sets.select(F.col("doc").alias("hub"), F.col("set").alias("hub_set")), "hub"
        )
        return both.mapInArrow(_similar, "hub long, doc long").select(F.col("hub").alias("tag_a"), F.col("doc").alias("tag_b"))

    links = _saved(copies.unionByName(similar(stars)), "links")
    labels = connected_components(links).withColumnRenamed("node", "doc")
    labelled = stars.join(labels, "doc", "left").select("hub", "doc", F.coalesce("label", "doc").alias("label"))
    compared = _open_cells(labelled, buckets).join(facts.drop("sign"), "doc").groupBy("bucket")
    likely = compared.applyInArrow(_likely_pairs, "hub long, doc long").distinct()
    more = _saved(similar(likely), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more)).withColumnRenamed("node", "doc")
    return facts.join(labels, "doc", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("label", "doc").alias("component_id")
    )

"""The text operators against plain-Python statements of their rules, on small made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagstats.llm import (
    benchmark_overlap, bigram_model, blocks, language_profiles, licenses, near_copies, quality_net, quality_rules, repeated_passages, text_measures,
)
from tagstats.llm.columns import with_computed
from tagstats.llm.words import HashIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, block string, n_words string"


def made_up_texts():
    """Word salad with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé|#", k=rng.randint(1, 11))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 4, 5, 12, 13, 60, 200]))
        if i % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[rng.randint(0, 20) :]
        if i % 5 == 0 and len(texts) > 9:
            words = WORD.findall(texts[-9])
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                words[rng.randrange(len(words)) if words else 0 : 0] = ["new"]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    return [*texts, None, "", " \n ", "x " * 9000, texts[3], "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, "kept", "replaced") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_repeated_passages(documents, texts, empty):
    first, expected = {}, {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    for i, text in texts.items():
        words = WORD.findall(text or "")
        cut = set()
        for j in range(len(words) - 12):
            if first[tuple(words[j : j + 13])] < i:
                cut.update(range(j, j + 13))
        kept = " ".join(word for j, word in enumerate(words) if j not in cut)
        expected[i] = (len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    found = repeated_passages.remove_repeated_passages(documents).withColumn("digest", repeated_passages.kept_words_digest(F.col("text")))
    assert {row.doc_id: (row.n_words, row.n_removed, row.digest) for row in found.collect()} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 100
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_hashes_are_found_without_bisecting(monkeypatch):
    random_hashes = np.random.default_rng(4).integers(0, 1 << 64, 40_000, np.uint64)
    ascending, asked = np.sort(random_hashes[::2]), np.append(random_hashes, np.array([0, 2**64 - 1], np.uint64))
    expected = np.minimum(np.searchsorted(ascending, asked), len(ascending) - 1)
    bisected = []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda among, values, **how: bisected.append(len(values)) or search(among, values, **how))
    index = HashIndex(ascending)
    assert (index.places(asked) == expected).all()
    assert index.has(asked).tolist() == np.isin(asked, ascending).tolist()
    assert sum(bisected) < 10
    crowded = np.append(np.arange(1000, dtype=np.uint64), np.uint64(2**64 - 1))
    assert (HashIndex(crowded).places(crowded) == np.arange(1001)).all()
    assert not HashIndex(crowded[:0]).has(crowded).any()


def test_keys_of_earlier_blocks_are_found_without_ordering_all_keys(monkeypatch):
    rng = np.random.default_rng(6)
    sent = {block: np.unique(rng.integers(0, 900, 300, np.uint64)) for block in (5, 2, 9, 4)}
    packed = pa.array([blocks.pack_sorted(keys) for keys in sent.values()], pa.binary())
    table = pa.table([pa.array(sent, pa.int32()), pa.array([0] * len(sent), pa.int32()), packed], ["__block", "__bucket", "__keys"])
    ordered = []
    order = np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **how: ordered.append(len(values)) or order(values, **how))
    found = {row["__block"]: set(blocks.unpack_sorted(row["__keys"]).tolist()) for row in blocks._in_earlier(table).to_pylist()}
    earlier = {block: {key for other in sent if other < block for key in sent[other].tolist()} for block in sent}
    assert found == {block: earlier[block] & set(keys.tolist()) for block, keys in sent.items() if block != 2}
    assert sum(ordered) <= len(sent)


def test_near_copies(documents, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.near_copy_groups(documents)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert any(i != g for i, g in group.items())
    assert near_copies.near_copy_groups(empty).count() == 0


def test_benchmark_overlap(spark, documents, texts, monkeypatch):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(str(i), texts[i]) for i in (0, 4, 8, 20, 23)] + [("two", "SAME, line"), ("none", None), ("empty", "?")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for j in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[j : j + size])].add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, quoted = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for j in range(len(words) - size + 1):
                if tuple(words[j : j + size]) in windows:
                    quoted |= windows[tuple(words[j : j + size])]
                    hit.update(range(j, j + size))
        expected[i] = (len(words), len(hit), sorted(quoted))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (benchmark_overlap.BLOCK_BYTES, 700):  # all at once, and in several blocks
        monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", size)
        found = benchmark_overlap.find_benchmark_overlap(documents, benchmark).withColumn("n_hit", benchmark_overlap.hit_words())
        assert {row.doc_id: (row.n_words, row.n_hit, row.hit_items) for row in found.collect()} == expected


def test_text_measures(documents, texts):
    expected = {}
    for i, text in texts.items():
        words, seen, repeated_lines, again = WORD.findall(text or ""), set(), 0, set()
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        for j in range(len(words) - 4):
            if windows[tuple(words[j : j + 5])] > 1:
                again.update(range(j, j + 5))
        symbols = sum(char in "#*$%&|<>" for char in text or "")
        expected[i] = (len(words), sum(map(len, words)), symbols, repeated_lines, len(again))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {row.doc_id: tuple(row[name] for name in names) for row in text_measures.measure_texts(documents).collect()} == expected


def test_binomial_tail_and_cutoffs(spark):
    assert quality_rules.chance_of_at_most(1, 4, 0.5) == pytest.approx(5 / 16)
    assert quality_rules.chance_of_at_most(0, 10, 0.3) == pytest.approx(0.7**10)
    rows = spark.range(4000).select((F.col("id") % 1000).cast("double").alias("bad"), F.lit("a").alias("kind"))
    few = spark.createDataFrame([(1.0, "b")], "bad double, kind string")
    cutoffs = quality_rules.calibrate(rows.union(few), {"bad": F.col("bad")}, F.col("kind"), F.lit(True))
    assert set(cutoffs) == {("a", "bad")}  # one good text proves nothing about its stratum
    assert 950 < cutoffs["a", "bad"] < 985


def test_several_rules_get_cutoffs_from_some_hundred_texts(spark):
    rows = spark.range(700).select(F.col("id").cast("double").alias("bad"), F.lit("a").alias("kind"))
    cutoffs = quality_rules.calibrate(rows, {f"rule{i}": F.col("bad") for i in range(5)}, F.col("kind"), F.lit(True))
    assert len(cutoffs) == 5
    assert all(quality_rules.chance_of_at_most(int(699 - cut), 700, 0.01) <= 0.01 for cut in cutoffs.values())


def test_bigram_model(documents, texts, empty):
    import math

    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"] for i, text in texts.items()}
    counts = collections.Counter(token for i, own in tokens.items() if i % 3 for token in own)
    followed = collections.Counter(pair for i, own in tokens.items() if i % 3 for pair in zip(["\n", *own], own))
    total, distinct = sum(counts.values()), len(counts)
    model = bigram_model.fit_bigram_model(documents.where("doc_id % 3 != 0"))
    assert (model.tokens, model.distinct) == (total, distinct)
    for row in bigram_model.score_texts(documents, model).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(token in counts for token in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in own))
        pairs = [followed[pair] for pair in zip(["\n", *own], own)]
        known = [2 ** (n.bit_length() - 1) if n else 0 for n in pairs]
        alone = [(counts[x] + 0.1) / (total + 0.1 * (distinct + 1)) for x in own]
        before = [counts[x] for x in ["\n", *own[:-1]]]
        exact = sum(math.log10((min(n, b) + 20 * p) / (b + 20)) for n, b, p in zip(known, before, alone))
        assert exact - 1e-6 <= row.score <= min(0, exact + 0.1 * len(own) + 3)  # a wrong hit now and then
    assert bigram_model.score_texts(documents, bigram_model.fit_bigram_model(empty)).count() == len(texts)


def test_bigram_filter_is_as_exact_for_many_bigrams():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << bigram_model.BIGRAM_BITS, 6_000_000, np.uint64))
    inside, outside = keys[::2], keys[1::2]
    packed = pa.array([bigram_model.pack_sorted(inside)], pa.binary()), pa.array([bigram_model.pack_counts(np.ones(len(inside)))], pa.binary())
    built = bigram_model._build(pa.table([pa.array([0]), pa.array([True]), *packed], ["bucket", "pairs", "keys", "counts"]))
    segment = np.frombuffer(built["segment"][0].as_py(), np.uint64)
    assert (bigram_model.bigram_levels(segment, inside) >= 1).all()
    assert (bigram_model.bigram_levels(segment, outside) > 0).mean() < 0.03


def test_languages(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog that went there", "en"), ("le chat et le chien qui est avec nous", "fr"), (None, "de"), ("text", None)], "text string, lang string"
    )
    profiles = language_profiles.learn_profiles(labelled)
    asked = spark.createDataFrame([("The dog went",), ("LE chien est",), (None,), ("",), ("12 + 3",)], "text string")
    found = {row.text: (row.lang_pred, row.score) for row in language_profiles.identify_languages(asked, profiles).collect()}
    assert (found["The dog went"][0], found["LE chien est"][0]) == ("en", "fr")
    assert found[None] == found[""] == found["12 + 3"] == ("und", 0.0)
    assert {row.lang_pred for row in language_profiles.identify_languages(asked, {}).collect()} == {"und"}


def test_licenses(spark):
    # License notices made up around real wording.
    asked = spark.createDataFrame([
        (1, "Some the words under. Released UNDER the MIT license. More the words."), (2, None), (3, "the license of the city"),
        (4, "Licensed under the Apache Licence, Version 2.0. Later: Licensed under CC BY-NC 4.0."),
    ], "id int, text string")
    found = {row.id: [(x.name, x.start, x.end) for x in row.licenses] for row in licenses.scan_licenses(asked).collect()}
    assert found == {1: [("MIT", 4, 9)], 2: [], 3: [], 4: [("Apache-2.0", 0, 8), ("CC-BY-NC-4.0", 9, 16)]}


def test_licenses_are_told_apart(spark):
    # Short texts made up around real license notices.
    stated = {
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0", "Licensed under CC BY-XY 9.0.": None,
        "This work is licensed under the GNU General Public License, version 2. See section 3.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
        licenses.FREE_SOFTWARE.format("", 2): "GPL-2.0", "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
        "Licensed under the BSD 3-Clause License.": "BSD-3-Clause", licenses.BSD: "BSD-2-Clause", "SPDX-License-Identifier: ISC": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Licensed under CC0 1.0.": "CC0-1.0",
    }
    rows = spark.createDataFrame([(text,) for text in stated], "text string")
    found = {row.text: [x.name for x in row.licenses] for row in licenses.scan_licenses(rows).collect()}
    assert found == {text: [name] if name else [] for text, name in stated.items()}


def test_short_notices_with_a_word_missing_or_changed(spark):
    # Short texts made up around a real license notice.
    texts = ["Released under MIT License.", "Released under an MIT License.", "It is released under an MIT License", "Released under the license."]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    found = {row.id: [(x.name, x.coverage, x.start) for x in row.licenses] for row in licenses.scan_licenses(rows).collect()}
    assert found == {0: [("MIT", 0.8, 0)], 1: [("MIT", 0.8, 0)], 2: [("MIT", 0.8, 2)], 3: []}


def test_every_copy_of_a_notice_is_found(spark):
    # A text made up of one notice many times over, close together and far apart.
    notice, between = "Released under the MIT License.", ["", "and the", "under the MIT", "one two three four five six seven eight nine ten"]
    text, starts, at = [], [], 0
    for i in range(400):
        starts.append(at)
        text += [notice, between[i % 4]]
        at += 5 + len(between[i % 4].split())
    long = licenses.NOTICES[-1][1]
    rows = spark.createDataFrame([(1, "\n".join(text)), (2, f"{long}\n{long} it {long}")], "id int, text string")
    found = {row.id: [x.start for x in row.licenses] for row in licenses.scan_licenses(rows).collect()}
    assert found[1] == starts
    size = licenses.scan_licenses(rows).where("id = 2").first().licenses[0].end
    assert found[2] == [0, size, 2 * size + 1]


def test_alignment_keeps_order():
    assert licenses.align([1, 2, 3, 9, 4], [7, 2, 3, 8, 4]) == [(1, 1), (2, 2), (4, 4)]
    assert licenses.align([5, 1, 2, 1, 2], [1, 2]) == [(1, 0), (2, 1)]
    assert licenses.align([], [1]) == []


def test_quality_net_tells_classes_apart(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("aeimnorst" if i % 2 else "#$%xq", k=5)) for _ in range(40)), i % 2) for i in range(200)]
    table = spark.createDataFrame([*rows, (500, None, None), (501, "", None)], "doc_id long, text string, good int")
    net = quality_net.train_quality_net(table, table.where("doc_id < 150 or doc_id >= 500"), "good")
    scores = {row.doc_id: row.score for row in quality_net.score_quality(table, net).collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 202
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200)) >= 48


def test_bit_sketches_bound_the_difference():
    """Unrelated sets of any size are far apart, also if both have a made-up passage in common."""
    rng = np.random.default_rng(8)
    shared = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    sizes = [0, 1, 60, 500, 620, 1000, 1100, 3000, 3600]
    sets = [np.unique(np.concatenate([shared[: size // 2], rng.integers(0, 1 << 63, size).astype(np.uint64)])) for size in sizes]
    sets += [own[: len(own) * 9 // 10] for own in sets]
    pairs = np.array([(i, j) for i in range(1, len(sets)) for j in range(1, len(sets))])
    found = near_copies.sketch_distances([near_copies.bit_sketch(own) for own in sets], pairs[:, 0], pairs[:, 1])
    for (i, j), distance in zip(pairs.tolist(), found.tolist()):
        both, total = len(np.intersect1d(sets[i], sets[j])), len(sets[i]) + len(sets[j])
        assert distance <= total - 2 * both
        if 9 * min(len(sets[i]), len(sets[j])) >= 4 * total and len(sets[i]) > 100 and (i - j) % len(sizes):
            assert 9 * distance > total


def test_near_copies_in_crowded_cells(spark, monkeypatch):
    """A cell's documents are dealt over tasks without losing a link. The rows are word salad."""
    monkeypatch.setattr(near_copies, "CELL_ROWS", 3)
    rng = random.Random(9)
    words = [str(i) for i in range(4000)]
    base = rng.choices(words, k=100)
    texts = []
    for i in range(90):
        text = rng.choices(words, k=100) if i % 3 else list(base)
        text[10:60] = base[10:60]
        for _ in range(i % 5):
            text[rng.randrange(100)] = "changed"
        texts.append(" ".join(text))
    sets = [{tuple(words[j : j + 5]) for j in range(len(words) - 4)} for words in map(str.split, texts)]
    component = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, two in enumerate(sets[:i]):
                if 100 * len(one & two) >= 80 * len(one | two):
                    component[i] = component[j] = min(component[i], component[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_copies.near_copy_groups(table).collect()} == dict(enumerate(component))
    assert len(set(component)) > 50


def test_near_copies_meet_once_however_many_cells_they_share(spark, monkeypatch):
    """Edited copies share dozens of cells, and are still compared in a few groups only. The rows are word salad."""
    rng = random.Random(10)
    base = [str(i) for i in range(400)]
    texts = [" ".join(base)] * 40
    for _ in range(60):
        text = list(base)
        for at in rng.sample(range(400), 16):
            text[at] = f"changed{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    met = []
    cells = near_copies._open_cells
    monkeypatch.setattr(near_copies, "_open_cells", lambda labelled, buckets: met.append(labelled.count()) or cells(labelled, buckets))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.component_id for row in near_copies.near_copy_groups(table).collect()}
    assert [found[i] for i in range(40)] == [0] * 40 and len(set(found.values())) > 20
    assert met[0] <= 10 * len(texts)


def test_near_copies_are_compared_without_moving_texts(spark):
    """Sets are packed where the texts are: for each wanted document, and for few others. The texts are made up."""
    table = spark.range(3000).select(F.col("id").alias("doc"), F.concat(F.lit("some words before number "), "id").alias("text"))
    sets = near_copies._marked_sets(table, table.where("doc % 10 = 3").select("doc"))
    found = {row.doc for row in sets.collect()}
    assert found >= set(range(3, 3000, 10)) and len(found) < 500
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()


def test_columns_are_computed_in_parts(spark):
    """A batch of long texts is not computed at once."""
    table = spark.range(40, numPartitions=1).select("id", F.repeat(F.lit("a"), 1 << 19).alias("text"))
    sizes = with_computed(table, "rows int", lambda batch: [pa.array([len(batch)] * len(batch), pa.int32())]).drop("text").collect()
    assert [row.id for row in sizes] == list(range(40))
    assert max(row.rows for row in sizes) <= 8

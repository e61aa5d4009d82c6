"""The queries over stored tables, and the stages of the corpus pipeline, by value.

All texts are made up: word salad with planted copies, passages and benchmark items.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagstats.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def remainder(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def made_up_tables():
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("aeionrstlm", k=rng.randint(2, 9))) for _ in range(3000)]
    items = {"b1": rng.choices(vocabulary, k=40), "b2": rng.choices(vocabulary, k=5), "b3": ["Not", "here"]}
    passage = rng.choices(vocabulary, k=60)
    texts = {i: rng.choices(vocabulary, k=rng.randint(80, 300)) for i in range(80)}
    texts[10] = list(texts[3])
    texts[11] = [*texts[3][:-2], "changed"]
    texts[20][30:30] = passage
    texts[21][50:50] = passage
    texts[30][10:10] = items["b1"]
    texts[31] = texts[31] * 30 + items["b1"][:13]  # a short quote in a long text
    texts[32] = items["b2"]
    texts[33] = ["same", "five", "words", "again", "now"] * 20
    lines = {i: " ".join(words) for i, words in texts.items()}
    return lines | {34: "", 35: None, 36: "12 34 !", 37: "a|b #x\n\n a|b #x\nend"}, {item: " ".join(words) for item, words in items.items()}


@pytest.fixture(scope="module")
def corpus():
    return made_up_tables()


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts, items = corpus
    rows = [(i, text, "xx" if i % 9 else None, "made-up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*items.items(), ("b4", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_benchmark_overlap_query(spark, tables, corpus):
    texts, items = corpus
    fold = lambda text: ITEM_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for i, text in texts.items():
        words, hit, found = fold(text), set(), []
        for item, quoted in items.items():
            own = fold(quoted)
            size = min(13, len(own))
            windows = {tuple(own[j : j + size]) for j in range(len(own) - size + 1)}
            places = [j for j in range(len(words) - size + 1) if tuple(words[j : j + size]) in windows]
            hit.update(j + k for j in places for k in range(size))
            found += [item] if places else []
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
    got = {row.doc_id: tuple(row)[1:] for row in queries.benchmark_overlap(spark, tables).collect()}
    assert got == expected
    assert {i for i, row in expected.items() if row[4]} == {30, 32} and expected[31][1] >= 13


def test_quality_rules_query(spark, tables, corpus):
    texts, _ = corpus
    got = {row.doc_id: row for row in queries.calibrated_quality_rules(spark, tables).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        repeated = {j + k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)} if len(words) < 500 else None
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        if repeated is not None:
            assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert got[33].base_failed and got[5].kept


@pytest.mark.parametrize("query, folds, held", [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)])
def test_score_queries(spark, tables, corpus, query, folds, held):
    rows = query(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus[0])
    for row in rows:
        assert row.held_out == (remainder(row.doc_id, folds) == held)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_languages_query(spark, tables, corpus):
    rows = {row.doc_id: row for row in queries.languages(spark, tables).collect()}
    assert {i: row.lang_pred for i, row in rows.items()} == {i: "und" if i in (34, 35, 36) else "xx" for i in corpus[0]}
    assert all(row.held_out == (remainder(i, 5) == 0) for i, row in rows.items())


def test_pipeline_stages(spark, tables, corpus):
    """Each stage drops or cuts what was planted for it and leaves the rest alone."""
    texts = {i: text for i, text in corpus[0].items() if i not in (34, 35, 36)}
    docs, stages = spark.read.parquet(f"{tables}/documents.parquet"), dict(corpus_pipeline.STAGES)

    def apply(name, rows):
        found = stages[name](spark, rows, tables)
        assert found.columns == docs.columns
        return found, {row.doc_id: row.text for row in found.collect()}

    known, found = apply("languages", docs)
    assert found == texts
    single, found = apply("near copies", known)
    texts = {i: text for i, text in texts.items() if i not in (10, 11)}
    assert found == texts
    cut, found = apply("repeated passages", single)
    removed = {i: len(WORD.findall(texts[i])) - len(WORD.findall(text)) for i, text in found.items() if text != texts[i]}
    assert set(found) == set(texts) and removed == {21: 60, 31: 13}
    _, left = apply("benchmark", cut)
    assert set(texts) - set(left) == {30, 32}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, tables, corpus):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert set(rows) == set(corpus[0]) - {10, 11, 30, 32, 34, 35, 36}
    decoded = queries.piece_encoding.decode_pieces(corpus_pipeline.run(spark, tables), queries.piece_model())
    assert decoded.where(~F.col("decoded").eqNullSafe(F.col("text"))).isEmpty()
    assert all(len(row.pieces) >= len(row.text.split()) for row in rows.values())

"""Round trips through web archives and through numbered pieces."""

import hashlib
import random

import numpy as np
import pytest

from tagstats.llm import piece_encoding, web_archives
from tagstats.llm.words import hash_spans


def test_archives_round_trip(spark, workdir):
    # Web pages made up for the test.
    pages = [(i, f"http://www.site{i % 5}.example.org/p?{i % 7}#x", f"<p>{i % 9}\r\n\r\nWARC/1.1\r\n</p>é" * (5 + 60 * (i % 2))) for i in range(60)]
    pages += [(100, None, None), (101, "http://a.example.com/\r\nX: y", "")]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), f"{workdir}/archives")
    found = web_archives.read_archives(spark, f"{workdir}/archives").collect()
    payloads, last = {i: (html or "").encode() for i, _, html in pages}, {}
    for i, payload in payloads.items():
        last[payload] = i
    expected = {
        i: (len(x), hashlib.sha1(x).hexdigest(), *(("revisit", last[x]) if len(x) >= 1000 and last[x] != i else ("response", None)))
        for i, x in payloads.items()
    }
    assert {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in found} == expected
    order = [(row.url_key, row.captured_at, row.page_id) for row in found]
    assert order == sorted(order)
    assert web_archives.url_key("https://www.Shop.example.com:443/a#b") == "com,example,shop)/a"


def test_capture_times_are_utc(spark, workdir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(1_700_000_000, "http://a.example.com/", "x")], "page_id long, url string, html string")
        web_archives.write_archives(pages, f"{workdir}/zoned")
        assert web_archives.read_archives(spark, f"{workdir}/zoned").first().captured_at == "2023-11-14T22:13:20Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("runs", [[], [[]], [[3]], [[1, 4], [], [2, 2, 9]], [[5, 6], [1], [1, 7], [0], [8]]])
def test_merge_runs(runs):
    assert list(web_archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_pieces_match_the_public_library(spark, workdir):
    """A made-up vocabulary of scored pieces, read by this library and by SentencePiece."""
    sentencepiece = pytest.importorskip("sentencepiece")
    from sentencepiece import sentencepiece_model_pb2 as proto

    rng, model = random.Random(3), proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = proto.TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    names = {"a", "b", "c", "▁", "▁▁"}
    while len(names) < 60:
        names.add(rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(1, 4))))
    kinds = model.SentencePiece
    rows = [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL)]
    rows += [(f"<0x{i:02X}>", 0, kinds.BYTE) for i in range(256)] + [(name, -1 - 8 * rng.random(), kinds.NORMAL) for name in sorted(names)]
    for name, score, kind in rows:
        model.pieces.add(piece=name, score=score, type=kind)
    path = f"{workdir}/pieces.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    public, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.load_piece_model(path)
    texts = ["".join(rng.choices("abcé  d\n漢", k=rng.randint(0, 30))) for _ in range(500)] + ["", " ", "a" * 3000, None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in piece_encoding.decode_pieces(piece_encoding.encode_texts(rows, own), own).collect():
        assert row.decoded == row.text
        expected = None if row.text is None else public.encode(row.text)
        if row.pieces != expected:  # equally good splits differ by rounding only
            totals = [sum(public.get_score(i) for i in pieces) for pieces in (row.pieces, expected)]
            assert totals[0] == pytest.approx(totals[1], abs=1e-3)


def test_archives_are_cut_and_merged_in_bounded_parts(spark, workdir, monkeypatch):
    """Archives of a few records, parts smaller than a record, and ranges of ten entries."""
    for name, value in (("ARCHIVE_BYTES", 9000), ("RANGE_ENTRIES", 10), ("UNPACKED_BYTES", 100)):
        monkeypatch.setattr(web_archives, name, value)
    pages = [(i, f"http://site{i % 7}.example/{i % 3}", "made up \r\n\r\n" * (i * 7 % 250)) for i in range(300)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/cut")
    index = web_archives.read_archives(spark, f"{workdir}/cut")
    assert index.rdd.getNumPartitions() >= 25
    rows = index.collect()
    assert {(row.page_id, row.payload_bytes) for row in rows} == {(i, len(html)) for i, _, html in pages}
    assert [(row.url_key, row.captured_at, row.page_id) for row in rows] == sorted((row.url_key, row.captured_at, row.page_id) for row in rows)
    per_archive = {}
    for row in rows:
        per_archive[row.archive] = per_archive.get(row.archive, 0) + 1
    assert len(per_archive) > 40 and max(per_archive.values()) <= 9000 // 1000


@pytest.mark.parametrize("limit, splits", [(1000, 60), (25, None)])
def test_words_are_split_once(monkeypatch, limit, splits):
    """Words come back in later texts; with a low limit they are forgotten and split again."""
    rng, asked, split = random.Random(4), [], piece_encoding.split_words
    texts = {b" ": 0, b" a": 1, b"a": 2, b"b": 3, b"ab": 4} | {bytes([i]): 5 + i for i in range(256) if i not in b" ab"}
    scores = np.array([-1.0 - i % 7 for i in range(300)])
    model = piece_encoding.PieceModel(np.zeros(0, np.uint8), np.zeros(1, int), scores, np.arange(256, dtype=np.int32), *piece_encoding.double_array(texts))
    monkeypatch.setattr(piece_encoding, "REMEMBERED_WORDS", limit)
    monkeypatch.setattr(piece_encoding, "split_words", lambda *given: asked.append(len(given[2])) or split(*given))
    words = sorted({" " + "".join(rng.choices("abc", k=rng.randint(4, 9))) for _ in range(200)})[:60]
    known = piece_encoding.SplitWords()
    for size in (60, 20, 20, 60, 5):
        some = [word.encode() for word in rng.sample(words, size)]
        data, ends = np.frombuffer(b"".join(some), np.uint8), np.cumsum([len(word) for word in some])
        starts = np.append(0, ends[:-1])
        hashes, first = np.unique(hash_spans(data, starts, ends), return_index=True)
        places = known.find(model, hashes, data, starts[first], ends[first])
        pieces, bounds = split(model, data, starts[first], ends[first])
        for i, at in enumerate(places):
            assert known.pieces[known.starts[at] :][: known.sizes[at]].tolist() == pieces[bounds[i] : bounds[i + 1]].tolist()
    assert splits is None or sum(asked) == splits

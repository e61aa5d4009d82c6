"""Web archives (WARC files) of captured pages, and one ordered index over them.

Pages with equal payloads are stored once; the other captures are revisit records
that refer to it. Each archive is read back into a run of index entries sorted by
URL key and time, kept on shared storage. Ranges of the index are then merged from
their runs by a loser tree, which gives the capture history of every URL in order. A
range has a bounded number of entries, and an archive about as many bytes as another.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.sources.scratch import scratch_path

LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
MOST_RECORDS = 1000
RANGE_ENTRIES = 100_000
UNPACKED_BYTES = 1 << 20
RECORD_ID = "urn:page:"
INDEX = "url_key string, captured_at string, page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, place long"


def _header(name: str, value: Column) -> Column:
    """A header line; a null value leaves the line out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _utc(time: str) -> Column:
    """A timestamp as WARC writes it, in UTC whatever the session's time zone is."""
    clock = F.timestamp_add("SECOND", F.unix_seconds(time), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.concat(F.replace(clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: Column | None = None) -> None:
    """Write a record for each page to gzip-compressed WARC files in the new ``folder``.

    Of the pages with the same payload of at least ``LEAST_SHARED_BYTES``, the one with
    the largest id is a response and the others revisit it; smaller ones are all
    responses. ``page_id`` must be a unique integer. Null texts are empty payloads, and
    null URLs leave out their header. Without ``captured_at``, a timestamp, ids stand
    for seconds since 1970.
    """
    time = F.timestamp_seconds(page_id) if captured_at is None else captured_at
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), time.alias("time"),
        F.coalesce(F.col(html), F.lit("")).alias("html"), F.sha1(F.coalesce(F.col(html), F.lit("")).cast("binary")).alias("digest"),
    )
    digests = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to")
    size, again = F.octet_length("html").cast("string"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id"), F.lit(">"))),
        _header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _header("WARC-Date", _utc("time")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to"), F.lit(">"))),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    mean = pages.agg(F.avg(F.coalesce(F.octet_length(html), F.lit(0)))).first()[0] or 0
    fitting = max(1, min(MOST_RECORDS, int(ARCHIVE_BYTES // (mean + 1))))
    # The two line ends that close a WARC record are written as the separator of text lines.
    rows.join(revisits, "page_id", "left").select(record).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=fitting
    ).text(folder)


def url_key(url: str) -> str:
    """A URL as its host from the top-level domain down, and its path, without scheme,
    ``www`` and fragment, so that captures of a site sort together."""
    rest = url.partition("://")[2] or url
    rest = rest.partition("#")[0]
    host, slash, path = rest.partition("/")
    host = host.lower().rpartition("@")[2].removeprefix("www.")
    name, _, port = host.partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if port not in ("", "80", "443") else "") + ")/" + path


def unpacked(content: bytes) -> Iterator[bytes]:
    """The content of a gzip file in parts of bounded size."""
    unpack, rest = zlib.decompressobj(wbits=31), content
    while rest and not unpack.eof:
        yield unpack.decompress(rest, UNPACKED_BYTES)
        rest = unpack.unconsumed_tail
    yield unpack.flush()


def records(parts: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(place, headers, block) of each record of an archive, of which only one is held at a time."""
    held, place = bytearray(), 0
    for part in parts:
        held += part
        while (end := held.find(b"\r\n\r\n")) >= 0:
            lines = held[:end].decode().split("\r\n")[1:]
            headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
            stop = end + 4 + int(headers["content-length"])
            if len(held) < stop + 4:
                break
            yield place, headers, bytes(held[end + 4 : stop])
            del held[: stop + 4]
            place += stop + 4


def _entry(archive: str, place: int, headers: dict[str, str], block: bytes) -> tuple[Any, ...]:
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(headers[name].strip("<>").removeprefix(RECORD_ID)) if name in headers else None
    if headers["warc-type"] == "revisit":
        size, digest = int(http.decode().rpartition("Content-Length: ")[2]), headers["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    key = url_key(headers["warc-target-uri"]) if "warc-target-uri" in headers else ""
    return key, headers.get("warc-date", ""), number("warc-record-id"), headers["warc-type"], size, digest, number("warc-refers-to"), archive, place


def _batch(rows: list[tuple[Any, ...]]) -> pa.RecordBatch:
    names = [field.split()[0] for field in INDEX.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            if run := sorted(_entry(path.as_py(), *record) for record in records(unpacked(content.as_py()))):
                yield _batch(run)


def merge_runs(runs: list[list[Any]]) -> Iterator[Any]:
    """The items of ascending runs, ascending. Each inner node of the tree keeps the run
    that lost there, so the next item costs one comparison a level."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    items = [next(head, None) for head in heads]
    less = lambda a, b: items[b] is None or (items[a] is not None and items[a] <= items[b])
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if less(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and items[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        node = (best + k) // 2
        while node:
            if not less(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the index in order, from the ascending runs that it arrives in."""
    runs: list[list[tuple[Any, ...]]] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if not runs or row[:3] < runs[-1][-1][1][:3]:
                runs.append([])
            runs[-1].append((row[:3], row))
    chunk = []
    for _, row in merge_runs([[(key, row) for key, row in run] for run in runs]):
        chunk.append(row)
        if len(chunk) == 10_000:
            yield _batch(chunk)
            chunk = []
    if chunk:
        yield _batch(chunk)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, in the order of URL key,
    capture time and page over the whole result. Size and digest are those of the full
    payload, for revisits too; digests of responses are computed from what was read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    path = scratch_path(spark, "capture-runs")
    files.mapInArrow(_runs, INDEX).write.parquet(path)
    runs = spark.read.schema(INDEX).parquet(path)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE_ENTRIES + 1)
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merged, INDEX)

"""Web archives of individually compressed records that share a dictionary.

A task gathers records until an archive is full, builds a Zstandard dictionary from them, and writes
it as a leading skippable frame, followed by one frame per record.  Every archive can thus be read
alone, and every record without the ones before it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.scratch import new_folder, stored
from cinder.sources.tables import read_table

# Uncompressed size at which an archive is closed, size of its dictionary, and of what that is built from.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_BYTES = 32 << 20, 64 << 10, 2 << 20
# Longer records are cut into pieces of this size before some are picked, so that few large ones give enough samples.
PIECE_BYTES = 8 << 10
# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100

_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
# An empty skippable frame.  Spark's text writer puts it behind each archive in place of a line break.
_CLOSING_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, n: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe='%/:=&?~#+!$,;@()*[]')}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes]) -> bytes:
    """A dictionary frame and a frame per record; without the dictionary if there is too little to learn from."""
    pieces = [(r, k) for r in records for k in range(0, len(r), PIECE_BYTES)]
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    samples = [r[k: k + PIECE_BYTES] for r, k in pieces[::step]]
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples)
    except (zstandard.ZstdError, ValueError):
        return b"".join(map(zstandard.ZstdCompressor().compress, records))
    content = dictionary.as_bytes()
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    return b"".join([_DICTIONARY_FRAME, len(content).to_bytes(4, "little"), content, *map(compress, records)])


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a record per page to archives in the new folder ``path``.

    Needs ``page_id`` (unique), ``url`` and ``html``; a null html is an empty payload.  Of equal payloads
    of at least 100 bytes, the page with the smallest page_id is archived in full and the others revisit
    it.  ``date`` is the capture date that the records state, such as ``2026-01-31T00:00:00Z``.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "n": F.octet_length("payload")})
    ids = digested.select("page_id", "digest", "n").where(F.col("n") >= REVISIT_BYTES)
    first = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    # Written first, so that the join can split a payload that very many pages have.
    revisits = ids.join(stored(first.where("refers_to < last"), "payloads"), "digest").where("page_id > refers_to").select("page_id", "refers_to")

    def pack(batches):
        records, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(_record(*row, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": [_archive(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": [_archive(records)]})

    rows = digested.join(revisits, "page_id", "left").select(
        F.col("page_id").cast("bigint"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "n", "digest", F.col("refers_to").cast("bigint"))
    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", _CLOSING_FRAME).option("maxRecordsPerFile", 1).text(path)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record."""
    dictionary = None
    if archive[:4] == _DICTIONARY_FRAME:
        size = int.from_bytes(archive[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(archive[8: 8 + size])
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(archive), read_across_frames=True), 1 << 20)
    while reader.readline():
        headers = {}
        while line := reader.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, reader.read(int(headers["Content-Length"]))
        reader.read(4)


def _unpack(batches):
    columns = "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"
    kinds = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
    schema = pa.schema(list(zip(columns, kinds)))
    page = lambda uri: uri and int(uri.rpartition(":")[2].rstrip(">"))
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for head, block in _records(archive.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                n = int(http.rpartition(b"Content-Length: ")[2])
                kind = head["WARC-Type"]
                rows.append((page(head["WARC-Record-ID"]), head["WARC-Target-URI"], kind, page(head.get("WARC-Refers-To")), n,
                             head["WARC-Payload-Digest"].removeprefix("sha256:"), payload if kind == "response" else None))
                size += len(payload)
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; ``payload`` is null for revisits."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_unpack, "page_id bigint, url string, record_type string, refers_to bigint, "
                                     "payload_bytes bigint, payload_digest string, payload binary")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the work folder and list what the archives hold.

    Sizes and digests of archived payloads are taken from the payloads read back.
    """
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    path = new_folder(pages, "archives")
    write_archives(pages, path, "2026-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        "page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")

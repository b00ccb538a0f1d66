"""WARC archives in seekable Zstandard bundles."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: Uncompressed bytes after which a frame ends, and compressed bytes after which a bundle ends.
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 27

#: Uncompressed bytes that one task reads back.
READ_BYTES = 1 << 25

#: The seekable format: a skippable frame at the end lists the compressed and uncompressed size of every frame.
_SKIPPABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = struct.Struct("<II"), struct.Struct("<II"), struct.Struct("<IBI")

_INDEX = "page_id long, bundle string, frame int, offset long, length long"


def _open(path: str):
    """The storage of a URI or plain path, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record with its payload, or a revisit record that has the HTTP header alone and names the response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url)))
    headers.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record in a run of whole records."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


class BundleWriter:
    """Writes records to bundles of independent Zstandard frames, each ended by its seek table."""

    def __init__(self, folder: str):
        import zstandard

        self._folder, self._compress = folder, zstandard.ZstdCompressor(level=3).compress
        self._file, self._buffer = None, bytearray()

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Where the record lies: bundle, frame, and offset and length in the uncompressed frame."""
        if self._file is None:
            storage, folder = _open(self._folder)
            self._bundle, self._frames, self._written = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self._file = storage.open_output_stream(f"{folder}/{self._bundle}", compression=None)
        place = self._bundle, len(self._frames), len(self._buffer), len(record)
        self._buffer += record
        if len(self._buffer) >= FRAME_BYTES:
            self._end_frame()
            if self._written >= BUNDLE_BYTES:
                self.close()
        return place

    def _end_frame(self) -> None:
        frame = self._compress(bytes(self._buffer))
        self._file.write(frame)
        self._frames.append((len(frame), len(self._buffer)))
        self._written += len(frame)
        self._buffer = bytearray()

    def close(self) -> None:
        if self._file is not None:
            if self._buffer:
                self._end_frame()
            table = b"".join(_ENTRY.pack(*sizes) for sizes in self._frames) + _FOOTER.pack(len(self._frames), 0, _SEEKABLE_MAGIC)
            self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)
            self._file.close()
            self._file = None


def seek_table(file) -> list[tuple[int, int]]:
    """The start and compressed size of every frame, from the end of an open bundle."""
    size = file.size()
    file.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(size - _FOOTER.size - count * _ENTRY.size)
    frames, start = [], 0
    for length, _ in _ENTRY.iter_unpack(file.read(count * _ENTRY.size)):
        frames.append((start, length))
        start += length
    return frames


def _read_frame(file, start: int, length: int) -> bytes:
    import zstandard

    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(length))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page and return the index: where each record lies.

    Reads ``page_id``, ``url`` and ``html``; null HTML is an empty payload, and a null URL leaves its header out. Of pages
    with equal payloads of ``least_bytes`` or more, the one with the largest ``page_id`` is a response and the others
    revisit it; a group in which no page has an id has responses only. Rows that repeat a ``page_id`` are written like
    any other. Other columns are not read. The index has ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.

    ``folder`` must be storage that all executors share. Every attempt of a task writes files of its own, and only those
    of attempts that succeeded are in the index, so lost executors leave no broken archive.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select(F.col("page_id").cast("long"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies")).where("copies > 1")
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload).alias("digest")).join(repeated.drop("copies"), "digest", "left")
    records = records.select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = BundleWriter(folder)
        for batch in batches:
            ids, refers = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
            places = []
            for page_id, url, html, digest, response in zip(ids, batch["url"], batch["html"], batch["digest"], refers):
                page_id, response = (None if pd.isna(x) else int(x) for x in (page_id, response))
                places.append(writer.add(warc_record(page_id, url, html.encode("utf-8", "replace"), digest, response, date)))
            yield pd.DataFrame(places, columns=["bundle", "frame", "offset", "length"]).assign(page_id=ids.to_numpy())[["page_id", "bundle", "frame", "offset", "length"]].astype({"page_id": "Int64"})
        writer.close()

    return staged(records.mapInPandas(write, _INDEX), "warc-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read whole bundles back, frame by frame, through their seek tables.

    Returns a row for each record: ``page_id``, ``payload_bytes``, ``payload_digest`` (lower-case hex SHA-1, worked out
    anew from a response's payload), ``record_type`` and ``refers_to``. A revisit states the size and digest of the
    payload that it leaves out.
    """
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = _open(folder)
        for batch in batches:
            for bundle in batch["bundle"]:
                with storage.open_input_file(f"{root}/{bundle}") as file:
                    yield pd.DataFrame(seek_table(file), columns=["start", "length"]).assign(bundle=bundle)[["bundle", "start", "length"]]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = _open(folder)
        for batch in batches:
            for bundle, part in batch.groupby("bundle"):
                with storage.open_input_file(f"{root}/{bundle}") as file:
                    for start, length in zip(part["start"], part["length"]):
                        yield _summaries(parse_records(_read_frame(file, int(start), int(length))))

    listed = index.select("bundle").distinct().mapInPandas(frames, "bundle string, start long, length long")
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    return listed.repartition(tasks, "bundle", "start").mapInPandas(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _summaries(records: Iterable[tuple[dict[str, str], bytes]]) -> pd.DataFrame:
    rows = []
    for headers, block in records:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = headers["WARC-Type"]
        size = int(http.rpartition(b"Content-Length: ")[2])
        if kind == "response" and size != len(payload):
            raise ValueError(f"{headers['WARC-Record-ID']} has {len(payload)} bytes of {size}")
        digest = hashlib.sha1(payload).hexdigest() if kind == "response" else headers["WARC-Payload-Digest"].removeprefix("sha1:")
        rows.append((_page(headers["WARC-Record-ID"]), size, digest, kind, _page(headers.get("WARC-Refers-To", ""))))
    return pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})


def _page(name: str) -> int | None:
    return int(name[10:-1]) if name.startswith("<urn:page:") else None


def read_payload(folder: str, bundle: str, frame: int, offset: int, length: int) -> bytes:
    """The payload of one record by its place in the index, reading its frame alone; empty for a revisit."""
    storage, root = _open(folder)
    with storage.open_input_file(f"{root}/{bundle}") as file:
        data = _read_frame(file, *seek_table(file)[frame])[offset : offset + length]
    return next(parse_records(data))[1].partition(b"\r\n\r\n")[2]

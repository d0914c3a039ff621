"""Web archives on shared storage: writing, a two-level index, and reading by URL.

Pages become WARC records, each a gzip member of its own.  Of pages with equal
contents the one with the largest page_id is kept as a response, and the
others become revisit records that refer to it.

The index holds a line per record, sorted by the URL with its host reversed,
so that a site's pages lie together.  Its lines are compressed in blocks.  Next
to each index file lies a sparse directory with the first key of every block.
A reader searches the first keys of the files, then the directory, by halves,
reads that one block, and then just the bytes of the record.

Tasks write new files under names of their own and report what they wrote, so
a repeated task does no harm.  Files of a lost task are in no index.

A null page content counts as empty and a null URL as an empty one.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workweb.session import materialize, scratch_path

#: Index lines in one compressed block.
BLOCK_LINES = 1000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ENTRY = "key string, page_id long, file string, offset long, length long"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; any that pyarrow knows (local, HDFS, S3, ...)."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def url_key(url: Column) -> Column:
    """The URL without scheme and with its host reversed: com,example,blog)/page."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str, payload: bytes, original: int | None, date: str) -> bytes:
    revisit = original is not None and original != page_id
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", " ".join(url.split())),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Payload-Length", str(len(payload))),
    ]
    if revisit:
        fields += [
            ("WARC-Refers-To", f"<urn:page:{original}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    block = _HTTP if revisit else _HTTP + payload
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) below ``folder``; where each record lies: key, page_id, file, offset, length."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")
    )
    originals = materialize(
        rows.groupBy(F.sha1("html").alias("digest")).agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original"),
        "repeated-payloads",
    )
    marked = rows.join(originals, F.sha1("html") == F.col("digest"), "left").select(
        "page_id", "url", "html", "original", url_key(F.col("url")).alias("key")
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _storage(folder)
        storage.create_dir(base, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with storage.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page_id, url, html, original, _ in zip(*(c.to_pylist() for c in batch.columns)):
                    data = _gzip(_record(page_id, url, html.encode("utf-8", "surrogatepass"), original, date))
                    out.write(data)
                    places.append((offset, len(data)))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key"), batch.column("page_id"), pa.array([name] * len(places), pa.string()),
                        pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64()),
                    ],
                    ["key", "page_id", "file", "offset", "length"],
                )

    return materialize(marked.mapInArrow(write, _ENTRY), "archive-records")


def _place(key: str, page_id: int | None) -> list:
    """A record's place in the order of the index; null ids come first, as Spark sorts them."""
    return [key, page_id is not None, page_id or 0]


def write_index(records: DataFrame, folder: str) -> DataFrame:
    """Index ``records`` below ``folder``; the first key of each index file: first (JSON), file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _storage(folder)
        storage.create_dir(base, recursive=True)
        name, offset, directory, lines = f"{uuid.uuid4().hex}.index.gz", 0, [], []
        with storage.open_output_stream(f"{base}/{name}", compression=None) as out:

            def close_block() -> int:
                data = _gzip("\n".join(map(json.dumps, lines)).encode())
                out.write(data)
                directory.append([lines[0][:3], offset, len(data)])
                return offset + len(data)

            for batch in batches:
                for key, page_id, *where in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append([*_place(key, page_id), *where])
                    if len(lines) == BLOCK_LINES:
                        offset = close_block()
                        lines = []
            if lines:
                offset = close_block()
        if directory:
            with storage.open_output_stream(f"{base}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"first": [json.dumps(directory[0][0])], "file": [name]})

    ordered = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialize(ordered.mapInArrow(write, "first string, file string"), "index-files")


class _Reader:
    """Finds records through the index; keeps the files that it reads now open."""

    def __init__(self, folder: str, files: list[tuple[list, str]]) -> None:
        self._storage, self._base = _storage(folder)
        self._firsts, self._names = [f[0] for f in files], [f[1] for f in files]
        self._open: dict[str, pa.NativeFile] = {}
        self._directory: tuple[str, list] = ("", [])
        self._block: tuple[tuple[str, int], list] = (("", 0), [])

    def _bytes(self, name: str, offset: int, length: int) -> bytes:
        if name not in self._open:
            if len(self._open) >= 64:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._storage.open_input_file(f"{self._base}/{name}")
        file = self._open[name]
        file.seek(offset)
        return zlib.decompress(file.read(length), 31)

    def _entry(self, place: list) -> list | None:
        name = self._names[max(bisect.bisect_right(self._firsts, place) - 1, 0)]
        if self._directory[0] != name:
            with self._storage.open_input_file(f"{self._base}/{name}.directory") as file:
                self._directory = name, json.loads(file.read())
        blocks = self._directory[1]
        first, offset, length = blocks[max(bisect.bisect_right(blocks, place, key=lambda b: b[0]) - 1, 0)]
        if self._block[0] != (name, offset):
            self._block = (name, offset), [json.loads(line) for line in self._bytes(name, offset, length).split(b"\n")]
        lines = self._block[1]
        at = bisect.bisect_left(lines, place, key=lambda line: line[:3])
        return lines[at] if at < len(lines) and lines[at][:3] == place else None

    def record(self, key: str, page_id: int | None) -> tuple[dict[str, str], bytes] | None:
        """Header fields and payload of a record, None where the archive has none."""
        entry = self._entry(_place(key, page_id)) if self._names else None
        if entry is None:
            return None
        head, _, block = self._bytes(*entry[3:]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        return fields, block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_records(wanted: DataFrame, folder: str, index: DataFrame) -> DataFrame:
    """The records of ``wanted`` (page_id, url) as the archive has them.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest
    and html (null for a revisit).  Pages that aren't archived are missing.
    A response whose payload doesn't fit its digest ends the query.
    """
    # One row per index file, of which there are as many as tasks that wrote it.
    files = sorted((json.loads(r["first"]), r["file"]) for r in index.collect())
    keys = wanted.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(folder, files)
        for batch in batches:
            made = []
            for key, page_id in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist()):
                if (found := reader.record(key, page_id)) is None:
                    continue
                fields, payload = found
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = fields["WARC-Type"] == "response"
                if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the record of page {page_id} is damaged")
                made.append((
                    page_id, fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To")), int(fields["Payload-Length"]), digest,
                    payload.decode("utf-8", "replace") if response else None,
                ))
            columns = list(zip(*made)) or [()] * 6
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"],
            )

    ordered = keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
    )


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the work folder and read every one of them back through the index."""
    folder = scratch_path(pages.sparkSession, "archive")
    index = write_index(write_archive(pages, folder), folder)
    return read_records(pages, folder, index)

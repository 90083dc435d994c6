"""Web archives (WARC) of gzip members: written by tasks, read back in byte ranges.

Every record is a gzip member of its own. A task that is given a range of a file looks for the
magic bytes of a member, decodes each place found, and takes those that start with a record's
version line. A record belongs to the range in which it starts, wherever it ends, so files of
any size are read in parallel without an index.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.hot_keys import join_groups
from caseatlas.session import stored

# Equal payloads below this size are stored again, since a reference would be no shorter.
SMALLEST_REVISIT = 100
RANGE_BYTES = 1 << 26
READ_BYTES = 1 << 20

_MAGIC = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
RECORDS = ("path string, position long, record_type string, page_id long, url string, date string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Add payload_digest (SHA-256) and refers_to to pages (page_id, url, payload).

    Of equal payloads of at least ``smallest`` bytes the page with the smallest page_id is kept
    whole; ``refers_to`` names it on the others and is null elsewhere. Pages that repeat the
    smallest page_id are all kept whole, and so are those of a group without any page_id.
    """
    hashed = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("payload_digest", F.sha2("payload", 256))
    groups = hashed.filter(F.octet_length("payload") >= smallest).groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("members"), F.min("page_id").alias("first"))
    groups = stored(groups.filter("members > 1"), "equal-payloads")
    joined = join_groups(hashed, groups, "payload_digest", pages.count(), F.xxhash64("page_id", "url"), "left")
    return joined.select("page_id", "url", "payload", "payload_digest", F.when(
        ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps only the HTTP headers of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    name = lambda page_id: f"<{_ID}{'' if page_id is None else page_id}>"
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page["page_id"]), "WARC-Date": date,
               "WARC-Payload-Digest": f"sha256:{page['payload_digest']}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": len(block)}
    if page["url"] is not None:
        headers["WARC-Target-URI"] = quote(page["url"], safe="".join(map(chr, range(0x21, 0x7F))))
    if revisit:
        headers |= {"WARC-Refers-To": name(page["refers_to"]), "WARC-Profile": _REVISIT_PROFILE}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages (page_id, url, payload) as archives under ``folder``; return their (path, length).

    One archive per task, one record per page, a null payload written as an empty one.
    Characters that a URI cannot hold are percent-encoded. ``date`` is the records' date, by default
    now. A task that runs twice writes two archives; only the returned ones are complete and
    belong to the result.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, length = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    page = dict(zip(batch.schema.names, (value.as_py() for value in values)))
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(_record(page, date)) + packer.flush()
                    out.write(member)
                    length += len(member)
        yield pa.record_batch({"path": [f"{folder}/{name}"], "length": [length]})

    return stored(mark_revisits(pages).mapInArrow(write, "path string, length long"), "archives")


def _member(source: BinaryIO, position: int) -> tuple[bytes, int] | None:
    """The record that the gzip member at ``position`` holds and where the member ends, if it is one."""
    source.seek(position)
    unpacker, parts, read = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpacker.eof and (data := source.read(READ_BYTES if parts else 1 << 12)):
            read += len(data)
            parts.append(unpacker.decompress(data))
            if read == len(data) and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return (b"".join(parts), position + read - len(unpacker.unused_data)) if unpacker.eof else None


def records_within(source: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(position, record) of every member that starts in [start, end) of ``source``."""
    position = start
    while position < end:
        source.seek(position)
        # Two bytes more, so that a magic number across two reads is seen.
        data = source.read(min(READ_BYTES, end - position) + len(_MAGIC) - 1)
        found = data.find(_MAGIC)
        if found < 0:
            position += max(1, len(data) - len(_MAGIC) + 1)
            continue
        member = _member(source, position + found)
        if member:
            yield position + found, member[0]
        position = member[1] if member else position + found + 1


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_id(value: str | None) -> int | None:
    text = (value or "").strip("<>").removeprefix(_ID)
    return int(text) if text.lstrip("-").isdecimal() else None


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORDS`` that a record itself holds.

    Payloads are digested anew. A revisit has none: its digest and size are those in its headers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, block = fields.get("warc-type"), rest[:int(fields.get("content-length", len(rest)))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", 0)) if kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {"record_type": kind, "page_id": _page_id(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"), "refers_to": _page_id(fields.get("warc-refers-to")), "payload_bytes": size,
            "payload_digest": digest if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
            "payload": None if kind == "revisit" else payload}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives ``files`` (path, length), with its place and payload, as in ``RECORDS``.

    A task holds one record at a time besides its output. Bytes that are no whole record, such
    as a cut last one, are passed over. An archive kept uncompressed within a record can be taken
    for records of its own where a range starts inside it.
    """
    last = F.greatest(F.col("length") - 1, F.lit(0))
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + range_bytes, F.col("length")).alias("end"))
    schema = pa.schema([("path", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()),
                        ("url", pa.string()), ("date", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, path = pafs.FileSystem.from_uri(place["path"])
                rows, held = [], 0
                with store.open_input_file(path) as source:
                    for position, record in records_within(source, place["start"], place["end"]):
                        rows.append({"path": place["path"], "position": position} | parse_record(record))
                        held += len(record)
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, RECORDS)

"""Web pages to WARC archives and back.

Archives are sequences of gzip members, one per record.  A page whose payload an
earlier page already has is stored as a revisit record, which keeps only the
response's headers.  The reader walks an archive front to back with constant
memory per record: it inflates one member at a time, takes blocks by their
declared length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import ROW, saved, text_slices, with_row
from lakegate.llm.store import open_file, write_file

READ_BYTES = 1 << 16
STORED_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """One WARC record; ``http`` and ``payload`` are the parts of its block."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(fields: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def _parse(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_record(page: int | None, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member; a revisit leaves the payload out and names the page it repeats."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if revisit else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {target}')}>"),
        ("WARC-Date", STORED_DATE),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{payload_digest}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Page-ID", "" if page is None else page),
    ]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("Refers-To-Page-ID", "" if refers_to is None else refers_to)]
    fields.append(("Content-Length", len(block)))
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _lines(fields) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[Iterator[bytes]]:
    """The inflated chunks of each gzip member in turn; a member must be read to its end."""
    raw = source.read(READ_BYTES)
    while raw:
        state = {"raw": raw}

        def chunks() -> Iterator[bytes]:
            inflate, data = zlib.decompressobj(31), state["raw"]
            while not inflate.eof:
                if not data and not (data := source.read(READ_BYTES)):
                    raise ValueError("archive ends inside a record")
                yield inflate.decompress(data, READ_BYTES * 16)
                data = inflate.unconsumed_tail
            state["raw"] = inflate.unused_data

        yield chunks()
        raw = state["raw"] or source.read(READ_BYTES)


def read_records(source) -> Iterator[Record]:
    """Records of an open archive in order; a wrong length or digest raises ValueError."""
    for chunks in _members(source):
        data = bytearray()
        for chunk in chunks:
            data += chunk
        head, found, rest = bytes(data).partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError("no WARC record header")
        headers = _parse(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is not as long as declared")
        if headers["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {headers.get('warc-record-id')} has a wrong block digest")
        lines, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and headers["warc-payload-digest"] != f"sha1:{digest(payload)}":
            raise ValueError(f"record {headers.get('warc-record-id')} has a wrong payload digest")
        yield Record(headers, _parse(lines), payload)


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Decide each page's record: adds digest_hex, revisit and refers_to to page_id, url and html.

    Of equal payloads of at least ``min_revisit_bytes``, the page with the
    smallest id is the response (null ids come last; of repeated rows one is) and
    the others revisit it.  Only digests that repeat take part in the join, and
    payloads themselves are never grouped.
    """
    rows = with_row(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))).withColumn(
        "digest_hex", F.sha1(F.col("html").cast("binary"))
    )
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", ROW)
    first = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest_hex").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").select("digest_hex", "first")
    eligible = rows.join(repeated, "digest_hex", "left")
    revisit = F.col("first").isNotNull() & (F.octet_length("html") >= min_revisit_bytes) & (F.col(f"first.{ROW}") != F.col(ROW))
    revisit = F.coalesce(revisit, F.lit(False))
    return eligible.select(
        "page_id", "url", "html", "digest_hex", revisit.alias("revisit"), F.when(revisit, F.col("first.page_id")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page, one archive per partition; returns path and records of each archive.

    A null html is an empty payload.  An empty table gives no archives.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "html")
        first = next(slices, None)
        if first is None:
            return

        def fill(out) -> int:
            batch, n = first, 0
            while batch is not None:
                for row in batch.to_pylist():
                    name = base64.b32encode(bytes.fromhex(row["digest_hex"])).decode()
                    out.write(write_record(row["page_id"], row["url"], row["html"].encode(), name, row["refers_to"], row["revisit"]))
                    n += 1
                batch = next(slices, None)
            return n

        path, n = write_file(folder, f"pages-{TaskContext.get().partitionId():05d}.warc.gz", fill)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return saved(plan_records(pages, min_revisit_bytes).mapInArrow(write, "path string, records long"), "archives")


_COLUMNS = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
}


def read_archives(spark: SparkSession, archives: DataFrame, with_html: bool = True) -> DataFrame:
    """One row per record of the archives that ``write_archives`` lists.

    page_id, payload_bytes and payload_digest (both of the full payload, also for
    revisits), record_type, refers_to, url and, if asked for, html (null for
    revisits, whose payload is in the response).
    """
    names = [n for n in _COLUMNS if with_html or n != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda text: int(text) if text else None
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_file(path) as source:
                    rows, size = [], 0
                    for r in read_records(source):
                        kind = r.headers["warc-type"]
                        rows.append(
                            {
                                "page_id": whole(r.headers["page-id"]),
                                "payload_bytes": int(r.http["content-length"]),
                                "payload_digest": r.headers["warc-payload-digest"].removeprefix("sha1:"),
                                "record_type": kind,
                                "refers_to": whole(r.headers.get("refers-to-page-id")),
                                "url": r.headers["warc-target-uri"],
                                "html": r.payload.decode() if with_html and kind == "response" else None,
                            }
                        )
                        size += len(r.payload) + 200
                        if size > 4 << 20:
                            yield _batch(rows, names)
                            rows, size = [], 0
                    yield _batch(rows, names)

    schema = ", ".join(f"{n} {'long' if _COLUMNS[n] == pa.int64() else 'string'}" for n in names)
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], _COLUMNS[n]) for n in names], names)

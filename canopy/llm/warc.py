"""Web archives (WARC 1.1, gzip) written from pages and read back record by record.

Every record is a gzip member of its own, so a reader can start at any record
and other archive tools can read the files.  A payload that occurs more than
once is stored once; its other captures become ``revisit`` records that name
the stored one.

Spark writes and reads the files itself, so any store it knows will do.  Its
text writer takes raw bytes but insists on a separator after each row: the
last byte of a gzip member is the top byte of its length, which is 0, so that
byte is left to the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = "urn:page:"
UNNAMED = "unnamed"
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK_BYTES = 1 << 16
RECORD_COLUMNS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{UNNAMED if page_id is None else page_id}>"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=URI_CHARACTERS)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    member = gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z", file_records: int = 20_000) -> None:
    """Write ``pages`` (page_id, url, html) as archive files in the new folder ``path``.

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the
    largest page_id is the response and the others revisit it.  A null html is
    an empty payload.  Pages that repeat the largest page_id are all
    responses, and so is every row without a page_id.  Characters of a url
    that URIs do not allow are percent-encoded.  An empty table gives no record.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = F.length("payload") >= min_bytes
    stored = pages.filter(large).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (
        pages.filter(large).select("page_id", "digest").join(stored, "digest").filter("page_id != stored_id")
        .groupBy("page_id", "digest").agg(F.max("stored_id").alias("refers_to"))
    )

    @F.pandas_udf("binary")
    def record(ids: pd.Series, urls: pd.Series, payloads: pd.Series, refers: pd.Series) -> pd.Series:
        number = lambda text: None if text is None else int(text)
        rows = zip(ids, urls, payloads, refers)
        return pd.Series([record_bytes(number(i), u, bytes(p), number(r), date)[:-1] for i, u, p, r in rows], dtype=object)

    page_id, refers_to = (F.col(c).cast("string") for c in ("page_id", "refers_to"))  # whole even beside nulls
    records = pages.join(revisits, ["page_id", "digest"], "left").select(record(page_id, "url", "payload", refers_to).cast("string"))
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", file_records).text(path)


def inflated(content: bytes) -> Iterator[bytes]:
    """The members of a gzip file one by one, fed to zlib in small pieces."""
    view, at = memoryview(content), 0
    while at < len(view):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if at >= len(view):
                raise EOFError("the file ends inside a record")
            piece = view[at : at + CHUNK_BYTES]
            parts.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        yield b"".join(parts)


def header_fields(head: bytes) -> dict[str, str]:
    """The fields below the first line of a header, by lower-case name."""
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> tuple:
    """One record as a row of ``RECORD_COLUMNS``; the block is framed by its content length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    number = lambda text: int(text) if text.isascii() and text.isdigit() else None
    page = lambda field: int(n) if (n := fields.get(field, "").strip("<>").removeprefix(RECORD_ID)).lstrip("-").isdigit() else None
    kind, length = fields.get("warc-type"), number(fields.get("content-length", ""))
    revisit, payload, stated_size = kind == "revisit", rest[:length] if length is not None else rest.removesuffix(b"\r\n\r\n"), None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated_size = number(header_fields(http).get("content-length", ""))
    method, _, stated = fields.get("warc-payload-digest", "").rpartition(":")
    problem, own = None, None if revisit else payload_digest(payload)
    if length is None or rest[length:] != b"\r\n\r\n":
        problem = "content length does not frame the record"
    elif not revisit and (stated_size not in (None, len(payload)) or (method.lower() == "sha1" and stated.upper() != own)):
        problem = "payload does not match its digest"
    size, digest = stated_size if revisit else len(payload), stated if method.lower() == "sha1" else own
    return page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"), None if revisit else payload, size, digest, problem


def read_archives(spark: SparkSession, path: str, batch_records: int = 500) -> DataFrame:
    """All records of the gzip archive files under ``path``, one row each (``RECORD_COLUMNS``).

    The payload is what follows the HTTP header, or the whole block of a record
    without one, such as ``warcinfo``.  A revisit has no payload, but keeps the
    size and digest of the one it refers to.  Fields that a record lacks are
    null, and so are ids that don't name a page; a missing digest is computed.
    A payload that does not match its digest is returned with the ``problem``.
    Where a file is damaged or cut off, a row with nothing but the ``problem``
    stands for the rest of it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
        frame = lambda rows: pd.DataFrame(rows, columns=names, dtype=object)
        for batch in batches:
            for content in batch["content"]:
                rows, records = [], inflated(content)
                while True:
                    try:
                        record = next(records, None)
                    except (EOFError, zlib.error) as e:
                        rows.append((None,) * (len(names) - 1) + (f"the rest of the file can't be read: {e}",))
                        break
                    if record is None:
                        break
                    if record:
                        rows.append(parse_record(record))
                    if len(rows) >= batch_records:
                        yield frame(rows)
                        rows = []
                if rows:
                    yield frame(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInPandas(read, RECORD_COLUMNS)

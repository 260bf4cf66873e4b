"""Web archives (WARC 1.1) written and read by Spark.

Every record is a gzip member of its own. Members are written through Spark's
text sink, so they reach any store that Spark writes to and a failed task
leaves no partial archive. A line ends in a zero byte: a member of under 16 MB
ends in one anyway and gives its own up for it; after a larger one it is
padding, which readers skip.

A payload is stored once. Further records with the same payload are revisits,
which hold the response's headers and refer to the record that has the body.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import small_batches
from larkspur.session import scratch_path

#: Payload bytes in one archive file on average, since a file is read as one value; and its records at most.
FILE_BYTES, RECORDS_PER_FILE = 256 << 20, 5000
#: Bytes decompressed at a time.
CHUNK = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id long, url string, type string, refers_to long, payload_bytes long, payload_digest string, payload binary, urn string"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    """Percent-encode control characters, which would end a header line, and the percent sign itself."""
    return re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _plain_value(text: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), text)


def record(record_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit of record ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _header_value(url), "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}", "WARC-Profile": None if first is None else _REVISIT,
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   smallest_revisit: int = 0, captured: dt.datetime | None = None) -> None:
    """Write a record for each page to archives under ``path``.

    Of pages with equal payloads of ``smallest_revisit`` bytes or more, the one
    with the largest id holds the payload. A null page is an empty payload, a
    null URL leaves the target out. Ids must be unique and not null.
    """
    small_batches(pages.sparkSession)
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= smallest_revisit, F.sha1("payload")))
    shared = rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("digest is not null and n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").select("id", "url", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("first"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [record(*row, date) for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "first")), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([m.removesuffix(b"\0") if len(m) and m[-1] == 0 else m for m in made], pa.binary())], names=["member"])

    n, volume = pages.agg(F.count("*"), F.sum(F.octet_length(html_column))).first()
    records = max(1, min(RECORDS_PER_FILE, FILE_BYTES * n // max(volume or 0, 1)))
    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records).text(path))


def _blocks(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in turn, decompressing member by member and chunk by chunk."""
    at = 0
    view = memoryview(archive)
    while at < len(archive):
        if archive[at] == 0:
            at += 1
            continue
        member, held, head, size = zlib.decompressobj(31), bytearray(), None, 0
        while not member.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            held += member.decompress(view[at : at + CHUNK])
            at = min(at + CHUNK, len(archive)) - len(member.unused_data)
            if head is None and (end := held.find(b"\r\n\r\n")) >= 0:
                version, *lines = held[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:20]!r}")
                head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                size = int(head["content-length"])
                del held[: end + 4]
        if head is None or len(held) != size + 4 or held[size:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        yield head, bytes(held[:size])


def _checked(head: dict[str, str], name: str, data: bytes) -> str | None:
    """The digest that a header states, if any; one by SHA-1 must be that of the data."""
    algorithm, _, digest = head.get(name, "").partition(":")
    if algorithm.lower() == "sha1" and digest != _digest(data):
        raise ValueError(f"{name} of {head.get('warc-record-id')} differs")
    return digest or None


def parse_archive(archive: bytes) -> Iterator[tuple]:
    """The records of one archive as rows; wrong digests and lengths raise an error."""
    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return found and int(found[1])

    for head, block in _blocks(archive):
        _checked(head, "warc-block-digest", block)
        kind, url, urn = head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-record-id")
        payload, size, digest, refers_to = block, len(block), None, None
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            size = int(stated[1]) if stated else len(payload)
            if kind == "revisit":
                payload, refers_to = None, number(head.get("warc-refers-to"))
                digest = head.get("warc-payload-digest", "").partition(":")[2] or None
            elif stated and size != len(payload):
                raise ValueError(f"payload length of {urn} differs")
            elif stated:  # otherwise the payload may be coded in chunks, and its digest is of another form
                digest = _checked(head, "warc-payload-digest", payload)
        yield number(urn), None if url is None else _plain_value(url), kind, refers_to, size, digest, payload, urn


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: its id, URL, type, the record it refers to, and the payload with its size and digest.

    A revisit has no payload of its own (null); size and digest are those of
    the full payload. Archives of other writers can be read too, if each
    record is a gzip member: ``urn`` names any record, while ``record_id`` and
    ``refers_to`` are null unless ``write_archives`` gave them; records that
    are no HTTP message, such as ``warcinfo``, have their block as payload. An
    archive that is cut off or altered stops the read.
    """
    fields = ["record_id", "url", "type", "refers_to", "payload_bytes", "payload_digest", "payload", "urn"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for row in parse_archive(archive.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=fields)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=fields)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``pages`` written to web archives and read back: size, digest and kind of each record."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")

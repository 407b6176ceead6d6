"""WARC archives: writing, normalising monolithic gzip files, and reading by offset.

Many archives are one gzip stream over all their records, which can only be read from the
start.  The normaliser inflates such a file once and rewrites every record as a gzip member
of its own, with an index of offsets beside it, so that any record can be read alone.

Executors write to a folder that all of them share.  Every attempt of a task writes files
of its own, and only those of the attempt that succeeded are listed in its result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import column_values, record_batches, run_folder, staged, whole_text

VERSION = b"WARC/1.1"
DATE = "1970-01-01T00:00:00Z"
ARCHIVE = pa.schema([("archive", pa.string()), ("records", pa.int64())])
RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int64())])


def store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record.  A revisit has no payload, but says how long and which it was."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE, "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": str(len(payload)),
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile":
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Fields, body and original bytes of the next record; None at the end."""
    first = stream.readline()
    if not first:
        return None
    if first.strip() != VERSION:
        raise ValueError(f"not a WARC record: {first[:40]!r}")
    raw, fields = [first], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    length = int(fields["content-length"])
    body = stream.read(length)
    end = stream.read(4)
    if len(body) < length or end != b"\r\n\r\n":
        raise ValueError("a WARC record is cut off")
    return fields, body, b"".join([*raw, line, body, end])


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with the payload and, for repeats, the page they repeat.

    Of equal payloads of at least ``least_bytes`` bytes, that with the largest page_id is the
    original.  Only payloads that occur more than once are joined, by digest.
    """
    hashed = pages.select("page_id", "url", whole_text("html").alias("payload"), F.sha1(whole_text("html")).alias("digest"))
    originals = (hashed.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    return (hashed.join(originals, "digest", "left")
            .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """One monolithic archive for each task, below ``folder``: (archive, records)."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        files, root = store(folder)
        archive, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{archive}", compression=None) as sink, \
                gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0) as out:
            for batch in batches:
                for row in zip(*(column_values(batch, name) for name in ("page_id", "url", "payload", "refers_to"))):
                    out.write(record(*row))
                    records += 1
        yield archive, records

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(
        lambda batches: record_batches(written(batches), ARCHIVE), "archive string, records long")


def normalise(source: BinaryIO, sink: BinaryIO) -> list[tuple[str, int, int]]:
    """Rewrite a gzip stream with a member for each record; returns (record id, offset, length)."""
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream, io.BufferedReader(stream, 1 << 20) as records:
        while found := read_record(records):
            press = zlib.compressobj(6, wbits=31)
            member = press.compress(found[2]) + press.flush()
            sink.write(member)
            index.append((found[0]["warc-record-id"], offset, len(member)))
            offset += len(member)
    return index


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive of ``folder`` and write its index as JSON lines beside it: (archive, records)."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        files, root = store(folder)
        for batch in batches:
            for archive in column_values(batch, "archive"):
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                with files.open_input_stream(f"{root}/{archive}", compression=None) as source, \
                        files.open_output_stream(f"{root}/{name}", compression=None) as sink:
                    index = normalise(source, sink)
                with files.open_output_stream(f"{root}/{name}.index", compression=None) as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                yield name, len(index)

    return archives.mapInArrow(lambda batches: record_batches(rewritten(batches), ARCHIVE, 1), "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, found by offset; payload digests are checked."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        files, root = store(folder)
        for batch in batches:
            for archive in column_values(batch, "archive"):
                with files.open_input_stream(f"{root}/{archive}.index", compression=None) as lines:
                    index = [json.loads(line) for line in lines.read().splitlines()]
                with files.open_input_file(f"{root}/{archive}") as source:
                    for name, offset, length in index:
                        source.seek(offset)
                        fields, body, _ = read_record(io.BytesIO(gzip.decompress(source.read(length))))
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if fields["warc-record-id"] != name or not revisit and payload_digest(body) != digest:
                            raise ValueError(f"damaged record {name} in {archive}")
                        yield (_page(name), int(fields["x-payload-length"]) if revisit else len(body), digest,
                               fields["warc-type"], _page(fields.get("warc-refers-to", "")), archive, offset)

    return archives.mapInArrow(
        lambda batches: record_batches(found(batches), RECORD),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, position long")


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives, normalise them and read them back.

    Returns a row per page: page_id, payload_bytes, payload_digest, record_type, refers_to,
    archive and position.  A NULL html is an empty payload.  Of rows that share payload and
    page_id all are alike.  A page without page_id is archived without a number.  Other
    columns of ``pages`` are ignored.  The archives last as long as the session.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "archives")
    files, root = store(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    files.create_dir(root)
    folder = folder if ":" in folder else f"file://{folder}"
    monolithic = staged(write_archives(with_revisits(pages, least_bytes), folder), "monolithic")
    number = max(1, monolithic.count())
    rewritten = staged(normalise_archives(monolithic.repartition(number), folder), "normalised")
    return read_archives(rewritten.repartition(number), folder)

"""Web archives: writing pages, normalising whole-file gzip archives, and reading records back.

Some tools compress an archive as one gzip stream, so a record can only be reached by
inflating everything before it. The normaliser inflates such a stream once, writes every
record as a gzip member of its own and leaves a sidecar index of member offsets, after
which any record can be read alone. Tasks stream records in blocks, whatever their size.

Files go through pyarrow's file systems, so a folder may be local to all machines, HDFS or
an object store. Each task attempt writes files under a fresh name, and only names that a
finished task returned are used, so a lost executor leaves no half-written archive in use.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from gzip import GzipFile
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import staged
from signupflow.session import run_folder

BLOCK = 1 << 20
PAGE_URN = "urn:page:"
INDEX_SCHEMA = "archive string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "archive string, offset long, length long"
)


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """`pages` with payload_digest and refers_to, the smallest page_id with an equal payload, for all but that page.

    Copies without a page_id refer to it too, repeated rows of that page do not. Payloads under
    `least_bytes` never refer to others. Only digests that occur more than
    once are joined back, so pages move between machines only when there are many copies.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    copies = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = pages.join(staged(copies, "page_copies"), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))).drop("first_page")


def page_record(page_id: int | None, url: str | None, html: bytes | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    html = html or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    name = f"{PAGE_URN}{'' if page_id is None else page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    lines.append("WARC-Target-URI: " + (re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url else name))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{PAGE_URN}{refers_to}>")
    block = http if refers_to is not None else http + html
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str, date: str, file_bytes: int = 1 << 30, level: int = 1) -> DataFrame:
    """Write `pages` (see `with_revisits`) as whole-file gzip archives of about `file_bytes` before compression.

    Returns the archives, one row each. Compression is light, as `normalise` repacks them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, size, names = None, 0, []
        for batch in batches:
            columns = [batch.column(i) for i in range(2)] + [batch.column(2).cast(pa.binary())] + [batch.column(i) for i in (3, 4)]
            for row in zip(*columns):
                if out is None or size > file_bytes:
                    if out:
                        out.write(packer.flush())
                        out.close()
                    names.append(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{names[-1].rpartition('/')[2]}", compression=None), 0
                    packer = zlib.compressobj(level, wbits=31)
                record = page_record(*(x.as_py() for x in row), date)
                size += len(record)
                out.write(packer.compress(record))
        if out:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return staged(pages.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(write, "archive string"), "archives")


def header_of(lines: Iterable[bytes]) -> dict[str, str]:
    """Named fields of a WARC or HTTP header, names in lower case."""
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in fields if colon}


def next_header(stream: BufferedReader) -> bytes:
    """The raw header of the next record, with its closing empty line; empty at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:80]!r}")
    lines = [line]
    while line not in (b"\r\n", b"\n", b""):
        lines.append(line := stream.readline())
    return b"".join(lines)


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each archive of `archives(archive)` so that every record is its own gzip member.

    The new file lies in `folder` with an index beside it, `<name>.index`, one JSON line per
    record with offset, length, id and type. Returns the same index as rows (archive,
    offset, length). Archives already written member by member come out the same way; a
    cut-off archive raises an error; an archive without records gives an empty one.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for source in (a.as_py() for batch in batches for a in batch.column(0)):
            name = f"{uuid.uuid4().hex}.warc.gz"
            index: list[tuple[int, int]] = []
            origin, path = fs.FileSystem.from_uri(source)
            with origin.open_input_stream(path, compression=None) as raw, store.open_output_stream(f"{root}/{name}", compression=None) as out, store.open_output_stream(f"{root}/{name}.index") as side:
                stream, at = BufferedReader(GzipFile(fileobj=raw), BLOCK), 0
                while header := next_header(stream):
                    fields = header_of(header.splitlines())
                    packer, start = zlib.compressobj(level, wbits=31), at
                    at += out.write(packer.compress(header))
                    left = int(fields["content-length"])
                    while left:
                        block = stream.read(min(left, BLOCK))
                        if not block:
                            raise EOFError(f"{source} ends inside a record")
                        left -= len(block)
                        at += out.write(packer.compress(block))
                    at += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    index.append((start, at - start))
                    entry = {"offset": start, "length": at - start, "id": fields.get("warc-record-id"), "type": fields.get("warc-type")}
                    side.write(json.dumps(entry).encode() + b"\n")
            offsets, lengths = zip(*index) if index else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"] * len(index), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["archive", "offset", "length"],
            )

    return staged(archives.select("archive").mapInArrow(rewrite, INDEX_SCHEMA), "archive_index")


def read_record(data: bytes) -> tuple:
    """page_id, url, payload_bytes, payload_digest, record_type and refers_to of one gzip member."""
    text = zlib.decompress(data, wbits=31)
    head, _, rest = text.partition(b"\r\n\r\n")
    warc = header_of(head.splitlines())
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = warc.get(name, "").strip("<>").removeprefix(PAGE_URN)
        return int(number) if number else None

    kind = warc["warc-type"]
    if kind == "revisit":
        size, digest = int(header_of(http.splitlines())["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return page("warc-record-id"), warc.get("warc-target-uri"), size, digest, kind, page("warc-refers-to")


def read_pages(index: DataFrame) -> DataFrame:
    """One row per indexed record, each read alone at its offset; digest and length come from the stored payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, opened, source = [], "", None
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != opened:
                    if source:
                        source.close()
                    store, path = fs.FileSystem.from_uri(archive)
                    source, opened = store.open_input_file(path), archive
                source.seek(offset)
                rows.append((*read_record(source.read(length)), archive, offset, length))
            if source:
                source.close()
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names=names)

    return index.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, least_bytes: int = 100, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive `pages(page_id, url, html)`, normalise the archives and return what they hold, one row per page.

    A NULL html is an empty payload, a NULL url the page's own URN. Pages with equal
    payloads of `least_bytes` or more refer to the one with the smallest page_id; repeated
    rows of that page are all stored in full. `date` is written as every record's date.
    """
    folder = run_folder(pages.sparkSession, "warc")
    archives = write_pages(with_revisits(pages, least_bytes), f"{folder}/whole", date)
    # One row per archive, dealt out evenly: a task repacks one file at a time.
    archives = archives.coalesce(1).repartition(max(1, archives.count()))
    return read_pages(normalise(archives, f"{folder}/members"))

"""Web archives: write pages, make archives randomly readable, read records back.

Writers often compress a whole archive as one gzip stream, so a record can only be reached
by inflating all before it. The normaliser inflates such a stream once, rewrites each
record as a gzip member of its own and writes an index of offsets beside the new file.
Records can then be read in any order, by any number of tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import file_system, read_table, stored
from kestrel.session import default_parallelism, run_folder

#: Bytes of records after which a writer starts another archive.
ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 20
#: Higher levels take much longer and save less than one byte in a hundred.
GZIP_LEVEL = 6
ID_PREFIX = "urn:page:"
CAPTURED = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset bigint, length bigint"


def _block(start: str, fields: dict[str, str]) -> bytes:
    lines = [start, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join([*lines, "", ""]).encode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}
    block = _block("HTTP/1.1 200 OK", http)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>"}
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return _block("WARC/1.1", fields) + block + b"\r\n\r\n"


def read_head(stream) -> tuple[bytes, dict[str, str]]:
    """The next head of a stream, as bytes and as fields with lower-case names; empty at its end."""
    raw = line = stream.readline()
    fields = {}
    while line.strip():
        line = stream.readline()
        raw += line
        name, colon, value = line.decode().partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return raw, fields


def _attempt_name() -> str:
    task = TaskContext.get()
    return f"{task.partitionId():06d}-{task.taskAttemptId()}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows (page_id, url, html, refers_to) as whole-file gzip archives; returns their paths.

    A retried task writes other files, and only those of the attempt that counted are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        out, size, names = None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    names.append(f"pages-{_attempt_name()}-{len(names)}.warc.gz")
                    raw = files.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    out, size = gzip.GzipFile(fileobj=raw, mode="wb", mtime=0, compresslevel=GZIP_LEVEL), 0
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                record = encode_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    out = None
        if out is not None:
            out.close()
            raw.close()
        yield pa.record_batch([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    rows = pages.select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "archive string"), "archive-names")


def _members(source, target) -> Iterator[tuple[int, int]]:
    """Copy the records of an inflated stream as members of their own; yields offset and length."""
    at = 0
    while True:
        head, fields = read_head(source)
        if not head:
            return
        if not head.strip():
            continue
        deflate = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
        size = target.write(deflate.compress(head))
        left = int(fields["content-length"]) + 4
        while left:
            chunk = source.read(min(left, CHUNK_BYTES))
            if not chunk:
                raise ValueError(f"archive ends within the record at {at}")
            left -= len(chunk)
            size += target.write(deflate.compress(chunk))
        size += target.write(deflate.flush())
        yield at, size
        at += size


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member a record; returns the index of all records.

    The index of each new archive also lies beside it, as one JSON line a record. A record
    is copied in chunks, so its size is not bounded by memory.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        count = 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"records-{_attempt_name()}-{count}.warc.gz"
                count += 1
                old_files, old = file_system(path)
                with (
                    old_files.open_input_stream(old, compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as source,
                    files.open_output_stream(f"{root}/{name}", compression=None) as target,
                ):
                    index = list(_members(source, target))
                with files.open_output_stream(f"{root}/{name}.index.jsonl") as out:
                    for offset, length in index:
                        out.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
                offsets, lengths = zip(*index, strict=True) if index else ((), ())
                yield pa.record_batch(
                    [
                        pa.array([f"{folder}/{name}"] * len(index), pa.string()),
                        pa.array(offsets, pa.int64()),
                        pa.array(lengths, pa.int64()),
                    ],
                    ["archive", "offset", "length"],
                )

    dealt = archives.repartition(default_parallelism(archives.sparkSession), "archive")
    return stored(dealt.mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


def parse_record(member: bytes) -> tuple[int, str, int, str, int | None]:
    """page_id, type, payload size, payload digest and the page referred to, of one gzip member."""
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = read_head(stream)
    _, http = read_head(stream)
    number = lambda name: int(fields[name].removeprefix(f"<{ID_PREFIX}").removesuffix(">"))
    page_id, kind = number("warc-record-id"), fields["warc-type"]
    size = int(http["content-length"])
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "revisit":
        return page_id, kind, size, stated, number("warc-refers-to")
    payload = stream.read(size)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest != stated or len(payload) != size:
        raise ValueError(f"record of page {page_id} is damaged")
    return page_id, kind, size, digest, None


def read_records(index: DataFrame) -> DataFrame:
    """The records an index lists, each read at its offset; payloads are checked, not returned."""
    names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    files, inner = file_system(path)
                    opened, source = path, files.open_input_file(inner)
                rows.append(parse_record(source.read_at(length, offset)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

    width = default_parallelism(index.sparkSession)
    dealt = index.select("archive", "offset", "length").repartitionByRange(
        width, "archive", "offset"
    )
    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(
        read,
        "page_id bigint, record_type string, payload_bytes bigint, payload_digest string,"
        " refers_to bigint",
    )


def payload_hash(html: str) -> F.Column:
    """What tells equal payloads; null counts as empty."""
    return F.sha2(F.encode(F.coalesce(html, F.lit("")), "UTF-8"), 256)


def find_revisits(pages: DataFrame) -> DataFrame:
    """Payloads that a page with a smaller id has too: page, digest, and that page as ``refers_to``."""
    digests = pages.select(F.col("page_id").alias("page"), payload_hash("html").alias("digest")).distinct()
    shared = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n"))
    return (
        digests.join(shared.where("n > 1"), "digest")
        .where(F.col("page") != F.col("refers_to"))
        .select("page", "digest", "refers_to")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and read all records back from the archives.

    Rows that repeat a page_id are records each, with their own payloads.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    same = (F.col("page_id") == F.col("page")) & (payload_hash("html") == F.col("digest"))
    marked = pages.join(find_revisits(pages), same, "left")
    archives = write_archives(marked, run_folder(spark, "archives"))
    index = normalise_archives(archives, run_folder(spark, "normalised-archives"))
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

"""Write web pages to ``.warc.gz`` archives, and read archives in parallel byte ranges without an index.

Tasks open the files through PyArrow, so a folder may be on a shared disk, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.batches import SLICE_BYTES, Batches, map_batches, slice_bounds
from lotwise.llm.warc_format import (
    ArchiveReader,
    GzipMember,
    parse_header,
    serialize_header,
    serialize_member,
)
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint
from lotwise.sources.filesystem import Folder, escape_glob

SPLIT_BYTES = 32 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "member_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not URL-encoded, to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_header_url(url: str | None) -> str | None:
    """Percent-encode control characters and spaces, which could end a header line or be stripped from it."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(date: str, page: dict, sha1: str) -> str:
    name = f"{date} {page['page_id']} {page['url']} {sha1}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    sha1 = page["sha1"]
    original = page["original"]
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(sha1))}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None:
        return serialize_member(fields, http_header + payload, level)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original, sha1),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_member(fields | revisit_fields, http_header, level)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column referencing the page that a row duplicates. Only digests are shuffled to find it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(
            "sha1",
            F.col("original.page_id").alias("first_id"),
            F.col("original.url").alias("first_url"),
        )
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    original = F.struct(
        F.col("first_id").alias("page_id"), F.col("first_url").alias("url")
    )
    joined = lookup(pages, checkpoint(originals), "sha1", "left")
    return joined.select(*pages.columns, F.when(is_revisit, original).alias("original"))


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder; return each file's ``path`` and ``size``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` is written as a response and the rest as revisits that refer to it. Rows
    tied on that ID are all responses, and null IDs sort last. IDs are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields; the field for a null ID or URL is omitted. Other columns are ignored.

    Each task writes one hidden temporary file and renames it on completion, so a retried task overwrites
    its own output. ``_SUCCESS`` is written last. Empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has(""):
        raise FileExistsError(target.path)
    root = target.path
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in slice_bounds(batch["payload"], SLICE_BYTES)
        )
        if (first_slice := next(slices, None)) is None:
            return
        filesystem, output_dir = _resolve_filesystem(root)
        filesystem.create_dir(output_dir)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.pending"
        with filesystem.open_output_stream(temp_path) as file:
            for rows in itertools.chain([first_slice], slices):
                file.write(
                    b"".join(
                        _serialize_page(page, date, level) for page in rows.to_pylist()
                    )
                )
            size = file.tell()
        filesystem.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch({"path": [f"{root}/{name}"], "size": [size]})

    archives = checkpoint(
        map_batches(
            _with_originals(pages, min_revisit_bytes),
            write_partition,
            "path string, size long",
        )
    )
    target.create_text("_SUCCESS", "")
    return archives


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of every ``.warc.gz`` file in a folder without opening any."""
    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.warc.gz",
    )
    return files.select("path", F.col("length").alias("size"))


def _member_to_row(member: GzipMember) -> dict:
    location = {"offset": member.start, "member_bytes": member.end - member.start}
    if (fields := member.fields) is None:
        return location | {"record_type": "damaged"}
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = parse_header(member.block) if is_http else ({}, member.block)
    if fields["warc-type"] == "revisit":
        length = http_fields.get("content-length", "")
        payload = None
        size = int(length) if re.fullmatch("[0-9]{1,18}", length) else None
        digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    else:
        size = len(payload)
        digest = _base32(hashlib.sha1(payload).digest())
    metadata = {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
    }
    return (
        location
        | metadata
        | {"payload": payload, "payload_bytes": size, "payload_digest": digest}
    )


def _read_ranges(batches: Batches) -> Batches:
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, file_path = _resolve_filesystem(split["path"])
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(file_path) as file:
            for member in ArchiveReader(file).members(split["start"], split["end"]):
                rows.append({"path": split["path"]} | _member_to_row(member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read ``archives`` (``path``, ``size``) in splits of ``split_bytes`` and return one row per record.

    Each task scans its split for the gzip magic number, validates candidates by decoding them, and reads the records
    that start within the split. The result does not depend on ``split_bytes``.

    The columns are ``path``, ``offset``, ``member_bytes``, ``record_type``, ``url``, ``fields`` (keyed by lowercase
    name), ``payload`` (as transferred, without the HTTP header), ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1). A revisit has no payload and reports the size and digest of the original. Bytes that do not form
    exactly one record in one gzip member produce a row of type ``damaged``. A file listed twice is read once;
    empty files and entries with a null path or size are skipped.
    """
    files = (
        archives.select("path", "size")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
    )
    starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")
        )
    )
    splits = files.select("path", starts.alias("start")).withColumn(
        "end", F.col("start") + split_bytes
    )
    partitioned_splits = splits.repartition(max(1, splits.count()))
    return map_batches(
        partitioned_splits, _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )

"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. The normaliser decompresses the stream once, rewrites each record as a separate gzip member,
and writes a sidecar index of their offsets. Spark can then partition and filter the index like any
other table, and tasks fetch only the selected records. Folders must be absolute paths or URIs.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import string
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, sha2, unhex

from tickloom.llm import warc_format
from tickloom.llm.support.storage import (
    created_file,
    create_output_folder,
    open_file,
    repartition_file_list,
)
from tickloom.llm.support.tasks import Columns, map_batches, stored
from tickloom.llm.support.texts import split_batches
from tickloom.sources.files import StorePath

_ARCHIVE_SUFFIX = ".warc.gz"
_INDEX_SUFFIX = ".index.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BATCH_BYTES = 1 << 22
_INDEX_SCHEMA = "name string, offset long, length long, record_type string, record_id string, url string"
_RECORDS_SCHEMA = (
    "record_type string, record_id string, url string, page_id long, refers_to long,"
    " payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each archive's ``path``.

    Each archive is a single gzip stream, to minimise transfer size, and rolls over after about
    ``archive_bytes`` of uncompressed records. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the smallest id becomes the response record, and the rest become revisit
    records containing only the HTTP header.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows tied for the
    smallest id are all responses; a row with a null id is a response only if no duplicate has an
    id. Other columns are ignored, and empty input produces no archives.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce("html", lit("")).cast("binary")
    # Use SHA-256 as the deduplication key because SHA-1 collisions can be forged.
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("key"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    pages_with_original_id = hashed_pages.join(
        stored(originals.drop("copies")), "key", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Row order can differ between task attempts, so each attempt writes its own files.
        task_context = TaskContext.get()
        stem = f"{folder}/pages-{task_context.partitionId():06d}-{task_context.taskAttemptId()}"
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        records = (_build_page_record(date, **row) for row in rows)
        for file_index, first_record in enumerate(records):
            path = f"{stem}-{file_index:04d}{_ARCHIVE_SUFFIX}"
            _write_gzip_archive(
                path, chain([first_record], records), archive_bytes, level
            )
            yield ([path],)

    return stored(map_batches(pages_with_original_id, write_partition, "path string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` into ``folder``, with one gzip member per record.

    Returns ``path``, the new ``name`` and ``n_records``. Each archive is streamed once, regardless
    of member layout or record size, and records are copied byte for byte. The index is published
    only after the archive is complete, and reruns are idempotent. Null and duplicate paths are
    ignored; a corrupt archive raises an error that includes its path.
    """
    StorePath(archives.sparkSession, folder).make_folder()

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                name, n_records = _normalise_archive(path, folder, level)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
            yield [path], [name], [n_records]

    paths = repartition_file_list(archives.select("path").dropna().distinct())
    return stored(
        map_batches(
            paths, normalise_partition, "path string, name string, n_records long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``offset``, ``length``, type, id and URL for each record in a normalised folder."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return entries.select(
        concat(lit(f"{folder}/"), "name").alias("path"), *entries.columns[1:]
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``, decompressing each one independently.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload: they are
    computed from the payload when present, and read from the headers for revisit records.
    ``page_id`` and ``refers_to`` are null in archives written by other tools.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, buffered_bytes = [], 0
        for path, archive_entries in groupby(entries, itemgetter("path")):
            with open_file(path) as archive:
                for entry in archive_entries:
                    member = archive.read_at(entry["length"], entry["offset"])
                    record = warc_format.decompress_member(member)
                    rows.append(_parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_batches(
        index.select("path", "offset", "length"), read_partition, _RECORDS_SCHEMA
    )


def _build_page_record(
    date: str,
    key: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{target_page_id}/{key.hex()}')}>"

    is_revisit = original_id is not None and page_id != original_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original_id)
        fields["Refers-To-Page-ID"] = original_id
    return warc_format.build_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_gzip_archive(
    path: str, records: Iterable[bytes], remaining_bytes: int, level: int
) -> None:
    """Write records to one gzip stream until their uncompressed size reaches ``remaining_bytes``."""
    compressor = warc_format.create_compressor(level)
    with created_file(path) as archive:
        for record in records:
            archive.write(compressor.compress(record))
            if (remaining_bytes := remaining_bytes - len(record)) <= 0:
                break
        archive.write(compressor.flush())


def _normalise_archive(path: str, folder: str, level: int) -> tuple[str, int]:
    # Archives in different folders may share a name, so prefix it with a hash of the full path.
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(path.encode()).hexdigest()[:16]}-{stem}{_ARCHIVE_SUFFIX}"
    offset = n_records = 0
    with (
        open_file(path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as source,
        created_file(f"{folder}/{name}{_INDEX_SUFFIX}") as index,
        created_file(f"{folder}/{name}") as archive,
    ):
        while header := warc_format.read_header(source):
            fields = warc_format.parse_fields(header)
            member = warc_format.compress_member(
                header, warc_format.read_block(source, fields), level
            )
            length = sum(map(archive.write, member))
            entry = {
                "name": name,
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            offset, n_records = offset + length, n_records + 1
    return name, n_records


def _parse_record(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    fields = warc_format.parse_fields(warc_format.read_header(stream))
    http_header = b""
    payload = b"".join(warc_format.read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        size = _number(warc_format.parse_fields(http_header).get("content-length"))
        payload = None
    else:
        digest = _compute_digest(payload)
        size = len(payload)
    metadata = map(fields.get, ("warc-type", "warc-record-id", "warc-target-uri"))
    page_ids = map(_number, map(fields.get, ("page-id", "refers-to-page-id")))
    return *metadata, *page_ids, digest, size, payload


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _compute_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()

"""Read and write gzip-compressed WARC archives, one file per task."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.functions.columns import sort_key
from cartlens.llm.rows import broadcast_if_small
from cartlens.llm.text import sanitize_text
from cartlens.llm.warc_format import Record, encode_head, encode_record, read_records
from cartlens.llm.workers import ship_package
from cartlens.sources.scratch import stage
from cartlens.sources.storage import (
    SUCCESS_MARKER,
    join_path,
    list_dir,
    qualify_path,
    write_marker,
)

# Extension headers that link a record to its source row, and a revisit to its original's row.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 2000

_HEADERS = pa.map_(pa.string(), pa.string())
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": _HEADERS,
        "http_status": pa.int32(),
        "http_headers": _HEADERS,
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, most_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read `.warc.gz` files from a path, directory or glob, returning one row per record.

    The columns are path, offset and length (of the gzip member), problem, record_type, url,
    headers, http_status, http_headers and payload. `problem` is null if the gzip checksum, content
    length and declared digests are valid. A record that is corrupt or decompresses to more than
    `most_record_bytes` yields a row with `problem` set, and reading continues. Missing headers are
    null, duplicate records are preserved, and the result is empty if there are no files.

    Files are streamed if PyArrow supports their filesystem. Otherwise Spark loads each file into
    memory, which limits the file size to 2 GB.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    content_columns = [] if _can_stream(qualify_path(spark, path)) else ["content"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            name = unquote(file["file_path"])
            with (
                io.BytesIO(file["content"]) if content_columns else _open(name)
            ) as stream:
                yield from _to_record_batches(
                    name, read_records(stream, most_record_bytes)
                )

    input_df = files.select("_metadata.file_path", *content_columns)
    headers = F.col("headers")
    return input_df.mapInArrow(read_partition, from_arrow_schema(_RECORDS)).withColumns(
        {"record_type": headers["warc-type"], "url": headers["warc-target-uri"]}
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write `pages` (page_id, url, html) as WARC records to a new or empty directory.

    The payload is the full UTF-8 encoded html, or empty if html is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. Null ids sort last, and rows tied for the smallest id are all
    responses. The header for a null id or url is omitted. Other columns are ignored, and empty
    input produces no archive files.

    Each task writes to a hidden temporary file and renames it on completion, so a retry overwrites
    its own output without creating duplicates. A `_SUCCESS` marker is written at the end.
    """
    spark = pages.sparkSession
    if list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty, and archives are never replaced")
    ship_package(spark)
    output_dir = qualify_path(spark, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page(page, timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        if (first_member := next(members, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            _write_file(output_dir, name, chain([first_member], members))
        yield from ()

    write_df = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string"
    )
    write_df.write.format("noop").mode("append").save()
    write_marker(spark, join_path(folder, SUCCESS_MARKER))


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with their payload, digest and, for duplicates, the `original` page id."""
    payload = sanitize_text("html").cast("binary")
    rows = pages.select("page_id", "url", payload, F.sha2(payload, 256))
    rows = rows.toDF("page_id", "url", "payload", "digest")
    duplicates = stage(
        rows.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    original_id = F.when(sort_key("first") < sort_key("page_id"), F.col("first")).alias(
        "original"
    )
    return rows.join(broadcast_if_small(duplicates), "digest", "left").select(
        *rows.columns, original_id
    )


def _encode_page(page: dict, timestamp: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        name = f"{timestamp} {page_id} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_head = encode_head("HTTP/1.1 200 OK", http_headers)
    if not is_revisit:
        return encode_record(headers, http_head + page["payload"])
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(page["original"])
    headers[REFERS_TO_PAGE_ID] = page["original"]
    return encode_record(headers, http_head)


def _write_file(folder: str, name: str, members: Iterable[bytes]) -> None:
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    temp_path = f"{location}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for member in members:
            stream.write(member)
    file_system.move(temp_path, f"{location}/{name}")


def _to_record_batches(
    path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append({"path": path, **vars(record)})
        batch_bytes += len(record.payload or b"")
        if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _open(path: str) -> BinaryIO:
    file_system, location = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _can_stream(path: str) -> bool:
    try:
        _resolve_filesystem(path)
    except (OSError, pa.ArrowException):
        return False
    return True

"""Write web pages to WARC archives and read archives in parallel splits.

Spark lists the files, and tasks open them through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.files import make_directory, glob_paths
from cartlens.llm.frames import BATCH_BYTES, bounded_slices
from cartlens.llm.warc_format import (
    ArchiveReader,
    WarcRecord,
    gzip_record,
    build_message,
    split_message,
)
from cartlens.operators.joins import lookup_join
from cartlens.workspace import get_task_count

# Extension headers that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, url string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, payload_bytes long, payload_digest string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a folder with no existing archives.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
    largest id becomes a ``response``, and the rest become ``revisit`` records that reference it and store no payload.
    Each task writes a hidden file and renames it on completion, so retries are idempotent and leave no partial archive.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; spaces, control and non-ASCII characters
    in URLs are percent-encoded. Null ids sort first, and rows tied for the largest id are all written as responses.
    Page size is unlimited, other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if glob_paths(spark, f"{folder}/*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    make_directory(spark, folder)
    [folder] = glob_paths(spark, folder)

    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    originals = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = lookup_join(rows, originals, ["content"], "left")
    archive_paths = rows.mapInArrow(
        partial(_write_archive, folder, date), "path string"
    )
    archive_paths.write.format("noop").mode("overwrite").save()


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in a folder, returning one row per record.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic bytes, accepts only
    candidates that decode to a WARC record, and reads the records that start in the split. Large files are therefore
    read in parallel without an index, and the result is independent of the split boundaries.

    Returns the record's location (``path``, ``offset``, ``length``), ``record_type``, ``url``, ``headers`` and
    ``http_headers`` (lowercase names), and the stored ``payload``. ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) are computed from the payload; for revisits they come from the headers and describe the original payload.
    Corrupt bytes, such as a truncated record, produce a ``damaged`` row, and reading resumes after them.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = files.where("length > 0").select("path", "length", starts)
    splits = splits.select(
        "path", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return splits.repartition(get_task_count(spark)).mapInArrow(
        partial(_read_splits, to_arrow_schema(schema)), schema
    )


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path string, which leaves special characters unescaped, to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for part in bounded_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = _resolve_location(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    final_path = f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(_encode_page_record(page, date))
    file_system.move(temp_path, final_path)
    yield pa.record_batch({"path": [final_path]})


def _encode_page_record(page: dict, date: str) -> bytes:
    def encode_url(row: dict) -> str:
        return quote(row["url"] or "about:blank", safe=string.punctuation)

    def make_record_id(row: dict) -> str:
        name = f"{encode_url(row)} {date} {row['page_id']} {page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original = page["original"]
    http_head = build_message(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_url(page),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original is None or original["page_id"] == page["page_id"]:
        return gzip_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": encode_url(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return gzip_record(headers | revisit_headers, http_head)


def _read_splits(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_location(split["path"])
        with file_system.open_input_file(path) as file:
            for record in ArchiveReader(file).records(split["start"], split["end"]):
                rows.append({"path": split["path"], **_record_to_row(record)})
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    record_type = headers.get("warc-type", "damaged")
    if record_type in ("revisit", "damaged"):
        content_length = http_headers.get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": record_type,
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }

"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index``. A bundle stores
whole records in independent frames of about a megabyte, which compress far better than single
records, followed by a seek table. The index maps each record id to its bundle, frame and offset
within the frame, so fetching a record reads only one footer and one frame.

Tasks access bundles through PyArrow filesystems. A bundle is moved to its final path only once it
is complete, and task retries are idempotent because they write identical bytes. The archive is
considered written once Spark has committed the index.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, nullif, struct
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.llm.frames import digest, stored, total
from fleetmart.llm.seekable import SeekableReader, SeekableWriter
from fleetmart.llm.texts import chunk_slices
from fleetmart.operators.joins import lookup
from fleetmart.storage.files import Folder

FRAME_BYTES = 1024**2
BUNDLE_BYTES = 256 * 1024**2

_TYPICAL_HEADER_BYTES = 500
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_END_OF_HEADERS = b"\r\n\r\n"
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest page id becomes the response record, and the rest become
    revisit records that reference it and have no payload. The folder must be new or empty. All
    sizes are in uncompressed bytes.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and characters
    not allowed in a URI are percent-encoded. Null page ids sort lowest. Ties go to the largest URL,
    and only one of a set of duplicate rows becomes the response. Other columns are ignored.
    """
    spark = pages.sparkSession
    archive = Folder(spark, folder)
    if not archive.is_empty():
        raise FileExistsError(f"{folder} is not empty")
    archive.make_folder("bundles")

    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    keyed_pages = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    ).withColumn("key", digest("page_id", "url", "payload"))
    with_metadata = keyed_pages.withColumns(
        {"content": digest("payload"), "size": length("payload")}
    )
    page_metadata = stored(with_metadata.drop("payload"))
    total_bytes = total(page_metadata, col("size") + _TYPICAL_HEADER_BYTES)
    min_partitions = min(
        spark.sparkContext.defaultParallelism * 4, math.ceil(total_bytes / frame_bytes)
    )

    write_partition = partial(
        _write_bundle,
        folder=_bundle_uri(archive),
        date=f"{(captured_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}",
        min_revisit_bytes=min_revisit_bytes,
        frame_bytes=frame_bytes,
    )
    (
        keyed_pages.repartition(
            max(1, min_partitions, math.ceil(total_bytes / bundle_bytes)), "key"
        )
        .join(
            _find_revisits(page_metadata.where(col("size") >= min_revisit_bytes)),
            "key",
            "left",
        )
        .sortWithinPartitions("key")
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{archive.root}/index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's id, type, page id, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record in the archive. A payload that does not match its digest fails the job.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record
    id), ``payload_digest`` (base32-encoded SHA-1) and ``payload`` (null for revisit records).
    """
    bundles = stored(read_index(spark, folder).select("bundle").distinct())
    scan_partition = partial(_scan_bundles, folder=_bundle_uri(Folder(spark, folder)))
    partitioned_bundles = bundles.repartitionByRange(max(1, bundles.count()), "bundle")
    return partitioned_bundles.mapInArrow(
        scan_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records whose ``record_id`` is in ``record_ids``, decompressing only their frames."""
    spark = record_ids.sparkSession
    fetch_partition = partial(
        _fetch_from_frames, folder=_bundle_uri(Folder(spark, folder))
    )
    return (
        read_index(spark, folder)
        .join(record_ids.select("record_id").distinct(), "record_id")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "bundle")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Map the key of each distinct non-canonical page to the ``response`` with the same payload."""
    page = struct("page_id", "url")
    responses = page_metadata.groupBy("content").agg(F.max(page).alias("response"))
    joined = lookup(page_metadata.distinct(), responses, ["content"])
    return joined.where(page != col("response")).select("key", "response")


def _bundle_uri(archive: Folder) -> str:
    """Return a PyArrow-compatible URI for the bundles folder."""
    scheme, rest = archive.uri().split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/bundles"


def _write_bundle(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    min_revisit_bytes: int,
    frame_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one bundle, and yield the index rows of each frame."""
    frames = _pack_frames(
        _serialize_records(batches, date, min_revisit_bytes), frame_bytes
    )
    frame = next(frames, None)
    if frame is None:
        return
    fs, path = FileSystem.from_uri(folder)
    bundle_name = f"{TaskContext.get().partitionId():06}.warc.zst"
    temp_path = f"{path}/.{bundle_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream)
        while frame:
            content, entries = frame
            location = {"bundle": bundle_name, "frame": writer.add_frame(content)}
            yield pa.RecordBatch.from_pylist(
                [entry | location for entry in entries], _INDEX_SCHEMA
            )
            frame = next(frames, None)
        writer.finish()
    fs.move(temp_path, f"{path}/{bundle_name}")


def _pack_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    content, entries = bytearray(), []
    for entry, record in records:
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str, min_revisit_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield an index entry and serialized record for each page.

    Duplicate rows are adjacent in the sorted input and are numbered to get unique record ids.
    """
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for _, duplicates in groupby(pages, itemgetter("key")):
        for copy_idx, page in enumerate(duplicates):
            is_duplicate_revisit = (
                copy_idx and len(page["payload"]) >= min_revisit_bytes
            )
            yield _serialize_record(
                page,
                copy_idx,
                page["response"] or (page if is_duplicate_revisit else None),
                date,
            )


def _serialize_record(
    page: dict, copy_idx: int, refers_to: dict | None, date: str
) -> tuple[dict, bytes]:
    payload = page["payload"]
    payload_digest = _sha1(page["payload"])

    def make_record_id(target_page: dict, copy_idx: int) -> str:
        name = f"{target_page['url']} {target_page['page_id']} {payload_digest} {date} {copy_idx}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s"
        % (len(payload), b"" if refers_to else payload)
    )
    entry = {
        "record_id": make_record_id(page, copy_idx),
        "record_type": "revisit" if refers_to else "response",
        "page_id": page["page_id"],
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and make_record_id(refers_to, 0),
        "WARC-Refers-To-Target-URI": refers_to
        and quote(refers_to["url"], _URI_CHARACTERS),
        "WARC-Refers-To-Date": refers_to and date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    headers = "\r\n".join(("WARC/1.1", *lines)).encode()
    return entry, b"".join((headers, _END_OF_HEADERS, block, _END_OF_HEADERS))


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` in a frame and return it with the next record's offset."""
    headers_end = content.index(_END_OF_HEADERS, offset)
    _, *lines = content[offset:headers_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = headers_end + len(_END_OF_HEADERS)
    block_end = block_start + int(fields["Content-Length"])
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "response":
        record["payload"] = content[block_start:block_end].partition(_END_OF_HEADERS)[2]
        if _sha1(record["payload"]) != record["payload_digest"]:
            raise ValueError(
                f"the payload of {record['record_id']} does not match its digest"
            )
    return record, block_end + len(_END_OF_HEADERS)


def _scan_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for bundle_name in (
        name for batch in batches for name in batch["bundle"].to_pylist()
    ):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_idx in range(reader.frames):
                content, offset, records = reader.frame(frame_idx), 0, []
                while offset < len(content):
                    record, offset = _parse_record(content, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_from_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_idx, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_idx)
                records = [
                    _parse_record(content, entry["offset"])[0]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

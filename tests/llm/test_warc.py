"""Test that archives round-trip pages exactly and conform to the WARC and seekable zstd formats."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from fleetmart.llm.seekable import SeekableReader
from fleetmart.llm.warc import fetch_records, read_archive, write_archive
from tests.llm.corpora import row_counter, documents, random_text

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{random_text(page_id % 40, 90)}</p>",
        )
        for page_id in range(60)
    ),
    (70, None, None),
    (71, "", ""),
    (72, "http://example.org/ü ü\r\nWARC-Type: revisit", "größe 日本語 \0"),
    (73, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (74, "http://example.org/long", random_text(1, 300_000)),
    *[(75, "http://example.org/again", "<p>again</p>")] * 3,
    (75, "http://example.org/again", "<p>changed</p>"),
    (None, "http://example.org/none", "<p>again</p>"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    pages_df = documents(spark, PAGES, SCHEMA)
    return archive_dir, write_archive(pages_df, str(archive_dir), frame_bytes=2000)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    records = {
        row.record_id: row for row in read_archive(spark, str(archive[0])).collect()
    }
    actual = Counter()
    for record in records.values():
        response = records[record.refers_to or record.record_id]
        assert (
            (record.record_type == "revisit")
            == (record.payload is None)
            == (response != record)
        )
        assert (
            base64.b32decode(record.payload_digest)
            == hashlib.sha1(response.payload).digest()
        )
        actual[record.page_id, response.payload.decode(), response.page_id] += 1

    max_page_ids = {
        html or "": page_id for page_id, _, html in PAGES if page_id is not None
    }
    assert actual == Counter(
        (page_id, html or "", max_page_ids[html or ""]) for page_id, _, html in PAGES
    )
    assert sum(record.record_type == "response" for record in records.values()) == len(
        max_page_ids
    )
    urls = {record.page_id: record.url for record in records.values()}
    assert urls[70] == urls[71] == "about:blank"
    assert urls[72] == "http://example.org/%C3%BC%20%C3%BC%0D%0AWARC-Type:%20revisit"


def test_seek_table_and_index_locate_every_record(archive):
    archive_dir, index_df = archive
    entries = index_df.collect()
    assert (
        max(entry.frame for entry in entries)
        > 0
        < max(entry.offset for entry in entries)
    )
    for entry in entries:
        data = (archive_dir / "bundles" / entry.bundle).read_bytes()
        frame_count, descriptor, magic = struct.unpack("<IBI", data[-9:])
        assert (descriptor, magic) == (0, 0x8F92EAB1)
        header, *sizes = struct.iter_unpack("<II", data[-17 - 8 * frame_count : -9])
        assert header == (0x184D2A5E, 8 * frame_count + 9)

        start = sum(compressed_size for compressed_size, _ in sizes[: entry.frame])
        frame = zstandard.decompress(data[start : start + sizes[entry.frame][0]])
        record = frame[entry.offset : entry.offset + entry.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert len(decompressed) == sum(size for _, size in sizes)


def test_fetch_returns_each_requested_record_once(spark, archive):
    requested_df = read_archive(spark, str(archive[0])).filter("page_id % 7 = 2")
    fetched_df = fetch_records(requested_df.union(requested_df), str(archive[0]))
    assert row_counter(fetched_df, "*") == row_counter(requested_df, "*")


def test_write_is_deterministic_and_skips_dedup_for_small_payloads(spark, tmp_path):
    pages_df = documents(
        spark,
        [(page_id, None, "ab" * (page_id % 3)) for page_id in [*range(9), 1]],
        SCHEMA,
    )
    outputs = []
    for name in "ab":
        index_df = write_archive(
            pages_df, str(tmp_path / name), 4, dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
        )
        outputs.append(
            {
                file.name: file.read_bytes()
                for file in (tmp_path / name).glob("bundles/*")
            }
        )
    assert outputs[0] == outputs[1]
    assert row_counter(index_df.filter("record_type = 'revisit'"), "page_id") == {
        (2,): 1,
        (5,): 1,
    }


def test_rejects_existing_archive_and_truncated_bundle(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(documents(spark, [], SCHEMA), str(archive[0]))
    data = next(archive[0].glob("bundles/*.zst")).read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(data[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(documents(spark, [], SCHEMA), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0

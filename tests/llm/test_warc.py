"""Test lossless WARC round trips and file format compatibility with external tools."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from casemill.llm import jobs
from casemill.llm.warc import (
    ArchiveLayout,
    read_index,
    read_records,
    restore_pages,
    write_archive,
)
from casemill.sources.folder import Folder
from tests.helpers import frame, rows
from tests.llm.corpus import sort_records, generate_prose, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(frame_bytes=2000, bundle_bytes=9000)
HTML_BODIES = [
    None,
    "",
    "<p>é😀</p>",
    "a\r\n\r\nWARC/1.1\r\n\r\n",
    generate_prose(random.Random(0), 600_000),
]
HTML_BODIES += [generate_prose(random.Random(seed), 50) for seed in range(1, 40)] + [
    "<p>again</p>"
] * 20
RECORDS = [
    (page_id, f"https://example.org/{page_id}", html)
    for page_id, html in enumerate(HTML_BODIES)
]
RECORDS += [RECORDS[2], RECORDS[2], (None, None, HTML_BODIES[3])]
RECORDS += [(-1, "a b\r\nWARC-Type: x", "<p>again</p>")]


@pytest.fixture
def pages(spark):
    return add_conflicting_columns(frame(spark, PAGE_SCHEMA, RECORDS).repartition(2))


@pytest.fixture
def archive(spark, pages, tmp_path) -> Folder:
    folder = Folder(spark, tmp_path)
    write_archive(
        pages, folder, captured_at=datetime(2025, 1, 2, tzinfo=UTC), layout=SMALL_LAYOUT
    )
    return folder


def test_job_round_trips_payloads_and_writes_duplicates_as_revisits(
    spark, pages, folder_of
):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        RECORDS, key=lambda record: (record[0] is None, record[0])
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert rows(jobs.archived_pages(spark, folder_of(pages=pages))) == sort_records(
        expected
    )


def test_records_have_unique_ids_and_headers_cannot_be_injected(
    without_broadcasts, archive
):
    records = {row.record_id: row for row in read_records(archive).collect()}
    assert len(records) == len(RECORDS)
    urls = {row.page_id: row.url for row in records.values()}
    assert (urls[-1], urls[None]) == ("a%20b%0D%0AWARC-Type:%20x", "about:blank")
    payloads = [
        (r.page_id, records[r.refers_to_record or record_id].payload)
        for record_id, r in records.items()
    ]
    assert sort_records(payloads) == sort_records(
        (page_id, (html or "").encode()) for page_id, _, html in RECORDS
    )


def test_restore_pages_resolves_revisits_in_full_and_filtered_reads(archive):
    expected = sort_records((page_id, html or "") for page_id, _, html in RECORDS)
    assert rows(restore_pages(archive), "page_id", "html") == expected
    revisit = RECORDS[len(HTML_BODIES) - 1]
    filtered_index = read_index(archive).filter(f"page_id = {revisit[0]}")
    assert rows(restore_pages(archive, filtered_index)) == [revisit]


def test_bundle_is_valid_zstandard_stream_with_seek_table(archive, tmp_path):
    bundles = list(tmp_path.glob("*.warc.zst"))
    record_count = 0
    for content in (bundle.read_bytes() for bundle in bundles):
        frame_count, _, magic = struct.unpack("<IBI", content[-9:])
        compressed_sizes, uncompressed_sizes = zip(
            *struct.iter_unpack("<II", content[-9 - 8 * frame_count : -9])
        )
        assert magic == 0x8F92EAB1
        assert content[sum(compressed_sizes) :][:8] == struct.pack(
            "<II", 0x184D2A5E, 8 * frame_count + 9
        )

        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert len(decompressed) == sum(uncompressed_sizes)
        stream = io.BytesIO(decompressed)
        while version := stream.readline():
            headers = dict(
                line.rstrip().split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            assert (version, headers[b"WARC-Date"]) == (
                b"WARC/1.1\r\n",
                b"2025-01-02T00:00:00Z",
            )
            assert stream.read(int(headers[b"Content-Length"]) + 4).endswith(
                b"\r\n\r\n"
            )
            record_count += 1
    assert len(bundles) > 4 and record_count == len(RECORDS)


def test_single_record_read_decompresses_only_its_frame(archive, tmp_path):
    entry = read_index(archive).filter("frame > 0 AND offset > 0").first()
    # Simulate corruption in the bundle's first frame.
    with open(tmp_path / entry.bundle, "r+b") as bundle:
        bundle.seek(20)
        bundle.write(bytes(30))
    filtered_index = read_index(archive).filter(f"record_id = '{entry.record_id}'")
    assert rows(read_records(archive, filtered_index), "record_id") == [
        (entry.record_id,)
    ]
    with pytest.raises(PythonException, match="ZstdError"):
        read_records(archive).collect()


def test_write_archive_respects_min_revisit_bytes_and_rejects_overwrite(
    spark, pages, tmp_path
):
    archive = Folder(spark, tmp_path)
    write_archive(pages, archive, min_revisit_bytes=14)
    records = read_records(archive)
    assert rows(records.filter("record_type = 'revisit'"), "page_id") == [(None,)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages, archive)


def test_empty_input_produces_empty_archive(spark, folder_of):
    assert (
        rows(jobs.archived_pages(spark, folder_of(pages=frame(spark, PAGE_SCHEMA, []))))
        == []
    )

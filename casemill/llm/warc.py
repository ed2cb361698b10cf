"""Read and write WARC archives as seekable Zstandard bundles.

An archive is a folder of ``*.warc.zst`` bundles and a Parquet ``index``. A bundle groups WARC 1.1
records into independent frames and ends in a seek table. The index maps each record id to its
bundle, its frame and its offset in that frame, so reading a record decompresses one frame.

Tasks write each bundle to a temporary file and rename it on completion. The index is the source of
truth for the archive's contents, so failed or retried tasks cannot drop or duplicate records.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casemill.llm.rows import broadcast_if_small, repeat_rows
from casemill.llm.seekable_zstd import SeekableReader, SeekableWriter
from casemill.runtime import get_shuffle_partitions, stored
from casemill.sources.folder import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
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
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Target frame and bundle sizes in uncompressed bytes, and the compression level."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 128 << 20
    level: int = 3


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def encode(digest: Column) -> Column:
        parts = [
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return concat(*[lpad(part, 8, "0") for part in parts])

    # Wrap the hash in a single-element array so it is computed once for all four parts.
    encoded = transform(array(sha1(payload)), encode)[0]
    return translate(
        encoded, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archive(
    pages: DataFrame,
    archive: Folder,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first row by ``page_id`` (nulls last) and ``url``
    becomes the response record, and the rest, including exact duplicates of that row, become
    revisit records that refer to it.

    Spaces and control characters in URLs are percent-encoded, and a missing URL is written as
    ``about:blank``. A record larger than the frame size gets its own frame. Other columns are
    ignored, and empty input produces an empty index. Raises an error if the index already exists.
    """
    storage, path = archive.storage, archive.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_rows(batches)
        for first_record in records:
            yield _write_bundle(
                chain([first_record], records), storage, path, date, layout
            )

    archive.create()
    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(archive.child("index").uri)
    return read_index(archive)


def read_index(archive: Folder) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset``, ``length``.

    ``offset`` is relative to the start of the uncompressed frame.
    """
    return archive.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        archive.child("index").uri
    )


def read_records(archive: Folder, entries: DataFrame | None = None) -> DataFrame:
    """Read and parse the records for the given index entries (all by default).

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``payload``
    (responses only) and ``refers_to_record`` (revisits only). Only the frames containing these
    records are read, once each. A corrupt frame fails its checksum and raises an error.
    """
    storage, path = archive.storage, archive.path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with storage.open_input_file(f"{path}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    ranges = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        _parse_record(frame[offset : offset + size])
                        for offset, size in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        (read_index(archive) if entries is None else entries)
        .select("bundle", "frame", "offset", "length")
        .repartition(
            get_shuffle_partitions(archive.spark), "bundle", expr("frame div 8")
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def restore_pages(archive: Folder, entries: DataFrame | None = None) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` for the given index entries (all by default).

    A revisit takes its HTML from the response it refers to, which is looked up by record id and
    read once for all its revisits. Null HTML is restored as an empty string, and URLs are returned
    in their archived form.
    """
    records = stored(read_records(archive, entries))
    revisits = records.where("record_type = 'revisit'").selectExpr(
        "page_id", "url", "refers_to_record AS record_id"
    )
    referenced_ids = revisits.select("record_id").distinct()
    originals = read_records(
        archive, read_index(archive).join(referenced_ids, "record_id")
    )
    resolved = revisits.join(originals.select("record_id", "payload"), "record_id")
    responses = records.where("record_type = 'response'").select(resolved.columns)
    return responses.union(resolved).selectExpr(
        "page_id", "url", "CAST(payload AS string) AS html"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each record's fields, deduplicating on digest alone. Only responses have a payload."""
    page_id = col("page_id").cast("long")
    page = struct(page_id.isNull().alias("nameless"), page_id.alias("page_id"), "url")
    payload = coalesce("html", lit("")).cast("binary")
    contents = pages.select(page.alias("page"), payload.alias("payload")).withColumns(
        {"digest": base32_sha1(col("payload")), "size": length("payload")}
    )
    eligible = stored(contents.where(col("size") >= min_revisit_bytes).drop("payload"))
    groups = eligible.groupBy("digest").agg(
        F.min("page").alias("first"), count("*").alias("n")
    )
    duplicates = broadcast_if_small(stored(groups.where("n > 1").drop("n")))

    standalone = contents.join(duplicates, "digest", "left_anti")
    originals = contents.join(
        duplicates.toDF("digest", "page"), ["digest", "page"], "left_semi"
    )
    responses = standalone.unionByName(originals.distinct()).withColumn("copy", lit(1))
    counts = (
        eligible.join(duplicates, "digest")
        .groupBy("digest", "page", "size", "first")
        .count()
    )
    revisits = repeat_rows(counts, "count", "digest", "page").where(
        "page <> first OR copy > 1"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        _record_id("page", col("copy")).alias("record_id"),
        "page.page_id",
        "page.url",
        "digest",
        "size",
        "payload",
        when(col("first").isNotNull(), _record_id("first", lit(1))).alias("refers_to"),
        col("first.url").alias("refers_to_url"),
    )


def _record_id(page_col: str, copy_number: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    hex_digest = md5(concat_ws(" ", to_json(page_col), "digest", copy_number))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_bundle(
    records: Iterator[dict],
    storage: fs.FileSystem,
    path: str,
    date: str,
    layout: ArchiveLayout,
) -> pa.RecordBatch:
    """Write records until the bundle is full or the input ends, and return its index entries."""
    entries = []
    bytes_written = 0
    bundle_hash = hashlib.sha256()
    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
    with storage.open_output_stream(temp_path) as stream:
        writer = SeekableWriter(stream, layout.frame_bytes, layout.level)
        for record in records:
            serialized = _serialize_record(record, date)
            frame, offset = writer.add(serialized)
            entries.append(
                (record["record_id"], record["page_id"], frame, offset, len(serialized))
            )
            bundle_hash.update(record["record_id"].encode())
            bytes_written += len(serialized)
            if bytes_written >= layout.bundle_bytes:
                break
        writer.finish()
    bundle = f"{bundle_hash.hexdigest()[:32]}.warc.zst"
    storage.move(temp_path, f"{path}/{bundle}")
    record_ids, page_ids, *locations = map(list, zip(*entries, strict=True))
    return pa.record_batch(
        [record_ids, page_ids, [bundle] * len(entries), *locations],
        schema=_INDEX_SCHEMA,
    )


def _format_target_uri(url: str | None) -> str:
    return url.translate(_URL_ESCAPES) if url else "about:blank"


def _serialize_record(record: dict, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE.format(record["size"]).encode() + (
        record["payload"] or b""
    )
    fields = {
        "WARC-Type": "revisit" if record["refers_to"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(record["url"]),
        "WARC-Payload-Digest": f"sha1:{record['digest']}",
        "WARC-Page-ID": record["page_id"],
    }
    if record["refers_to"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record["refers_to"]
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(
            record["refers_to_url"]
        )
        fields["WARC-Refers-To-Date"] = date
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _BLANK_LINE.join([f"WARC/1.1{header}".encode(), block, b""])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/1."):
        raise ValueError("The index does not point at the start of a WARC record.")
    fields = dict(line.split(": ", 1) for line in lines)
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }

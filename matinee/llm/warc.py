"""Reader and writer for web archives (WARC 1.1, ISO 28500), with one gzip member per record.

Both use Spark's built-in file sources, so archives can be kept in any storage that Spark supports,
and failed or rerun tasks leave no partial or duplicate files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    struct,
    substring_index,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.arrays import slice_batches
from matinee.llm.lookups import salted_join
from matinee.scratch import materialize
from matinee.session import writing
from matinee.sources.files import Location

# WARC and gzip format constants.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
STATED_LENGTH = re.compile(rb"(?i)\r\ncontent-length\s*:\s*([0-9]{1,18})")
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

CHUNK_BYTES = 1 << 14
BATCH_BYTES = 1 << 22
ARCHIVE_BYTES = 1 << 30
# A gzip member is not a valid record unless its header ends within this many bytes.
MAX_HEADER_BYTES = 1 << 24
# Line separator that Spark's text reader uses to split a file into segments. These bytes usually
# occur at the boundary between gzip members, but any separator would work.
PIECE_END = "\x00\x1f"
# Disable Hadoop's automatic .gz decompression, which would lose the member boundaries.
LEAVE_COMPRESSED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting under the key used by Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}

RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (page_id, url, html) row to ``output_dir``, which must not exist.

    The payload is the full html as UTF-8, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id is stored as a response and
    the others as revisits of it. Rows tied for that id are all responses, and a null id sorts
    lowest. The id is written to the WARC-Page-ID field. URL characters that are invalid in a header
    are percent-encoded, and a null URL becomes ``about:blank``. Other columns are ignored, and
    empty input writes no records. Each task rolls to a new archive after about ``archive_bytes``.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page = struct(
        col("page_id").cast("bigint").alias("id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
    )
    captures = pages.select(page.alias("page"), payload.alias("payload")).withColumn(
        "sha1", unhex(F.sha1("payload"))
    )
    originals = materialize(
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    is_revisit = ~col("page.id").eqNullSafe(col("original.id"))
    captures = (
        salted_join(captures, originals, "sha1", col("n"), salt=col("page"))
        .withColumn("original", when(is_revisit, col("original")))
        .drop("n")
    )

    # Spark rolls files by line count, so concatenate gzip members into lines of a known size.
    line_bytes = min(archive_bytes, BATCH_BYTES // 4)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = bytearray()
        for capture in (row for batch in batches for row in batch.to_pylist()):
            members += zlib.compress(
                _format_record(date, **capture), compression_level, GZIP_WINDOW
            )
            if len(members) >= line_bytes:
                yield pa.record_batch({"line": [_member_to_line(bytes(members))]})
                members.clear()
        if members:
            yield pa.record_batch({"line": [_member_to_line(bytes(members))]})

    with writing(pages.sparkSession):
        lines = captures.mapInArrow(serialize_partition, "line binary").select(
            col("line").cast("string")
        )
        writer = lines.write.option("maxRecordsPerFile", archive_bytes // line_bytes)
        writer.mode("errorifexists").text(output_dir, compression="none", lineSep="\0")
    output_location = Location(pages.sparkSession, output_dir)
    for name in output_location.names():
        if name.endswith(".txt"):
            (output_location / name).rename(
                output_location / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as one row per record, with the `RECORDS` schema.

    Files of any size are streamed sequentially, one decompressed record at a time. ``status`` is
    ``ok`` if the block matches its Content-Length and all declared digests match; otherwise it is
    ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``. A corrupt or
    truncated gzip member produces a ``bad_gzip`` row, and reading resumes at the next member. Empty
    files and directories produce no rows. The keys of ``headers`` are lowercased.
    """
    options = {
        **LEAVE_COMPRESSED,
        "pathGlobFilter": "*.warc.gz",
        "recursiveFileLookup": True,
    }
    segments = spark.read.options(**options).text(path, lineSep=PIECE_END)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "value", BATCH_BYTES)
            for row in zip(*batch.to_pydict().values())
        )
        for (file_path, size), file_rows in groupby(rows, itemgetter(0, 1)):
            yield from _to_record_batches(
                unquote(file_path),
                _iter_gzip_members(
                    _iter_file_chunks(map(itemgetter(2), file_rows), size)
                ),
            )

    return segments.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    ).mapInArrow(parse_partition, from_arrow_schema(RECORDS))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per archived page.

    A revisit takes its payload size from the original response, and ``refers_to`` is that
    response's page id. The job fails if any record failed validation.
    """
    error = raise_error(
        format_string("%s at byte %d of %s", "status", "offset", "file")
    )
    validated_type = when(col("status") == "ok", col("record_type")).otherwise(error)
    index = materialize(
        records.select(
            try_element_at("headers", lit("warc-page-id"))
            .cast("bigint")
            .alias("page_id"),
            octet_length("payload").cast("bigint").alias("stored_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            validated_type.alias("record_type"),
            coalesce("refers_to", "record_id").alias("response"),
        )
    ).where(col("record_type").isin("response", "revisit"))
    is_revisit = col("record_type") == "revisit"
    responses = materialize(
        index.groupBy("response").agg(
            F.max(when(~is_revisit, col("page_id"))).alias("original"),
            F.max(when(~is_revisit, col("stored_bytes"))).alias("payload_bytes"),
            count("*").alias("n"),
        )
    )
    return salted_join(
        index, responses, "response", col("n"), salt=col("page_id")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("original")).alias("refers_to"),
    )


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark writes back as the line separator.

    This is the high byte of the record's length. If it is nonzero, append an empty member first.
    """
    return (member + zlib.compress(b"", wbits=GZIP_WINDOW) if member[-1] else member)[
        :-1
    ]


def _format_record(
    date: str, sha1: bytes, page: dict, payload: bytes, original: dict | None
) -> bytes:
    def build_record_id(page_ref: dict) -> str:
        name = f"{page_ref['id']} {sha1.hex()} {page_ref['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return quote(page_ref["url"] or "about:blank", safe=string.punctuation)

    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_template % len(payload) + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _iter_file_chunks(segments: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Reconstruct a file's ``size`` bytes, yielding chunks that stay small when decompressed."""
    for segment in segments:
        yield from _split_chunks(restored := (segment + PIECE_END.encode())[:size])
        size -= len(restored)


def _split_chunks(data: bytes) -> list[bytes]:
    return [
        data[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(data), CHUNK_BYTES)
    ]


def _iter_gzip_members(chunks: Iterator[bytes]) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and decompressed content; content is None for a corrupt range.

    If a member runs past its record, only a prefix of the content is kept.
    """
    start = 0
    in_corrupt_range = False
    pushback = deque()

    def read_chunk() -> bytes:
        return pushback.popleft() if pushback else next(chunks, b"")

    while chunk := read_chunk():
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        raw_chunks = []
        end = start
        is_oversized = False
        with suppress(zlib.error):
            while chunk:
                if is_oversized := is_oversized or _is_overlong(content):
                    raw_chunks.clear()
                raw_chunks.append(chunk)
                end += len(chunk)
                decompressed = decompressor.decompress(chunk)
                content += b"" if is_oversized else decompressed
                chunk = b"" if decompressor.eof else read_chunk()
        if decompressor.eof:
            yield start, bytes(content)
            remaining = decompressor.unused_data
        else:
            if not in_corrupt_range:
                yield start, None
            remaining = b"".join(raw_chunks)[1:]
            while GZIP_MAGIC not in remaining and (chunk := read_chunk()):
                remaining = remaining[1 - len(GZIP_MAGIC) :] + chunk
                end = end + len(chunk)
            remaining = b"".join(remaining.partition(GZIP_MAGIC)[1:])
        start = end - len(remaining)
        in_corrupt_range = not decompressor.eof
        pushback.extendleft(reversed(_split_chunks(remaining)))


def _is_overlong(content: bytearray) -> bool:
    """Return whether a member exceeds the maximum header size plus its declared Content-Length."""
    if len(content) <= MAX_HEADER_BYTES:
        return False
    length_match = STATED_LENGTH.search(content, 0, MAX_HEADER_BYTES)
    return not length_match or len(content) > MAX_HEADER_BYTES + int(length_match[1])


def _to_record_batches(
    file: str, members: Iterable[tuple[int, bytes | None]]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, member in members:
        if member != b"":
            parsed = _parse_record(member) if member else {"status": "bad_gzip"}
            rows.append({"file": file, "offset": offset, **parsed})
        if (buffered_bytes := buffered_bytes + len(member or b"")) >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORDS)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS)


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    field_parts = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in field_parts}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        return {"status": "bad_header"}

    block = body[: int(length)]
    trailer = body[int(length) :]
    http_headers, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    # Revisit and segmented records lack the full payload, so its digest cannot be verified.
    is_partial = fields.get("warc-type") == "revisit" or "warc-segment-number" in fields
    if trailer != BLANK_LINE:
        status = "bad_length"
    elif not _matches_digest(block, fields.get("warc-block-digest")):
        status = "bad_block_digest"
    elif not is_partial and not _matches_digest(
        payload, fields.get("warc-payload-digest")
    ):
        status = "bad_payload_digest"
    else:
        status = "ok"
    return {
        "status": status,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "headers": list(fields.items()),
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": fields.get("warc-payload-digest"),
    }


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Check ``data`` against a base32 or hex digest such as ``sha1:...``. A None digest passes."""
    if expected_digest is None:
        return True
    algorithm, _, value = (
        expected_digest.lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )

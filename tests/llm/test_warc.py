"""Test WARC round trips, the on-disk format and corrupt record handling."""

import base64
import gzip
import hashlib
import random

import pytest

from matinee.llm import warc
from tests.llm.support import assert_same_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_gzip_member(block: bytes, *fields: str, length: int | None = None) -> bytes:
    header = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"Content-Length: {length or len(block)}",
        *fields,
    ]
    return gzip.compress(
        "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        ((1, "http://a.test/", "same"), 7),
        ((7, "http://a.test/ é\r\nWARC-Type: x", "same"), None),
        ((None, "http://b.test/", "same"), 7),
        ((2, None, None), 3),
        ((3, "", ""), None),
        ((4, "http://c.test/", warc_like_html), None),
        ((4, "http://c.test/", warc_like_html), None),
        ((5, "http://d.test/", "long " * 4_000_000), None),
        ((6, "http://e.test/", "last"), None),
    ]
    pages = [page for page, _ in cases]
    crawl_dir = tmp_path / "crawl"
    warc.write_warc(
        table(spark, pages, PAGE_SCHEMA, "payload", "sha1", "page"), str(crawl_dir)
    )

    records = warc.read_warc(spark, str(crawl_dir))
    expected = []
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append((page_id, len(payload), sha1(payload), record_type, refers_to))
    assert_same_rows(map(tuple, warc.build_page_index(records).collect()), expected)

    rows = records.collect()
    assert {row.payload for row in rows} == {
        (html or "").encode() for _, _, html in pages
    }
    assert "http://a.test/%20%C3%A9%0D%0AWARC-Type:%20x" in {row.url for row in rows}
    for row in rows:
        data = gzip.decompress(
            (crawl_dir / row.file.rpartition("/")[2]).read_bytes()[row.offset :]
        )
        assert data.startswith(f"WARC/1.1\r\nWARC-Type: {row.record_type}".encode())


@pytest.mark.parametrize("chunk_bytes", [7, warc.CHUNK_BYTES])
def test_reader_flags_corrupt_records_and_continues(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk_bytes)
    valid = make_gzip_member(
        b"body", f"WARC-Block-Digest:\r\n sha256:{hashlib.sha256(b'body').hexdigest()}"
    )
    cases = [
        (valid, "ok"),
        (make_gzip_member(b"body", length=3), "bad_length"),
        (
            make_gzip_member(b"body", f"WARC-Block-Digest: sha1:{sha1(b'other')}"),
            "bad_block_digest",
        ),
        (
            make_gzip_member(b"body", f"WARC-Payload-Digest: sha1:{sha1(b'other')}"),
            "bad_payload_digest",
        ),
        (gzip.compress(b"no record"), "bad_header"),
        (valid[:20] + b"overwritten" + valid[31:], "bad_gzip"),
        (valid, "ok"),
        (valid[:-5], "bad_gzip"),
    ]
    (tmp_path / "a b.warc.gz").write_bytes(b"".join(data for data, _ in cases))
    (tmp_path / "empty.warc.gz").touch()
    records = warc.read_warc(spark, str(tmp_path))
    assert records.select("offset", "status").collect() == [
        (sum(len(data) for data, _ in cases[:n]), status)
        for n, (_, status) in enumerate(cases)
    ]
    with pytest.raises(Exception, match=f"bad_length at byte {len(valid)}"):
        warc.build_page_index(records)


def test_archives_roll_over_and_round_trip_on_hadoop_filesystem(spark, tmp_path):
    rng = random.Random(1)
    mount_key = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '')}"
    spark._jsc.hadoopConfiguration().set(f"{mount_key}.link./data", tmp_path.as_uri())
    crawl_uri = f"viewfs://{mount_key.rpartition('.')[2]}/data/crawl"
    pages = [(n, None, rng.randbytes(4000).hex()) for n in range(500)]
    warc.write_warc(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1),
        crawl_uri,
        archive_bytes=200_000,
    )
    sizes = [file.stat().st_size for file in (tmp_path / "crawl").glob("*.warc.gz")]
    assert len(sizes) > 10 and max(sizes) < 210_000
    payloads = [
        row.payload.decode() for row in warc.read_warc(spark, crawl_uri).collect()
    ]
    assert sorted(payloads) == sorted(html for _, _, html in pages)


def test_multi_record_gzip_member_is_not_fully_buffered(monkeypatch):
    monkeypatch.setattr(warc, "MAX_HEADER_BYTES", 1000)
    rng = random.Random(2)
    member = gzip.compress(
        gzip.decompress(
            b"".join(make_gzip_member(rng.randbytes(999)) for _ in range(999))
        )
    )
    first, second = warc._iter_gzip_members(
        iter(warc._split_chunks(member + make_gzip_member(b"next")))
    )
    assert (
        len(first[1]) < 50_000
        and warc._parse_record(first[1])["status"] == "bad_length"
    )
    assert (
        second[0] == len(member) and warc._parse_record(second[1])["payload"] == b"next"
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        [(n, None, html) for n, html in enumerate(["ab", "abc"] * 2)],
        PAGE_SCHEMA,
    )
    warc.write_warc(pages, str(tmp_path / "crawl"), min_revisit_bytes=3)
    index = warc.build_page_index(warc.read_warc(spark, str(tmp_path)))
    assert dict(index.select("page_id", "refers_to").collect()) == {
        0: None,
        1: 3,
        2: None,
        3: None,
    }


def test_writer_accepts_empty_input_and_rejects_existing_directory(spark, tmp_path):
    warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert warc.build_page_index(warc.read_warc(spark, str(tmp_path))).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from logloom.llm import warc
from logloom.llm.queries import archived_pages
from logloom.llm.warc_format import read_records, write_record
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/", "copy"),
    (3, "http://b.example/é", "copy"),
    (None, "http://c.example/", "copy"),
    (4, None, None),
    (5, "http://d.example/\r\nWARC-Type: forged", ""),
    (6, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀"),
    (7, "http://f.example/", generate_text(1, 100_000)),
    (8, "http://g.example/", "listed twice"),
    (8, "http://g.example/", "listed twice"),
]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def get_size_and_digest(html):
    return len((html or "").encode()), digest((html or "").encode())


def create_page_chunks(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    return warc.chunk_pages(pages_df, chunk_bytes=1000)


@pytest.mark.parametrize(
    ("min_bytes", "revisits"),
    [(0, {0: 3, 2: 3, 3: 5, 8: 8}), (4, {0: 3, 2: 3, 8: 8}), (99, {8: 8})],
)
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, min_bytes, revisits
):
    archive_dir = str(tmp_path / "web archives")
    archives_df = warc.write_archives(
        create_page_chunks(spark, PAGES),
        archive_dir,
        min_revisit_bytes=min_bytes,
        archive_bytes=10**5,
    )
    assert archives_df.count() > 1 and archives_df.agg(F.sum("records")).first()[
        0
    ] == len(PAGES)
    expected = [
        (
            page_id,
            *get_size_and_digest(html),
            "revisit" if index in revisits else "response",
            revisits.get(index),
        )
        for index, (page_id, _, html) in enumerate(PAGES)
    ]
    assert_same_rows(
        warc.page_records(
            warc.read_archives(warc.list_archives(spark, archive_dir))
        ).drop("url"),
        expected,
    )


def test_chunks_include_cumulative_digests(spark, tmp_path):
    archives_df = warc.write_archives(
        create_page_chunks(spark, PAGES[6:7]), str(tmp_path)
    )
    chunks = (
        warc.read_archives(archives_df, chunk_bytes=70_000)
        .orderBy("chunk_no")
        .collect()
    )
    payload = b""
    for chunk_no, chunk in enumerate(chunks):
        payload += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            chunk_no,
            len(payload),
            digest(payload),
        )
        assert len(chunk.data) <= 70_000 and chunk.is_last == (chunk is chunks[-1])
    assert payload == PAGES[6][2].encode()


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    warc.write_archives(
        create_page_chunks(spark, PAGES),
        str(tmp_path),
        datetime(2026, 1, 2, tzinfo=UTC),
    )
    [archive] = tmp_path.iterdir()
    remaining_bytes = archive.read_bytes()
    record_ids = set()
    while remaining_bytes:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining_bytes).partition(
            b"\r\n\r\n"
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"], len(fields)) == (
            "WARC/1.1",
            "2026-01-02T00:00:00Z",
            len(lines),
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        remaining_bytes = decompressor.unused_data
    assert len(record_ids) == len(PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archives(create_page_chunks(spark, PAGES), str(tmp_path))


def test_streams_large_record_with_bounded_memory():
    buffer, payload_chunk = io.BytesIO(), b"x" * 65536
    tracemalloc.start()
    write_record(
        buffer,
        {"WARC-Type": "resource"},
        (payload_chunk for _ in range(2000)),
        2000 * len(payload_chunk),
        6,
    )
    buffer.seek(0)
    cumulative_sizes = [
        chunk.bytes_so_far
        for _, chunk in read_records(gzip.GzipFile(fileobj=buffer), len(payload_chunk))
    ]
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_sizes[-1] == 2000 * len(payload_chunk) and peak_memory < 4 << 20


def test_reads_third_party_records_and_raises_on_corruption(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    [row] = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    assert (row.record_id, row.record_type, row.page_id, row.data) == (
        "<urn:x>",
        "warcinfo",
        None,
        b"hello",
    )
    # Truncate the record to simulate a corrupt archive.
    (tmp_path / "torn.warc.gz").write_bytes(gzip.compress(record[:-7]))
    with pytest.raises(Exception, match="torn.warc.gz is damaged"):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()


def test_write_fails_on_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="does not match its digest"):
        warc.write_archives(
            create_page_chunks(spark, PAGES).filter("chunk_no != 2"), str(tmp_path)
        )
    assert not list(tmp_path.glob("*.warc.gz"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.page_records(
        warc.read_archives(
            warc.write_archives(create_page_chunks(spark, []), str(tmp_path))
        )
    ).isEmpty()


def test_sample_pages_round_trip(spark, medium_data):
    pages = read_table_rows(medium_data, "pages")
    expected = [
        (row["page_id"], *get_size_and_digest(row["html"]), row["url"]) for row in pages
    ]
    assert_same_rows(
        archived_pages(spark, medium_data).drop("record_type", "refers_to"), expected
    )

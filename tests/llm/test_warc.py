"""Round-trip tests for WARC archives. All pages, URLs and corrupt bytes are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from cartlens.llm.warc import read_warc, write_warc
from cartlens.llm.warc_format import ArchiveReader, gzip_record
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def stored(name, block):
    """Build a record at gzip level 0, so that its bytes appear uncompressed in the file."""
    return gzip_record({"WARC-Type": "resource", "Name": name}, block, level=0)


def read_record_names(data, split_bytes):
    splits = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [
        r.headers.get("name")
        for split in splits
        for r in ArchiveReader(pa.BufferReader(data)).records(*split)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 50, 10**6])
def test_reads_each_record_once_for_any_split_size(split_bytes):
    data = b"".join(stored(i, b"x" * i) for i in range(12))
    assert read_record_names(data, split_bytes) == list(map(str, range(12)))


@pytest.mark.parametrize("split_bytes", [4001, 70_000, 10**7])
def test_ignores_magic_bytes_and_nested_archives_in_payloads(split_bytes):
    nested = stored("inner", b"y" * 2000)
    payloads = [
        b"\x1f\x8b\x08" * 2000,
        gzip.compress(b"WARC/1.1 but no record") * 200,
        nested * 3,
        nested * 100,
    ]
    assert read_record_names(
        b"".join(stored(i, payload) for i, payload in enumerate(payloads)), split_bytes
    ) == list("0123")


@pytest.mark.parametrize("split_bytes", [997, 30_000, 10**7])
def test_reports_corrupt_records_and_continues_reading(split_bytes):
    members = [stored(i, random.Random(i).randbytes(20_000)) for i in range(12)]
    members[5] = members[5][:900] + b"?" + members[5][900:]
    expected = [None if i in (5, 11) else str(i) for i in range(12)]
    assert read_record_names(b"".join(members)[:-10], split_bytes) == expected


@pytest.mark.parametrize(("least", "split_bytes"), [(0, 3000), (5, 1 << 24)])
def test_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, tmp_path, least, split_bytes
):
    large_html = random.Random(0).randbytes(700_000).hex()
    edge_case_html = "<p>é\U0001f600</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        edge_case_html,
        edge_case_html,
        edge_case_html,
        large_html,
        "alone",
    ]
    pages = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    pages += [
        pages[6],
        pages[4],
        (None, None, edge_case_html),
        (20, "http://example.com/a b\r\nWARC-Type: revisit", "other"),
    ]
    output_dir = str(tmp_path / "with space")
    write_warc(
        with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)).repartition(3),
        output_dir,
        least,
    )
    records = read_warc(spark, output_dir, split_bytes).collect()

    records_by_id = {record.headers["warc-record-id"]: record for record in records}
    actual = []
    for record in records:
        original = records_by_id[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        payload = bytes(original.payload)
        assert original.record_type == "response" and (
            record.record_type == "response" or not record.payload
        )
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        actual.append(
            (
                record.headers.get("page-id"),
                payload.decode(),
                record.headers.get("refers-to-page-id"),
            )
        )
    original_ids = {
        4: "6",
        5: "6",
        None: "6",
        **({0: "1", 2: "3"} if least == 0 else {}),
    }
    assert_rows_equal(
        actual,
        [
            (None if n is None else str(n), html or "", original_ids.get(n))
            for n, _, html in pages
        ],
    )
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"} < {
        record.url for record in records
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*")
    )


def test_empty_input_writes_no_records_and_archives_are_never_overwritten(
    spark, tmp_path
):
    write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    page_df = create_df(spark, [(1, "http://example.com/", "a")], PAGES_SCHEMA)
    write_warc(page_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(page_df, str(tmp_path))

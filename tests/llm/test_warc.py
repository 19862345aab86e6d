from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from lotwise.llm import queries, warc
from lotwise.llm.warc_format import ArchiveReader, serialize_member
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    with_placeholder_columns,
    write_corpus,
)
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource(block: bytes, level: int = 6) -> bytes:
    return serialize_member({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content: bytes, split_bytes: int) -> list:
    reader = ArchiveReader(pa.BufferReader(content))
    return [
        member
        for start in range(0, len(content), split_bytes)
        for member in reader.members(start, start + split_bytes)
    ]


def test_round_trip_returns_all_pages_and_revisits_refer_to_smallest_id(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        "one",
        "WARC/1.1\r\n\r\nnot a record\r\n\r\n",
        "one",
    ]
    pages = [(100 - i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, url)
        )
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, write_corpus(tmp_path, pages=pages))
    ) == sorted(expected)


def test_round_trip_with_edge_case_pages_small_splits_and_min_revisit_bytes(
    spark, tmp_path, no_broadcasts
):
    rows = [
        (1, None, "long enough"),
        (1, None, "long enough"),
        (None, "a\r\nb: c", "long enough"),
    ]
    rows += [(2, "u", "tiny"), (3, "u", "tiny")]
    output_dir = tmp_path / "web archive [1]"
    pages_df = with_placeholder_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "sha1", "original"
    ).coalesce(2)
    archives_df = warc.write_warc(pages_df, str(output_dir), min_revisit_bytes=5)
    assert collect_sorted_tuples(archives_df) == collect_sorted_tuples(
        warc.list_archives(spark, str(output_dir))
    )

    records_df = warc.read_warc(archives_df.union(archives_df), split_bytes=200)
    assert collect_sorted_tuples(
        records_df.selectExpr(
            "fields['page-id'] AS id", "url", "record_type", "payload", "payload_bytes"
        )
    ) == [
        (None, "a%0D%0Ab:%20c", "revisit", None, 11),
        ("1", None, "response", b"long enough", 11),
        ("1", None, "response", b"long enough", 11),
        ("2", "u", "response", b"tiny", 4),
        ("3", "u", "response", b"tiny", 4),
    ]
    headers = [row.fields for row in records_df.collect()]
    (referenced_id,) = (
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    )
    assert referenced_id in {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(output_dir))


@pytest.mark.parametrize("split", [97, 1000, 8191, 70_000, 10**9])
def test_archives_and_magic_numbers_inside_payloads_are_not_parsed_as_records(split):
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(resource(random_bytes(900)) for _ in range(150))
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"plain"),
        resource(b"inner"),
        random_bytes(100_000),
        b"last",
    ]
    content = b"".join(resource(block, level=0) for block in blocks)
    assert [member.block for member in read_in_ranges(content, split)] == blocks


@pytest.mark.parametrize("split", [500, 30_000, 10**9])
def test_corrupt_record_is_reported_once_and_reading_continues(split):
    # Deliberately corrupt the checksum of one record in the middle of the archive.
    blocks = [random.Random(seed).randbytes(5000) for seed in range(40)]
    members = [resource(block) for block in blocks]
    members[20] = members[20][:-8] + bytes(8)
    parsed_members = read_in_ranges(b"".join(members), split)
    assert [member.block for member in parsed_members if member.fields] == blocks[
        :20
    ] + blocks[21:]
    assert [
        member.end - member.start for member in parsed_members if not member.fields
    ] == [len(members[20])]


def test_empty_corpus_returns_no_records(spark, empty_corpus):
    assert queries.warc_round_trip(spark, empty_corpus).collect() == []

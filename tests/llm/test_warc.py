import base64
import gzip
import hashlib
import math
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    pages,
    with_conflicting_columns,
)
from tidemill import Location
from tidemill.llm.warc import index_pages, read_archives, write_archives
from tidemill.llm.warc_format import Archive, encode_gzip_record

ROWS = [
    *((n, f"http://example.org/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + n, f"http://example.org/copy{n}", f"<p>shared {n % 2}</p>")
        for n in range(40)
    ),
    (200, None, "one"),
    (201, "http://example.org/\r\nWARC-Type: made-up é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(202, "http://example.org/twice", "the same row twice")] * 2,
    (199, "", "the same row twice"),
    (None, "http://example.org/no-id", "<p>shared 0</p>"),
    (None, None, "alone without an id"),
]


def record(record_id, block, level=6):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    return encode_gzip_record(fields, block, level)


def read_in_ranges(data, range_bytes):
    members = [
        member
        for start in range(0, len(data), range_bytes)
        for member in Archive(pa.BufferReader(data)).members_starting_in(
            start, start + range_bytes
        )
    ]
    assert [0, *(m.end for m in members)] == [*(m.start for m in members), len(data)]
    return [(member.fields.get("warc-record-id"), member.block) for member in members]


@pytest.mark.parametrize("length", [1, 2, 97, 10**6])
def test_reads_each_record_once_for_any_split_size(length):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        b"\r\n\r\n",
        b"plain",
    ]
    data = b"".join(
        record(record_id, block, level=0) for record_id, block in enumerate(blocks)
    )
    assert read_in_ranges(data, length) == [
        (str(n), block) for n, block in enumerate(blocks)
    ]


@pytest.mark.parametrize("length", [5003, 70_001, 10**7])
def test_archive_nested_in_payload_is_not_parsed_as_records(length):
    rng = random.Random(5)
    nested_archive = b"".join(
        record(f"inner{n}", rng.randbytes(900)) for n in range(200)
    )
    blocks = [
        rng.randbytes(150_000),
        nested_archive,
        record("inner", b"x"),
        rng.randbytes(90_000),
        nested_archive,
    ]
    data = b"".join(
        record(record_id, block, level=0) for record_id, block in enumerate(blocks)
    )
    assert read_in_ranges(data, length) == [
        (str(n), block) for n, block in enumerate(blocks)
    ]


@pytest.mark.parametrize("length", [13, 200, 10**6])
def test_reports_corruption_once_without_losing_valid_records(length):
    # Deliberately corrupt the archive with leading garbage, a bad checksum and a truncated record.
    valid_records = [record(record_id, b"block") for record_id in range(5)]
    data = (
        b"stray"
        + valid_records[0]
        + valid_records[1][:-8]
        + b"\0" * 8
        + valid_records[2]
        + valid_records[3]
        + valid_records[4][:-9]
    )
    assert [record_id for record_id, _ in read_in_ranges(data, length)] == [
        None,
        "0",
        None,
        "2",
        "3",
        None,
    ]


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, either_join, least_bytes
):
    archive_dir = Location(spark, str(tmp_path / "my archives"))
    write_archives(
        with_conflicting_columns(pages(spark, ROWS)), archive_dir, least_bytes
    )
    records_df = read_archives(archive_dir, range_bytes=1000)

    expected_index, expected_payloads = [], []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        candidate_ids = [row[0] for row in ROWS if (row[2] or "") == (html or "")]
        canonical_id = max(
            candidate_ids,
            key=lambda candidate_id: (
                -math.inf if candidate_id is None else candidate_id
            ),
        )
        is_revisit = len(payload) >= least_bytes and canonical_id != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        outcome = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected_index.append((page_id, len(payload), digest, *outcome))
        expected_payloads.append((f"sha1:{digest}", b"" if is_revisit else payload))
    assert to_multiset(index_pages(records_df)) == to_multiset(expected_index)
    assert to_multiset(
        records_df.select(records_df.fields["warc-payload-digest"], "payload")
    ) == to_multiset(expected_payloads)

    files = list((tmp_path / "my archives").iterdir())
    assert all(file.name.endswith(".warc.gz") for file in files)
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"\r\nWARC-Type: ") == len(ROWS)


def test_handles_empty_input_and_rejects_existing_directory(spark, folder):
    write_archives(pages(spark, []), folder)
    assert index_pages(read_archives(folder)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, ROWS), folder)

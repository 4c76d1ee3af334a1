"""Tests for WARC reading, writing and recovery. The archives are synthetic and any corruption is deliberate."""

import gzip
import io
import random
from itertools import accumulate

import pytest

from citeloom.llm.warc import read_archives, write_archives
from citeloom.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.samples import random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    random_text(seed, 20 + 3000 * (seed == 4)).encode()
    + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for seed in range(8)
]


def record(number: int) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:{number}>"}, BLOCKS[number]
    )


def salvaged(data: bytes) -> tuple[list[int], list]:
    """Return the recovered records' indices in BLOCKS and all entries, including corrupt ranges.

    Raises ValueError if a recovered record's block has been altered.
    """
    entries = list(recover_records(io.BytesIO(data), len(data)))
    return [
        BLOCKS.index(entry.block) for entry in entries if isinstance(entry, Record)
    ], entries


@pytest.mark.parametrize("compressed", [False, True])
def test_recovers_all_intact_records_after_random_corruption(compressed):
    encoded_records = [
        gzip_member(record(index), 6) if compressed else record(index)
        for index in range(8)
    ]
    archive = b"".join(encoded_records)
    offsets = [0, *accumulate(map(len, encoded_records))]
    rng = random.Random(0)
    for _ in range(400):
        start = rng.choice(offsets[:-1]) + rng.randrange(250)
        end = start + rng.choice([0, 1, 1, 30, 400, len(archive)])
        data = (
            archive[:start]
            + rng.randbytes(rng.choice([0, 1, 50, 20_000]))
            + archive[end:]
        )
        recovered_indices, entries = salvaged(data)
        assert {
            index
            for index in range(8)
            if offsets[index + 1] <= start or offsets[index] >= end
        } <= set(recovered_indices)
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            len(data),
        ]


def test_corrupt_ranges_report_failure_reason():
    first, second, third = map(record, range(3))
    for corrupted, reason in [
        (second[:-30] + b"?" + second[-29:], "wrong block digest"),
        (second[:-30], "wrong content length"),
        (second.replace(b"Content-Length", b"Content-Lenght"), "malformed header"),
        (gzip_member(second, 6)[:-8] + bytes(8), "corrupt gzip member"),
        (b"noise", "no version line"),
    ]:
        recovered_indices, entries = salvaged(first + corrupted + third)
        assert (recovered_indices, entries[1]) == (
            [0, 2],
            CorruptRange(len(first), len(first + corrupted), reason),
        )
    assert salvaged(gzip_member(first + second[:-30] + third, 6))[0] == [0, 2]


def test_pages_round_trip(spark, tmp_path):
    page = "<p>é" + random_text(1, 40)
    large_page = "ab" * (9 << 20)
    rows = [
        *[
            (page_id, "http://example.com/a b\r\nX: é", page)
            for page_id in (5, 3, 9, 9)
        ],
        *[
            (1, None, None),
            (2, "", ""),
            (4, "u", "x" * 99),
            (6, "u", "x" * 99),
            (7, "u", large_page),
            (None, "u", page),
        ],
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        str(archive_dir),
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in archive_dir.glob("*.warc.gz")
        )
        == 8
    )
    records, corrupt_ranges = read_archives(spark, str(archive_dir))
    records_by_page = {int(row.fields["page-id"]): row for row in records.collect()}
    expected_payloads = {
        1: b"",
        2: b"",
        3: page.encode(),
        4: b"x" * 99,
        5: None,
        6: b"x" * 99,
        7: large_page.encode(),
        9: None,
    }
    assert {
        page_id: row.payload for page_id, row in records_by_page.items()
    } == expected_payloads
    assert [
        page_id
        for page_id in sorted(records_by_page)
        if records_by_page[page_id].record_type == "revisit"
    ] == [5, 9]
    assert (
        records_by_page[5].fields["warc-refers-to"]
        == records_by_page[3].fields["warc-record-id"]
    )
    assert (records_by_page[5].payload_bytes, records_by_page[5].payload_digest) == (
        len(page.encode()),
        records_by_page[3].payload_digest,
    )
    assert (
        records_by_page[5].fields["warc-target-uri"]
        == "http://example.com/a%20b%0D%0AX:%20%C3%A9"
    )
    assert corrupt_ranges.count() == 0


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_reports_quarantined_byte_ranges(spark, tmp_path, whole_file_bytes):
    first, second, third = (gzip_member(record(index), 6) for index in range(3))
    (tmp_path / "cut off.warc.gz").write_bytes(first + second[:40] + third)
    (tmp_path / "empty.warc").touch()
    records, corrupt_ranges = read_archives(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    assert sorted(row.fields["warc-record-id"] for row in records.collect()) == [
        "<urn:0>",
        "<urn:2>",
    ]
    assert [(row.start, row.end) for row in corrupt_ranges.collect()] == [
        (len(first), len(first) + 40)
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert [df.count() for df in read_archives(spark, str(tmp_path / "archives"))] == [
        0,
        0,
    ]

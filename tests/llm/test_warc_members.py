"""Tests for WARC archives compressed as a single gzip member. The records and their corruption are synthetic."""

import io
import tracemalloc

import pytest

from citeloom.llm.warc_records import (
    CorruptRange,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.samples import random_text


def build_archive(blocks: list[bytes], compression_level: int) -> bytes:
    headers = (
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{index}>"}
        for index in range(len(blocks))
    )
    return gzip_member(b"".join(map(format_record, headers, blocks)), compression_level)


def test_streams_large_member_with_bounded_memory():
    block = random_text(1, 20_000).encode()
    data = build_archive([block] * 300, 1)
    tracemalloc.start()
    try:
        block_matches = [
            entry.block == block
            for entry in recover_records(io.BytesIO(data), len(data))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block_matches == [True] * 300
    assert peak_bytes < 300 * len(block) / 4


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_truncation_exactly_once(level):
    blocks = [random_text(seed, 2000).encode() for seed in range(20)]
    archive = build_archive(blocks, level)
    truncated = archive[: len(archive) * 21 // 40]
    *records, corrupt_range = recover_records(io.BytesIO(truncated), len(truncated))
    assert [record.block for record in records] == blocks[:10]
    assert corrupt_range == CorruptRange(0, len(truncated), "unfinished gzip member")


def test_quarantines_entire_member_on_checksum_mismatch():
    corrupted = bytearray(build_archive([b"first", b"second"], 6))
    corrupted[-6] ^= 1
    data = bytes(corrupted) + build_archive([b"third"], 6)
    corrupt_range, record = recover_records(io.BytesIO(data), len(data))
    assert (corrupt_range, record.block) == (
        CorruptRange(0, len(corrupted), "corrupt gzip member"),
        b"third",
    )

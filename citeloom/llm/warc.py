"""WARC archives: a deduplicating writer, and a reader that recovers intact records from corrupt files."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.llm.arrays import slice_bounds
from citeloom.llm.corpus import deduplicate_by_id
from citeloom.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from citeloom.operators.joins import skew_safe_join, broadcast_if_small
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.scratch import discard, materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 100
WHOLE_FILE_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE
)
_ENTRIES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class ArchiveReadResult(NamedTuple):
    """The intact archive records, and the quarantined byte ranges as ``(file, start, end, damage)``."""

    records: DataFrame
    gaps: DataFrame


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, refers_to)`` for pages that duplicate a smaller id's payload. Only digests are shuffled."""
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    id_bounds = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = skew_safe_join(
        digests, id_bounds.filter("refers_to < last"), ["digest"]
    ).filter("page_id != refers_to")
    revisits, metrics = materialize_with_metrics(
        duplicates.select("page_id", "refers_to"), rows=F.count("*")
    )
    discard(digests)
    return broadcast_if_small(revisits, metrics["rows"])


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = hashlib.sha256(payload).hexdigest()

    def record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return format_record(fields, headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": record_id(original_id),
        "Refers-To-Page-ID": original_id,
    }
    return format_record(fields | revisit_fields, headers)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> None:
    """Write ``(page_id, url, html)`` rows as ``.warc.gz`` files, one per task. ``folder`` must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Null html is treated as empty and a missing url defaults to
    ``about:blank``. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest
    html. Other columns are ignored. Empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select("page_id", F.col("url").cast("string"), payload),
        "page_id",
        "payload",
    )

    # Spark's text writer commits each task's file exactly once on any file system, but appends a separator to each row.
    # A gzip member under 16 MB ends with a zero byte, as does an empty one, so that byte serves as the separator.
    def build_unterminated_member(page: dict) -> bytes:
        member = gzip_member(_format_page_record(page, date), compression_level)
        return (member + gzip_member(b"", compression_level) if member[-1] else member)[
            :-1
        ]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in slice_bounds(batch["payload"], _BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "member": [
                            build_unterminated_member(page)
                            for page in batch[bounds].to_pylist()
                        ]
                    }
                )

    members = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).mapInArrow(compress, "member binary")
    members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    output_dir = SharedPath(pages.sparkSession, folder)
    for name in output_dir.children():
        if name.startswith("part-"):
            output_dir.rename_child(name, name.removesuffix(".txt") + ".warc.gz")


def _entry_to_row(entry: Record | CorruptRange) -> dict:
    byte_range = {"start": entry.start, "end": entry.end}
    if isinstance(entry, CorruptRange):
        return byte_range | {"damage": entry.reason}
    fields = entry.fields
    headers = b""
    payload = entry.block
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = payload.partition(b"\r\n\r\n")
    row = byte_range | {"record_type": fields["warc-type"], "fields": fields}
    if fields["warc-type"] != "revisit":
        digest = hashlib.sha256(payload).hexdigest()
        return row | {
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "payload": payload,
        }
    size_match = _CONTENT_LENGTH_PATTERN.search(headers)
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
    )
    return row | {
        "payload_bytes": size_match and int(size_match[1]),
        "payload_digest": digest_match and digest_match[1],
    }


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))
    )
    return fs.open_input_file(fs_path)


def _batched(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += row["end"] - row["start"] + len(row.get("payload", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> ArchiveReadResult:
    """Read the plain or compressed archives under ``path`` once, tolerating corrupt files.

    Each record has ``file``, ``start``, ``end``, ``record_type``, the header ``fields`` keyed by lowercase name,
    ``payload_bytes``, the SHA-256 ``payload_digest`` and, if ``payloads`` is true, the ``payload``. Revisit records
    have no payload and report the size and digest they declare for the original. Empty files produce no rows.

    Files up to ``whole_file_bytes`` are loaded by Spark. Tasks stream larger ones through Arrow's file systems.
    """
    schema = (
        _ENTRIES_SCHEMA
        if payloads
        else _ENTRIES_SCHEMA.remove(_ENTRIES_SCHEMA.get_field_index("payload"))
    )

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, size, content in zip(
                batch["path"].to_pylist(), batch["length"].to_pylist(), batch["content"]
            ):
                with _open(name, content.as_py()) as file:
                    yield from (
                        {"file": name} | _entry_to_row(entry)
                        for entry in recover_records(file, size)
                    )

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    small_files = files.filter(F.col("length") <= whole_file_bytes).select(
        "path", "length", "content"
    )
    large_files = files.filter(F.col("length") > whole_file_bytes).select(
        "path", "length"
    )
    all_files = small_files.unionByName(large_files, allowMissingColumns=True)
    entries = materialize(
        all_files.mapInArrow(
            lambda batches: _batched(iter_rows(batches), schema),
            from_arrow_schema(schema),
        )
    )
    corrupt_ranges = entries.filter("damage IS NOT NULL").select(
        "file", "start", "end", "damage"
    )
    return ArchiveReadResult(
        entries.filter("damage IS NULL").drop("damage"), corrupt_ranges
    )

"""PII detection and redaction using validated regex matches and a conditional random field (CRF) over word shapes.

The CRF labels every word of every line from the shapes of the word and its neighbours. It learns whichever PII kinds
appear in its training data, such as phone numbers in national formats, spelt-out addresses or names after a title.
"""

import re
import string
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from citeloom.llm.arrays import (
    WHITE_SPACE,
    hash_spans,
    concat_utf8,
    lengths_to_offsets,
    iter_text_slices,
    word_spans,
)
from citeloom.llm.crf import LinearChainCRF, fit_crf

MAX_TRAINING_ROWS = 2000

Span = tuple[str, int, int]

# In the email and IP patterns, the last alternative skips a run that cannot start a match, keeping the search linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Words that often appear in or before PII. Each is treated as a distinct shape.
_CUE_WORDS = "at dot com org net mr mrs ms dr prof herr frau mme sr sra tel phone call fax ssn street road avenue lane"
# Each template is (shape type, relative word offset), where type 0 is the fine shape and 1 is the coarse shape.
_FEATURE_TEMPLATES = [(0, -1), (0, 0), (0, 1), (1, -2), (1, -1), (1, 0), (1, 1), (1, 2)]
_SEPARATORS = WHITE_SPACE + b'!"#$&*,:;<=>?^`{|}~'
_TRAILING_PUNCTUATION = b"%'(+-./@[\\_"
_CHAR_CLASSES = bytes.maketrans(
    (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"d" * 10 + b"X" * 26 + b"x" * (26 + 128),
)
_SLICE_BYTES = 2 << 20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learnt": pa.bool_(),
        }
    )
)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return bool(
            re.search(r"(?i)\.|\bdot\b", "".join(re.split(r"(?i)@|\bat\b", value)[1:]))
        )
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            (len(octet), octet) <= (3, "255") for octet in octets
        )
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, excluding those that fail validation for their kind."""
    matches = (
        (kind, match)
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if match[1] and _is_valid(kind, match[1])
    ]


class _WordBatch:
    """A batch of texts tokenized into words, grouped by line, with trailing punctuation stripped."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = concat_utf8(texts)
        self.text_starts = offsets[:-1] + 1
        starts, ends = word_spans(self.data, _SEPARATORS)
        trimmed_ends = np.append(
            0, word_spans(self.data, _SEPARATORS + _TRAILING_PUNCTUATION)[1]
        )
        ends = trimmed_ends[np.searchsorted(trimmed_ends, ends, "right") - 1]
        self.starts = starts[ends > starts]
        self.ends = ends[ends > starts]
        line_breaks = np.flatnonzero(
            np.frombuffer(self.data, dtype=np.uint8) == ord("\n")
        )
        self.line_lengths = np.diff(
            np.searchsorted(self.starts, line_breaks), append=len(self.starts)
        )

    def shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of each word's fine and coarse shapes, e.g. ``Xx-ddd`` and ``Xx-d`` for ``Abc-123``."""
        classes = np.frombuffer(self.data.translate(_CHAR_CLASSES), dtype=np.uint8)
        is_run_start = np.append(True, classes[1:] != classes[:-1])

        def hash_shapes(mask: np.ndarray) -> np.ndarray:
            offsets = lengths_to_offsets(mask)
            return hash_spans(
                classes[mask].tobytes(), offsets[self.starts], offsets[self.ends]
            )

        words = hash_spans(self.data.lower(), self.starts, self.ends)
        cues = hash_spans(_CUE_WORDS.encode(), *word_spans(_CUE_WORDS.encode()))
        return hash_shapes(is_run_start | (classes == ord("d"))), np.where(
            np.isin(words, cues), words, hash_shapes(is_run_start)
        )

    def features(self, known_shapes: np.ndarray) -> np.ndarray:
        """Return one row of feature indices per word. Unknown shapes and line boundaries each have a reserved id."""
        unknown_id = len(known_shapes)
        pad_id = len(known_shapes) + 1
        vocabulary = pa.array(known_shapes)
        shape_ids = [
            pc.index_in(hashes, value_set=vocabulary).fill_null(unknown_id).to_numpy()
            for hashes in self.shapes()
        ]
        line_ids = np.repeat(
            np.arange(len(self.line_lengths), dtype=np.int32), self.line_lengths
        )
        features = np.empty((len(_FEATURE_TEMPLATES), len(line_ids)), dtype=np.int32)
        for i, (shape_type, offset) in enumerate(_FEATURE_TEMPLATES):
            shifted_line_ids = np.pad(line_ids, abs(offset), constant_values=-1)[
                abs(offset) + offset :
            ][: len(line_ids)]
            features[i] = np.where(
                shifted_line_ids == line_ids,
                np.roll(shape_ids[shape_type], -offset),
                pad_id,
            ) + i * (pad_id + 1)
        return features.T


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it."""

    kinds: list[str]
    known_shapes: np.ndarray
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Decode each line's best label sequence and return its spans as code point offsets, keyed by row index."""
        words = _WordBatch(texts)
        labels = self.model.decode(
            words.features(self.known_shapes), words.line_lengths
        )
        first_words = np.flatnonzero(labels & 1)
        stops = np.append(np.flatnonzero((labels & 1) | (labels == 0)), len(labels))
        last_words = stops[np.searchsorted(stops, first_words, "right")] - 1
        rows = (
            np.searchsorted(words.text_starts, words.starts[first_words], "right") - 1
        )
        row_spans = {}
        for row in np.unique(rows).tolist():
            row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
            byte_offsets = (
                np.column_stack(
                    [
                        words.starts[first_words[row_slice]],
                        words.ends[last_words[row_slice]],
                    ]
                )
                .ravel()
                .tolist()
            )
            segments = pairwise([words.text_starts[row], *byte_offsets])
            offsets = list(
                accumulate(
                    len(words.data[start:end].decode()) for start, end in segments
                )
            )
            row_spans[row] = list(
                zip(
                    (
                        self.kinds[label // 2]
                        for label in labels[first_words[row_slice]]
                    ),
                    offsets[::2],
                    offsets[1::2],
                )
            )
        return row_spans


def train_tagger(labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Train a tagger on short texts labelled with ``spans``, an array of ``(kind, start, end)`` in code points.

    At most ``max_rows`` distinct rows are used, sampled by hash. Null texts and incomplete spans are ignored.
    Without training data, the tagger predicts no spans.
    """
    examples = labelled_df.select("text", "spans").filter("text IS NOT NULL").distinct()
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    annotations = [
        (
            row_index,
            span.kind,
            *(len(row.text[:offset].encode()) for offset in (span.start, span.end)),
        )
        for row_index, row in enumerate(rows)
        for span in row.spans or []
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = sorted({kind for _, kind, _, _ in annotations})
    words = _WordBatch(pa.array([*(row.text for row in rows), ""]))
    labels = np.zeros(len(words.starts), dtype=np.intp)
    for row_index, kind, start, end in annotations:
        first = np.searchsorted(
            words.ends, words.text_starts[row_index] + start, "right"
        )
        stop = np.searchsorted(words.starts, words.text_starts[row_index] + end)
        labels[first:stop] = (
            2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
        )

    shapes, counts = np.unique(np.concatenate(words.shapes()), return_counts=True)
    # Treat rare shapes as unknown so that the model learns weights for out-of-vocabulary shapes.
    known_shapes = shapes[counts > 2]
    prev_label, next_label = np.ogrid[: 2 * len(kinds) + 1, : 2 * len(kinds) + 1]
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    n_features = len(_FEATURE_TEMPLATES) * (len(known_shapes) + 2)
    model = fit_crf(
        words.features(known_shapes),
        words.line_lengths,
        labels,
        n_features,
        allowed_transitions,
    )
    return Tagger(kinds, known_shapes, model)


def _merge_spans(text: str, crf_spans: list[Span]) -> list[tuple]:
    regex_spans = find_pattern_spans(text)
    intervals = sorted(span[1:] for span in regex_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    extra_spans = [
        (kind, start, end, True)
        for kind, start, end in crf_spans
        if max_ends[bisect_left(intervals, (end,))] <= start
        and _is_valid(kind, text[start:end])
    ]
    rank = {kind: i for i, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        [(*span, False) for span in regex_spans] + extra_spans,
        key=lambda span: (rank.get(span[0], len(rank)), span),
    )


def detect_pii_spans(text: Column, tagger: Tagger) -> Column:
    """Return an array of ``(kind, start, end, learnt)`` PII spans, which is empty for a null or empty text.

    Offsets are in code points and ``end`` is exclusive. All regex spans are kept. A CRF span is added if it overlaps
    none of them and passes validation for its kind. Spans are sorted by kind, `PATTERN_KINDS` first, then by start.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for batch in iter_text_slices([pa.record_batch({"text": texts})], _SLICE_BYTES):
            crf_spans = tagger.spans(batch["text"])
            candidates = np.flatnonzero(
                pc.match_substring_regex(batch["text"], "[0-9@]").fill_null(False)
            )
            merged = {
                row: _merge_spans(batch["text"][row].as_py(), crf_spans.get(row, []))
                for row in {*crf_spans, *candidates}
            }
            spans += [merged.get(row, []) for row in range(len(batch))]
        return pa.array(spans, _SPANS_TYPE)

    return find_spans(text.cast("string"))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from `detect_pii_spans` for every row. Ids may be null or duplicated."""
    return docs.select("doc_id", detect_pii_spans(F.col("text"), tagger).alias("spans"))


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(
        (span["start"], span["end"], span["kind"]) for span in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged and use the first span's kind.

    A null text stays null. Null ``spans`` also return null, so that unscanned text is not mistaken for PII-free text.
    """

    # Use a UDF because Spark locates a code point by scanning from the start, which costs O(text length) per span.
    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), row_spans.as_py())
            for text, row_spans in zip(texts, span_lists)
        )
        return pa.array(
            [None if None in row else _redact(*row) for row in rows], pa.string()
        )

    return redact(text, spans)

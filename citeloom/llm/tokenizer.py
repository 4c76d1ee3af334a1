"""Pretrained tokenizers, loaded once on the driver and applied to Arrow batches on the executors."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from citeloom.llm.arrays import (
    binary_array,
    concat_utf8,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
)

# Maps n texts to a flat array of token ids and the n + 1 offsets that delimit each text's ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_BatchEncodeFn = Callable[[list[str]], list[list[int]]]

ENCODER_SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 1_000_000

_CALL_BYTES = 64 << 10
_WORDS_PER_CALL = 256
_WORD_MARKER = "^"
_PUNCTUATION = bytes(
    chr(byte) in string.punctuation.replace("_", "") for byte in range(256)
)
# Tokenizer pipeline steps that never use context across whitespace or a letter-to-punctuation boundary.
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_NORMALISERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
]


@dataclass(frozen=True)
class Tokenizer:
    """A serialised tokenizer: a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    Texts are encoded without truncation, padding or special tokens such as BOS and EOS.
    """

    library: str
    definition: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load the file ``name`` from ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(libraries[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the tokenizer definition and the installed library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.definition
        ).hexdigest()

    def is_wordwise(self) -> bool:
        """Return whether word-by-word encoding is guaranteed to match full-text encoding, regardless of whitespace."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.definition)
        normalisers = _pipeline_steps(config["normalizer"], "normalizers")
        splitter, *remaining_steps = _pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [None]
        return (
            all(step in _WORDWISE_NORMALISERS for step in normalisers)
            and splitter in _WORDWISE_SPLITTERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(
                token["content"].split() == [token["content"]]
                for token in config["added_tokens"]
            )
            and not config["model"].get("dropout")
        )

    def encoder(self, wordwise: bool = False) -> Encoder:
        """Build an encoder for one task. With ``wordwise``, each distinct word is encoded once and cached."""
        encode_batch = self._library_call()

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            encoded_batches = (
                encode_batch(texts[bounds].to_pylist())
                for bounds in slice_bounds(texts, _CALL_BYTES)
            )
            return _concat_encodings(map(_flatten_ids, encoded_batches))

        if not wordwise:
            return encode
        config = json.loads(self.definition)
        lowercase = {"type": "Lowercase"} in _pipeline_steps(
            config["normalizer"], "normalizers"
        )
        added_tokens = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        cached_encoder = _CachedWordEncoder(encode_batch)
        return lambda texts: cached_encoder.encode(
            _normalise_word_variants(texts, lowercase, added_tokens)
        )

    def _library_call(self) -> _BatchEncodeFn:
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: processor.encode(texts, num_threads=1)
        # Disable multithreading, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.definition)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in model.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _flatten_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), dtype="<u4"), np.fromiter(
        map(len, encoded), dtype=np.int64
    )


def _concat_encodings(
    encodings: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = map(np.concatenate, zip(_flatten_ids([]), *encodings))
    return ids, lengths_to_offsets(lengths)


def _normalise_word_variants(
    texts: pa.Array, lowercase: bool, added_tokens: list[bytes]
) -> pa.Array:
    """Normalise ``Word,`` to ``word ,`` where this is guaranteed to preserve the token ids."""
    joined, offsets = concat_utf8(texts)
    lowered = joined.lower()
    if any(token in lowered for token in added_tokens):
        return texts
    data = np.frombuffer(joined, dtype=np.uint8)
    lowered_data = np.frombuffer(lowered, dtype=np.uint8)
    if lowercase:
        # An uppercase letter may compose with a following accent differently from its lowercase form.
        data = np.where(np.roll(data, -1) < 128, lowered_data, data)
    split_points = np.flatnonzero(
        np.frombuffer(joined.translate(_PUNCTUATION), dtype=bool)
    )
    split_points = split_points[
        lowered_data[split_points - 1] - np.uint8(ord("a")) < 26
    ]
    return binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )


class _CachedWordEncoder:
    """Encodes texts using a per-word cache of token ids, which is cleared when it exceeds its size limit."""

    def __init__(self, encode_batch: _BatchEncodeFn):
        self._encode_list = encode_batch
        (self._mark_ids,) = encode_batch([_WORD_MARKER])
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, dtype="<u4")
        self._offsets = np.zeros(1, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one marker-delimited text for speed, or separately if the markers are ambiguous."""
        ids = np.array(
            self._encode_list([f" {_WORD_MARKER} ".join([*words, ""])])[0], dtype="<u4"
        )
        marker_positions = (
            np.flatnonzero(ids == self._mark_ids[0]) if len(self._mark_ids) == 1 else ()
        )
        if len(marker_positions) != len(words):
            return _flatten_ids(self._encode_list(words))
        return (
            np.delete(ids, marker_positions),
            np.diff(marker_positions, prepend=-1) - 1,
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        cache_indices = (
            pc.index_in(distinct_words, value_set=self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids, offsets = _concat_encodings(
            self._encode_words(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets.to_numpy()],
        )

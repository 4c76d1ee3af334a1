import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from citeloom.llm import tokenizer as tokenizer_module
from citeloom.llm.packing import assemble_sequences, assign_by_cost, pack_documents
from citeloom.llm.queries import packed_piece_digests
from citeloom.llm.token_counts import count_tokens
from citeloom.llm.tokenizer import Tokenizer
from tests.llm.samples import EDGE_CASE_ROWS, by_id, create_documents_df, random_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def library_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def test_wordwise_encoding_matches_library(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_WORDS", 900)
    base_fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0\u2003\u0301\u0307\u030c\u0338\x00'ΣİeSJI1.^_<🙂",
        "'s",
        "The",
    ]
    rng = random.Random(0)
    reference_encode = library_encoder(WORDS)
    encode = Tokenizer.load(WORDS).encoder(wordwise=True)
    for special_token in ["", "", "", "<|endoftext|>", "<|ENDOFTEXT|>"] * 4:
        fragments = [*rng.sample(base_fragments, 20), special_token]
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(400)
        ]
        ids, offsets = encode(pa.array(["left out", *texts])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encode, texts))


def test_tokenizer_is_wordwise_only_if_it_drops_whitespace():
    assert [Tokenizer.load(name).is_wordwise() for name in (WORDS, BYTES, PIECES)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_token_counts_match_library(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "two  words"),
        (2, "two\nwords"),
        (3, "a <|endoftext|>"),
    ]
    encode = library_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(
        count_tokens(create_documents_df(spark, rows), Tokenizer.load(name)).collect()
    ) == Counter(expected)


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def count_with_cache(name: str, *texts: str) -> list[int]:
        counts = count_tokens(
            create_documents_df(spark, enumerate(texts)),
            Tokenizer.load(name),
            str(tmp_path),
        )
        return [row.n_tokens for row in sorted(counts.collect())]

    assert count_with_cache(WORDS) == []
    assert count_with_cache(WORDS, "a b", "a b", "a \n b", "c") == [2, 2, 2, 1]
    assert len(pq.read_table(tmp_path)) == 2
    assert count_with_cache(WORDS, "c", "d e f") == [1, 3]
    assert len(pq.read_table(tmp_path)) == 3
    assert count_with_cache(BYTES, "a b", "a \n b") == [2, 4]
    assert len(pq.read_table(tmp_path)) == 5


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    assert list(assign_by_cost([7, 4, 4, 2, 2], 10, 1.0)) == [
        (0, 0, 7, 0, 0),
        (1, 0, 4, 1, 0),
        (2, 0, 4, 1, 4),
        (3, 0, 2, 1, 8),
        (4, 0, 2, 0, 7),
    ]
    assert list(assign_by_cost([7, 7, 6], 10, 1.0))[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_packing_is_lossless_and_fills_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, random_text(seed, seed % 90)) for seed in range(300)),
    ]
    encode = library_encoder(WORDS)
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        Tokenizer.load(WORDS),
        2,
        capacity=256,
        group_chunks=500,
    )
    pieces = pieces_df.collect()
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for tokens_by_key, key_col, position_col in (tokens_by_doc, "doc_id", "start"), (
        tokens_by_sequence,
        "sequence_id",
        "offset",
    ):
        for piece in sorted(pieces, key=lambda piece: piece[position_col]):
            assert (
                piece[position_col] == len(tokens_by_key[piece[key_col]])
                and len(piece.ids) == 4 * piece.length > 0
            )
            tokens_by_key[piece[key_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in by_id(rows).items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert sum(map(len, tokens_by_sequence.values())) > 0.99 * 256 * len(
        tokens_by_sequence
    )
    padded_sequences = {
        row[0]: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces_df, 9, 256).collect()
    }
    assert padded_sequences == {
        sequence_id: ids + [9] * (256 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }


def test_piece_digests(spark):
    (piece,) = packed_piece_digests(create_documents_df(spark, [(5, None)])).collect()
    assert piece[:7] == (5, 0, 1, zlib.crc32(b"\2\0\0\0"), 1, 0, 0)

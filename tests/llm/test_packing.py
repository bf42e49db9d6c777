"""Test that sequence packing round-trips the tokenizer's output exactly."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelmood.llm import tokens
from reelmood.llm.packing import assemble_sequences, pack_documents
from reelmood.llm.queries import packed_pieces, vocabulary_path
from reelmood.llm.words import split_words
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    corpus,
    make_edge_case_documents,
)
from tests.support import tuples


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 3_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *"aeΣİß'st12.!中😀\0́\xa0\x85\x1c    \n\t\x0b",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
    for _ in range(12):
        texts = [None, *("".join(rng.choices(fragments, k=n)) for n in range(40))]
        texts += [
            " ".join(
                f"{chr(n)} a{chr(n)}. {chr(n)}Z" for n in rng.sample(range(256), 99)
            )
        ]
        column = pa.array(texts)
        actual = encoder.encode(column, split_words(column))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [actual[row].tolist() for row in range(len(texts))] == expected


def test_packed_pieces_cover_documents_and_sequences_contiguously(
    spark, tiny_dir, plain_ids
):
    ids_by_doc = {
        doc["doc_id"]: plain_ids(doc["text"])
        for doc in support.stored(tiny_dir, "documents")
    }
    pieces = packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    global_offset, doc_offsets = 0, defaultdict(int)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        expected_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        global_offset += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in pieces]
    assert sort_keys == sorted(sort_keys)


def test_hilbert_order_groups_topics_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(VOCABULARY[n % 5 * 9 :][:9], k=200)) for n in range(200)
    ]
    pieces = pack_documents(corpus(spark, texts), vocabulary_path(), 1)
    doc_order = tuples(pieces.filter("start = 0"), "sequence_id", "offset", "doc_id")
    assert np.mean(np.diff([doc_id % 5 for *_, doc_id in doc_order]) == 0) > 0.85
    rerun_df = pack_documents(corpus(spark, texts).repartition(7), vocabulary_path(), 1)
    assert tuples(rerun_df) == tuples(pieces)


def test_edge_case_rows_round_trip_through_sequences(spark, plain_ids):
    pieces = pack_documents(make_edge_case_documents(spark), vocabulary_path(), 1)
    sequences = (
        assemble_sequences(pieces, pad_id=70_000).orderBy("sequence_id").collect()
    )
    assert {len(row.ids) for row in sequences} == {4 * 2048}
    stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    *documents, padding = np.split(stream, np.flatnonzero(stream == 1) + 1)
    assert sorted(ids.tolist() for ids in documents) == sorted(
        plain_ids(r[1]) for r in EDGE_CASE_ROWS
    )
    assert padding.tolist() == [70_000] * (2048 - sequences[-1].n_tokens)


def test_skips_padding_at_power_of_two_length_and_handles_empty_input(spark):
    pieces = pack_documents(
        corpus(spark, [None] * 10), vocabulary_path(), 1, sequence_length=6
    )
    assert tuples(
        assemble_sequences(pieces, 0, 6).selectExpr("doc_ids", "length(ids)")
    ) == [
        ([0, 1, 2, 3, 4, 5], 24),
        ([6, 7, 8, 9], 16),
    ]
    assert (
        pack_documents(
            make_edge_case_documents(spark, []), vocabulary_path(), 1
        ).count()
        == 0
    )

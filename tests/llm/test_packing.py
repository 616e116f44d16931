import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import tokens
from milepost.llm.jobs import packed_sequences, load_word_vocabulary
from milepost.llm.packing import (
    Piece,
    PiecePool,
    find_best_fill,
    pack_documents,
    build_padded_sequences,
)
from milepost.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import make_documents_df, get_physical_plan, random_words

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İ",
    "é ́e",
    "a b c\x1cd",
    "x<|endoftext|>y",
    "\x01 a\x01",
    "𝄞\x00 12",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def get_sequence_lengths(pieces):
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 90),
)
def test_best_fill_matches_brute_force(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    totals = (
        sum(length * count for length, count in zip(length_counts, choice))
        for choice in choices
    )
    selected = find_best_fill(sorted(length_counts.items(), reverse=True), capacity)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(length_counts)


@pytest.mark.parametrize(
    "lengths, max_slack, expected",
    [
        ([5, 4, 4, 3, 2, 2], 10, [[5, 3, 2], [4, 4, 2]]),
        ([6, 6, 6], 10, [[6], [6], [6]]),
        ([6, 6, 6], 0, [[6, 4], [6, 2]]),
    ],
)
def test_splits_pieces_only_when_max_slack_is_exceeded(lengths, max_slack, expected):
    pool = PiecePool(10, max_slack)
    for length in lengths:
        pool.add(Piece(0, length, 0, np.arange(length)))
    assert [
        sorted((len(piece.ids) for piece in sequence), reverse=True)
        for sequence in pool.drain()
    ] == expected


def test_per_word_tokenization_matches_full_text_tokenization(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    rng = Random(5)
    encoder = Encoder(load_word_vocabulary())
    for texts in [
        *([text] for text in EDGE_CASE_TEXTS),
        *([" ".join(random_words(rng, 300)), *EDGE_CASE_TEXTS] for _ in range(5)),
    ]:
        assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    [ids] = encode_texts(Encoder(vocabulary), ["two  spaces\n"])
    assert Tokenizer.from_str(vocabulary.definition).decode(ids[:-1]) == "two  spaces\n"


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, ids_of):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 30_000)),
        *(" ".join(random_words(rng, rng.randrange(60))) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(7, "the same row, again and again")] * 100,
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows).coalesce(2),
        load_word_vocabulary(),
        64,
        max_slack=2,
        pool_tokens=500,
    )
    pieces = packed_df.collect()

    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected_ids = ((doc_id, ids_of(text)) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_ids
        for token in enumerate(ids)
    )
    lengths = sorted(get_sequence_lengths(pieces))
    assert 62 <= lengths[2] <= lengths[-1] <= 64
    assert "Exchange" not in get_physical_plan(packed_df)
    assert (
        pack_documents(make_documents_df(spark, []), load_word_vocabulary()).collect()
        == []
    )


def test_job_packs_efficiently_with_correct_checksums(spark, data_dir, ids_of):
    table = pq.read_table(Path(data_dir("sf0.01"), "documents.parquet"))
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in table.to_pylist()
    }
    pieces = packed_sequences(spark, data_dir("sf0.01")).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 2048 * len(lengths)
    )


def test_padded_sequences_preserve_piece_order(spark, like_a_cluster):
    rng = Random(27)
    rows = [
        (None, None),
        *(
            (doc_id, " ".join(random_words(rng, rng.randrange(60))))
            for doc_id in range(40)
        ),
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), load_word_vocabulary(), capacity=64
    )
    expected = defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        expected[piece.sequence_id].append(piece)

    sequences = build_padded_sequences(pieces_df, 64, pad_id=300).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == sorted(expected)
    for sequence in sequences:
        pieces = expected[sequence.sequence_id]
        ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [300] * (
            64 - len(ids)
        )
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (piece.doc_id, piece.length) for piece in pieces
        ]
    assert build_padded_sequences(pieces_df.limit(0), 64, pad_id=300).collect() == []

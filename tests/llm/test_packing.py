"""Tests for sequence packing: every token is packed exactly once and sequences are nearly full."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokeledger.llm.packing import (
    PackingRules,
    Piece,
    pack_best_fit,
    merge_leftovers,
    pack_documents,
    pad_sequences,
    explode_pieces,
)
from spokeledger.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path(PACKING_TOKENIZER)
EOS_TOKEN_ID = 2


def make_pieces(*sizes):
    return [
        Piece(doc_id, 0, size, np.zeros(size, "<u4"))
        for doc_id, size in enumerate(sizes)
    ]


def get_window_layout(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def test_assigns_document_to_best_fit_window():
    windows = pack_best_fit(
        make_pieces(6, 7, 3, 2), PackingRules(10, open_windows=2, max_gap=0)
    )
    assert get_window_layout(windows) == [[(1, 7), (2, 3)], [(0, 6), (3, 2)]]


def test_emits_fullest_window_when_document_does_not_fit():
    windows = pack_best_fit(
        make_pieces(6, 8, 5), PackingRules(10, open_windows=2, max_gap=2)
    )
    assert get_window_layout(windows) == [[(1, 8)], [(0, 6)], [(2, 5)]]


def test_splits_document_to_stay_within_max_gap():
    windows = pack_best_fit(
        make_pieces(6, 7, 5), PackingRules(10, open_windows=2, max_gap=2)
    )
    assert get_window_layout(windows) == [[(1, 7), (2, 3)], [(0, 6), (2, 2)]]


def test_buffered_tokens_never_exceed_open_window_capacity():
    config = PackingRules(100, open_windows=4, max_gap=3)
    buffered_tokens = [0]

    def stream_pieces():
        for piece in make_pieces(*np.random.default_rng(0).integers(1, 250, 500)):
            assert buffered_tokens[0] <= config.open_windows * config.capacity
            buffered_tokens[0] += len(piece.ids)
            yield piece

    for window in pack_best_fit(stream_pieces(), config):
        buffered_tokens[0] -= config.capacity - window.room
    assert buffered_tokens == [0]


def test_merging_equal_sized_pieces_leaves_one_partial_window():
    windows = merge_leftovers(
        make_pieces(*[6] * 7), PackingRules(10, open_windows=8, max_gap=0)
    )
    assert [window.room for window in windows] == [0, 0, 0, 0, 8]


def test_documents_can_be_reconstructed_from_sequences(spark):
    rows = [
        *make_edge_case_rows(20_000),
        *[(100 + n, generate_text(n, 3 * n)) for n in range(120)],
    ]
    config = PackingRules(512, open_windows=8, max_gap=4)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    sequences_df = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)),
        TOKENIZER_PATH,
        EOS_TOKEN_ID,
        config,
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in explode_pieces(sequences_df).orderBy("offset").collect():
        token_ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *x)
            for x in enumerate(token_ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected

    assert (
        dict(sequences_df.select("sequence_id", "n_tokens").collect())
        == sequence_lengths
    )
    assert max(sequence_lengths.values()) <= config.capacity
    assert (
        sum(
            length < config.capacity - config.max_gap
            for length in sequence_lengths.values()
        )
        <= 1
    )


@pytest.mark.parametrize(("count", "padding"), [(3, 5), (4, 0)])
def test_pads_sequence_unless_length_is_power_of_two(spark, count, padding):
    config = PackingRules(8, max_gap=0)
    sequences_df = pack_documents(
        make_documents(spark, [(1, "")] * count), TOKENIZER_PATH, EOS_TOKEN_ID, config
    )
    (row,) = pad_sequences(sequences_df, 7, config).collect()
    assert (
        np.frombuffer(row.token_ids, "<u4").tolist()
        == [EOS_TOKEN_ID] * count + [7] * padding
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_documents(spark, []), TOKENIZER_PATH, EOS_TOKEN_ID
        ).collect()
        == []
    )

"""Tests that shared-chunk encoding matches the reference tokenizer and decoding restores the text."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeledger.llm import bpe
from spokeledger.llm.arrays import RaggedArray
from spokeledger.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from spokeledger.llm.tokenizing import WordEncoder, read_tokenizer_definition
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path(BYTE_TOKENIZER)

# Synthetic fragments that tokenizers treat specially.
FRAGMENTS = [*" \n\t\r|<'s1.\u00e9\u00a0\u2003\u3000\x85\x1c\u0301\u03a3"]
FRAGMENTS += ["  ", "the", "AAA", "\u00c9\u00df", "\u042f", "ll", "!", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_PATH)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(texts):
    return RaggedArray.of_bytes(pa.array(texts))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_word_encoder_matches_reference_tokenizer(name):
    definition = read_tokenizer_definition(get_tokenizer_path(name))
    encoder = WordEncoder(definition)
    reference = Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    @example(["| "])
    def assert_matches_reference(texts):
        actual = encoder.encode(as_bytes(texts)).as_lists().to_pylist()
        assert actual == [encode_token_ids(reference, text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_word_encoder_matches_reference_on_all_fragment_triples(name):
    definition = read_tokenizer_definition(get_tokenizer_path(name))
    texts = ["".join(fragments) for fragments in itertools.product(FRAGMENTS, repeat=3)]
    texts += [f"{chr(code_point)}a {chr(code_point)}." for code_point in range(0x500)]
    actual = WordEncoder(definition).encode(as_bytes(texts)).as_lists().to_pylist()
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        text for text, a, b in zip(texts, actual, expected, strict=True) if a != b.ids
    ] == []


def test_chunked_encoding_is_independent_of_chunk_boundaries(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MEAN_CHUNK_BYTES", 6)
    monkeypatch.setattr(bpe, "MIN_CHUNK_BYTES", 1)
    definition = read_tokenizer_definition(TOKENIZER_PATH)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        actual = (
            bpe.encode_by_chunks(as_bytes(texts), definition, {}).as_lists().to_pylist()
        )
        assert actual == [encode_token_ids(tokenizer, text) for text in texts]

    assert_matches_reference()


def test_shared_passage_is_chunked_consistently_and_encoded_once(spark, tokenizer):
    passage = generate_text(0, 2_000)
    texts = [
        f"{generate_text(n, 10 * n)} {passage} {generate_text(-n, 7)}"
        for n in range(1, 5)
    ]
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(TOKENIZER_PATH))
    encoded_chunks = bpe.encode_shared_chunks(
        make_documents(spark, enumerate(texts)), definition, 1_000
    )
    assert sum(map(len, encoded_chunks)) > 0.85 * len(passage)
    for chunk, ids in encoded_chunks.items():
        assert np.frombuffer(ids, "<u4").tolist() == encode_token_ids(
            tokenizer, chunk.decode()
        )


@pytest.mark.parametrize("shared_chunks", [0, 3, 1_000])
def test_edge_case_rows_round_trip_exactly(spark, tokenizer, shared_chunks):
    rows = [*make_edge_case_rows(), (95, generate_text(1, 3_000))]
    encoded = bpe.encode(
        with_conflicting_columns(make_documents(spark, rows)),
        TOKENIZER_PATH,
        shared_chunks,
    )
    actual = bpe.decode(encoded, TOKENIZER_PATH).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.text) for row in actual
    ) == Counter(
        (doc_id, tuple(encode_token_ids(tokenizer, text)), text or "")
        for doc_id, text in rows
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer):
    sequences = [
        [],
        [50_256, 60_000],
        *np.random.default_rng(0).integers(0, 400, (30, 20)).tolist(),
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5])]
    encoded = table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32()))
    actual = {
        row.doc_id: row.text for row in bpe.decode(encoded, TOKENIZER_PATH).collect()
    }
    expected = tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert actual == dict(enumerate(expected)) | {-1: "", -2: ""}


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(make_documents(spark, []), TOKENIZER_PATH, decoded=True).collect()
        == []
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER))

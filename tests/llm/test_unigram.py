import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stancelens.llm.double_array import DoubleArrayTrie
from stancelens.llm.tokenizing import vocabulary_path
from stancelens.llm.unigram import (
    PieceEncoder,
    UnigramModel,
    decode_pieces,
    encode_pieces,
    read_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_pieces(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(vocabulary):
    return UnigramModel(*vocabulary)


def encode(model, texts):
    return PieceEncoder(model)(pa.array(texts)).to_pylist()


def build_unigram_processor(pieces):
    """Build a SentencePiece unigram encoder with the same IDs and scores from a hand-encoded protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    entries = [
        serialize_piece("<unk>", 0, 2),
        serialize_piece("<s>", 0, 3),
        serialize_piece("</s>", 0, 3),
    ]
    entries += [serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    entries += [serialize_piece(text, score, 1) for text, (_, score) in pieces.items()]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return SentencePieceProcessor(
        model_proto=b"".join(
            [*entries, unigram_with_byte_fallback, preserve_whitespace]
        )
    )


@given(st.sets(st.text("abé", min_size=1, max_size=4)), st.text("abcé", max_size=12))
@settings(deadline=None)
def test_trie_finds_every_key_at_every_position(words, text):
    keys = {word.encode(): n for n, word in enumerate(words)}
    data = text.encode()
    positions = np.arange(len(data))
    actual = DoubleArrayTrie(keys).matches(
        np.frombuffer(data, np.uint8), positions, 0 * positions + len(data)
    )
    expected = [
        (n, n + len(k), v)
        for k, v in keys.items()
        for n in positions
        if data.startswith(k, n)
    ]
    assert sorted(match for level in actual for match in zip(*level)) == sorted(
        expected
    )


@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("aéz ", min_size=1, max_size=14),
)
@settings(deadline=None, max_examples=300)
def test_segmentation_is_optimal(scores, text):
    fallback_score = min(scores.values()) - 10

    @cache
    def get_best_score(suffix):
        prefixes = [
            (len(piece), score)
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        return (
            max(
                score + get_best_score(suffix[n:])
                for n, score in [*prefixes, (1, fallback_score)]
            )
            if suffix
            else 0
        )

    pieces = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    [row] = encode(UnigramModel(pieces, range(256)), [text])
    scores_by_id = {
        byte: fallback_score * (byte & 0xC0 != 0x80) for byte in range(256)
    } | dict(pieces.values())
    assert row["lossless"]
    assert sum(scores_by_id[n] for n in row["piece_ids"]) == get_best_score(
        "▁" + text.replace(" ", "▁")
    )


def test_ids_match_sentencepiece_unigram_encoder(vocabulary, model):
    texts = [
        "Unbelievably, tokenizers segment internationalization.",
        *EDGE_CASE_TEXTS[1:8],
        "𝔘 🦩",
    ]
    expected = build_unigram_processor(vocabulary[0]).encode(texts, num_threads=1)
    assert [row["piece_ids"] for row in encode(model, texts)] == expected


@given(st.lists(st.text(), min_size=1, max_size=5))
@settings(deadline=None)
def test_arbitrary_text_is_encoded_losslessly(model, texts):
    assert all(row["lossless"] for row in encode(model, texts))


def test_dataframe_encode_decode_round_trip(spark, model):
    rows = [
        *EDGE_CASE_TEXTS,
        " ".join(make_random_text(0, 500_000)),
        (None, "𝔘"),
        (99, "a"),
        (99, "a"),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    actual = records(decode_pieces(encoded_df, model).orderBy("doc_id"))
    assert len(actual) == len(rows) and actual[0]["n_byte_pieces"] == 4
    assert all(
        row["decoded"] == (row["text"] or "") and row["result"] == "extra"
        for row in actual
    )
    assert encode_pieces(make_documents_df(spark, []), model).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    letter_id, invalid_utf8_id = model.byte_ids[[ord("a"), 0xFF]].tolist()
    rows = [(None,), ([],), ([1, letter_id, None, -5, 10**6, 2],), ([invalid_utf8_id],)]
    decoded_df = decode_pieces(
        table(spark, rows, piece_ids=pa.list_(pa.int32())), model
    )
    assert [row["decoded"] for row in records(decoded_df)] == [None, "", "a", "�"]

from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stancelens.llm.packing import (
    Piece,
    solve_subset_sum,
    fill_sequences,
    pack_sequences,
    split_into_pieces,
)
from stancelens.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    with_clashing_columns,
)


def pack(docs, **options):
    return pack_sequences(docs, vocabulary_path("word_bpe_49k.json"), 2, **options)


def pack_lengths(lengths, capacity, max_slack):
    pieces = [
        Piece(n, 0, length, length, bytes(4 * length))
        for n, length in enumerate(lengths)
    ]
    return [
        [p.length for p in sequence]
        for sequence in fill_sequences(pieces, capacity, max_slack, 64)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_minimizes_slack(available_counts, capacity):
    selected_counts = solve_subset_sum(available_counts.items(), capacity)
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available_counts.items())
    )
    assert all(n <= available_counts[length] for length, n in selected_counts.items())
    best_total = max(total for total in map(sum, choices) if total <= capacity)
    assert sum(length * n for length, n in selected_counts.items()) == best_total


def test_packing_uses_fewer_sequences_than_first_fit():
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10) == [[5, 2, 3], [4, 2, 4]]


def test_piece_is_split_only_when_max_slack_is_exceeded():
    assert pack_lengths([7, 7, 7], 10, max_slack=3) == [[7], [7], [7]]
    assert pack_lengths([7, 7, 7], 10, max_slack=2) == [[7, 3], [7, 3], [1]]


def test_typical_lengths_pack_into_minimum_sequences_with_few_splits():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.3, 0.9, 5000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    sequences = pack_lengths(lengths, 4096, max_slack=0)
    assert len(sequences) == -(-sum(lengths) // 4096)
    assert sum(map(len, sequences)) < 1.02 * len(lengths)


def test_each_token_is_packed_exactly_once(spark):
    texts = EDGE_CASE_TEXTS + [" ".join(make_random_text(n, n * n)) for n in range(50)]
    docs = with_clashing_columns(make_documents_df(spark, [*texts, (None, "no id")]))
    pieces = records(split_into_pieces(pack(docs, capacity=256, pool_sequences=4)))
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    reconstructed = [[] for _ in texts]
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reconstructed == expected
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        max(sequence_lengths.values()) == 256
        and sum(n < 256 for n in sequence_lengths.values()) <= 3
    )


def test_packing_is_independent_of_row_order_and_keeps_duplicates(spark):
    rows = [(n % 20, " ".join(make_random_text(n % 25, 9))) for n in range(60)]
    forward_result, reversed_result = (
        records(pack(make_documents_df(spark, r, 1), capacity=99))
        for r in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert (
        sum(
            piece["start"] == 0
            for sequence in forward_result
            for piece in sequence["pieces"]
        )
        == 60
    )
    assert pack(make_documents_df(spark, [])).count() == 0

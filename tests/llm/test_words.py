import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from stancelens.llm.arrays import find_component_roots
from stancelens.llm.tokenizing import Encoder, vocabulary_path
from stancelens.llm.words import WordCache, chunk_bounds, split_words
from tests.llm.support import EDGE_CASE_TEXTS, WORD_PATTERN, find_connected_components

EDGE_CASE_CHARS = list("aZé猫1.,'s<|> \n\t\r\x0b\x1c\x7f\u0085    　́Σ")
TEXTS = st.lists(
    st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=30) | st.text(),
    min_size=1,
    max_size=6,
)


def cut(values, offsets):
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = cut(
        words.vocabulary.cast(pa.string()).take(words.codes).to_pylist(), words.offsets
    )
    assert actual == [WORD_PATTERN.findall(text) for text in texts]


def test_chunk_bounds_cover_each_text_once_and_isolate_oversized_texts():
    texts = pa.array(["ab", "cd", "x" * 20, "", "ef"])
    assert list(chunk_bounds(texts, 4)) == [(0, 2), (2, 3), (3, 5)]


def test_word_cache_computes_only_misses_and_stays_correct_after_eviction():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words.to_pylist()) or pc.utf8_upper(words), 100
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["A", "B"]
    assert cache(pa.array(["c", "b"])).to_pylist() == ["C", "B"]
    assert misses == ["a", "b", "c"]
    for n in range(50):
        assert cache(pa.array([f"w{n}", "b"])).to_pylist() == [f"W{n}", "B"]
    assert cache(pa.array(["a"])).to_pylist() == ["A"]
    assert (misses.count("a"), misses.count("b")) == (2, 1)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(20, left, right))
    ) == find_connected_components(range(20), edges)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = Encoder(tokenizer.to_str())

    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert cut(*encoder.encode(pa.array(texts), 2)) == expected

    assert_encodings_match(EDGE_CASE_TEXTS[1:])
    settings(deadline=None, max_examples=400)(given(TEXTS)(assert_encodings_match))()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["one two, three"]), 2)
    assert ids.tolist() == tokenizer.encode("one two, three").ids + [2]

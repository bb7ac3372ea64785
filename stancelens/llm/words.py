"""Split batches of texts into words without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stancelens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
)

CHUNK_BYTES = 2 << 20

# The rolling hash base can be any odd number; this is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index in ``vocabulary``; ``offsets`` delimits texts in ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[self.codes]


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``chunk_bytes`` to limit memory use. Texts are never split."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        yield start, (start := max(stop, start + 1))


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each batch at the ``chunk_bounds`` of its ``text`` column."""
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"]):
            yield batch[start:stop]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop offsets in ``flatten_bytes`` output, split on ASCII whitespace."""
    space_mask = is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] | space_mask[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & ~space_mask),
        np.flatnonzero(is_boundary[1:] & ~space_mask) + 1,
    )


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words using ``word_bounds``."""
    data, offsets = flatten_bytes(texts)
    starts, stops = word_bounds(data, offsets)
    words = to_binary_array(data[~is_space(data)], lengths_to_offsets(stops - starts))
    return _dictionary_encode(words, np.searchsorted(starts, offsets))


def split_texts(
    texts: pa.Array, split_predicate: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split ``texts`` before each byte that matches ``split_predicate``, preserving all bytes."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(split_predicate(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def break_long_words(texts: pa.Array) -> pa.Array:
    """Insert a space after every 64 consecutive non-space characters, e.g. in unspaced scripts."""
    starts, stops = word_bounds(*flatten_bytes(texts))
    if (stops - starts).max(initial=0) <= 64:
        return texts
    return pc.replace_substring_regex(texts, r"[^ \t-\r]{64}", r"\0 ")


def letters_only(words: Words) -> Words:
    """Lowercase words and keep only letters and their combining marks. Words may become empty."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    normalized = pc.replace_substring_regex(
        lowercased, r"^\PL+|[^\pL\pM]+", ""
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets for ``words``, each padded with a space to mark both ends."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)


class RollingHash:
    """Computes the fingerprint of any window of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._inverses = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(hashes))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the fingerprint of the window of ``length`` items at each of ``starts``."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )


class WordCache:
    """An LRU cache for the per-word results of an expensive ``compute_fn``.

    When the cache exceeds ``max_bytes``, the least recently used words are evicted.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self._function = compute_fn
        self._max_bytes = max_bytes
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None
        self._ages = np.zeros(0, np.int32)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        if self._words is None:
            self._words, self._values = distinct_words[:0], self._function(
                distinct_words[:0]
            )
        # Cached words that weren't requested map to the extra last slot, which is discarded.
        cache_indices = np.full(len(distinct_words) + 1, -1)
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices[input_indices] = np.arange(len(self._words))
        cache_indices = cache_indices[:-1]
        if (is_miss := cache_indices < 0).any():
            new_words = distinct_words.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._values = pa.concat_arrays([self._values, self._function(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        self._ages = np.resize(self._ages + 1, len(self._words))
        self._ages[cache_indices] = 0
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._keep(
                np.argsort(self._ages, kind="stable")[: len(self._ages) * 3 // 4]
            )
        return values

    def _keep(self, indices: np.ndarray) -> None:
        self._words, self._values = self._words.take(indices), self._values.take(
            indices
        )
        self._ages = self._ages[indices]

"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each task packs its own partition, so no shuffle is needed. Pieces are buffered in a bounded pool.
Each sequence starts with the longest piece in the pool, and a bitset subset sum over the other
lengths selects the pieces that best fill the remaining capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.documents import select_texts_with_id
from stancelens.llm.runtime import Batches, WorkerState, map_batches
from stancelens.llm.tokenizing import ID_TYPE, Encoder
from stancelens.llm.words import text_chunks

_IDS_PER_BATCH = 1 << 20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = (
    f"ids binary, pieces array<struct<{', '.join(f'{n} long' for n in _PIECE_FIELDS)}>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_slack: int = 0,
    pool_sequences: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document's tokens appear exactly once, followed by ``end_id``. Returns ``sequence_id``
    (unique, not consecutive), ``n_tokens``, ``ids`` (little-endian uint32, unpadded) and
    ``pieces``. Each piece maps the ``length`` tokens at ``offset`` in the sequence to position
    ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens in total.

    Documents longer than a sequence are split. If the best fit from a pool of ``pool_sequences``
    sequences' worth of pieces leaves more than ``max_slack`` positions unused, another piece is
    split to fill them. Only the last sequence of each task can need more padding than that.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all packed, and rows
    with a null id are dropped. Among pieces of equal length, the most recently added is used first.
    Other columns are ignored.
    """
    if capacity < 1 or pool_sequences < 1:
        raise ValueError("capacity and pool_sequences must be positive")
    encoder = Encoder.per_worker(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        documents = _encode_documents(encoder, end_id, batches)
        return _to_record_batches(
            fill_sequences(documents, capacity, max_slack, pool_sequences), capacity
        )

    # Sort so that a retried task produces the same sequences with the same sequence ids.
    texts = select_texts_with_id(docs, id_column, text_column).sortWithinPartitions(
        "id", "text"
    )
    return map_batches(texts, pack_partition, _SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        "ids",
        "pieces",
    )


def split_into_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.select("sequence_id", *_PIECE_FIELDS, piece_ids.alias("ids"))


class Piece(NamedTuple):
    """A span of ``length`` tokens at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return the slice of ``length`` tokens starting at ``offset`` within this piece."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Return the count of each length that maximizes the total without exceeding ``target``.

    ``length_counts`` pairs each distinct length with its available count; earlier entries are
    preferred. Bit ``n`` of ``sums`` is set if the lengths seen so far can add up to ``n``.
    """
    sums = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, available in length_counts:
        steps.append((length, sums))
        shifted = sums
        while available and (shifted := shifted << length & target_mask):
            sums, available = sums | shifted, available - 1
        if sums >> target:
            break
    total, counts = sums.bit_length() - 1, {}
    for length, previous_sums in reversed(steps):
        while not previous_sums >> total & 1:
            counts[length] = counts.get(length, 0) + 1
            total -= length
    return counts


class _PiecePool:
    """A buffer of pieces that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.n_ids = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)
        self.n_ids += piece.length

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        """Remove and return the longest piece and the pieces that minimize the remaining slack."""
        pieces = [self._take(self._lengths[-1])]
        remaining = capacity - pieces[0].length
        lengths = self._lengths[: bisect_right(self._lengths, remaining)][::-1]
        counts = solve_subset_sum(
            zip(lengths, map(len, map(self._pieces.get, lengths))), remaining
        )
        pieces += [
            self._take(length) for length, count in counts.items() for _ in range(count)
        ]
        slack = capacity - sum(piece.length for piece in pieces)
        if slack > max_slack and self._lengths:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length - slack))
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._lengths[bisect_left(self._lengths, length)]
        self.n_ids -= length
        return piece


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_sequences: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, buffering about ``pool_sequences * capacity`` tokens."""
    piece_pool = _PiecePool()
    for document in documents:
        remainder = document.length % capacity
        for offset in range(0, document.length - remainder, capacity):
            yield [document.part(offset, capacity)]
        if remainder:
            piece_pool.add(document.part(document.length - remainder, remainder))
        while piece_pool.n_ids > pool_sequences * capacity:
            yield piece_pool.take_sequence(capacity, max_slack)
    while piece_pool.n_ids:
        yield piece_pool.take_sequence(capacity, max_slack)


def _to_record_batches(sequences: Iterator[list[Piece]], capacity: int) -> Batches:
    while batch := list(islice(sequences, -(-_IDS_PER_BATCH // capacity))):
        yield pa.record_batch(
            {
                "ids": [b"".join(piece.ids for piece in pieces) for pieces in batch],
                "pieces": pa.array(map(_build_piece_metadata, batch), _PIECES_TYPE),
            }
        )


def _encode_documents(
    encoder: WorkerState[Encoder], end_id: int, batches: Batches
) -> Iterator[Piece]:
    for chunk in text_chunks(batches):
        ids, offsets = encoder.get().encode(chunk["text"], end_id)
        bounds = offsets.tolist()
        for doc_id, start, stop in zip(chunk["id"].to_pylist(), bounds, bounds[1:]):
            yield Piece(
                doc_id, 0, stop - start, stop - start, ids[start:stop].tobytes()
            )


def _build_piece_metadata(pieces: list[Piece]) -> list[tuple[int, ...]]:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return [
        (p.doc_id, p.start, p.length, p.doc_tokens, offset)
        for p, offset in zip(pieces, offsets)
    ]

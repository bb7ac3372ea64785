"""Encode texts as their most likely SentencePiece pieces, and decode piece ids back to text.

In a unigram model (Kudo, 2018), a segmentation's score is the sum of its pieces' log probabilities.
A trie matches all pieces at all positions, and the Viterbi algorithm finds the best path through
them. An out-of-vocabulary character may fall back to one id per byte. Texts aren't normalised, so
the round trip is lossless, even for a text that contains the space marker.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stancelens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    ranges_to_mask,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stancelens.llm.documents import sanitize_text, expand_struct
from stancelens.llm.double_array import DoubleArrayTrie
from stancelens.llm.runtime import WorkerState, make_text_udf
from stancelens.llm.words import WordCache, chunk_bounds, split_texts

SPACE_MARKER = "▁"

_FALLBACK = -1
_FALLBACK_PENALTY = 10.0
_BYTES_PER_BATCH = 1 << 17
_ENCODED_SCHEMA = "piece_ids array<int>, n_byte_pieces long, lossless boolean"


class UnigramModel:
    """A unigram tokenizer with byte fallback.

    ``pieces`` maps each text piece to its id and log score; ``byte_ids`` holds each byte's id.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        piece_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): i
            for piece, (i, _) in pieces.items()
        }
        id_to_piece = {i: piece for piece, i in piece_to_id.items()}
        id_to_piece |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        scores = dict(pieces.values())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.spans_words = any(b" " in piece.lstrip(b" ") for piece in piece_to_id)
        self._trie = DoubleArrayTrie(piece_to_id)
        # Both lookup tables end with a sentinel entry for out-of-vocabulary input.
        self._surfaces = pa.array(
            [id_to_piece.get(i, b"") for i in range(max(id_to_piece) + 2)]
        )
        fallback_score = min(scores.values(), default=0) - _FALLBACK_PENALTY
        self._scores = np.full(len(self._surfaces), fallback_score)
        self._scores[list(scores)] = list(scores.values())

    @classmethod
    def load(cls, model_path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file with byte fallback."""
        return cls(*read_pieces(model_path))

    def segment(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of the best segmentation of each UTF-8 text."""
        segmented = [
            self._segment(texts[start:stop])
            for start, stop in chunk_bounds(texts, _BYTES_PER_BATCH)
        ]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *segmented])

    def _segment(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        starts, stops, ids = self._lattice(data, offsets)
        path = find_viterbi_path(starts, stops, self._scores[ids], len(data))
        counts = np.where(ids[path] == _FALLBACK, stops[path] - starts[path], 1)
        positions = concat_ranges(starts[path], counts)
        piece_ids = np.repeat(ids[path], counts)
        piece_ids = np.where(
            piece_ids == _FALLBACK, self.byte_ids[data[positions]], piece_ids
        )
        return to_list_array(
            piece_ids.astype(np.int32), np.searchsorted(positions, offsets)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop and id of each matched piece and out-of-vocabulary character."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        limits = offsets[np.searchsorted(offsets, char_starts, "right")]
        unmatched_stop = np.zeros(len(data), np.int64)
        unmatched_stop[char_starts] = np.append(char_starts, len(data))[1:]
        edges = list(self._trie.matches(data, char_starts, limits))
        for starts, stops, _ in edges:
            unmatched_stop[starts[unmatched_stop[starts] == stops]] = 0
        unmatched = np.flatnonzero(unmatched_stop)
        edges.append(
            (unmatched, unmatched_stop[unmatched], np.full_like(unmatched, _FALLBACK))
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids, offsets = flatten_lists(piece_ids)
        sentinel_id = len(self._surfaces) - 1
        ids = np.where(ids < 0, sentinel_id, ids.clip(max=sentinel_id))
        data, starts = flatten_bytes(self._surfaces.take(ids))
        decoded = to_binary_array(data, starts[offsets])
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def read_pieces(model_path: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Read the ``UnigramModel`` constructor arguments from a SentencePiece model file.

    A byte-pair encoding (BPE) model stores integer merge ranks instead of log probabilities. Its
    pieces, which are ordered by rank, are assigned probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = dict(zip(model.id_to_piece(ids), zip(ids, scores.tolist())))
    return pieces, sorted(
        filter(model.is_byte, range(len(model))), key=model.id_to_piece
    )


def find_viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``size``.

    Every path passes through the cut points, the positions that no edge spans, so the segments
    between them are solved in parallel. Ties at a position go to the longer last edge.
    """
    cut_points = np.flatnonzero(~ranges_to_mask(starts + 1, stops, size + 1))
    depths = concat_ranges(np.zeros_like(cut_points[1:]), np.diff(cut_points))[starts]
    order = np.argsort(depths)
    best_score = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for depth, (begin, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
    ):
        edges = order[begin:end]
        path_scores = scores[edges] + (best_score[starts[edges]] if depth else 0)
        is_better = path_scores > best_score[stops[edges]]
        edges = edges[is_better]
        best_score[stops[edges]], backpointers[stops[edges]] = (
            path_scores[is_better],
            edges,
        )
    is_visited = np.zeros(size + 1, bool)
    positions = cut_points[1:]
    while len(positions):
        is_visited[positions] = True
        edges = backpointers[positions]
        positions = starts[edges[depths[edges] > 0]]
    return backpointers[is_visited]


class PieceEncoder:
    """Encodes batches of texts, caching the segmentation of each distinct word."""

    def __init__(self, model: UnigramModel) -> None:
        self._model = model
        self._ids_of = WordCache(model.segment)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        words = split_texts(prefixed, self._may_cut_before)
        ids_by_word = self._ids_of(words.vocabulary).take(words.codes)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[words.offsets]
        piece_ids = to_list_array(ids, offsets)
        fallback_positions = np.flatnonzero(np.isin(ids, self._model.byte_ids))
        return pa.StructArray.from_arrays(
            [
                piece_ids,
                np.diff(np.searchsorted(fallback_positions, offsets)),
                pc.equal(self._model.decode(piece_ids), texts.cast(pa.binary())),
            ],
            ["piece_ids", "n_byte_pieces", "lossless"],
        )

    def _may_cut_before(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._model.spans_words)


def encode_pieces(
    docs: DataFrame, model: UnigramModel, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids``, ``n_byte_pieces`` (the number of byte fallback ids) and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. Null or empty texts produce no ids, and
    long texts are never truncated. Ties go to the longer last piece. All rows, including
    duplicates, and all other columns are preserved.
    """
    encode_udf = make_text_udf(
        WorkerState(docs.sparkSession, PieceEncoder, model), _ENCODED_SCHEMA
    )
    return expand_struct(docs, encode_udf(sanitize_text(text_column)))


def decode_pieces(
    df: DataFrame, model: UnigramModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the ids, or null if the id array is null.

    Null, control and unknown ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    state = WorkerState(df.sparkSession, lambda shared_model: shared_model, model)

    def decode(piece_ids: pa.Array) -> pa.Array:
        return state.get().decode(piece_ids)

    decoded = F.arrow_udf(decode, "binary")(F.array_compact(ids_column)).cast("string")
    is_not_null = F.col(ids_column).isNotNull()
    return df.withColumn("decoded", F.when(is_not_null, F.make_valid_utf8(decoded)))

"""Remove substrings that also occur in an earlier document, using fixed-size blocks as anchors.

A block is half a window long, so every window contains one of its document's non-overlapping
blocks. Any duplicate of a window therefore contains that block at some offset.

1. *Index and probe.* Blocks are indexed by fingerprint, and every block-length n-gram probes the
   index. A probe hits if an earlier document contains the block.
2. *Extend.* Each hit and its matching block are extended to every full window that contains them.
   An extension is a duplicate if an earlier document has the same one. Extensions are grouped by
   fingerprint, so a block shared by a million documents needs no pairwise comparison.
3. *Cut.* Overlapping duplicate windows are merged into maximal spans, which are removed.

Fingerprints are shuffled as packed rows, one per text chunk and fingerprint bucket. Duplicates
within a chunk are resolved locally, so even a passage in a third of all documents causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancelens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    ranges_to_mask,
    find,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from stancelens.llm.documents import deduplicate_by_id, quoted_col
from stancelens.llm.runtime import (
    Batches,
    map_batches,
    split_batches_by_key,
    get_shuffle_partitions,
)
from stancelens.llm.words import (
    RollingHash,
    chunk_bounds,
    split_words,
    text_chunks,
    word_bounds,
)

# Kinds of packed rows, in the order they are processed within a bucket.
_BLOCKS, _PROBES, _SETTLED = range(3)
_HOT_KEY_THRESHOLD = 8
_PACKED_ENTRIES_SCHEMA = "bucket int, kind int, keys binary, ids binary"
_REPEAT_STATS_SCHEMA = (
    "n_words long, n_removed long, repeats array<struct<start long, length long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    text_bytes_per_bucket: int = 16 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are delimited by ASCII whitespace, and duplicates are detected on the original input.
    Words are removed with their trailing whitespace; the remaining text is unchanged. Adds
    ``n_words``, ``n_removed`` and ``repeats`` (the ``start`` and ``length`` in words of each
    removed span). Windows are compared by 64-bit fingerprint within buckets of a few million.

    Null texts stay null and have zero words. Long texts are not truncated. Repeats within a single
    document and duplicates shorter than a window are kept. Rows are deduplicated with
    ``deduplicate_by_id``, and rows with a null id are dropped. Other columns are preserved.
    """
    if window < 1:
        raise ValueError("window must be positive")
    n_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    deduplicator = _SubstringDeduplicator(
        window, n_tasks * max(round(n_bytes / text_bytes_per_bucket / n_tasks), 1)
    )

    def partition_by_bucket(packed: DataFrame) -> DataFrame:
        return packed.repartitionById(n_tasks, "bucket").sortWithinPartitions(
            "bucket", "kind"
        )

    def join_to_docs(matches: DataFrame, name: str, how: str) -> DataFrame:
        return unique_docs.join(
            matches.groupBy("id").agg(F.collect_list(name).alias(name)), "id", how
        )

    # All three steps read the same columns, which lets Spark shuffle the texts only once.
    other_columns = [quoted_col(name) for name in docs.drop(text_column).columns]
    unique_docs = deduplicate_by_id(docs, id_column, text_column).select(
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(text_column).alias("text"),
        F.struct(*other_columns).alias("others"),
    )
    # Sort so that a retried task builds the same chunks and emits the same packed rows.
    probes = map_batches(
        unique_docs.sortWithinPartitions("id"),
        deduplicator.probe,
        _PACKED_ENTRIES_SCHEMA,
    )
    hits = map_batches(partition_by_bucket(probes), _match_probes, "id long, key long")
    docs_with_hits = join_to_docs(hits, "key", "inner")
    extensions = map_batches(
        docs_with_hits, deduplicator.extend, f"{_PACKED_ENTRIES_SCHEMA}, starts binary"
    )
    duplicates = map_batches(
        partition_by_bucket(extensions), _verify_extensions, "id long, start int"
    )
    schema = StructType(
        [*unique_docs.drop("id").schema, *StructType.fromDDL(_REPEAT_STATS_SCHEMA)]
    )
    cleaned = map_batches(
        join_to_docs(duplicates, "start", "left"), deduplicator.cut, schema
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        text_column: F.col("text")
    }
    stats_columns = {name: F.col(name) for name in cleaned.columns[2:]}
    columns = {
        name: column
        for name, column in columns.items()
        if name.lower() not in stats_columns
    }
    return cleaned.select(
        *(column.alias(name) for name, column in (columns | stats_columns).items())
    )


class _HashedChunk:
    """Word hashes and block-length n-gram fingerprints for a chunk of texts."""

    def __init__(self, rows: pa.RecordBatch, block_size: int, window: int) -> None:
        words = split_words(rows["text"].fill_null(""))
        lengths = np.diff(words.offsets)
        ngram_counts = np.where(lengths >= window, lengths - block_size + 1, 0)
        self.offsets = words.offsets
        self.hashes = words.hashes()
        self.starts = concat_ranges(words.offsets[:-1], ngram_counts)
        self.owners = offsets_to_segment_ids(lengths_to_offsets(ngram_counts))
        self.ids = rows["id"].to_numpy()[self.owners]
        self.prints = RollingHash(self.hashes).of(self.starts, block_size)


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """The executor-side probe, extend and cut steps."""

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, batches: Batches) -> Batches:
        """Yield packed rows of blocks, probes and hot n-grams, which always count as hits."""
        for rows in text_chunks(batches):
            chunk = _HashedChunk(rows, self.block, self.window)
            fingerprints, ids = chunk.prints, chunk.ids
            sorted_keys = np.sort(fingerprints)
            hot_keys = sorted_keys[_HOT_KEY_THRESHOLD:][
                sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
            ]
            is_hot, _ = find(fingerprints, np.unique(hot_keys))
            hot_idx = np.flatnonzero(is_hot)
            block_idx = np.flatnonzero(
                (chunk.starts - chunk.offsets[chunk.owners]) % self.block == 0
            )
            # The highest id per hot key still probes, so the block's earliest document gets a hit.
            latest_idx = hot_idx[_argmin_per_key(fingerprints[hot_idx], ~ids[hot_idx])]
            for kind, selected, bucket_hashes in (
                (
                    _BLOCKS,
                    block_idx[_argmin_per_key(fingerprints[block_idx], ids[block_idx])],
                    fingerprints,
                ),
                (_PROBES, np.append(np.flatnonzero(~is_hot), latest_idx), fingerprints),
                (_SETTLED, hot_idx, mix64(ids)),
            ):
                keys = fingerprints[selected].astype(np.uint32)
                yield self._parcels(
                    kind, bucket_hashes[selected], keys=keys, ids=ids[selected]
                )

    def extend(self, batches: Batches) -> Batches:
        """Yield packed windows around each hit, marking in-chunk duplicates as ``_SETTLED``."""
        for rows in text_chunks(batches):
            chunk = _HashedChunk(rows, self.block, self.window)
            keys, key_offsets = flatten_lists(rows["key"])
            hit_keys = np.sort(offsets_to_segment_ids(key_offsets) << 32 | keys)
            is_hit, _ = find(
                chunk.owners << 32 | chunk.prints.astype(np.uint32), hit_keys
            )
            hit_starts = chunk.starts[is_hit]
            doc_idx = chunk.owners[is_hit]
            leftmost = np.maximum(
                hit_starts + self.block - self.window, chunk.offsets[doc_idx]
            )
            rightmost = np.minimum(hit_starts, chunk.offsets[doc_idx + 1] - self.window)
            is_extension = ranges_to_mask(leftmost, rightmost + 1, len(chunk.hashes))[
                chunk.starts
            ]
            starts = chunk.starts[is_extension]
            ids = chunk.ids[is_extension]
            fingerprints = RollingHash(chunk.hashes).of(starts, self.window)
            # Bucket by an independent hash so the collision rate doesn't grow with the data.
            window_hashes = RollingHash(mix64(chunk.hashes)).of(starts, self.window)
            starts = (starts - chunk.offsets[chunk.owners[is_extension]]).astype(
                np.int32
            )
            is_duplicate = _has_earlier_duplicate(fingerprints, ids)
            for kind, selected, bucket_hashes in (
                (_PROBES, ~is_duplicate, window_hashes),
                (_SETTLED, is_duplicate, mix64(ids)),
            ):
                keys = np.where(is_duplicate, np.uint64(0), fingerprints)[selected]
                yield self._parcels(
                    kind,
                    bucket_hashes[selected],
                    keys=keys,
                    ids=ids[selected],
                    starts=starts[selected],
                )

    def cut(self, batches: Batches) -> Batches:
        """Remove the window at each ``start`` and yield the texts with removal statistics."""
        for rows in text_chunks(batches):
            data, offsets = flatten_bytes(rows["text"].fill_null(""))
            word_starts, _ = word_bounds(data, offsets)
            word_offsets = np.searchsorted(word_starts, offsets)
            starts, start_offsets = flatten_lists(rows["start"])
            doc_idx = offsets_to_segment_ids(start_offsets)
            starts = np.sort(word_offsets[doc_idx] + starts)
            gaps = np.cumsum(np.diff(starts, prepend=0) > self.window)
            run_offsets = find_run_offsets(gaps + doc_idx)
            doc_idx = doc_idx[run_offsets[:-1]]
            span_starts = starts[run_offsets[:-1]]
            span_ends = starts[run_offsets[1:] - 1] + self.window
            byte_starts = word_starts[span_starts]
            byte_ends = np.minimum(
                np.append(word_starts, len(data))[span_ends], offsets[doc_idx + 1]
            )
            span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
            cleaned = to_binary_array(
                np.delete(data, concat_ranges(byte_starts, byte_ends - byte_starts)),
                offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
            )
            repeats = pc.make_struct(
                span_starts - word_offsets[doc_idx],
                span_ends - span_starts,
                field_names=["start", "length"],
            )
            yield pa.record_batch(
                {
                    "text": pc.if_else(
                        rows["text"].is_valid(), cleaned.cast(pa.string()), None
                    ),
                    "others": rows["others"],
                    "n_words": np.diff(word_offsets),
                    "n_removed": np.diff(
                        lengths_to_offsets(span_ends - span_starts)[span_offsets]
                    ),
                    "repeats": to_list_array(repeats, span_offsets),
                }
            )

    def _parcels(
        self, kind: int, bucket_hashes: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into one row per bucket, storing each of ``fields`` as raw bytes."""
        buckets = ((bucket_hashes >> 32) * self.n_buckets >> 32).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = find_run_offsets(buckets[order])
        bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
        packed_columns = {
            name: to_binary_array(values[order], offsets)
            for name, values in fields.items()
        }
        kinds = np.full_like(bucket_ids, kind)
        return pa.record_batch({"bucket": bucket_ids, "kind": kinds} | packed_columns)


def _unpack_columns(batch: pa.RecordBatch, **dtypes: type) -> list[np.ndarray]:
    return [flatten_bytes(batch[name])[0].view(dtype) for name, dtype in dtypes.items()]


def _argmin_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value for each key, in ascending key order."""
    order = np.lexsort((values, keys))
    return order[find_run_offsets(keys[order])[:-1]]


def _has_earlier_duplicate(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs with a lower id."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, inverse, ids)
    return min_ids[inverse] < ids


def _iter_chunks_by_kind(bucket: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in chain.from_iterable(split_batches_by_key(bucket, "kind")):
        for start, stop in chunk_bounds(batch["keys"]):
            yield batch["kind"][0].as_py(), batch[start:stop]


def _match_probes(batches: Batches) -> Batches:
    """Yield the ``id`` and ``key`` of each matching probe and each matched block."""

    def build_hit_batch(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"id": ids, "key": keys.astype(np.int64)})

    for bucket in split_batches_by_key(batches, "bucket"):
        index = np.zeros(0, np.uint32)
        doc_ids = np.zeros(0, np.int64)
        was_hit = np.zeros(0, bool)
        for kind, batch in _iter_chunks_by_kind(bucket):
            keys, ids = _unpack_columns(batch, keys=np.uint32, ids=np.int64)
            if kind == _BLOCKS:
                index = np.append(index, keys)
                doc_ids = np.append(doc_ids, ids)
                earliest = _argmin_per_key(index, doc_ids)
                index = index[earliest]
                doc_ids = doc_ids[earliest]
                was_hit = np.zeros(len(earliest), bool)
            elif kind == _PROBES:
                is_hit, positions = find(keys, index)
                is_hit[is_hit] = doc_ids[positions[is_hit]] < ids[is_hit]
                was_hit[positions[is_hit]] = True
                yield build_hit_batch(ids[is_hit], keys[is_hit])
            else:
                yield build_hit_batch(ids, keys)
        yield build_hit_batch(doc_ids[was_hit], index[was_hit])


def _verify_extensions(batches: Batches) -> Batches:
    """Yield each duplicate window's ``id`` and ``start``, buffering only earliest occurrences."""
    for bucket in split_batches_by_key(batches, "bucket"):
        buffered = None
        for kind, batch in _iter_chunks_by_kind(bucket):
            entries = _unpack_columns(
                batch, keys=np.uint64, ids=np.int64, starts=np.int32
            )
            if kind == _PROBES:
                entries = (
                    list(map(np.append, buffered, entries)) if buffered else entries
                )
                is_duplicate = _has_earlier_duplicate(*entries[:2])
                buffered, entries = [e[~is_duplicate] for e in entries], [
                    e[is_duplicate] for e in entries
                ]
            yield pa.record_batch(entries[1:], names=["id", "start"])

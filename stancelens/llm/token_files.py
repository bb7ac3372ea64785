"""Read and write token ids as bit-packed binary files with random access.

The bit width is the minimum needed for the vocabulary's highest id. A file is laid out as follows,
with all numbers little-endian:

* data: blocks of at most ``BLOCK_IDS`` ids, LSB first, each padded to a multiple of eight ids;
* block index: the byte offset and token offset of each block, plus a final entry for the end;
* document index: the id and end token offset of each document;
* trailer: the bits per id, the number of blocks, the number of documents, and ``MAGIC``.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.llm.arrays import to_binary_array, find_run_offsets
from stancelens.llm.documents import select_texts_with_id
from stancelens.llm.runtime import (
    Batches,
    WorkerState,
    map_batches,
    split_batches_by_key,
)
from stancelens.llm.shards import (
    ShardFolder,
    compute_range_boundaries,
    range_partition_and_sort,
)
from stancelens.llm.tokenizing import ID_TYPE, Encoder, get_max_token_id
from stancelens.llm.words import text_chunks

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16

_TRAILER = struct.Struct("<QQQ8s")
_PAIR_DTYPE = np.dtype(("<i8", 2))
_IDS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = (
    "range int, file string, n_documents long, n_tokens long, first_id long, last_id long,"
    " ids_crc32 long, index_crc32 long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    text_bytes_per_file: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write to the empty folder ``path`` in id order.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens``, ``first_id``, ``last_id``, the
    checksums ``ids_crc32`` and ``index_crc32``, and ``start``, the file's global token offset.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Rows with
    duplicate ids are all written, ordered by text; rows with a null id are dropped. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = ShardFolder.unused(spark, path)
    bits = max(get_max_token_id(tokenizer_path), end_id, 1).bit_length()
    write = partial(
        _write_files, folder, Encoder.per_worker(spark, tokenizer_path), end_id, bits
    )
    texts = select_texts_with_id(docs, id_column, text_column)
    boundaries = compute_range_boundaries(
        texts, F.octet_length("text") + _PAIR_DTYPE.itemsize, text_bytes_per_file
    )
    manifest = map_batches(
        range_partition_and_sort(texts, boundaries, "text"), write, _MANIFEST_SCHEMA
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("range"))
    return folder.commit(
        manifest.withColumn("start", cumulative_tokens - F.col("n_tokens"))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains unsigned little-endian 32-bit integers. Unpacking cannot detect corruption, so
    each file is verified against the manifest's checksums, and a mismatch raises an error.
    """
    folder = ShardFolder(spark, path)
    return map_batches(
        folder.file_tasks(spark), partial(_read_files, folder), _DOCUMENT_SCHEMA
    )


def _write_files(
    folder: ShardFolder,
    encoder: WorkerState[Encoder],
    end_id: int,
    bits: int,
    batches: Batches,
) -> Batches:
    for range_batches in split_batches_by_key(batches, "range"):
        first_batch = next(range_batches)
        file_name = f"tokens-{first_batch['range'][0].as_py():07d}.bin"
        blocks = []
        documents = []
        n_tokens = 0
        checksum = 0
        with folder.create(file_name) as file:
            for chunk in text_chunks(chain([first_batch], range_batches)):
                ids, offsets = encoder.get().encode(chunk["text"], end_id)
                for start in range(0, len(ids), BLOCK_IDS):
                    blocks.append((file.tell(), n_tokens + start))
                    file.write(pack_bits(ids[start : start + BLOCK_IDS], bits))
                documents.append(
                    np.column_stack([chunk["id"].to_numpy(), n_tokens + offsets[1:]])
                )
                n_tokens, checksum = n_tokens + len(ids), zlib.crc32(ids, checksum)
            index = np.concatenate(documents).astype("<i8")
            file.write(np.array([*blocks, (file.tell(), n_tokens)], "<i8").tobytes())
            file.write(index.tobytes())
            file.write(_TRAILER.pack(bits, len(blocks), len(index), MAGIC))
        yield pa.record_batch(
            {
                "range": first_batch["range"][:1],
                "file": [file_name],
                "n_documents": [len(index)],
                "n_tokens": [n_tokens],
                "first_id": index[:1, 0],
                "last_id": index[-1:, 0],
                "ids_crc32": [checksum],
                "index_crc32": [zlib.crc32(index)],
            }
        )


def _read_files(folder: ShardFolder, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["file"]) as file:
            reader, checksum = TokenFile(file), 0
            for start, stop in pairwise(
                find_run_offsets(reader.offsets[:-1] // _IDS_PER_READ)
            ):
                offsets = reader.offsets[start : stop + 1]
                ids = reader.read(offsets[0], offsets[-1])
                checksum = zlib.crc32(ids, checksum)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )
        if (checksum, reader.index_crc32) != (entry["ids_crc32"], entry["index_crc32"]):
            raise ValueError(
                f"{entry['file']} fails the checksums that its manifest states"
            )


class TokenFile:
    """Random-access token file reader. ``doc_ids`` are sorted; ``offsets`` delimit their tokens."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        self.bits, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        index_bytes = (n_blocks + 1 + n_documents) * _PAIR_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), _PAIR_DTYPE
        )
        self._file = file
        self._block_bytes, self._block_starts = index[: n_blocks + 1].T.copy()
        self.doc_ids, ends = index[n_blocks + 1 :].T.copy()
        self.offsets = np.append(0, ends)
        self.index_crc32 = zlib.crc32(index[n_blocks + 1 :])

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[position : position + 1]:
            raise KeyError(doc_id)
        return self.read(self.offsets[position], self.offsets[position + 1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the bytes needed."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"ids {start} to {stop} of {self.offsets[-1]}")
        return np.concatenate(
            [np.zeros(0, ID_TYPE), *self._read_blocks(int(start), int(stop))]
        )

    def _read_blocks(self, start: int, stop: int) -> Iterator[np.ndarray]:
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            group_idx, n_skipped = divmod(start - self._block_starts[block], 8)
            n_bytes = -(-(n_skipped + count) // 8) * self.bits
            packed = self._file.read_at(
                n_bytes, self._block_bytes[block] + group_idx * self.bits
            )
            yield unpack_bits(packed, self.bits)[n_skipped : n_skipped + count]
            start += count


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each group of eight ``ids`` into ``bits`` bytes, zero-padding the last group."""
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), -(-bits // 8)), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * bits, 64)
        values = groups[:, lane].astype(np.uint64)
        words[:, word] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] = values >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``, including any trailing zero padding."""
    groups = np.empty((len(packed) // bits, 8), ID_TYPE)
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, offset=byte, strides=bits)
        groups[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return groups.ravel()

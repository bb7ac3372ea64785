"""Encode texts with a ``tokenizers`` vocabulary, running the tokenizer once per distinct word."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stancelens.llm.arrays import to_list_array, lengths_to_offsets
from stancelens.llm.runtime import WorkerState
from stancelens.llm.words import WordCache, split_texts

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's one, two.\n\n Three  \t4,5   été... ΟΔΟΣ é 'll a.b,c\r\n猫 end. "
# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_INNER_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def get_max_token_id(tokenizer_path: str) -> int:
    """Return the highest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers never merge tokens across word boundaries, so ids can be cached per word. If a
    probe text encodes differently word by word, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = WordCache(self._encode_parts)
        self._may_cut_before = _mark_word_ends
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]), end_id=0)
        if (
            probe_ids[:-1].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._may_cut_before = lambda data: np.zeros(len(data), bool)

    @classmethod
    def per_worker(
        cls, spark: SparkSession, tokenizer_path: str
    ) -> WorkerState["Encoder"]:
        """Create a per-worker encoder. The tokenizer file only needs to exist on the driver."""
        return WorkerState(spark, cls, Path(tokenizer_path).read_text("utf-8"))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        parts = split_texts(texts, self._may_cut_before)
        encoded = self._ids_of(parts.vocabulary).take(parts.codes)
        offsets = encoded.offsets.to_numpy()[parts.offsets]
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        texts = parts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(lengths)
        )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after non-whitespace, and commas and periods after ASCII letters."""
    after_letter = (data[:-1] | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_space = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_punctuation & after_letter) | (
        is_space & (data[:-1] > ord(" "))
    )
    after_multibyte = np.flatnonzero(is_space & (data[:-1] >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_INNER_BYTES
    )
    return is_boundary

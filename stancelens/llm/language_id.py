"""Identify each word's language with a conditional random field (CRF), then aggregate per text.

Word features are character n-grams, prefixes, suffixes, and membership in each language's lexicon
of common words. Labels are only available per document, so the CRF is trained on synthetic
code-switched text spliced together from spans of labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from stancelens.llm.crf import ChainPosterior
from stancelens.llm.documents import sanitize_text, expand_struct
from stancelens.llm.runtime import WorkerState, make_text_udf
from stancelens.llm.sampling import sample_texts, sampling_key
from stancelens.llm.words import (
    RollingHash,
    WordCache,
    Words,
    chunk_bounds,
    padded_code_points,
    letters_only,
    split_words,
    break_long_words,
)

UNDETERMINED = "und"

_FEATURE_SLOTS = 1 << 17
_NGRAM_LENGTHS = (1, 2, 3, 4)
_AFFIX_LENGTHS = (4, 5)
_LEXICON_WORDS = 500
_BYTES_PER_BATCH = 1 << 16
_TRAINING_STEPS = 150
_CHAINS_PER_STEP = 64
_WORDS_PER_CHAIN = 64
_WORDS_PER_STRETCH = 24
_LEARNING_RATE = 0.15
_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: hashed feature weights per language and transition weights between languages."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and their hashed feature slots."""
        word_ids, hashes = map(np.concatenate, zip(*self._fingerprints(words)))
        return word_ids, (hashes % _FEATURE_SLOTS).astype(np.int64)

    def _fingerprints(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code_points, offsets = padded_code_points(words)
        hasher = RollingHash(mix64(code_points))
        lengths = np.diff(offsets)
        for length in _NGRAM_LENGTHS:
            counts = (lengths - length + 1).clip(min=0)
            yield offsets_to_segment_ids(lengths_to_offsets(counts)), hasher.of(
                concat_ranges(offsets[:-1], counts), length
            )
        for length in _AFFIX_LENGTHS:
            word_ids = np.flatnonzero(lengths > length)
            yield word_ids, hasher.of(offsets[word_ids], length + 1)
            yield word_ids, hasher.of(offsets[word_ids + 1] - length - 1, length + 1)
        for language_id, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(pc.is_in(words, pa.array(lexicon, pa.string())))
            yield word_ids, mix64(np.full(len(word_ids), language_id + 1))

    def emissions(self, word_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and language from the output of ``features``."""
        scores = [np.bincount(word_ids, weights[slots]) for weights in self.weights]
        return np.column_stack(scores).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_documents: int = 2000,
    max_bytes: int = 6 << 20,
) -> LanguageModel:
    """Fit a model on a sample capped at ``max_documents`` labelled texts and ``max_bytes`` in total.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no training
    data remains, the model predicts ``und`` for every text.
    """
    label = F.col(label_column).cast("string").alias("label")
    labelled = docs.select(sampling_key(text_column).alias("ticket"), label)
    sample = sample_texts(docs, text_column, labelled, max_documents, max_bytes)
    return train_language_model(
        sample["text"].combine_chunks(), sample["label"].to_pylist()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the language prediction columns ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_pred`` is the language with the highest expected word count, and ``lang_score`` is its
    share of the words. ``lang_spans`` gives the zero-based word index at which each single-language
    span starts; a word ends at whitespace or after 64 characters. Texts are never truncated, and
    ties go to the language that sorts first. Null texts and texts without letters get ``und``, a
    score of 0 and no spans. All rows, including duplicates, and all other columns are preserved.
    """
    tag_udf = make_text_udf(
        WorkerState(docs.sparkSession, LanguageTagger, model), _RESULT_SCHEMA
    )
    return expand_struct(docs, tag_udf(sanitize_text(text_column)))


class LanguageTagger:
    """Applies a model to batches of texts."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._emissions_of = WordCache(self._emissions)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, positions = _extract_alphabetic_words(texts)
        text_ids = offsets_to_segment_ids(words.offsets)
        n_languages = len(self._model.languages)
        emissions = (
            self._emissions_of(words.vocabulary)
            .values.to_numpy()
            .reshape(-1, n_languages)
        )
        marginals = ChainPosterior(
            emissions, self._model.transitions, words.codes, words.offsets
        ).marginals()
        expected_counts = np.array(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        )
        n_words = np.diff(words.offsets)
        labels = marginals.argmax(axis=1)
        predictions = self._names.take(
            np.where(n_words, expected_counts.argmax(axis=0), n_languages)
        )
        scores = (expected_counts.max(axis=0) / n_words.clip(min=1)).clip(max=1)
        span_starts = find_run_offsets(text_ids * n_languages + labels)[:-1]
        spans = pa.StructArray.from_arrays(
            [positions[span_starts], self._names.take(labels[span_starts])],
            ["start", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                predictions,
                pc.if_else(pc.equal(predictions, UNDETERMINED), 0.0, scores),
                to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
            ],
            ["lang_pred", "lang_score", "lang_spans"],
        )

    def _emissions(self, words: pa.Array) -> pa.Array:
        scores = [np.zeros((0, len(self._model.languages)), np.float32)]
        for start, stop in chunk_bounds(words, _BYTES_PER_BATCH):
            scores.append(
                self._model.emissions(*self._model.features(words[start:stop]))
            )
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores).ravel(), scores[0].shape[1]
        )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Strip non-letters and return the non-empty words with their original positions in each text."""
    words = letters_only(split_words(break_long_words(texts)))
    nonempty_indices = np.flatnonzero(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    offsets = np.searchsorted(nonempty_indices, words.offsets)
    positions = nonempty_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
    return Words(words.vocabulary, words.codes[nonempty_indices], offsets), positions


def train_language_model(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Train the CRF with AdaGrad, maximising the conditional likelihood of spliced chains."""
    words, _ = _extract_alphabetic_words(texts)
    label_names, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    label_ids = np.repeat(label_ids, np.diff(words.offsets))
    streams = {
        label_names[label_id]: words.codes[label_ids == label_id]
        for label_id in np.unique(label_ids)
    }
    languages = list(streams) or [UNDETERMINED]
    model = LanguageModel(
        languages,
        [
            words.vocabulary.take(_most_frequent_codes(stream)).to_pylist()
            for stream in streams.values()
        ],
        np.zeros((len(languages), _FEATURE_SLOTS), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    parameters = (model.weights, model.transitions)
    accumulators = [np.full_like(parameter, 1e-6) for parameter in parameters]
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS if len(languages) > 1 else 0):
        gradients = _compute_gradients(
            model,
            words.vocabulary,
            *_sample_spliced_chains(list(streams.values()), rng)
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _most_frequent_codes(codes: np.ndarray) -> np.ndarray:
    unique_codes, counts = np.unique(codes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return unique_codes[top_indices[counts[top_indices] > 2]]


def _sample_spliced_chains(
    streams: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one training step's word codes and labels from random spans of random languages."""
    n_words = _CHAINS_PER_STEP * _WORDS_PER_CHAIN
    span_starts = rng.choice(n_words, n_words // _WORDS_PER_STRETCH)
    lengths = np.diff(np.unique([0, *span_starts, n_words]))
    labels = rng.integers(len(streams), size=len(lengths))
    spans = [
        streams[label].take(
            rng.integers(len(streams[label])) + np.arange(length), mode="wrap"
        )
        for label, length in zip(labels, lengths)
    ]
    return np.concatenate(spans), np.repeat(labels, lengths)


def _compute_gradients(
    model: LanguageModel, vocabulary: pa.Array, codes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients as observed minus expected feature and transition counts."""
    unique_codes, codes = np.unique(codes, return_inverse=True)
    word_ids, slots = model.features(vocabulary.take(unique_codes))
    offsets = np.arange(0, len(codes) + 1, _WORDS_PER_CHAIN)
    posterior = ChainPosterior(
        model.emissions(word_ids, slots), model.transitions, codes, offsets
    )
    residuals = np.eye(len(model.languages))[labels] - posterior.marginals()
    weight_grads = [
        np.bincount(slots, np.bincount(codes, r)[word_ids], _FEATURE_SLOTS)
        for r in residuals.T
    ]
    chain_labels = labels.reshape(-1, _WORDS_PER_CHAIN)
    transition_grads = -posterior.expected_transitions()
    np.add.at(transition_grads, (chain_labels[:, :-1], chain_labels[:, 1:]), 1)
    return np.array(weight_grads, np.float32), transition_grads

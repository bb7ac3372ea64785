"""Score toxicity with a support vector machine (SVM) over a subsequence string kernel.

The SVM classifies sentences, and a text is scored by its two highest margins. The sentence kernel
is the sum of the kernel over all word pairs, using a Nystroem approximation with landmark words
(Williams and Seeger, 2001). A sentence's margin is therefore a sum over its words, so each word
only needs to be scored once.

Text-level labels are propagated to sentences. Every sentence in a clean text is labelled clean. In
a toxic text, a sentence is labelled toxic if it contains one of the most discriminative keywords.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.arrays import (
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from stancelens.llm.documents import sanitize_text
from stancelens.llm.runtime import WorkerState, make_text_udf
from stancelens.llm.sampling import sample_texts, sampling_key
from stancelens.llm.string_kernel import Landmarks
from stancelens.llm.words import (
    WordCache,
    letters_only,
    split_words,
    break_long_words,
    word_bounds,
)

_MAX_SENTENCE_WORDS = 12
_SPACED_LETTERS = 4
_STEM_LENGTHS = (5, 6, 7, 1000)
_TOXIC_SENTENCES = 3000
_CLEAN_SENTENCES = 3000
_HARD_SENTENCES = 1500
_LABEL_NOISE_SHARE = 0.05
_OBFUSCATE_ONE_IN = 2
_MINING_PASSES = 2
_SENTENCES_PER_BATCH = 1024
_PENALTY = 1.0
_SATURATED_LOG_ODDS = 1000.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM and calibration parameters.

    A sentence's margin is ``bias`` plus ``weights`` times its kernel values with the ``landmarks``.
    A text's log-odds are ``intercept`` plus ``slopes`` times its ``Sentences.evidence``.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slopes: tuple[float, float] = (1.0, 0.0)
    intercept: float = 0.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 3000,
    max_bytes: int = 8 << 20,
    n_landmarks: int = 512,
) -> ToxicityModel:
    """Fit a model on a labelled sample capped at ``max_documents`` texts and ``max_bytes`` total.

    A text may be a document or a single sentence. Labels are deduplicated, and ignored unless they
    are 0 or 1 and their id matches a text. If either class is missing, the model returns a constant
    score.
    """
    sampling_keys = docs.select(
        F.col(id_column).alias("id"), sampling_key(text_column).alias("ticket")
    )
    labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    labelled = sampling_keys.join(
        labels.filter(F.col("label").isin(0, 1)).distinct(), "id"
    )
    sample = sample_texts(docs, text_column, labelled, max_documents, max_bytes)
    is_toxic = sample["label"].to_numpy() == 1
    model = train_toxicity_model(sample["text"].combine_chunks(), is_toxic, n_landmarks)
    if not model.landmarks:
        return model
    # The sample is class-balanced, so correct the intercept to the prior of all labelled texts.
    toxic_weight, clean_weight = (
        sample["n"].to_numpy()[mask][0] / mask.sum() for mask in (is_toxic, ~is_toxic)
    )
    return replace(
        model, intercept=model.intercept + np.log(toxic_weight / clean_weight)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability based on each text's two highest-scoring sentences.

    Texts are never truncated. Null or blank texts score 0, and identical texts get the same score.
    All rows, including duplicates, and all other columns are preserved.
    """
    score_udf = make_text_udf(
        WorkerState(docs.sparkSession, ToxicityScorer, model), "double"
    )
    return docs.withColumn("toxicity", score_udf(sanitize_text(text_column)))


class Sentences:
    """A batch of texts split into sentences of lowercase, letters-only words.

    A sentence ends at a newline, at a word with terminal punctuation, or after
    ``_MAX_SENTENCE_WORDS`` words, so that padding can't dilute an insult. Spaced-out letters are
    merged into one word. ``offsets`` delimits each sentence's distinct words in ``codes``, and
    ``owners`` holds each sentence's text index.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.n_texts = len(texts)
        texts = break_long_words(texts)
        self.vocabulary, self.codes, text_offsets = letters_only(split_words(texts))
        data, byte_offsets = flatten_bytes(texts)
        starts, stops = word_bounds(data, byte_offsets)
        is_boundary = np.append(True, np.isin(data[stops - 1], list(b".!?")))
        is_boundary[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
        is_boundary[text_offsets] = True
        self._join_spaced_letters(text_offsets)
        boundaries = np.flatnonzero(is_boundary)
        is_boundary[:-1] = (
            concat_ranges(np.zeros_like(boundaries[1:]), np.diff(boundaries))
            % _MAX_SENTENCE_WORDS
            == 0
        )
        self.owners = (
            np.searchsorted(text_offsets, np.flatnonzero(is_boundary[:-1]), "right") - 1
        )
        sentence_ids, self.codes = _distinct_pairs(
            np.cumsum(is_boundary[:-1]), self.codes
        )
        self.offsets = find_run_offsets(sentence_ids)

    def _join_spaced_letters(self, text_offsets: np.ndarray) -> None:
        letter_positions = np.flatnonzero(
            (pc.utf8_length(self.vocabulary).to_numpy() == 1)[self.codes]
        )
        text_ids = np.searchsorted(text_offsets, letter_positions, "right")
        run_offsets = find_run_offsets(
            letter_positions - np.arange(len(letter_positions)) + text_ids
        )
        new_words = [""]
        for run in np.flatnonzero(np.diff(run_offsets) >= _SPACED_LETTERS):
            positions = letter_positions[run_offsets[run] : run_offsets[run + 1]]
            new_words.append(
                "".join(self.vocabulary.take(self.codes[positions]).to_pylist())
            )
            self.codes[positions] = len(self.vocabulary)
            self.codes[positions[0]] += len(new_words) - 1
        merged = pa.concat_arrays(
            [self.vocabulary, pa.array(new_words)]
        ).dictionary_encode()
        self.vocabulary, self.codes = (
            merged.dictionary,
            merged.indices.to_numpy()[self.codes],
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary code, over each sentence."""
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1])

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's highest sentence margin, and its second highest clipped to [0, 1].

        One suspicious word may be a false positive, but two rarely are. Duplicate sentences count
        once.
        """
        highest = self._greatest(margins)
        second_highest = self._greatest(
            np.where(margins < highest[self.owners], margins, -np.inf)
        )
        return np.column_stack([highest, second_highest.clip(0, 1)])

    def _greatest(self, margins: np.ndarray) -> np.ndarray:
        max_margins = np.full(self.n_texts, -np.inf)
        np.maximum.at(max_margins, self.owners, margins.astype(np.float64))
        return max_margins

    def words_of(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes and offsets of the given sentences."""
        lengths = self.offsets[sentence_ids + 1] - self.offsets[sentence_ids]
        return self.codes[
            concat_ranges(self.offsets[sentence_ids], lengths)
        ], lengths_to_offsets(lengths)

    def spell(self, sentence_ids: np.ndarray) -> pa.ListArray:
        """Decode the given sentences into lists of words."""
        codes, offsets = self.words_of(sentence_ids)
        return to_list_array(self.vocabulary.take(codes), offsets)


class ToxicityScorer:
    """Scores batches of texts with a toxicity model."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._landmarks = Landmarks(model.landmarks)
        self._shares_of = WordCache(lambda words: pa.array(self.shares(words)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences(texts)
        margins = sentences.totals(self._shares_of(sentences.vocabulary).to_numpy())
        weighted_evidence = (
            sentences.evidence(margins + self._model.bias) * self._model.slopes
        )
        return pa.array(_sigmoid(weighted_evidence.sum(axis=1) + self._model.intercept))

    def shares(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        chunks = [
            (rows * self._model.weights).sum(axis=1)
            for rows in self._landmarks.kernel(words)
        ]
        return np.concatenate([np.zeros(0, np.float32), *chunks])


def train_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int = 512
) -> ToxicityModel:
    """Train and calibrate the SVM, mining clean sentences and words for hard negatives."""
    sentences = Sentences(texts)
    rng = np.random.default_rng(0)
    has_letters = (
        sentences.totals(pc.binary_length(sentences.vocabulary).to_numpy()) > 0
    )
    in_toxic_text = is_toxic[sentences.owners]
    clean_ids = np.flatnonzero(~in_toxic_text)
    if not len(clean_ids) or not (in_toxic_text & has_letters).any():
        all_toxic = len(is_toxic) and is_toxic.all()
        return ToxicityModel(
            [],
            np.zeros(0, np.float32),
            _SATURATED_LOG_ODDS if all_toxic else -_SATURATED_LOG_ODDS,
        )
    keyword_codes = _find_toxic_keywords(sentences, is_toxic)
    has_keyword = (
        sentences.totals(
            np.bincount(keyword_codes, minlength=len(sentences.vocabulary))
        )
        > 0
    )
    positives = _deduplicate_sentences(
        sentences, np.flatnonzero(in_toxic_text & has_keyword)
    )[:_TOXIC_SENTENCES]
    keywords, positives = set(
        sentences.vocabulary.take(keyword_codes).to_pylist()
    ), sentences.spell(positives)
    obfuscated = [
        [_misspell_word(word, rng) if word in keywords else word for word in sentence]
        for sentence in positives[: len(positives) // _OBFUSCATE_ONE_IN].to_pylist()
    ]
    positives = pa.concat_arrays([positives, pa.array(obfuscated, positives.type)])
    clean_counts = np.bincount(sentences.words_of(clean_ids)[0])
    clean_codes = np.flatnonzero(clean_counts)
    landmark_step = n_landmarks // (_MINING_PASSES + 2)
    landmark_codes = np.union1d(
        keyword_codes[:landmark_step], np.argsort(-clean_counts)[:landmark_step]
    )
    negative_ids = rng.permutation(clean_ids)[:_CLEAN_SENTENCES]
    for _ in range(_MINING_PASSES + 1):
        landmark_words = sentences.vocabulary.take(landmark_codes).to_pylist()
        model = _fit_svm(
            positives, sentences.spell(negative_ids), Landmarks(landmark_words)
        )
        word_scores = ToxicityScorer(model).shares(sentences.vocabulary)
        margins = sentences.totals(word_scores) + model.bias
        hard_negative_ids = clean_ids[np.argsort(-margins[clean_ids])[:_HARD_SENTENCES]]
        negative_ids = np.union1d(
            negative_ids, _deduplicate_sentences(sentences, hard_negative_ids)
        )
        landmark_codes = np.union1d(
            landmark_codes,
            clean_codes[np.argsort(-word_scores[clean_codes])[:landmark_step]],
        )
    *slopes, intercept = _calibrate(sentences.evidence(margins), is_toxic)
    return replace(model, slopes=tuple(slopes), intercept=intercept)


def _find_toxic_keywords(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return the codes of the words that explain the toxic labels, by descending vote count.

    Each toxic text votes for the words of its two stems most associated with the toxic class, if
    the association is significant after correcting for multiple comparisons. In a small sample no
    stem is significant, so each text still votes for its top stem, except for the lowest-scoring
    texts, which may be mislabelled.
    """
    word_text_ids = np.repeat(sentences.owners, np.diff(sentences.offsets))
    has_letters = (pc.binary_length(sentences.vocabulary).to_numpy() > 0)[
        sentences.codes
    ]
    text_ids, word_codes = _distinct_pairs(
        word_text_ids[has_letters], sentences.codes[has_letters]
    )
    weights = _compute_duplicate_weights(sentences)
    scores = np.zeros(len(word_codes))
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            sentences.vocabulary, 0, length
        ).dictionary_encode()
        stems = stems.indices.to_numpy()[word_codes]
        stem_text_ids, stem_codes = _distinct_pairs(text_ids, stems)
        counts = [
            np.bincount(stem_codes, (mask * weights)[stem_text_ids])
            for mask in (is_toxic, ~is_toxic)
        ]
        scores = np.maximum(scores, _log_likelihood_ratio(np.array(counts))[stems])
    scores[~is_toxic[text_ids]] = 0
    is_selected = np.zeros(len(word_codes), bool)
    for noise_rate in (_LABEL_NOISE_SHARE, None):
        max_scores = np.zeros(sentences.n_texts)
        threshold = np.log(len(word_codes))
        np.maximum.at(max_scores, text_ids[~is_selected], scores[~is_selected])
        if noise_rate:
            threshold = min(
                threshold, np.quantile(max_scores[is_toxic], noise_rate, method="lower")
            )
        is_selected |= (
            is_toxic[text_ids]
            & (scores == max_scores[text_ids])
            & (scores >= threshold)
        )
    votes = np.bincount(word_codes[is_selected])
    return np.argsort(-votes, kind="stable")[: np.count_nonzero(votes)]


def _log_likelihood_ratio(counts: np.ndarray) -> np.ndarray:
    """Return each column's log-likelihood ratio if overrepresented in the first row, else 0."""
    counts = counts + 1e-9
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    return (counts * np.log(counts / expected)).sum(axis=0) * (counts[0] > expected[0])


def _compute_duplicate_weights(sentences: Sentences) -> np.ndarray:
    """Weight each text so that a group of near-duplicates has a total weight of about 1."""
    fingerprints = _fingerprints(sentences.codes, sentences.offsets)
    _, group_ids, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    sorted_counts = counts[group_ids][np.lexsort((counts[group_ids], sentences.owners))]
    offsets = find_run_offsets(sentences.owners)
    medians = sorted_counts[(offsets[:-1] + offsets[1:] - 1) // 2]
    return np.bincount(sentences.owners[offsets[:-1]], 1 / medians, sentences.n_texts)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _fingerprints(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mix64(codes + 1), offsets[:-1])


def _deduplicate_sentences(
    sentences: Sentences, sentence_ids: np.ndarray
) -> np.ndarray:
    """Deduplicate the given sentences by fingerprint, returning ids in pseudorandom hash order."""
    return sentence_ids[
        np.unique(_fingerprints(*sentences.words_of(sentence_ids)), return_index=True)[
            1
        ]
    ]


def _misspell_word(word: str, rng: np.random.Generator) -> str:
    """Double a letter or insert an underscore at a random position in the word."""
    position = rng.integers(len(word))
    return word[:position] + rng.choice([word[position], "_"]) + word[position:]


def _fit_svm(
    positives: pa.ListArray, negatives: pa.ListArray, landmarks: Landmarks
) -> ToxicityModel:
    """Fit an SVM on toxic (positive) and clean (negative) sentences, each a list of words."""
    examples = pa.concat_arrays([positives, negatives])
    whitening = landmarks.whitening()
    features = np.ones((len(examples), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(examples), _SENTENCES_PER_BATCH):
        batch = slice(start, start + _SENTENCES_PER_BATCH)
        words = examples[batch].flatten().dictionary_encode()
        offsets = examples[batch].offsets.to_numpy()
        word_kernels = np.concatenate(list(landmarks.kernel(words.dictionary)))[
            words.indices
        ]
        features[batch, :-1] = (
            np.add.reduceat(word_kernels, offsets[:-1] - offsets[0]) @ whitening
        )
    solution = solve_linear_svm(
        features, np.repeat([1, -1], [len(positives), len(negatives)]), _PENALTY
    )
    return ToxicityModel(
        landmarks.words, whitening @ solution[:-1], float(solution[-1])
    )


def solve_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the squared L2 norm plus ``penalty`` times squared hinge loss by Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + penalty * np.sum(
            (1 - labels * (features @ weights)).clip(0) ** 2
        )

    weights, labels = np.zeros_like(features[0]), labels.astype(features.dtype)
    ridge = np.eye(len(weights), dtype=features.dtype) / penalty
    while True:
        is_support = labels * (features @ weights) < 1
        support = features[is_support]
        step = (
            np.linalg.solve(support.T @ support + ridge, labels[is_support] @ support)
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(candidate) >= (1 - 1e-5) * objective(weights):
            return min(weights, candidate, key=objective)
        weights = candidate


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit the slopes and intercept that map ``Sentences.evidence`` to log-odds (Platt, 1999).

    A second toxic sentence must never lower a score, so if its slope is negative, refit without it.
    """
    has_words = np.isfinite(evidence[:, 0])
    highest, second_highest = evidence[has_words].T
    features = np.column_stack(
        [highest.clip(min=-1), second_highest, np.ones(len(highest))]
    )
    coefs = np.zeros(3)
    ridge = np.diag([0.1, 0.1, 1.0])
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        gradient = (probs - is_toxic[has_words]) @ features + ridge @ coefs
        coefs -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + ridge, gradient
        )
    return _calibrate(evidence * [1, 0], is_toxic) if coefs[1] < 0 else coefs.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

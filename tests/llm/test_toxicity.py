"""Tests for the toxicity classifier. All texts and insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stancelens.llm.string_kernel import DECAY, DEGREE, MAX_GAP, Landmarks
from stancelens.llm.toxicity import (
    Sentences,
    fit_toxicity_model,
    score_toxicity,
    solve_linear_svm,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    table,
    with_clashing_columns,
)

INSULTS = ["numbskull", "dimwit", "blockhead", "halfwitted"]
SYLLABLES = "an ber co de fi gal ho in ka lo mi nu or pe ra su ti wa".split()


def make_synthetic_text(seed, n_words=60, insult=None):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    if insult:
        words[rng.randrange(n_words)] = insult
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def fit(spark, texts, labels):
    labels_df = table(
        spark, list(enumerate(labels)) * 2, doc_id=pa.int64(), toxic=pa.int32()
    )
    return fit_toxicity_model(
        with_clashing_columns(make_documents_df(spark, texts)), labels_df
    )


def score_texts(spark, model, texts):
    docs = with_clashing_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "'old' AS toxicity"
    )
    return [
        row["toxicity"]
        for row in records(score_toxicity(docs, model).orderBy("doc_id"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    insults = INSULTS * 40 + [None] * 400
    texts = [make_synthetic_text(n, insult=insult) for n, insult in enumerate(insults)]
    return fit(
        spark,
        [*texts, None, "", "dimwit"],
        [*(int(bool(i)) for i in insults), 1, 0, None],
    )


def test_kernel_matches_brute_force_and_landmark_embedding_reproduces_it():
    def extract_features(word):
        weights = Counter()
        for (i, a), (j, b), (k, c) in combinations(enumerate(f" {word} "), 3):
            if max(j - i, k - j) <= MAX_GAP + 1:
                weights[a, b, c] += DECAY ** (k - i - 2)
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = ["banana", "bandana", "a", "été", "nab", "aaaaaaa", ""]
    features = list(map(extract_features, words))
    expected = [
        [sum(u[key] * v[key] for key in u) ** DEGREE for v in features]
        for u in features
    ]
    landmarks = Landmarks(words)
    [kernel] = landmarks.kernel(pa.array(words))
    assert kernel == pytest.approx(np.array(expected), abs=1e-6)
    embeddings = kernel @ landmarks.whitening()
    assert embeddings @ embeddings.T == pytest.approx(kernel, abs=1e-5)


def test_svm_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + 0.3 * rng.normal(size=300))
    weights = solve_linear_svm(features, labels, 2.0)
    losses = (1 - labels * (features @ weights)).clip(min=0)
    assert weights == pytest.approx(2.0 * (losses * labels) @ features, abs=0.02)


def test_sentences_split_on_terminal_punctuation_newlines_and_document_boundaries():
    sentences = Sentences(
        pa.array(["One, two. Three\nfour! f o u r", "", "x y", "z w"])
    )
    sentence_words = sentences.spell(np.arange(len(sentences.owners))).to_pylist()
    assert [" ".join(filter(None, words)) for words in sentence_words] == [
        *("one two", "three", "four", "four", "x y", "z w")
    ]
    assert sentences.owners.tolist() == [0, 0, 0, 0, 2, 3]


def test_classifies_held_out_texts(spark, model):
    insults = (INSULTS + [None] * 4) * 25
    scores = score_texts(
        spark,
        model,
        [make_synthetic_text(-n, 200, insult) for n, insult in enumerate(insults, 999)],
    )
    assert [score >= 0.3 for score in scores] == [bool(insult) for insult in insults]


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "d.i.m.w.i.t",
        "D I M W I T",
        "numbskuull",
        "blockxhead",
        "halfw1tted",
        "dimwwit!",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    f"{make_synthetic_text(0)} {word} kalo"
                    for word in obfuscated_insults
                ],
            )
        )
        >= 0.3
    )


def test_long_texts_cause_no_false_positives_or_negatives(spark, model):
    long_text = make_synthetic_text(1, 400_000)
    texts = [
        long_text,
        "miwa " * 9999,
        "kalo" * 2_000_000,
        f"{long_text.replace('.', '')} dimwit",
    ]
    assert [score >= 0.3 for score in score_texts(spark, model, texts)] == [
        False,
        False,
        False,
        True,
    ]


def test_evidence_includes_second_highest_sentence_score_but_ignores_duplicates():
    sentences = Sentences(
        pa.array(["one. two. three.", "four. four. five.", "six", ""])
    )
    evidence = sentences.evidence(np.array([0.5, 3, -2, 1, 1, -4, 2]))
    assert evidence.tolist() == [[3, 0.5], [1, 0], [2, 0], [-np.inf, 0]]


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    def make_text(seed, n_occurrences):
        return "\n".join(
            make_synthetic_text(f"{seed}/{n}", 8, "donkey" * (n < n_occurrences))
            for n in range(5)
        )

    occurrences = [4] * 120 + [1] * 30 + [0] * 250
    model = fit(
        spark,
        [make_text(*row) for row in enumerate(occurrences)],
        [int(n > 1) for n in occurrences],
    )
    scores = score_texts(
        spark, model, [make_text(-seed, n) for seed in range(1, 11) for n in (1, 4)]
    )
    assert [score >= 0.3 for score in scores] == [False, True] * 10


def test_scores_all_edge_case_rows(spark, model):
    scores = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, (50, "dimwit"), (50, "dimwit")]
    )
    assert (
        scores[:4] == [0] * 4 and max(scores[:-2]) < 0.3 < scores[-1] == scores[-2] <= 1
    )
    assert (
        len(score_texts(spark, model, [(None, "a")])) == 1
        and score_texts(spark, model, []) == []
    )


@pytest.mark.parametrize("labels, score", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    assert score_texts(spark, fit(spark, ["a", "b"], labels), ["a", "dimwit", ""]) == [
        score,
        score,
        0,
    ]


def test_model_learns_from_two_labeled_sentences(spark):
    clean_score, toxic_score = score_texts(
        spark, fit(spark, ["good day", "you dimwit"], [0, 1]), ["good", "dimwit"]
    )
    assert clean_score < toxic_score

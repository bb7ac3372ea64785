import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stancelens.llm.crf import ChainPosterior
from stancelens.llm.language_id import fit_language_model, identify_languages
from stancelens.llm.sampling import sample_texts, sampling_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    table,
    with_clashing_columns,
)

# Syllables for synthetic languages, which all share the word "na".
SYLLABLES = {
    "aa": "ka ri to mu se na".split(),
    "bb": "sch ung ber ach ei na".split(),
    "cc": "жи ло па ву ре na".split(),
}


def make_language_text(language, n_words, seed=0):
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_labeled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_language_text(language, 80, n), language)
        for language in SYLLABLES
        for n in range(1, 30)
    ]
    return fit_language_model(
        make_labeled_df(
            spark, [*rows, *rows[:5], (None, "aa"), ("ka", None), ("1", "dd")]
        )
    )


def predict_languages(spark, model, texts):
    docs = with_clashing_columns(make_documents_df(spark, texts)).withColumn(
        "lang_pred", F.lit(1)
    )
    return records(identify_languages(docs, model).orderBy("doc_id"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    codes = rng.integers(5, size=10)
    offsets = np.array([0, 1, 1, 5, 8, 10])
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        scores = emissions[codes[start:stop], paths].sum(1)
        weights = np.exp(scores + transitions[paths[:, :-1], paths[:, 1:]].sum(1))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, stop), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = ChainPosterior(emissions, transitions, codes, offsets)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_identifies_language_of_held_out_texts(spark, model):
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        model,
        [make_language_text(lang, 8, -n) for n, lang in enumerate(languages)],
    )
    assert [row["lang_pred"] for row in predictions] == languages
    assert model.languages == list(SYLLABLES)


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    text = "Kari, tomu na seka 42 schung berach na na eisch жило ... паву na реву жипа лоре"
    [row] = predict_languages(spark, model, [text])
    assert [tuple(span.values()) for span in row["lang_spans"]] == [
        (0, "aa"),
        (5, "bb"),
        (10, "cc"),
    ]


def test_long_text_is_not_truncated(spark, model):
    [row] = predict_languages(
        spark,
        model,
        [f"{make_language_text('aa', 100_000)} {make_language_text('bb', 200_000)}"],
    )
    assert (row["lang_pred"], row["lang_score"]) == (
        "bb",
        pytest.approx(2 / 3, abs=0.02),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "²_Ⅳ"]
    for row, text in zip(predict_languages(spark, model, texts), texts, strict=True):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row["lang_score"] <= 1 and row["start"] == "extra"
    assert (
        len(predict_languages(spark, model, [(None, "ka"), (1, "ka"), (1, "ka")])) == 3
    )
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("ka", "aa")], ("aa", 1))]
)
def test_handles_empty_and_single_language_training_data(spark, rows, expected):
    [row] = predict_languages(
        spark, fit_language_model(make_labeled_df(spark, rows)), ["any text"]
    )
    assert (row["lang_pred"], row["lang_score"]) == expected


def test_sample_is_balanced_deterministic_and_within_size_limits(spark):
    rows = [(f"text {n:05d}", "rare" if n % 20 == 0 else "common") for n in range(4000)]
    docs = make_labeled_df(
        spark, rows + [("copied", "common")] * 3000 + [("long" * 999, "long")]
    )
    keys_df = docs.select(
        sampling_key("text").alias("ticket"), F.col("lang").alias("label")
    )
    sample = sample_texts(docs, "text", keys_df, 100, 2000)
    assert (
        95 < len(sample) <= 100 and 35 < sample["label"].to_pylist().count("rare") < 65
    )
    assert sample == sample_texts(docs.repartition(5), "text", keys_df, 100, 2000)
    texts = sample_texts(docs, "text", keys_df, 100, 300)["text"].to_pylist()
    assert 290 < sum(map(len, texts)) <= 300

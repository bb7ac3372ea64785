import random
import re

import pytest

from stancelens.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    make_random_text,
    records,
    with_clashing_columns,
)
from tests.support import get_executed_plan


def assert_matches_brute_force(spark, texts, window, **options):
    actual = records(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), window, **options
        ).orderBy("doc_id")
    )
    seen_ngrams = set()
    for row, text in zip(actual, texts, strict=True):
        words = WORD_PATTERN.findall(text or "")
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for k in range(window)
        }
        seen_ngrams.update(ngrams)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert WORD_PATTERN.findall(row["text"] or "") == [
            w for n, w in enumerate(words) if n not in removed_indices
        ]
        assert [span["start"] for span in row["repeats"]] == sorted(
            removed_indices - {n + 1 for n in removed_indices}
        )
        assert sum(span["length"] for span in row["repeats"]) == len(removed_indices)
        assert removed_indices or row["text"] == text
    assert any(row["n_removed"] for row in actual)


def test_passages_near_minimum_length_at_varying_offsets(spark):
    texts = []
    for n in range(90):
        passage = make_random_text(f"passage {n}", 49 + n % 3)
        texts.append(
            " ".join(
                make_random_text(n, n // 3) + passage + make_random_text(-n - 1, n % 7)
            )
        )
        texts.append(
            "\n".join(
                make_random_text(f"other {n}", n % 11)
                + passage
                + make_random_text(f"end {n}", n % 2)
            )
        )
    assert_matches_brute_force(spark, texts, 50, text_bytes_per_bucket=2000)


def test_high_frequency_passage_and_many_near_duplicates(spark):
    rng = random.Random(0)
    passage = make_random_text("hot", 70)
    original = make_random_text("copied", 300)
    texts = [
        make_random_text(n, n % 40) + passage + make_random_text(-n, 60)
        for n in range(1, 200)
    ]
    for n in range(100):
        position = rng.randrange(300)
        texts.append(
            original[:position]
            + make_random_text(f"edit {n}", n % 3)
            + original[position + 1 :]
        )
    texts += [
        ["same"] * 400,
        ["same"] * 60,
        make_random_text("long", 150_000),
        make_random_text("long", 150_000)[7:],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [" ".join(words) for words in texts], 50)


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_texts_with_small_vocabulary(spark, window):
    texts = [" ".join(make_random_text(n, n % 60, vocabulary=2)) for n in range(120)]
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS * 2 + texts, window)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, "a b a b"),
        (1, "a b a b"),
        (None, "c d"),
        (2, " c  d\na b\te "),
        (3, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = remove_duplicate_substrings(docs, window=2)
    actual = (
        deduplicated_df.orderBy("doc_id")
        .select("doc_id", "text", "n_words", "start", "`a.b`")
        .collect()
    )
    expected = [(1, "a b a b", 4), (2, " c  d\ne ", 5), (3, None, 0)]
    assert actual == [(*row, "extra", 1) for row in expected]
    assert sorted(deduplicated_df.columns) == sorted(
        [*docs.columns, "n_removed", "repeats"]
    )
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_text_column_is_shuffled_once(spark, small_dir, as_if_large):
    plan = get_executed_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert (
        plan.count("FileScan"),
        len(re.findall(r"ReusedExchange .*text", plan)),
    ) == (1, 2)

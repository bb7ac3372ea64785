import random
from itertools import combinations

import numpy as np
import pytest

from stancelens.llm import hyperminhash, near_dedup
from stancelens.llm.arrays import mix64, lengths_to_offsets
from stancelens.llm.near_dedup import find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    make_random_text,
    with_clashing_columns,
)


def brute_force_dedup(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[n : n + shingle_size]) for n in starts})
    edges = [
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), root, n == root) for n, root in sorted(roots.items())
    ]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for n in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{n}"
    return words


def build_sketches(*sets):
    return hyperminhash.sketch(
        mix64(np.concatenate(sets)), lengths_to_offsets([len(s) for s in sets])
    )


@pytest.mark.parametrize("size", [20, 400, 50_000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    starts = np.arange(40) * 10 * size
    left = build_sketches(*(np.arange(size) + start for start in starts))
    right = build_sketches(*(np.arange(size) + start + size // 4 for start in starts))
    estimates = hyperminhash.estimate_jaccard(left, right, size, size)
    assert estimates.mean() == pytest.approx(0.6, abs=0.015)
    assert (left == right).mean() == pytest.approx(0.6, abs=0.02)
    assert estimates.min() > hyperminhash.jaccard_lower_bound(0.6)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(*(np.arange(2048) + 10_000 * n for n in range(200)))
    collisions = [
        np.count_nonzero(left == right) for left, right in combinations(registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(2048, 2048), rel=0.15
    )


@pytest.mark.parametrize("width, percent, block", [(3, 85, 1024), (5, 80, 8)])
def test_groups_match_brute_force(spark, width, percent, block):
    original = make_random_text("crowd", 150)
    boilerplate = make_random_text("boilerplate", 60)
    cluster = [apply_random_edits(original, n % 9, n) for n in range(220)]
    outliers = [
        apply_random_edits(words, 1, 1000 + n)
        for n, words in enumerate(cluster[7::9] + cluster[8::9])
    ]
    chain = [
        make_random_text("chain", 300)[start : start + 100]
        for start in range(0, 200, 6)
    ]
    templated = [boilerplate + make_random_text(n, 3 + n % 9) for n in range(60)]
    short = [
        ["Hello"],
        ["hELLO"],
        ["É"],
        ["é"],
        ["a", "b"],
        ["a", "b", "b"],
        ["x"] * 9,
        ["x"] * 30,
    ]
    long = [
        make_random_text("long", 20_000),
        apply_random_edits(make_random_text("long", 20_000), 100, 0),
    ]
    texts = [
        " ".join(words)
        for words in cluster + outliers + chain + templated + short + long
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    docs = make_documents_df(spark, texts)
    groups = find_near_duplicate_groups(
        docs, width, percent / 100, block_documents=block
    )
    assert sorted(groups.collect()) == brute_force_dedup(texts, width, percent)


def test_threshold_is_inclusive_and_duplicate_rows_and_null_ids_are_dropped(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(7, " ".join(words)), (8, " ".join(words[:17])), (9, " ".join(words[4:]))]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[1], (None, rows[0][1])])
    )
    groups = sorted(find_near_duplicate_groups(docs, 1, 0.85).collect())
    assert groups == [(7, 20, 7, True), (8, 17, 7, False), (9, 16, 9, True)]
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_templated_pages_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    def make_page(seed, n_unique_words):
        return " ".join(
            make_random_text("template", 104)
            + [f"own{seed}-{n}" for n in range(n_unique_words)]
        )

    # Two pages match if they have at most 25 non-template words combined, so every match involves the last page.
    texts = [make_page(n, 13 + n % 12) for n in range(500)] + [make_page("short", 10)]
    monkeypatch.setattr(
        near_dedup, "_links_in_tiles", lambda *_: pytest.fail("compared in tiles")
    )
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_documents=4
    )
    expected = brute_force_dedup(texts, 5, 80)
    assert sorted(groups.collect()) == expected
    assert sum(not is_kept for *_, is_kept in expected) == 126

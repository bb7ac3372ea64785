import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stancelens.operators.bundles import find_frequent_itemsets, compute_pair_lift
from tests.support import bag


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(0)
    tags = [f"t{n:02d}" for n in range(40)]
    sizes = [40, 25, 25, 12] + [rng.randrange(1, 5) for _ in range(80)]
    return [sorted(rng.sample(tags, size)) for size in sizes] + [tags[:6]] * 5


def make_hashtags_df(spark, baskets):
    rows = [(str(n), tag) for n, basket in enumerate(baskets) for tag in basket]
    return spark.createDataFrame(rows, "id_str string, hashtag string")


def count_subsets(baskets, sizes):
    return Counter(
        s for basket in baskets for size in sizes for s in combinations(basket, size)
    )


@pytest.mark.parametrize("chunk_size", [256, 4])
def test_pair_counts_match_brute_force_regardless_of_chunk_size(
    spark, baskets, chunk_size
):
    tag_counts = count_subsets(baskets, [1])
    pair_counts = count_subsets(baskets, [2])
    expected = [
        (a, b, n, tag_counts[(a,)], tag_counts[(b,)])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert bag(
        compute_pair_lift(make_hashtags_df(spark, baskets), chunk_size).drop("lift")
    ) == bag(expected)


def test_hot_key_with_every_hashtag_avoids_pair_explosion(spark):
    n_tags = 100_000
    base_df = spark.range(n_tags).selectExpr(
        "string(id DIV 2) AS id_str", "string(id) AS hashtag"
    )
    skewed_df = base_df.union(base_df.selectExpr("'hot'", "hashtag"))
    assert bag(compute_pair_lift(skewed_df).select("n", "n_a", "n_b")) == {
        (2, 2, 2): n_tags // 2
    }


@pytest.mark.parametrize("overlap", [0, 4])
def test_large_baskets_generate_pairs_only_for_shared_hashtags(spark, overlap):
    size = 30_000
    basket_dfs = [spark.range(n * size, (n + 1) * size + overlap) for n in range(3)]
    hashtags_df = spark.range(3 * size).selectExpr(
        "string(id) AS id_str", "string(id) AS hashtag"
    )
    for basket_id, basket_df in enumerate(basket_dfs):
        hashtags_df = hashtags_df.union(
            basket_df.selectExpr(f"'long {basket_id}'", "string(id)")
        )
    shared_tags = [map(str, range(n * size, n * size + overlap)) for n in (1, 2)]
    expected = [
        (*pair, 2, 3, 3) for tags in shared_tags for pair in combinations(tags, 2)
    ]
    assert bag(compute_pair_lift(hashtags_df).drop("lift")) == bag(expected)


@pytest.mark.parametrize("min_support", [Fraction(1, 1000), Fraction(7, 89)])
def test_frequent_itemsets_match_brute_force(spark, baskets, min_support):
    expected = [
        (subset, len(subset), n, n / len(baskets))
        for subset, n in count_subsets(baskets, [2, 3, 4]).items()
        if n >= 3 and n >= min_support * len(baskets)
    ]
    assert expected
    assert bag(
        find_frequent_itemsets(
            make_hashtags_df(spark, baskets), min_support=min_support
        )
    ) == bag(expected)

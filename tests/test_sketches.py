from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stancelens.operators import sketches
from stancelens.plans import estimates
from stancelens.plans.inputs import ENRICHED_SQL
from stancelens.plans.timeline import DATED_SQL
from stancelens.plans.words import WORD_COUNTS_SQL
from tests.support import connect


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_words(estimated, exact):
    estimated = {(row.sentiment, row.word): row for row in estimated.collect()}
    totals = {
        label: sum(n for s, _, n in exact if s == label) for label in (-1, 0, 1, 2)
    }
    assert estimated.keys() <= {row[:2] for row in exact}
    for sentiment, word, n in exact:
        error_bound = totals[sentiment] / 1000
        if row := estimated.get((sentiment, word)):
            assert n >= error_bound and abs(row.frequency - n) <= error_bound
            assert row.n_tokens == totals[sentiment]
        else:
            assert n < 2 * error_bound


def test_distinct_authors_are_within_five_percent(spark, data_dir):
    query = f"""
        WITH {DATED_SQL} SELECT month, sentiment, count(DISTINCT user_id) FROM dated
        WHERE user_id IS NOT NULL GROUP BY CUBE (month, sentiment)"""
    exact = {row[:2]: row[2] for row in connect(data_dir).execute(query).fetchall()}
    rows = estimates.approx_distinct_authors(spark, data_dir).collect()
    assert {row[:2]: row[2] for row in rows} == pytest.approx(exact, rel=0.05)


def test_audience_overlap_is_within_five_percent(spark, data_dir):
    query = (
        f"WITH {ENRICHED_SQL} SELECT sentiment, list(user_id) FROM classed GROUP BY ALL"
    )
    authors = {
        c: set(ids) - {None} for c, ids in connect(data_dir).execute(query).fetchall()
    }
    rows = estimates.approx_audience_overlap(spark, data_dir).collect()
    assert [row[:2] for row in rows] == list(combinations([-1, 0, 1, 2], 2))
    for a, b, *estimated in rows:
        n_union = len(authors[a] | authors[b])
        n_intersection = len(authors[a] & authors[b])
        assert estimated == pytest.approx([n_union, n_intersection], abs=0.05 * n_union)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def make_posts(sentiment, start, end):
        user = F.struct(F.col("id").cast("string").alias("id_str"))
        day = F.lit("2017-01-02").cast("date")
        return spark.range(start, end).withColumns(
            {"user": user, "sentiment": F.lit(sentiment), "date": day}
        )

    enriched = make_posts(-1, 0, 400_000).union(make_posts(0, 300_000, 600_000))
    overlap = sketches.estimate_audience_overlap(enriched).first()
    assert (overlap.n_either, overlap.n_both) == pytest.approx(
        (600_000, 100_000), rel=0.05
    )
    totals = sketches.estimate_authors(sketches.build_author_sketches(enriched)).filter(
        "month IS NULL"
    )
    expected = {-1: 400_000, 0: 300_000, None: 600_000}
    assert dict(totals.drop("month").collect()) == pytest.approx(expected, rel=0.05)


def test_frequent_words_are_within_error_bounds(spark, data_dir):
    exact = connect(data_dir).execute(WORD_COUNTS_SQL).fetchall()
    assert_frequent_words(estimates.approx_frequent_words(spark, data_dir), exact)


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    word = F.pow(F.lit(1e7), F.rand(0)).cast("long").cast("string")
    words = spark.range(400_000).withColumns({"sentiment": F.lit(1), "word": word})
    exact = words.groupBy("sentiment", "word").count().collect()
    assert len(exact) > 100_000
    assert_frequent_words(sketches.estimate_frequent_words(words), exact)


def test_length_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = "SELECT sentiment, list(len(message)) FROM labeled WHERE message NOTNULL GROUP BY 1"
    lengths = dict(connect(data_dir).execute(query).fetchall())
    rows = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 20
    for sentiment, percent, n, length in rows:
        assert n == len(lengths[sentiment]) and length in lengths[sentiment]
        assert (
            sum(other < length for other in lengths[sentiment])
            <= n * (percent + 0.5) / 100 + 1
        )
        assert (
            sum(other <= length for other in lengths[sentiment])
            >= n * (percent - 0.5) / 100 - 1
        )

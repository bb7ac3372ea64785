"""Test reports against hand-computed results and check properties that SQL can't express."""

import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stancelens.operators.authors import sessionize_posts
from stancelens.operators.exploration import describe, draw_sample
from stancelens.operators.retweets import summarize_cascades
from stancelens.plans import exploration, hashtags, quality, timeline, words
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import SchemaMismatch
from tests.support import (
    BASE_ID,
    bag,
    make_df,
    make_label,
    format_created_at,
    collect_tuples,
    tweet,
    write_tables,
)

LABELED = [
    make_label(1, 1, "The ice is melting #Ice https://example.org/a"),
    make_label(2, 1, "RT @ana: The ice is melting #Ice"),
    make_label(3, 1, "Ice ice sea #ice #ice"),
    make_label(4, -1, "It is not warm, @bob"),
    make_label(5, 2, "#news https://example.org/b"),
    make_label(6, 0, "La mer monte"),
    make_label(6, 0, "La mer monte"),
    make_label(7, 0, None),
]
TWEETS = [
    tweet(1, tags=["Ice"], created_at="Sat Dec 31 23:59:59 +0000 2016"),
    tweet(2, tags=["Ice"], created_at="Sun Jan 01 00:00:00 +0000 2017"),
    tweet(3, tags=["ice", "ice"], created_at="Sun Jan 01 12:00:00 +0000 2017"),
    tweet(4, tags=[], created_at="Mon Jan 01 08:00:00 +0000 2018"),
    tweet(5, tags=["news"], created_at="Mon Feb 29 10:00:00 +0000 2016", lang="und"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), labeled=LABELED, tweets=TWEETS
    )


def test_overview_and_funnel(spark, data_dir):
    assert collect_tuples(quality.collection_overview(spark, data_dir)) == [
        (5, 8, 7, 5, 5 / 7)
    ]
    assert collect_tuples(words.cleaning_funnel(spark, data_dir)) == [(8, 6, 5, 4)]


def test_sentiment_ranking_is_sorted_by_count_descending(spark, data_dir):
    ranking = collect_tuples(exploration.sentiment_ranking(spark, data_dir))
    assert ranking == [(1, "pro", 3, 1), (-1, "anti", 1, 2), (2, "news", 1, 3)]


def test_top_hashtags_accepts_custom_k_and_class_names(spark, data_dir):
    top = hashtags.top_hashtags(
        spark, data_dir, k=1, names=["no", "maybe", "yes", "press"]
    )
    assert bag(top) == bag([(1, "yes", "Ice", 2, 1), (2, "press", "news", 1, 1)])


def test_top_words_for_single_class(spark, data_dir):
    top = words.top_words_for_class(spark, data_dir, sentiment="1")
    assert bag(top) == bag([("ice", 3, 1), ("melting", 1, 2), ("sea", 1, 3)])


def test_bigrams_overlap_but_never_span_messages(spark, tmp_path):
    labeled = [
        make_label(1, 1, "x y x y"),
        make_label(2, 1, "x"),
        make_label(3, 1, " "),
    ]
    bigrams = words.top_word_pairs(spark, write_tables(tmp_path, labeled=labeled))
    assert bag(bigrams) == bag([(1, "x y", 2, 1), (1, "y x", 1, 2)])


def test_monthly_series_has_nulls_for_missing_classes(spark, data_dir, out_dir):
    assert collect_tuples(
        timeline.monthly_sentiment_series(spark, data_dir, out_dir)
    ) == [
        (date(2016, 2, 1), None, None, None, 1),
        (date(2016, 12, 1), None, None, 1, None),
        (date(2017, 1, 1), None, None, 2, None),
        (date(2018, 1, 1), 1, None, None, None),
    ]
    long_form = Outputs(spark, out_dir).read("monthly_series").drop("month")
    assert collect_tuples(long_form) == [(2, 1), (1, 1), (1, 2), (-1, 1)]


@pytest.mark.parametrize(
    "series",
    [timeline.daily_counts, timeline.daily_sentiment_series, timeline.monthly_counts],
)
def test_time_series_are_sorted_chronologically(spark, small_dir, as_if_large, series):
    periods = [row[0] for row in series(spark, small_dir).collect()]
    assert periods == sorted(periods)


def test_hashtag_cloud_is_limited_to_fifty_hashtags(spark, tmp_path, out_dir):
    tags = [f"t{n}" for n in range(1, 61) for _ in range(n)]
    input_dir = write_tables(
        tmp_path, tweets=[tweet(1, tags=tags)], labeled=[make_label(1, 0)]
    )
    weights = hashtags.hashtag_cloud_weights(spark, input_dir, out_dir, k=100)
    expected = {f"t{n}": n / 60 for n in range(11, 61)}
    assert dict(weights.select("hashtag", "weight").collect()) == expected
    clouds = Outputs(spark, out_dir).read("clouds")
    assert collect_tuples(clouds) == [(0, {f"t{n}": n for n in range(11, 61)})]


def test_invalid_rows_are_stored_with_violated_rule(spark, data_dir, out_dir):
    quality.validate_inputs(spark, data_dir, out_dir)
    invalid_df = Outputs(spark, out_dir).read("offenders")
    actual = invalid_df.select(
        "rule", F.get_json_object("record", "$.tweetid").cast("long")
    )
    assert bag(actual) == bag(
        [("repeated_row", BASE_ID + 6), ("null_field", BASE_ID + 7)]
    )


def test_schema_validation_reports_mismatched_fields(spark, tmp_path):
    write_tables(tmp_path, labeled=LABELED)
    invalid_columns = {
        "lang": F.lit(1),
        "user": F.col("user").dropFields("screen_name"),
    }
    make_df(spark, "tweets", TWEETS).withColumns(invalid_columns).write.parquet(
        f"{tmp_path}/tweets.parquet"
    )
    expected_error = "lang is int, not string; user.screen_name is missing"
    with pytest.raises(SchemaMismatch, match=expected_error):
        quality.validate_inputs(spark, str(tmp_path))


def test_describe_preserves_precision_for_large_consecutive_ids(spark):
    ids = [BASE_ID + n for n in range(20)]
    [summary] = describe(
        spark.createDataFrame([(n,) for n in ids], "id long")
    ).collect()
    assert summary.mean == pytest.approx(statistics.mean(ids), rel=1e-15)
    assert summary.stddev == pytest.approx(statistics.stdev(ids))
    assert (summary.min, summary.max) == (str(ids[0]), str(ids[-1]))


def test_describe_handles_table_without_integer_columns(spark):
    df = spark.createDataFrame([("b", 1.0), ("", 3.0), (None, 5.0)], ["text", "size"])
    assert collect_tuples(describe(df)) == [
        ("text", "string", 2, None, None, "", "b"),
        ("size", "double", 3, 3.0, 2.0, "1.0", "5.0"),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    seconds = [0, 1800, 3600, 5401, 5402]
    tweets = make_df(
        spark,
        "tweets",
        [tweet(s, created_at=format_created_at(seconds=s)) for s in seconds] * 2,
    )
    assert collect_tuples(
        sessionize_posts(tweets).orderBy("started_at").select("n_tweets")
    ) == [(3,), (2,)]


def test_median_retweet_is_found_in_multi_day_cascade(spark):
    hours = {1: 0, 2: 30, 3: 31, 4: 32, 5: 100}
    rows = [
        tweet(n, "RT @Ann: a: b", created_at=format_created_at(hours=h))
        for n, h in hours.items()
    ]
    rows.append(
        tweet(1, "RT @ann: a: b", author="bob", created_at=format_created_at(hours=500))
    )
    cascades = summarize_cascades(make_df(spark, "tweets", rows)).drop(
        "first_at", "last_at"
    )
    assert collect_tuples(cascades) == [("ann", " a: b", 5, 2, 31 * 3600)]


def test_sample_larger_than_table_returns_each_tweet_once(spark, data_dir):
    sample = exploration.spot_check_sample(spark, data_dir, size=9).collect()
    assert sorted(row.draw for row in sample) == [1, 2, 3, 4, 5]
    labels = {str(row["tweetid"]): row["sentiment"] for row in LABELED[:5]}
    assert {row.id_str: row.sentiment for row in sample} == labels


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500)
    baseline = bag(draw_sample(df, 5))
    assert baseline == bag(draw_sample(df.orderBy(F.desc("id")).repartition(3), 5))
    assert baseline != bag(draw_sample(df, 5, seed=1))


def test_sampling_is_uniform_with_duplicate_rows(spark):
    one_third_duplicates = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id END AS id"
    )
    sample_counts = Counter(
        row.id for row in draw_sample(one_third_duplicates, 900).collect()
    )
    assert sample_counts.total() == 900
    assert 250 < sample_counts.pop(None) < 350
    assert set(sample_counts.values()) == {1}

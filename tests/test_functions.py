import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from stancelens import workspace
from stancelens.functions import dates, opinions, text, tweets


def evaluate(spark, expression, values, input_col="value", kind="string"):
    df = spark.createDataFrame([(value,) for value in values], f"{input_col} {kind}")
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tweet_ids_are_parsed_as_exact_integers(spark, ansi):
    expected = {
        "790000000000000001": 790000000000000001,
        " +7\t\n": 7,
        "-0007": -7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "7.912E+17", "1.0", "1 2", "\x011", "٣", "", None]
        ),
    }
    with workspace.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, tweets.tweet_id(), expected, "id_str") == expected


def test_parse_posting_date_ignores_time_and_utc_offset(spark):
    expected = {
        "Sat Dec 31 23:30:00 -0500 2016": date(2016, 12, 31),
        "Xxx Feb 29 99:99:99 +9999 2016": date(2016, 2, 29),
        "Wed Feb 29 10:00:00 +0000 2017": None,
        "Wed Foo 10 10:00:00 +0000 2017": None,
        "Wed Oct 00 10:00:00 +0000 2017": None,
        "Wed Oct 10 10:00:00 +0000 0000": None,
        "Wed Oct 10 10:00:00 +0000 20171": None,
        **dict.fromkeys(["Wed Oct 10 10", "2017-10-10", "", None]),
    }
    assert (
        evaluate(spark, dates.parse_posting_date(F.col("value")), expected) == expected
    )


def test_parse_posting_timestamp_applies_utc_offset(spark):
    valid_inputs = ["Sat Dec 31 23:30:00 -0500 2016", "Sun Jan 01 00:10:59 +0530 2017"]
    valid_inputs += ["Thu Jan 01 00:00:00 -0030 1970", "Fri Jan 01 00:00:00 +0000 2100"]
    expected = {
        t: datetime.strptime(t, "%a %b %d %H:%M:%S %z %Y").timestamp()
        for t in valid_inputs
    }
    for invalid_time in (
        "24:00:00 +0000",
        "10:60:00 +0000",
        "10:00:00 +0060",
        "10:00:00 00000",
    ):
        expected[f"Wed Oct 10 {invalid_time} 2018"] = None
    epoch_seconds = F.unix_seconds(dates.parse_posting_timestamp(F.col("value")))
    assert evaluate(spark, epoch_seconds, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" \t\n\x0b\f\r\xa0\u2028rRtTİΣé🌊", max_size=6),
        min_size=100,
        max_size=200,
    )
)
def test_tokenize_matches_mllib_tokenizer(spark, messages):
    df = spark.createDataFrame(
        [(m,) for m in [*messages, "", " ", "RT", "rt\u2028"]], "m string"
    )
    message = F.col("m")
    comparison_df = (
        Tokenizer(inputCol="m", outputCol="expected")
        .transform(df)
        .select(
            "expected",
            text.tokenize(message),
            text.starts_with_rt(message),
            text.is_original(message),
        )
    )
    for expected, tokens, is_retweet, is_original in comparison_df.collect():
        assert tokens == expected
        assert is_retweet == (expected[:1] == ["rt"])
        assert is_original == (expected[:1] not in ([], ["rt"]))


def test_remove_noise_drops_tokens_containing_noise_pattern(spark):
    message = (
        'a@b.org @: @! # c# #été #1 www. (www.x) http:// https://x http://" ice,  x'
    )
    clean_tokens = evaluate(
        spark, text.remove_noise(text.tokenize(F.col("value"))), [message]
    )[message]
    assert clean_tokens == [
        "@!",
        "#",
        "c#",
        "#été",
        "www.",
        "http://",
        'http://"',
        "ice,",
        "x",
    ]
    assert clean_tokens == [
        t for t in message.split() if not re.search(text.NOISE_PATTERN, t)
    ]


def test_extract_mentions_requires_boundary_and_deduplicates(spark):
    expected = {"RT @Ab: (@aB) @c_1@d": ["ab", "c_1"], "x@ab @ é@f": ["f"]}
    assert evaluate(spark, text.extract_mentions(F.col("value")), expected) == expected


def test_extract_link_hosts_strips_one_www_prefix_and_deduplicates(spark):
    expected = {
        "HTTPS://WWW.A.example/x http://a.example:80": ["a.example"],
        "http://www.www.b-c. https://www. http://…": ["www.b-c."],
    }
    assert (
        evaluate(spark, text.extract_link_hosts(F.col("value")), expected) == expected
    )


def test_retweet_source_requires_exact_rt_prefix(spark):
    expected = {
        "RT @A_1: x": "a_1",
        **dict.fromkeys(["rt @a: x", " RT @a:", "RT @a x", "RT @é:"]),
    }
    assert evaluate(spark, tweets.retweet_source(), expected, "full_text") == expected


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [("ab", ""), ("a", "b"), ("ab", None), (None, "ab"), ("null", "ab")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(text.fingerprint("a", "b")).distinct().count() == len(pairs)


def test_display_label_and_recode_differ_only_for_unknown_sentiments(spark):
    names = ("no", "maybe", "yes", "press")
    code = F.col("value")
    label_pair = F.array(
        opinions.sentiment_display_label(code, names),
        opinions.recode_sentiment(code, names),
    )
    expected = {
        -1: ["no", "no"],
        2: ["press", "press"],
        12: ["press", "12"],
        None: ["press", None],
    }
    assert evaluate(spark, label_pair, expected, kind="int") == expected
    with pytest.raises(ValueError, match="one name for each"):
        opinions.sentiment_display_label(code, names[:3])

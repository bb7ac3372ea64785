"""Test reports on a small dataset against hand-calculated expected values.

===== ====== ========= ====== ======== =====================
tweet author sentiment day    hashtags notes
===== ====== ========= ====== ======== =====================
1     ann    pro       Jan 2  Ice      appears twice
2     ann    anti      Jan 4  ice, ice
3     bob    pro       Jan 9  ICE      retweets ann
4     cat    news      Jan 10 ice, sun in French
5     ann    pro       Feb 1
6     cat    2 labels  Jan 2           retweets dan
7     null   no label  null
===== ====== ========= ====== ======== =====================
"""

from datetime import date

import pytest

from stancelens.plans.catalog import JOBS
from tests.support import (
    BASE_ID,
    datetime_at,
    bag,
    make_label_change,
    make_label,
    format_created_at,
    tweet,
    write_tables,
)

JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)


def day(day_of_month):
    return date(2017, 1, day_of_month)


def to_rounded_multiset(rows):
    return bag(
        [[round(v, 9) if isinstance(v, float) else v for v in row] for row in rows]
    )


def run_report(spark, data_dir, name, **options):
    return to_rounded_multiset(
        row.values()
        for row in JOBS[name](spark, data_dir, **options).toArrow().to_pylist()
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        tweets=[
            *[tweet(1, "Climate", ["Ice"])] * 2,
            tweet(2, tags=["ice", "ice"], created_at=format_created_at(days=2)),
            tweet(3, "RT @Ann: x", ["ICE"], "bob", format_created_at(days=7)),
            tweet(
                4, "le climat", ["ice", "sun"], "cat", format_created_at(days=8), "fr"
            ),
            tweet(5, created_at=format_created_at(days=30)),
            tweet(6, "RT @dan: x", author="cat"),
            tweet(7, author=None, created_at=None),
        ],
        labeled=[
            make_label(1, 1, "ice ice melts"),
            make_label(2, -1, "ice"),
            make_label(3, 1, "RT same"),
            make_label(4, 2, "RT same"),
            make_label(5, 1, "sun"),
            make_label(6, 1, "RT same"),
            make_label(6, 0, "RT other"),
            make_label(8, -1, "RT unfetched"),
        ],
        label_changes=[
            make_label_change(1, 1, 0, hours=1),
            make_label_change(2, 1, 0, hours=2),
            make_label_change(3, 1, 2, hours=3),
            make_label_change(4, 1, None, hours=3),
            make_label_change(5, 6, None, hours=1),
            make_label_change(6, 9, 2, hours=2),
        ],
        stop_words=[],
    )


EXPECTED = {
    "trending_hashtags": [
        (day(2), 1, "ice", 1, 0, 1),
        (day(9), 1, "ice", 2, 1, 1),
        (day(9), 2, "sun", 1, 0, 1),
    ],
    "hashtag_profiles": [
        ("ice", "ice", 6, 3, day(2), day(10), 2, 3, 1 / 5),
        ("sun", "sun", 1, 1, day(10), day(10), 0, 0, None),
    ],
    "monthly_sentiment_shares": [
        (JANUARY, -1, 1, 1 / 5, None, 1 / 9),
        (JANUARY, 0, 0, 0.0, None, 0.0),
        (JANUARY, 1, 3, 3 / 5, None, 5 / 9),
        (JANUARY, 2, 1, 1 / 5, None, 1 / 3),
        (FEBRUARY, -1, 0, 0.0, 1 / 5, 0.0),
        (FEBRUARY, 0, 0, 0.0, 0.0, 0.0),
        (FEBRUARY, 1, 1, 1.0, 3 / 5, 1.0),
        (FEBRUARY, 2, 0, 0.0, 1 / 5, 0.0),
    ],
    "keyword_trend": [
        (JANUARY, -1, 1, 0, 0.0),
        (JANUARY, 1, 3, 2, 2 / 3),
        (JANUARY, 2, 1, 0, 0.0),
        (FEBRUARY, 1, 1, 0, 0.0),
    ],
    "author_profiles": [
        ("ann", 3, 0, 3, day(2), FEBRUARY, 1, 0, 2, 0, 1),
        ("bob", 1, 1, 1, day(9), day(9), 0, 0, 1, 0, 1),
        ("cat", 2, 1, 2, day(2), day(10), 0, 0, 0, 1, 2),
    ],
    "author_opinion_changes": [(1, -1, 1, 1, 1.0), (-1, 1, 1, 1, 1.0)],
    "author_concentration": [
        (-1, 1, 1, 1, 1, 0),
        (1, 3, 2, 2 / 3, 9 / 5, 1 / 6),
        (2, 1, 1, 1, 1, 0),
    ],
    "retweet_flows": [("unknown", "pro", 1, 1.0), ("news", "unknown", 1, 1.0)],
    "label_history": [
        (BASE_ID + 1, 1, 0, datetime_at(hours=1), datetime_at(hours=3)),
        (BASE_ID + 1, 2, None, datetime_at(hours=3), None),
        (BASE_ID + 6, 1, None, datetime_at(hours=1), None),
        (BASE_ID + 9, 1, 2, datetime_at(hours=2), None),
    ],
    "label_disagreements": [("RT same", 3, 2, 1, 2 / 3)],
    "label_reliability": [
        (-1, 0, None, None),
        (0, 0, None, None),
        (1, 2, 0.5, 0),
        (2, 1, 0, 0),
    ],
    "coverage_by_sentiment": [
        (-1, 2, 1, 1 / 2, 2 / 8, 1 / 7),
        (0, 1, 1, 1.0, 1 / 8, 1 / 7),
        (1, 4, 4, 1.0, 4 / 8, 4 / 7),
        (2, 1, 1, 1.0, 1 / 8, 1 / 7),
    ],
    "audit_label_join": [
        (BASE_ID + 6, 1, 2, 2, "conflicting"),
        (BASE_ID + 7, 1, 0, 0, "missing"),
    ],
    "distinctive_words": [
        (-1, 1, "ice", 1, 2, (2 / 4) / (3 / 7)),
        (1, 1, "melts", 1, 0, (2 / 7) / (1 / 4)),
        (1, 2, "sun", 1, 0, (2 / 7) / (1 / 4)),
        (1, 3, "ice", 2, 1, (3 / 7) / (2 / 4)),
    ],
    "monthly_top_words": [
        (JANUARY, -1, "ice", 1, 1),
        (JANUARY, 1, "ice", 2, 1),
        (JANUARY, 1, "melts", 1, 2),
        (FEBRUARY, 1, "sun", 1, 1),
    ],
    "language_sentiment_cube": [
        ("all", None, None, 8, 3, 5),
        ("lang", "en", None, 7, 3, 4),
        ("lang", "fr", None, 1, 1, 1),
        ("sentiment", None, -1, 1, 1, 1),
        ("sentiment", None, 1, 4, 2, 3),
        ("sentiment", None, 2, 1, 1, 1),
        ("sentiment", None, None, 2, 1, 0),
        ("both", "en", -1, 1, 1, 1),
        ("both", "en", 1, 4, 2, 3),
        ("both", "fr", 2, 1, 1, 1),
        ("both", "en", None, 2, 1, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert run_report(spark, data_dir, name) == to_rounded_multiset(EXPECTED[name])


def test_labels_as_of_ignores_later_changes(spark, data_dir):
    rows = run_report(
        spark, data_dir, "labels_as_of", instant=datetime_at(hours=2).isoformat()
    )
    assert {row[0] - BASE_ID for row in rows if row[-1] == "kept"} == {2, 3, 4, 5, 8}
    expected_changes = {
        (BASE_ID + 1, 0, "ice ice melts", "updated"),
        (BASE_ID + 9, 2, None, "inserted"),
    }
    assert {row for row in rows if row[-1] != "kept"} == expected_changes


def test_daily_net_sentiment_fills_gaps_and_uses_seven_day_rolling_window(
    spark, data_dir
):
    rows = run_report(spark, data_dir, "daily_net_sentiment")
    expected_subset = [
        (day(3), 0, 0, 2, 1),
        (day(4), 1, -1, 3, 1 / 3),
        (day(9), 1, 1, 2, 0),
        (day(17), 0, 0, 0, None),
    ]
    assert len(rows) == 31 and to_rounded_multiset(expected_subset) <= rows


def test_spike_requires_four_weeks_of_history_five_tweets_and_three_times_baseline(
    spark, tmp_path
):
    daily_volumes = {0: 56, 28: 6, 29: 4, 40: 46, 41: 5}
    day_offsets = [
        offset for offset, volume in daily_volumes.items() for _ in range(volume)
    ]
    tweets = [
        tweet(1, tags=["b", "a"], created_at=format_created_at(days=offset))
        for offset in day_offsets
    ]
    data_dir = write_tables(tmp_path, tweets=tweets, labeled=[make_label(1, 2)])
    expected = [(day(30), 2, 6, 2.0, "a"), (date(2017, 2, 11), 2, 46, 10 / 28, "a")]
    assert run_report(spark, data_dir, "volume_spikes") == to_rounded_multiset(expected)


def test_retweet_resolves_to_latest_prior_matching_tweet(spark, tmp_path):
    original_tweets = [
        (1, "ice melts fast", 0),
        (2, "ice melts slowly", 48),
        (3, "ice melts", 48),
        (4, "sun", 99),
    ]
    retweets = {
        10: ("RT @ANN: ice melts…", 47, 1),
        11: ("RT @ann: ice melts…", 48, 3),
        12: ("RT @ann:ice melts fast", 96, 1),
        13: ("RT @ann: ice", 96, None),
        14: ("RT @ann: sun", 96, None),
        15: ("RT @bob: sun", 100, None),
        16: ("RT @ann: …", 100, 4),
    }
    tweets = [
        tweet(n, text, created_at=format_created_at(hours=hours))
        for n, text, hours in original_tweets
    ]
    tweets += [
        tweet(n, text, created_at=format_created_at(hours=hours))
        for n, (text, hours, _) in retweets.items()
    ]
    data_dir = write_tables(
        tmp_path, tweets=tweets, labeled=[make_label(1, 1), make_label(10, -1)]
    )
    rows_by_id = {
        int(row[0]) - BASE_ID: row[1:]
        for row in run_report(spark, data_dir, "retweet_originals")
    }
    assert rows_by_id[10] == (
        "ann",
        -1,
        str(BASE_ID + 1),
        "ice melts fast",
        1,
        47 * 3600,
    )
    original_ids = {
        n: row[2] and int(row[2]) - BASE_ID for n, row in rows_by_id.items()
    }
    assert original_ids == {
        n: original_id for n, (_, _, original_id) in retweets.items()
    }

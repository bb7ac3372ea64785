import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from stancelens.plans import updates
from stancelens.schemas import TWEETS_SCHEMA
from stancelens.sources.outputs import Outputs
from tests.support import (
    BASE_ID,
    bag,
    make_label_change,
    make_df,
    make_label,
    make_tweet_line,
    tweet,
    write_tables,
)


def read_output(spark, out_dir, name):
    return Outputs(spark, out_dir).read(name)


def test_mark_listed_tweets_is_idempotent(spark, tmp_path, out_dir):
    records = [tweet(1, tags=["a"]), tweet(2), tweet(3), tweet(None)]
    listed_ids = [
        {"tweetid": n}
        for n in (BASE_ID + 1, BASE_ID + 1, BASE_ID + 3, BASE_ID + 9, None)
    ]
    labeled = [make_label(1, 0), make_label(2, 0)]
    data_dir = write_tables(
        tmp_path, tweets=records, labeled=labeled, id_list=listed_ids
    )
    for _ in range(2):
        marked_df = updates.mark_listed_tweets(spark, data_dir, out_dir).drop("id_str")
        assert bag(marked_df) == {(12, True): 2, (0, False): 1, (None, False): 1}
    tweets_df = read_output(spark, out_dir, "enriched").select(*TWEETS_SCHEMA.names)
    assert bag(tweets_df) == bag(make_df(spark, "tweets", records))


def test_tweet_upsert_ignores_replayed_and_stale_batches(spark, tmp_path, out_dir):
    unchanged = tweet(2, tags=["kept"])
    latest = tweet(1, "newest", ["ice"], lang=None)
    fresh_lines = [
        make_tweet_line(1, json.dumps(latest), hours=2),
        make_tweet_line(2, "{cut"),
        make_tweet_line(4, " "),
    ]
    fresh_lines.append(make_tweet_line(5, json.dumps(tweet(3))))
    stale_lines = [make_tweet_line(3, json.dumps(tweet(1, "stale")), hours=1)]
    for run_index, lines in enumerate([fresh_lines, fresh_lines, stale_lines]):
        tables = {
            "tweets": [tweet(1), tweet(1), unchanged, unchanged],
            "tweet_lines": lines,
        }
        data_dir = write_tables(tmp_path / str(run_index), **tables)
        actions_df = updates.upsert_fetched_tweets(spark, data_dir, out_dir).select(
            "action"
        )
        assert bag(actions_df) == {("updated",): 1, ("kept",): 2, ("inserted",): 1}
        merged_df = read_output(spark, out_dir, "tweets").select(*TWEETS_SCHEMA.names)
        assert bag(merged_df) == bag(
            make_df(spark, "tweets", [latest, unchanged, unchanged, tweet(3)])
        )
    assert bag(
        read_output(spark, out_dir, "refetches/quarantined_lines").select("line")
    ) == bag([("{cut",), (" ",)])


def test_label_merge_ignores_replayed_and_stale_changes(spark, tmp_path, out_dir):
    fresh_changes = [
        make_label_change(1, 1, 2, hours=5),
        make_label_change(2, 2, None, hours=5),
        make_label_change(3, 3, -1, hours=5),
    ]
    stale_changes = [
        make_label_change(4, 1, 0, hours=1),
        make_label_change(5, 2, 0, hours=1),
    ]
    for run_index, changes in enumerate([fresh_changes, fresh_changes, stale_changes]):
        tables = {
            "labeled": [make_label(1, 1), make_label(1, 1), make_label(2, 1)],
            "label_changes": changes,
        }
        data_dir = write_tables(tmp_path / str(run_index), **tables)
        assert bag(updates.merge_label_changes(spark, data_dir, out_dir)) == {
            (BASE_ID + 1, 2, "text", "updated"): 2,
            (BASE_ID + 3, -1, None, "inserted"): 1,
        }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (updates.mark_listed_tweets, "enriched"),
        (updates.upsert_fetched_tweets, "tweets"),
        (updates.merge_label_changes, "labeled"),
    ],
)
def test_single_id_update_writes_one_row(spark, tmp_path, out_dir, job, table):
    data_dir = write_tables(
        tmp_path,
        tweets=[tweet(n) for n in range(50)],
        labeled=[make_label(n, 1) for n in range(50)],
        id_list=[{"tweetid": BASE_ID + 7}],
        tweet_lines=[make_tweet_line(1, json.dumps(tweet(7)))],
        label_changes=[make_label_change(1, 7, 0)],
    )
    assert job(spark, data_dir, out_dir).count() == 50
    folders = Outputs(spark, out_dir).table(table).folders()
    assert [spark.read.parquet(folder).count() for folder in folders] == [50, 1]


def test_daily_counts_apply_label_changes_without_source_tweets(
    spark, tmp_path, out_dir
):
    day = date(2017, 1, 2)
    changes = [make_label_change(1, 1, 2)]
    tables = {
        "tweets": [tweet(1), tweet(1), tweet(2)],
        "labeled": [make_label(1, 1), make_label(2, 0)],
    }
    runs = [
        ({**tables, "label_changes": changes}, [(day, 2, 2), (day, 0, 1)]),
        ({"label_changes": changes}, [(day, 2, 2), (day, 0, 1)]),
        (
            {"label_changes": [make_label_change(2, 2, None)]},
            [(day, 2, 2), (day, None, 1)],
        ),
    ]
    for run_index, (input_tables, expected) in enumerate(runs):
        updates.refresh_daily_counts(
            spark, write_tables(tmp_path / str(run_index), **input_tables), out_dir
        )
        assert bag(read_output(spark, out_dir, "daily_counts")) == bag(expected)


def test_failed_update_preserves_existing_table(spark, tmp_path, out_dir):
    tables = {"tweets": [tweet(1)], "labeled": [make_label(1, 0)], "id_list": []}
    data_dir = write_tables(tmp_path / "data", **tables)
    rows_before = bag(updates.mark_listed_tweets(spark, data_dir, out_dir))
    # Simulate a read failure by corrupting the ID list's Parquet file.
    (tmp_path / "data" / "id_list.parquet").write_text("not a table")
    with pytest.raises(Py4JJavaError, match="id_list"):
        updates.mark_listed_tweets(spark, data_dir, out_dir)
    assert (
        bag(
            read_output(spark, out_dir, "enriched").select(
                "id_str", "sentiment", "listed"
            )
        )
        == rows_before
    )

"""Test streams over three input batches, with one crash between a batch's write and its commit."""

import json
from collections import Counter
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stancelens import streaming
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import StoredTable
from stancelens.sources.tables import stream_table
from tests.support import (
    BASE_ID,
    make_arrow_table,
    datetime_at,
    bag,
    make_label_change,
    make_df,
    make_label,
    make_tweet_line,
    format_created_at,
    tweet,
)

DAY = date(2017, 1, 2)


@pytest.fixture
def feed(spark, tmp_path, out_dir, monkeypatch):
    """Provide a helper that runs a new job instance per input batch and returns the last job."""
    original_write = StoredTable._write

    def write_then_crash(*args):
        original_write(*args)
        raise OSError("made-up crash")

    def run_job(make_job):
        job = make_job(spark, out_dir)
        streams = (stream_table(spark, str(tmp_path), name) for name in job.inputs)
        job.start(*streams).awaitTermination()
        return job

    def run_batches(make_job, **tables):
        for batch_id in range(3):
            for name, batches in tables.items():
                input_dir = tmp_path / f"{name}.parquet"
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, batches[batch_id]),
                    input_dir / f"{batch_id}.parquet",
                )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(StoredTable, "_write", write_then_crash)
                    run_job(make_job)
            job = run_job(make_job)
        return job

    return run_batches


def test_import_keeps_latest_fetch_regardless_of_arrival_order(feed):
    def make_line(line_id, id_offset, text, hours):
        return make_tweet_line(line_id, json.dumps(tweet(id_offset, text)), hours=hours)

    batches = [
        [make_line(1, 1, "first", 1), make_line(9, 2, "later line", 1)],
        [
            make_line(3, 1, "newest", 5),
            make_tweet_line(4, "{cut"),
            make_tweet_line(5, " "),
        ],
        [make_line(6, 1, "stale", 2), make_line(7, 2, "earlier line", 1)],
    ]
    job = feed(streaming.TweetImportStream, tweet_lines=batches)
    latest_df = job.result().select("line_id", "full_text", "n_lines")
    assert bag(latest_df) == bag([(3, "newest", 3), (9, "later line", 2)])
    assert bag(job.quarantine.read().select("line")) == bag([("{cut",), (" ",)])


def test_watermark_advances_within_and_across_batches(feed):
    days = [0, 14, 0, 15, 0, 1, 0, 16, 1]
    lines = [
        make_tweet_line(n, json.dumps(tweet(1, created_at=format_created_at(days=d))))
        for n, d in enumerate(days)
    ]
    lines += [
        make_tweet_line(20, json.dumps(tweet(None, created_at=format_created_at()))),
        make_tweet_line(21, "{cut"),
    ]
    job = feed(
        streaming.LateTweetStream, tweet_lines=[lines[:2], lines[2:6], lines[6:]]
    )
    counts = {(row.date - DAY).days: row[1:] for row in job.result().collect()}
    assert counts == {0: (2, 2), 1: (1, 1), 14: (1, 0), 15: (1, 0), 16: (1, 0)}
    late_df = job.late_lines.read().select("line_id", "line")
    assert bag(late_df) == bag([(n, lines[n]["line"]) for n in (4, 6, 8)])


def test_daily_counts_include_duplicate_and_late_tweets(spark, feed):
    labeled = make_df(
        spark, "labeled", [make_label(1, 1), make_label(2, 0), make_label(2, 0)]
    )
    batches = [
        [tweet(1, created_at=format_created_at(days=365))],
        [tweet(1), tweet(2)],
        [tweet(1)],
    ]
    batches[2].append(tweet(1, created_at=None))
    job = feed(partial(streaming.DailySentimentStream, labeled=labeled), tweets=batches)
    assert bag(job.result()) == bag(
        [(date(2018, 1, 2), 1, 1), (DAY, 1, 2), (DAY, None, 1)]
    )
    assert job.enriched.read().count() == 5


def test_hashtag_enters_leaderboard_with_cumulative_count(spark, feed):
    labeled = make_df(spark, "labeled", [make_label(1, 1)])
    batches = [[tweet(1, tags=tags)] for tags in (["a", "a", "b"], ["b"], ["b"])]
    job = feed(
        partial(streaming.TopHashtagStream, labeled=labeled, k=1), tweets=batches
    )
    leaders = [job.board.read(version).first()[1:3] for version in (1, 2, 3)]
    assert leaders == [("a", 2), ("a", 2), ("b", 3)]


def test_hashtag_windows_deduplicate_and_include_late_tweets(feed):
    def make_tagged_tweet(id_offset, tag, hours):
        return tweet(id_offset, tags=[tag], created_at=format_created_at(hours=hours))

    batches = [
        [make_tagged_tweet(1, "Ice", 0), make_tagged_tweet(9, "ice", 9000)],
        [
            make_tagged_tweet(2, "ice", 1),
            make_tagged_tweet(1, "ICE", 0),
            make_tagged_tweet(3, "ice", 6),
            make_tagged_tweet(None, "ice", 0),
        ],
        [make_tagged_tweet(4, "ice", 5), make_tagged_tweet(2, "ice", 1)],
    ]
    windows = feed(streaming.HashtagWindowStream, tweets=batches).result()
    hour_offset = (F.unix_seconds("window_start") - datetime_at().timestamp()) / 3600
    assert dict(windows.select(hour_offset, "n_uses").collect()) == {
        -18: 3,
        -12: 4,
        -6: 4,
        0: 4,
    }


def test_word_count_stream_stores_and_counts_each_message_once(feed, stop_words):
    first = make_label(1, 1, "ice the ice")
    second = make_label(2, 1, "Ice")
    uncounted = [make_label(3, 9, "ice"), make_label(4, 1, "RT ice")]
    batches = [[first, first], [second, *uncounted], [first, second]]
    job = feed(
        partial(streaming.WordCountStream, stop_words=stop_words), labeled=batches
    )
    assert bag(job.result()) == bag([(1, "ice", 3, 2)])
    id_counts = Counter(row.tweetid - BASE_ID for row in job.corpus.read().collect())
    assert id_counts == {1: 1, 2: 1, 3: 1}


def test_tweets_and_labels_join_regardless_of_arrival_order(feed):
    job = feed(
        streaming.LabelMatchStream,
        tweets=[
            [tweet(1), tweet(None)],
            [tweet(2, created_at=None), tweet(3)],
            [tweet(1)],
        ],
        labeled=[
            [make_label(2, 0), make_label(None, 0)],
            [make_label(1, 1), make_label(3, None)],
            [make_label(1, 1), make_label(1, 2)],
        ],
    )
    expected = [(BASE_ID + 1, 1, DAY), (BASE_ID + 1, 2, DAY), (BASE_ID + 2, 0, None)]
    assert bag(job.result()) == bag(expected)


def test_late_correction_is_counted_but_does_not_overwrite_latest_label(feed):
    batches = [
        [make_label_change(1, 1, 0, hours=1), make_label_change(8, 2, 1, hours=1)],
        [make_label_change(3, 1, None, hours=5), make_label_change(1, 1, 0, hours=1)],
        [
            make_label_change(4, 1, 2, hours=2),
            make_label_change(5, 2, 2, hours=1),
            make_label_change(3, 1, None, hours=5),
        ],
    ]
    job = feed(streaming.CurrentLabelStream, label_changes=batches)
    labels = job.result().drop("changed_at")
    assert bag(labels) == bag([(BASE_ID + 1, None, 3, 3), (BASE_ID + 2, 1, 8, 2)])


def test_rejects_output_directory_written_by_another_job(spark, feed, out_dir):
    Outputs(spark, out_dir).save("labels", spark.range(1))
    with pytest.raises(FileExistsError, match="folder of its own"):
        feed(streaming.CurrentLabelStream, label_changes=[[make_label_change(1, 1, 0)]])


def test_running_job_picks_up_new_files(spark, tmp_path, out_dir):
    input_dir = tmp_path / "label_changes.parquet"
    input_dir.mkdir()
    job = streaming.CurrentLabelStream(spark, out_dir)
    changes = stream_table(spark, str(tmp_path), "label_changes")
    query = job.start(changes, every="100 milliseconds", state_partitions=2)
    try:
        for n in (1, 2):
            batch_df = make_df(spark, "label_changes", [make_label_change(n, 1, n)])
            batch_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert bag(job.result().select("sentiment", "n_changes")) == bag([(n, n)])
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()

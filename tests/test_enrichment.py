from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stancelens.operators.enrichment import enrich
from stancelens.plans.enrichment import (
    EnrichmentError,
    enrich_tweets,
    resume_enrichment,
    store_enriched,
)
from stancelens.plans.hashtags import top_hashtags
from stancelens.schemas import TWEETS_SCHEMA
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import StoredTable
from tests.support import (
    BASE_ID,
    bag,
    get_executed_plan,
    make_df,
    make_label,
    tweet,
    write_tables,
)

DAY = date(2017, 1, 2)


@pytest.fixture
def labeled(spark):
    rows = [
        make_label(1, 1),
        make_label(2, -1),
        make_label(3, 2),
        make_label(3, 2),
        make_label(5, None),
        make_label(None, 0),
    ]
    return make_df(spark, "labeled", rows)


def test_preserves_tweet_fields_and_reports_invalid_tweets(spark, labeled, out_dir):
    records = [
        tweet(1, tags=["a", None]),
        tweet(2, created_at="?"),
        *map(tweet, (3, 4, 5, None)),
    ]
    tweets_df = make_df(spark, "tweets", records)
    enriched_df = store_enriched(tweets_df, labeled, Outputs(spark, out_dir))
    assert bag(enriched_df.select(*TWEETS_SCHEMA.names)) == bag(tweets_df)
    assert bag(enriched_df.select("sentiment", "date")) == {
        (1, DAY): 1,
        (-1, None): 1,
        (None, DAY): 4,
    }
    problems_df = Outputs(spark, out_dir).read("problems").select("id_str", "problems")
    assert dict(problems_df.collect()) == {
        str(BASE_ID + 2): ["unreadable_date"],
        str(BASE_ID + 3): ["several_labels"],
        str(BASE_ID + 4): ["no_label"],
        None: ["no_label"],
    }


@pytest.mark.parametrize("doubtful", [tweet(3), tweet(4), tweet(2, created_at=None)])
def test_strict_mode_raises_on_invalid_tweet_without_writing(
    spark, labeled, out_dir, doubtful
):
    tweets_df = make_df(spark, "tweets", [tweet(1), doubtful])
    with pytest.raises(EnrichmentError, match=doubtful["id_str"]):
        store_enriched(tweets_df, labeled, Outputs(spark, out_dir), strict=True)
    assert not Path(out_dir).exists()


def test_existing_columns_are_not_overwritten(spark, labeled, out_dir):
    existing_columns = {"sentiment": F.lit(7), "date": F.lit(date(2000, 1, 1))}
    tweets_df = make_df(spark, "tweets", [tweet(1), tweet(4)]).withColumns(
        existing_columns
    )
    assert bag(
        store_enriched(tweets_df, labeled, Outputs(spark, out_dir), strict=True)
    ) == bag(tweets_df)
    assert bag(enrich(tweets_df.drop("date"), labeled).select("sentiment", "date")) == {
        (7, DAY): 2
    }


def test_enrich_tweets_preserves_extra_input_columns(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, labeled=[make_label(1, 1)])
    extra_columns = {"sentiment": F.lit(7), "likes": F.lit(3)}
    make_df(spark, "tweets", [tweet(1)]).withColumns(extra_columns).write.parquet(
        f"{data_dir}/tweets.parquet"
    )
    enrich_tweets(spark, data_dir, out_dir)
    enriched_df = Outputs(spark, out_dir).read("enriched")
    assert bag(enriched_df.select("sentiment", "likes", "date")) == bag([(7, 3, DAY)])


def test_resume_appends_only_missing_rows_including_duplicates(spark, labeled, out_dir):
    records = [
        tweet(1),
        tweet(None),
        tweet(4),
        tweet(1),
        tweet(None),
        tweet(1, "edited"),
    ]
    tweets_df = make_df(spark, "tweets", records)
    store = StoredTable(spark, out_dir)
    resume_enrichment(make_df(spark, "tweets", records[:3]), labeled, store)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("*.parquet")
    }

    resume_enrichment(tweets_df, labeled, store)
    Path(store.folders()[-1], "_SUCCESS").unlink()
    for _ in range(2):
        resume_enrichment(tweets_df, labeled, store)

    assert bag(store.read().drop("run")) == bag(enrich(tweets_df, labeled))
    assert bag(store.read().select("run")) == {(1,): 3, (2,): 3}
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


def test_reports_read_enriched_table_without_joining(spark, small_dir, out_dir):
    enrich_tweets(spark, small_dir, out_dir)
    report_df = top_hashtags(spark, out_dir)
    assert "Join" not in get_executed_plan(report_df)
    assert bag(report_df) == bag(top_hashtags(spark, small_dir))

"""Test that updating a few keys avoids shuffling the full table."""

import pytest
from pyspark.sql import functions as F

from stancelens.operators.enrichment import enrich
from stancelens.operators.screening import split_by_bloom_filter
from stancelens.operators.updates import build_corrected_labels, resolve_tweet_upserts
from stancelens.plans.inputs import get_enrichment_fingerprint, read_enriched
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import DELETED_COLUMN
from stancelens.sources.tables import read_table
from stancelens.workspace import settings
from tests.support import (
    BASE_ID,
    datetime_at,
    bag,
    make_label_change,
    make_df,
    make_label,
    traffic,
    tweet,
)

N_ROWS, TEXT_BYTES = 5_000, 128


def recompute_enriched(out):
    return enrich(
        *(read_table(out.spark, out.folder, name) for name in ("tweets", "labeled"))
    )


@pytest.fixture
def out(spark, out_dir):
    """Yield an enriched dataset with incompressible text, with auto-broadcast joins disabled."""
    out = Outputs(spark, out_dir)
    tweets = make_df(
        spark, "tweets", [tweet(n) for n in [*range(N_ROWS), None, f"+{BASE_ID + 1}"]]
    )
    labeled = make_df(spark, "labeled", [make_label(n, 1) for n in range(N_ROWS)])
    out.save("tweets", tweets.withColumn("full_text", F.sha2("id_str", 512)))
    out.save(
        "labeled", labeled.withColumn("message", F.expr("sha2(string(tweetid), 512)"))
    )
    out.save(
        "enriched", recompute_enriched(out), get_enrichment_fingerprint(spark, out_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield out


def collect_asserting_no_full_shuffle(df):
    with traffic(df.sparkSession) as metrics:
        rows = df.collect()
    assert metrics["shuffled"] < N_ROWS * TEXT_BYTES / 10
    return rows


@pytest.mark.parametrize("n_words", [1, 1024])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, n_words):
    df = spark.range(2_000).selectExpr("int(nullif(id DIV 2, 1)) AS id")
    candidates, non_matches = map(
        bag, split_by_bloom_filter(df, spark.range(0, 1_000, 10), "id", n_words)
    )
    assert candidates + non_matches == bag(df) and not candidates & non_matches
    assert all(candidates[(key,)] == 2 for key in range(0, 1_000, 10))


def test_upserts_shuffle_only_affected_rows(spark, out):
    changes = make_df(
        spark,
        "label_changes",
        [make_label_change(1, 1, -1), make_label_change(2, N_ROWS, 0)],
    )
    corrected = collect_asserting_no_full_shuffle(
        build_corrected_labels(out.read("labeled"), changes)
    )
    assert {row.sentiment: row.action for row in corrected} == {
        -1: "updated",
        0: "inserted",
    }
    fetch_metadata = {"fetched_at": F.lit(datetime_at()), "line_id": F.lit(1)}
    fetched = make_df(spark, "tweets", [tweet(1, "new")]).withColumns(fetch_metadata)
    [row] = collect_asserting_no_full_shuffle(
        resolve_tweet_upserts(out.read("tweets"), fetched)
    )
    assert (row.full_text, row.action) == ("new", "updated")


def test_incremental_enrichment_recomputes_only_changed_ids(spark, out):
    tweets = out.table("tweets")
    labeled = out.table("labeled")
    tweets.append(
        make_df(spark, "tweets", [tweet(None), tweet("no id"), tweet(2), tweet(N_ROWS)])
    )
    tweets.update(
        make_df(spark, "tweets", [tweet(3, "new"), tweet("no id", "new")]), "id_str"
    )
    labeled.append(
        make_df(
            spark,
            "labeled",
            [make_label(4, 1), make_label(N_ROWS, 2), make_label(None, 0)],
        )
    )
    corrections = make_df(spark, "labeled", [make_label(1, -1), make_label(5, None)])
    labeled.update(
        corrections.withColumn(DELETED_COLUMN, F.col("sentiment").isNull()), "tweetid"
    )
    refreshed = collect_asserting_no_full_shuffle(read_enriched(spark, out.folder))
    assert bag(refreshed) == bag(recompute_enriched(out))
    assert len(refreshed) == N_ROWS + 6


def test_update_by_different_key_triggers_full_refresh(spark, out):
    labeled = out.table("labeled")
    labeled.update(make_df(spark, "labeled", [make_label(1, -1)]), "tweetid")
    labeled.update(make_df(spark, "labeled", [make_label(2, 1)]), "sentiment")
    sentiments = bag(read_enriched(spark, out.folder).select("sentiment"))
    assert sentiments == {(-1,): 2, (1,): 1, (None,): N_ROWS - 1}

"""Build the enriched tweets table, as a full load or incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.tweets import author_id
from stancelens.operators.enrichment import (
    enrich,
    find_enrichment_problems,
    join_by_id,
    build_label_lookup,
    find_unprocessed_rows,
    with_date,
)
from stancelens.plans.inputs import ENRICHED_SQL, get_enrichment_fingerprint
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import StoredTable
from stancelens.sources.tables import read_checked_table, read_table


class EnrichmentError(ValueError):
    """Raised in strict mode for tweets without exactly one label or without a parseable date."""


def store_enriched(
    tweets: DataFrame,
    labeled: DataFrame,
    outputs: Outputs,
    strict: bool = False,
    fingerprint: str | None = None,
) -> DataFrame:
    """Write the enriched tweets to ``enriched`` and validation failures to ``problems``.

    If ``strict``, any invalid tweet fails the job before anything is written.
    """
    enriched = with_date(tweets)
    if "sentiment" not in tweets.columns:
        enriched = join_by_id(enriched.drop("n_labels"), build_label_lookup(labeled))
    if strict and (examples := find_enrichment_problems(enriched).take(3)):
        details = "; ".join(
            f"{row.id_str}: {', '.join(row.problems)}" for row in examples
        )
        raise EnrichmentError(f"some tweets can't be enriched, such as {details}")
    stored = outputs.save("enriched", enriched, fingerprint)
    outputs.save("problems", find_enrichment_problems(stored))
    return stored


def resume_enrichment(
    tweets: DataFrame, labeled: DataFrame, target: StoredTable
) -> None:
    """Enrich the tweet rows not yet in ``target`` and append them with the current ``run`` number.

    Progress is derived from the target table, so a restart needs no separate checkpoint.
    Processed rows are never rewritten.
    """
    run_id = target.version() + 1
    pending = (
        find_unprocessed_rows(tweets, target.read()) if target.exists() else tweets
    )
    target.append(enrich(pending, labeled).withColumn("run", F.lit(run_id)), run_id)


def enrich_tweets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the tweets with their sentiment and date to ``enriched``, so reports skip the join.

    Returns the id, language, author, sentiment and date of every stored row. Tweets without exactly
    one label or without a date are listed in ``problems``, or fail the job if ``strict`` is set.
    Extra input columns are preserved, including an existing ``sentiment`` or ``date``.
    """
    fingerprint = get_enrichment_fingerprint(spark, data_dir)
    tweets = read_checked_table(spark, data_dir, "tweets")
    labeled = read_table(spark, data_dir, "labeled")
    stored = store_enriched(
        tweets, labeled, Outputs(spark, out_dir), strict, fingerprint
    )
    return stored.select(
        "id_str", "lang", author_id().alias("user_id"), "sentiment", "date"
    )


ENRICH_TWEETS_SQL = f"""
WITH {ENRICHED_SQL} SELECT id_str, lang, user_id, sentiment, date FROM enriched
"""


def continue_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich unprocessed tweets, append them to ``enriched_in_runs`` and return the full table."""
    target = Outputs(spark, out_dir).table("enriched_in_runs")
    tweets = read_table(spark, data_dir, "tweets")
    labeled = read_table(spark, data_dir, "labeled")
    resume_enrichment(tweets, labeled, target)
    return target.read()

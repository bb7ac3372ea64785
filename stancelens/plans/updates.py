"""Incremental updates to stored tables.

Each job initializes its table from the input on the first run and updates it on later runs. An
update writes only changed rows and commits atomically, so a failed update leaves the previous
version readable.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.tweets import author_id
from stancelens.operators import updates
from stancelens.operators.spreading import join_lookup
from stancelens.plans import inputs
from stancelens.plans.inputs import ENRICHED_SQL, read_enriched
from stancelens.plans.intake import LOADED_LINES_SQL
from stancelens.schemas import LABELED_SCHEMA
from stancelens.sources.deliveries import find_delivered, read_lines
from stancelens.sources.ledger import ORIGIN, Ledger
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import DELETED_COLUMN
from stancelens.sources.tables import read_table
from stancelens.sources.tweet_lines import loaded_tweets, unloaded_lines
from stancelens.workspace import materialize

REVIEW_CODE = 12


def mark_listed_tweets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sentiment: int = REVIEW_CODE,
) -> DataFrame:
    """Assign ``sentiment``, such as a review code, to the tweets in ``id_list``.

    Updates the stored table ``enriched``, leaving all other fields and tweets unchanged.
    """
    table = Outputs(spark, out_dir).table("enriched")
    fingerprint = inputs.get_enrichment_fingerprint(spark, data_dir)
    if not table.exists():
        unmarked = read_enriched(spark, data_dir).withColumn("listed", F.lit(False))
        table.replace(unmarked, basis=fingerprint)
    elif inputs.is_outdated(table, data_dir):
        table.replace(inputs.refresh_enriched(table, data_dir), basis=fingerprint)
    id_list = read_table(spark, data_dir, "id_list")
    table.update(updates.mark_listed(table.read(), id_list, sentiment), "id_str")
    return (
        table.read().select("id_str", "sentiment", "listed").fillna({"listed": False})
    )


MARK_LISTED_TWEETS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT id_str, CASE WHEN listed THEN 12 ELSE sentiment END AS sentiment, listed
FROM (SELECT *, coalesce(tweetid IN (SELECT tweetid FROM id_list), false) AS listed FROM enriched)
"""


def upsert_fetched_tweets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch into the stored table ``tweets``, keeping the latest fetch of each tweet.

    ``action`` records whether a row was kept, updated or inserted, by this merge or an earlier one.
    Rows store their fetch timestamp, so a late-arriving older fetch never overwrites a newer one.
    Lines that fail to load are written to ``refetches/quarantined_lines``.
    """
    outputs = Outputs(spark, out_dir)
    files, lines = read_lines(find_delivered(spark, data_dir, "tweet_lines"))
    ledger = Ledger(Outputs(spark, outputs.path("refetches")))
    lineage = ledger.take_in(files, {"quarantined_lines": unloaded_lines(lines)})
    fetched = join_lookup(
        loaded_tweets(lines), lineage.select("source", *ORIGIN), "source"
    )
    table = outputs.table("tweets")
    stored = table.ensure(lambda: read_table(spark, data_dir, "tweets"))
    table.update(
        updates.resolve_tweet_upserts(stored, fetched.drop("source")), "id_str"
    )
    return updates.with_action(table.read()).select(
        "id_str",
        "created_at",
        "lang",
        "full_text",
        author_id().alias("user_id"),
        "action",
    )


UPSERT_FETCHED_TWEETS_SQL = f"""
WITH {ENRICHED_SQL}, {LOADED_LINES_SQL}
SELECT id_str, created_at, lang, full_text, user_id, 'kept' AS action
FROM parsed ANTI JOIN loaded USING (id_str)
UNION ALL
SELECT id_str, created_at, lang, full_text, user_id,
       CASE WHEN id_str IN (SELECT id_str FROM tweets) THEN 'updated' ELSE 'inserted' END
FROM loaded
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY fetched_at DESC, line_id DESC) = 1
"""


def merge_label_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each tweet's latest correction to the stored table ``labeled``.

    A null sentiment deletes the tweet's labels, and a correction to an unknown id inserts a label
    without a message. ``action`` records whether a row was kept, updated or inserted, by this merge
    or an earlier one.
    """
    outputs = Outputs(spark, out_dir)
    table = outputs.table("labeled")
    stored = table.ensure(lambda: read_table(spark, data_dir, "labeled"))
    corrected = materialize(
        updates.build_corrected_labels(stored, _record_corrections(data_dir, outputs))
    )
    changed_ids = corrected.filter("is_news").select("tweetid").distinct()
    changed = join_lookup(
        corrected.drop("is_news"), changed_ids, "tweetid", "left_semi"
    )
    table.update(
        changed.withColumn(DELETED_COLUMN, F.col("sentiment").isNull()), "tweetid"
    )
    return updates.with_action(table.read()).select(*LABELED_SCHEMA.names, "action")


def _record_corrections(data_dir: str, outputs: Outputs) -> DataFrame:
    """Upsert the corrections and return the latest one per tweet across all runs.

    This prevents a late-arriving older correction from overwriting a newer one.
    """
    corrections = outputs.keyed_table("corrections", updates.latest_changes)
    corrections.upsert(read_table(outputs.spark, data_dir, "label_changes"))
    return corrections.read()


LATEST_CHANGES_SQL = """
latest AS (
    SELECT * FROM label_changes
    QUALIFY row_number() OVER (PARTITION BY tweetid ORDER BY changed_at DESC, change_id DESC) = 1
)
"""

MERGE_LABEL_CHANGES_SQL = f"""
WITH {LATEST_CHANGES_SQL}
SELECT tweetid, sentiment, message, 'kept' AS action FROM labeled ANTI JOIN latest USING (tweetid)
UNION ALL
SELECT latest.tweetid, latest.sentiment, message,
       CASE WHEN labeled.tweetid IS NULL THEN 'inserted' ELSE 'updated' END
FROM latest LEFT JOIN labeled ON labeled.tweetid = latest.tweetid WHERE latest.sentiment IS NOT NULL
"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each tweet's sentiment from the corrections, for auditing.

    A tweet's versions have contiguous validity periods, and the latest has a null ``valid_to``.
    """
    return updates.build_validity_periods(read_table(spark, data_dir, "label_changes"))


LABEL_HISTORY_SQL = """
WITH effective AS (
    SELECT * FROM label_changes
    QUALIFY row_number() OVER (PARTITION BY tweetid, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM effective WINDOW tweet AS (PARTITION BY tweetid ORDER BY changed_at)
    QUALIFY row_number() OVER tweet = 1 OR sentiment IS DISTINCT FROM lag(sentiment) OVER tweet
)
SELECT tweetid, (row_number() OVER tweet)::INT AS version, sentiment,
       timezone('UTC', changed_at) AS valid_from,
       timezone('UTC', lead(changed_at) OVER tweet) AS valid_to
FROM starts WINDOW tweet AS (PARTITION BY tweetid ORDER BY changed_at)
"""


def labels_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2017-07-01"
) -> DataFrame:
    """Return the labels with corrections applied up to an ISO timestamp (UTC by default)."""
    cutoff = datetime.fromisoformat(instant)
    within_cutoff = F.col("changed_at") <= cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    changes = read_table(spark, data_dir, "label_changes").filter(within_cutoff)
    return updates.merge_labels(read_table(spark, data_dir, "labeled"), changes)


LABELS_AS_OF_SQL = f"""
WITH label_changes AS (
    SELECT * FROM main.label_changes WHERE changed_at <= TIMESTAMPTZ '2017-07-01 00:00:00+00'
)
SELECT * FROM ({MERGE_LABEL_CHANGES_SQL})
"""


def refresh_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply label corrections to the stored ``daily_counts`` and return before and after counts.

    The first run stores a baseline in ``uncorrected_counts`` and each tweet's contribution to it in
    ``tweet_days``. Later runs adjust the counts only for corrected tweets. Adjustments are always
    relative to the baseline, so applying a correction is idempotent.
    """
    outputs = Outputs(spark, out_dir)
    tweet_days = outputs.table("tweet_days").ensure(
        lambda: updates.count_rows_by_tweet_and_day(read_enriched(spark, data_dir))
    )
    baseline = outputs.table("uncorrected_counts").ensure(
        lambda: updates.sum_daily_counts(tweet_days)
    )
    corrected = updates.correct_daily_counts(
        baseline, tweet_days, _record_corrections(data_dir, outputs)
    )
    return updates.compare_daily_counts(
        baseline, outputs.save("daily_counts", corrected)
    )


REFRESH_DAILY_COUNTS_SQL = f"""
WITH {ENRICHED_SQL}, {LATEST_CHANGES_SQL},
states AS (
    SELECT date, sentiment, false AS corrected FROM enriched
    UNION ALL
    SELECT date, CASE WHEN change_id IS NULL THEN enriched.sentiment ELSE latest.sentiment END, true
    FROM enriched LEFT JOIN latest USING (tweetid)
)
SELECT date, sentiment, count(*) FILTER (NOT corrected) AS n_before,
       count(*) FILTER (corrected) AS n_after
FROM states WHERE date IS NOT NULL GROUP BY ALL
"""

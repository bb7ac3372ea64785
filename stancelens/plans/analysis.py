"""Restartable end-to-end analysis pipeline, from raw input files to persisted reports.

Each persisted stage records a fingerprint of its input tables, so it is skipped after a restart
and rebuilt when labels or tweets change.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.classes import CLASS_CODES, CLASS_NAMES
from stancelens.operators import exploration, hashtags, terms, timeline, words
from stancelens.operators.cleaning import clean_messages, words_of
from stancelens.operators.counting import count_by, sum_by
from stancelens.operators.enrichment import enrich
from stancelens.operators.spreading import join_lookup
from stancelens.plans.inputs import get_enrichment_fingerprint, refresh_enriched
from stancelens.plans.intake import take_in
from stancelens.plans.updates import merge_label_changes, upsert_fetched_tweets
from stancelens.plans.words import keyword_report
from stancelens.schemas import CORPUS_SCHEMA
from stancelens.sources import deliveries, exports
from stancelens.sources.deliveries import find_delivered, read_stop_words
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_table, get_table_fingerprint
from stancelens.workspace import run_concurrently


def full_analysis_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on input archives and JSON Lines files, and return all report metrics.

    Each stage writes a table or a directory of files to ``out_dir``. Restarting on the same
    directory skips completed stages and reruns the rest, matching an uninterrupted run.
    """
    out = Outputs(spark, out_dir)

    def ingest_files() -> DataFrame:
        find_files = partial(find_delivered, spark, data_dir)
        sheets, lines = run_concurrently(
            spark,
            partial(deliveries.read_archived_sheets, find_files("label_archives")),
            partial(deliveries.read_lines, find_files("tweet_lines")),
        )
        return take_in(out, [sheets], lines)

    out.table("analysed_files").ensure(ingest_files)
    return publish_analysis(out, data_dir)


def refresh_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new labels, tweets and corrections, and return each metric before and after.

    The dataset in ``out_dir`` is initialized from the labels and tweets in ``data_dir``. Zipped
    labels are inserted for unlabeled ids, refetched tweets are upserted, and then corrections are
    applied. All reports and exports are published before and after, at the same paths. A count is
    null if the metric is missing from that version. The job is idempotent.
    """
    out = Outputs(spark, out_dir)

    def initialize_table(name: str) -> None:
        out.table(name).ensure(lambda: read_table(spark, data_dir, name))

    def export_id_list() -> None:
        write = partial(
            exports.append_id_list, read_table(spark, out.folder, "labeled")
        )
        out.publish(
            "id_list", write, get_table_fingerprint(spark, out.folder, "labeled")
        )

    def publish(count_col: str) -> DataFrame:
        metrics, _ = run_concurrently(
            spark, partial(publish_analysis, out, data_dir), export_id_list
        )
        return metrics.withColumnRenamed("n", count_col)

    def update_labels() -> None:
        _ingest_new_labels(data_dir, out)
        merge_label_changes(spark, data_dir, out.folder)

    run_concurrently(
        spark, partial(initialize_table, "labeled"), partial(initialize_table, "tweets")
    )
    before = publish("n_before")
    run_concurrently(
        spark,
        update_labels,
        partial(upsert_fetched_tweets, spark, data_dir, out.folder),
    )
    combined = before.unionByName(publish("n_after"), allowMissingColumns=True)
    return sum_by(combined, "report", "sentiment", "item")


def _ingest_new_labels(data_dir: str, out: Outputs) -> None:
    sheets = deliveries.read_archived_sheets(
        find_delivered(out.spark, data_dir, "label_archives")
    )
    is_rejected = F.col("reason").isNotNull()
    labels = sheets.records.filter(~is_rejected & F.col("tweetid").isNotNull())
    incoming_ids = labels.select("tweetid").distinct()
    stored_ids = read_table(out.spark, out.folder, "labeled").select("tweetid")
    matched_ids = join_lookup(
        stored_ids, incoming_ids, "tweetid", "left_semi"
    ).distinct()
    new_labels = join_lookup(labels, matched_ids, "tweetid", "left_anti")
    take_in(
        out,
        [
            sheets._replace(
                records=new_labels.unionByName(sheets.records.filter(is_rejected))
            )
        ],
    )


def publish_analysis(out: Outputs, stop_words_dir: str) -> DataFrame:
    """Refresh all reports for the dataset in ``out`` and return their metrics."""
    steps = partial(_build_tweet_reports, out), partial(
        _build_word_report, out, stop_words_dir
    )
    return reduce(DataFrame.unionByName, run_concurrently(out.spark, *steps))


def _build_tweet_reports(out: Outputs) -> DataFrame:
    spark = out.spark
    fingerprint = get_enrichment_fingerprint(out.spark, out.folder)

    def make_stage(
        name: str, build: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return partial(out.table(name).ensure, build, fingerprint)

    def build_enriched() -> DataFrame:
        if (enriched_table := out.table("enriched")).exists():
            return refresh_enriched(enriched_table, out.folder)
        return enrich(
            *(read_table(spark, out.folder, name) for name in ("tweets", "labeled"))
        )

    enriched = make_stage("enriched", build_enriched)()
    languages, sentiments, top_hashtags, daily_counts = run_concurrently(
        spark,
        make_stage("reports/languages", lambda: count_by(enriched, "lang")),
        make_stage("reports/sentiments", lambda: exploration.rank_sentiments(enriched)),
        make_stage(
            "reports/hashtags",
            lambda: terms.with_opinion(hashtags.rank_hashtags(enriched)),
        ),
        make_stage(
            "day_counts", lambda: terms.filter_by_class(timeline.count_by_day(enriched))
        ),
    )
    monthly_counts = timeline.roll_up_to_months(daily_counts)
    daily_series, monthly_series = run_concurrently(
        spark,
        make_stage(
            "reports/days", lambda: timeline.to_wide_series(daily_counts, "date")
        ),
        make_stage(
            "reports/months", lambda: timeline.to_wide_series(monthly_counts, "month")
        ),
    )
    null_sentiment = F.lit(None).cast("int")
    metrics = [
        _to_report_rows(
            "language", languages.withColumn("sentiment", null_sentiment), F.col("lang")
        ),
        _to_report_rows("sentiment", sentiments, F.lit(None)),
        _to_report_rows("hashtag", top_hashtags, F.col("hashtag"), "frequency"),
        _to_report_rows("month", _unpivot_series(monthly_series), F.col("month")),
        _to_report_rows("day", _unpivot_series(daily_series), F.col("date")),
    ]
    return reduce(DataFrame.unionByName, metrics)


def _build_word_report(out: Outputs, stop_words_dir: str) -> DataFrame:
    spark = out.spark
    fingerprint = get_table_fingerprint(out.spark, out.folder, "labeled")

    def write_corpus(path: str) -> None:
        labels = read_table(spark, out.folder, "labeled")
        messages = clean_messages(labels, read_stop_words(spark, stop_words_dir))
        messages.select(*CORPUS_SCHEMA.names).write.json(path)

    corpus = exports.read_corpus(
        spark, out.publish("corpus", write_corpus, fingerprint)
    )
    top_words = out.table("reports/words").ensure(
        lambda: words.rank_words(words_of(corpus)), fingerprint
    )
    ranking_dir = out.publish(
        "word_ranking", partial(exports.write_ranking, top_words), fingerprint
    )
    ranking_file = f"{ranking_dir}/{exports.RANKING_FILE}"
    build_keyword_report = partial(
        keyword_report, spark, out.folder, ranking_file=ranking_file
    )
    out.table("reports/keywords").ensure(build_keyword_report, fingerprint)
    return _to_report_rows("word", top_words, F.col("word"), "frequency")


def _unpivot_series(series: DataFrame) -> DataFrame:
    """Unpivot ``to_wide_series`` output into ``sentiment`` and ``n``, dropping null counts."""
    counts = F.map_from_arrays(F.lit(list(CLASS_CODES)), F.array(*CLASS_NAMES))
    return series.select("*", F.explode(counts).alias("sentiment", "n")).dropna(
        subset="n"
    )


def _to_report_rows(
    report: str, df: DataFrame, item: Column, count_col: str = "n"
) -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        "sentiment",
        item.cast("string").alias("item"),
        F.col(count_col).alias("n"),
    )

"""Data quality checks for labels, tweets and the join between them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES, CLASSES
from stancelens.functions.aggregates import total
from stancelens.functions.dates import parse_posting_date
from stancelens.functions.opinions import (
    class_total,
    count_per_class,
    is_valid_class,
    majority_class,
)
from stancelens.functions.tweets import author_id, hashtag_count, tweet_id
from stancelens.operators.cleaning import get_valid_labels
from stancelens.operators.counting import count_by, sum_by
from stancelens.operators.spreading import join_lookup
from stancelens.operators.terms import filter_by_class
from stancelens.workspace import materialize

RULES = {
    "labeled": ("null_field", "repeated_row", "unknown_code"),
    "tweets": ("bad_id", "repeated_id", "bad_date", "no_author", "no_hashtag_list"),
}


def count_rows_per_id(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return ``n_tweets``, ``n_labels`` and ``n_sentiments`` per ``tweetid``, including null.

    Aggregating the union of both tables takes one pre-aggregated shuffle; a join would take two.
    """
    combined = labeled.select(
        "tweetid", "sentiment", F.lit(True).alias("is_label")
    ).unionByName(tweets.select(tweet_id().alias("tweetid")), allowMissingColumns=True)
    return combined.groupBy("tweetid").agg(
        F.count_if(F.col("is_label").isNull()).alias("n_tweets"),
        F.count("is_label").alias("n_labels"),
        F.count_distinct("sentiment").alias("n_sentiments"),
    )


def summarize_collection(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and the share of labelled ids with a tweet."""
    is_labeled = F.col("tweetid").isNotNull() & (F.col("n_labels") > 0)
    totals = count_rows_per_id(tweets, labeled).agg(
        total("n_tweets").alias("n_tweets"),
        total("n_labels").alias("n_label_rows"),
        F.count_if(is_labeled).alias("n_labeled"),
        F.count_if(is_labeled & (F.col("n_tweets") > 0)).alias("n_matched"),
    )
    return totals.withColumn("ratio", F.try_divide("n_matched", "n_labeled"))


def find_label_join_problems(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return the tweet ids whose label is ``missing``, ``conflicting`` or ``repeated``."""
    problem = (
        F.when(F.col("n_labels") == 0, "missing")
        .when(F.col("n_sentiments") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        count_rows_per_id(tweets, labeled)
        .filter(
            F.col("tweetid").isNotNull()
            & (F.col("n_tweets") > 0)
            & (F.col("n_labels") != 1)
        )
        .withColumn("problem", problem)
    )


def find_unfetched_ids(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return the labelled ids that have no matching tweet, with their label row counts."""
    return (
        count_rows_per_id(tweets, labeled)
        .filter(F.col("tweetid").isNotNull() & (F.col("n_tweets") == 0))
        .select("tweetid", "n_labels")
    )


def compute_label_coverage(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return each sentiment code's tweet match rate and its share of labelled and matched ids."""
    distinct_labels = (
        labeled.filter(F.col("tweetid").isNotNull())
        .select("tweetid", "sentiment")
        .distinct()
    )
    fetched_ids = tweets.select(
        tweet_id().alias("tweetid"), F.lit(True).alias("fetched")
    ).distinct()
    counts = (
        join_lookup(distinct_labels, fetched_ids, "tweetid")
        .groupBy("sentiment")
        .agg(F.count("*").alias("n_labeled"), F.count("fetched").alias("n_matched"))
    )
    global_window = Window.partitionBy()
    return counts.withColumns(
        {
            "ratio": F.col("n_matched") / F.col("n_labeled"),
            "share_labeled": F.col("n_labeled")
            / F.sum("n_labeled").over(global_window),
            "share_matched": F.try_divide(
                "n_matched", F.sum("n_matched").over(global_window)
            ),
        }
    )


def find_label_disagreements(labeled: DataFrame) -> DataFrame:
    """Return texts with conflicting labels, along with the majority class and its share."""
    text_stats = _count_votes_per_text(labeled).select(
        "message",
        class_total().alias("n"),
        sum((F.col(name) > 0).cast("int") for name in CLASS_NAMES).alias(
            "n_sentiments"
        ),
        majority_class().alias("majority"),
        (F.greatest(*CLASS_NAMES) / class_total()).alias("agreement"),
    )
    return text_stats.filter(F.col("n_sentiments") > 1)


def compute_label_reliability(labeled: DataFrame) -> DataFrame:
    """Compute one-vs-rest label agreement for each class across duplicate texts.

    ``n_labels`` counts the class's labels on texts with multiple labels. ``agreement`` is the
    probability that another label of the same text has the same class. ``alpha`` is Krippendorff's
    alpha: 1 for perfect agreement and 0 for chance-level agreement.
    """
    n, n_all = F.col("n"), F.col("n_all")
    # How many of n labels disagree, on average, with another label sampled from all n_all. Sampling
    # within a text gives the observed disagreement; sampling across all texts, the expected one.
    disagreement = n * (n_all - n) / (n_all - 1)
    class_counts = [
        F.struct(F.lit(code).alias("sentiment"), F.col(name).alias("n"))
        for code, name in CLASSES.items()
    ]
    totals = sum_by(
        _count_votes_per_text(labeled)
        .filter(class_total() > 1)
        .select(
            F.inline(F.array(*class_counts)),
            class_total().cast("double").alias("n_all"),
        )
        .withColumn("observed", disagreement),
        "sentiment",
    )
    return totals.select(
        "sentiment",
        n.alias("n_labels"),
        (1 - F.try_divide("observed", n)).alias("agreement"),
        (1 - F.try_divide("observed", disagreement)).alias("alpha"),
    )


def find_rule_violations(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return violations of ``RULES`` with ``table_name``, ``rule`` and the ``record`` as JSON.

    ``n_bad`` is the number of violating rows that an entry represents. The first occurrence of a
    duplicate is not counted, so ``n_bad`` can be 0 for one of the tweets that share an id.
    """
    label_violations = _find_row_violations(
        labeled,
        null_field=F.greatest(*(F.col(name).isNull() for name in labeled.columns)),
        unknown_code=~is_valid_class(F.col("sentiment")),
    )
    tweet_violations = _find_row_violations(
        tweets,
        bad_id=tweet_id().isNull(),
        bad_date=parse_posting_date(F.col("created_at")).isNull(),
        no_author=author_id().isNull(),
        no_hashtag_list=hashtag_count().isNull(),
    )
    violations = {
        "labeled": label_violations.unionByName(_find_duplicate_rows(labeled)),
        "tweets": tweet_violations.unionByName(_find_duplicate_ids(tweets)),
    }
    with_table_name = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in violations.items()
    )
    return reduce(DataFrame.unionByName, with_table_name)


def summarize_rule_violations(
    tweets: DataFrame, labeled: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return each rule's table row count and its violation count from ``find_rule_violations``."""
    row_counts = [
        count_by(df).select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(list(RULES[name]))).alias("rule"),
            F.col("n").alias("n_rows"),
            F.lit(0).alias("n_bad"),
        )
        for name, df in {"labeled": labeled, "tweets": tweets}.items()
    ]
    violation_counts = violations.select(
        "table_name", "rule", F.lit(0).alias("n_rows"), "n_bad"
    )
    return (
        reduce(DataFrame.unionByName, row_counts, violation_counts)
        .groupBy("table_name", "rule")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bad").alias("n_bad"))
    )


def _count_votes_per_text(labeled: DataFrame) -> DataFrame:
    grouped = get_valid_labels(filter_by_class(labeled)).groupBy("message")
    return grouped.agg(*count_per_class(F.col("sentiment")))


def _to_json_record(df: DataFrame) -> Column:
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
        "record"
    )


def _find_row_violations(df: DataFrame, **rules: Column) -> DataFrame:
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    violations = df.withColumn("rule", F.explode(failed_rules)).filter(
        F.col("rule").isNotNull()
    )
    return violations.select("rule", _to_json_record(df), F.lit(1).alias("n_bad"))


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    duplicates = count_by(df, *df.columns).filter(F.col("n") > 1)
    return duplicates.select(
        F.lit("repeated_row").alias("rule"),
        _to_json_record(df),
        (F.col("n") - 1).alias("n_bad"),
    )


def _find_duplicate_ids(tweets: DataFrame) -> DataFrame:
    keyed = tweets.withColumn("tweetid", tweet_id())
    # Materialize first so that Spark can broadcast a small result instead of shuffling the tweets.
    duplicate_ids = materialize(count_by(keyed, "tweetid").filter(F.col("n") > 1))
    duplicates = join_lookup(keyed, duplicate_ids, "tweetid", "left_semi")
    record_counts = count_by(
        duplicates.select("tweetid", _to_json_record(tweets)), "tweetid", "record"
    )
    first_records = record_counts.groupBy("tweetid").agg(F.min("record").alias("first"))
    n_bad = F.col("n") - (F.col("record") == F.col("first")).cast("long")
    return join_lookup(record_counts, first_records, "tweetid").select(
        F.lit("repeated_id").alias("rule"), "record", n_bad.alias("n_bad")
    )

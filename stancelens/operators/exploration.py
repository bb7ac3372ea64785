"""Exploratory analysis of a collection: counts, previews, samples and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from stancelens.classes import CLASS_NAMES
from stancelens.functions.aggregates import total
from stancelens.functions.opinions import recode_sentiment
from stancelens.functions.text import fingerprint
from stancelens.functions.tweets import author_id, hashtag_count, tweet_id
from stancelens.operators.counting import count_by
from stancelens.operators.spreading import join_lookup


def rank_sentiments(
    enriched: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Rank sentiment codes by descending tweet count, including unknown codes and null."""
    rank_window = Window.orderBy(F.desc("n"), F.asc_nulls_last("sentiment"))
    return (
        count_by(enriched, "sentiment")
        .select(
            "sentiment",
            recode_sentiment(F.col("sentiment"), class_names).alias("opinion"),
            "n",
            F.row_number().over(rank_window).alias("position"),
        )
        .orderBy("position")
    )


def filter_by_language(tweets: DataFrame, lang: str) -> DataFrame:
    """Return the id, text and author of tweets whose language code is exactly ``lang``."""
    filtered = tweets.filter(F.col("lang") == lang)
    return filtered.select("id_str", "full_text", author_id().alias("user_id"))


def get_first_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based ``position``."""
    sort_keys = [column.asc_nulls_last() for column in order_by]
    position = F.row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(n).select(position.alias("position"), "*")


def get_first_tweets_in_language(tweets: DataFrame, lang: str, n: int) -> DataFrame:
    """Return the ``n`` tweets in ``lang`` with the lowest integer ids."""
    candidates = filter_by_language(tweets, lang).filter(tweet_id().isNotNull())
    return get_first_rows(
        candidates, [tweet_id(), F.col("full_text"), F.col("user_id")], n
    )


def draw_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, numbered by ``draw``.

    Each row gets a pseudo-random arrival time from a hash of its content and the seed. The
    earliest rows are selected, so the result is independent of row order and file layout.
    Duplicate rows would hash to the same time, so the inter-arrival times of ``c`` duplicates are
    sampled directly from exponential distributions with rates ``c``, ``c - 1`` and so on.
    """
    keyed = df.withColumn("_row", fingerprint(*df.columns))
    copies = count_by(keyed, "_row").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(size)) - 1))
    )
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row", "copy"), 11)
    interval = -F.log((random_bits + 0.5) / 2.0**53) / (F.col("n") - F.col("copy"))
    arrival_times = copies.select(
        "_row",
        F.sum(interval).over(Window.partitionBy("_row").orderBy("copy")).alias("time"),
    )
    draws = (
        get_first_rows(arrival_times, [F.col("time"), F.col("_row")], size)
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("position")).alias("_draws"))
    )
    sampled = join_lookup(keyed, draws, "_row", "inner").distinct()
    return sampled.select(F.explode("_draws").alias("draw"), *df.columns)


def describe(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count, mean, standard deviation, minimum and maximum.

    Integer columns are shifted by their minimum before computing the standard deviation, because
    18-digit ids lose precision as doubles. Means use floating point so that ids can't overflow.
    """
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    minima = df.agg(F.struct(*(F.min(name).alias(name) for name in integer_columns)))

    def summarize_column(field: StructField) -> Column:
        values = F.col(field.name)
        mean = stddev = F.lit(None)
        if isinstance(field.dataType, NumericType):
            mean = F.avg(values)
            stddev = F.stddev_samp(values)
        if field.name in integer_columns:
            minimum = F.col("_minima")[field.name]
            shifted = F.coalesce(
                F.try_subtract(values, minimum), values.cast("double") - minimum
            )
            stddev = F.stddev_samp(shifted)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(values).alias("n"),
            mean.cast("double").alias("mean"),
            stddev.cast("double").alias("stddev"),
            F.min(values).cast("string").alias("min"),
            F.max(values).cast("string").alias("max"),
        )

    summaries = F.array(*map(summarize_column, df.schema)).alias("summaries")
    return (
        df.withColumn("_minima", minima.scalar())
        .agg(summaries)
        .select(F.inline("summaries"))
    )


def build_language_cube(enriched: DataFrame) -> DataFrame:
    """Count tweets, distinct authors and tweets with hashtags in a language-by-sentiment cube.

    ``level`` names each row's grouping set, which distinguishes totals from actual null values.
    """
    # Pre-aggregate by author so that the cube expands author rows rather than every tweet.
    per_author = enriched.groupBy(
        "lang", "sentiment", author_id().alias("user_id")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(hashtag_count() > 0).alias("n_with_hashtags"),
    )
    level = F.get(
        F.lit(["both", "lang", "sentiment", "all"]), F.grouping_id().cast("int")
    )
    cube = per_author.cube("lang", "sentiment").agg(
        level.alias("level"),
        F.sum("n").alias("n"),
        F.count_distinct("user_id").alias("n_authors"),
        F.sum("n_with_hashtags").alias("n_with_hashtags"),
    )
    # Spark's cube returns no rows for empty input, so make sure the grand total row exists.
    grand_total = enriched.sparkSession.range(0, 1, numPartitions=1)
    metrics = ("n", "n_authors", "n_with_hashtags")
    return (
        cube.unionByName(
            grand_total.select(F.lit("all").alias("level")), allowMissingColumns=True
        )
        .groupBy("level", "lang", "sentiment")
        .agg(*(total(name).alias(name) for name in metrics))
    )

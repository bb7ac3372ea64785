"""Count and rank the terms of each opinion class: words, phrases, hashtags, handles or hosts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES
from stancelens.functions.aggregates import collect_in_order
from stancelens.functions.opinions import is_valid_class, sentiment_display_label
from stancelens.operators.spreading import top_per_group

TOP_TERMS = 10
MAX_CLOUD_TERMS = 50


def filter_by_class(df: DataFrame, sentiment: int | str | None = None) -> DataFrame:
    """Filter to the four valid classes, or to the class code ``sentiment`` if given."""
    df = df.filter(is_valid_class(F.col("sentiment")))
    return df if sentiment is None else df.filter(F.col("sentiment") == int(sentiment))


def count_terms(df: DataFrame, terms: Column, term_col: str) -> DataFrame:
    """Explode the ``terms`` array into ``term_col`` and count term ``frequency`` per sentiment."""
    occurrences = df.select("sentiment", F.explode(terms).alias(term_col))
    return occurrences.groupBy("sentiment", term_col).agg(
        F.count("*").alias("frequency")
    )


def rank_terms(
    counts: DataFrame,
    term_col: str,
    k: int = TOP_TERMS,
    group_by: Sequence[str] = ("sentiment",),
) -> DataFrame:
    """Return the ``k`` most frequent terms per group with their ``rank``; ties sort by term."""
    return top_per_group(counts, group_by, [F.desc("frequency"), term_col], k)


def with_opinion(df: DataFrame, class_names: Sequence[str] = CLASS_NAMES) -> DataFrame:
    """Move ``sentiment`` to the first column and add its display label, ``opinion``, after it."""
    opinion = sentiment_display_label(F.col("sentiment"), class_names).alias("opinion")
    return df.select("sentiment", opinion, *df.drop("sentiment").columns)


def build_frequency_maps(ranking: DataFrame, term_col: str) -> DataFrame:
    """Aggregate a top-k ranking into one ``frequencies`` map per class, in rank order."""
    entries = collect_in_order("rank", F.struct(term_col, "frequency"))
    return ranking.groupBy("sentiment").agg(
        F.map_from_entries(entries).alias("frequencies")
    )


def compute_cloud_weights(frequency_maps: DataFrame, term_col: str) -> DataFrame:
    """Explode ``build_frequency_maps`` output, normalizing ``weight`` to 1 for each class's top term."""
    return frequency_maps.select(
        "sentiment",
        F.array_max(F.map_values("frequencies")).alias("greatest"),
        F.explode("frequencies").alias(term_col, "frequency"),
    ).select(
        "sentiment", term_col, (F.col("frequency") / F.col("greatest")).alias("weight")
    )


def build_bar_chart_rows(ranking: DataFrame, term_col: str) -> DataFrame:
    """Sort a top-k ranking for plotting, assigning ``position`` by ascending frequency per class."""
    position = F.row_number().over(
        Window.partitionBy("sentiment").orderBy("frequency", term_col)
    )
    bars = ranking.select(
        "sentiment", term_col, "frequency", position.alias("position")
    )
    return bars.orderBy("sentiment", "position")

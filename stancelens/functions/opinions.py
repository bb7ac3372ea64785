"""Label, validate and count sentiment codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancelens.classes import CLASS_CODES, CLASS_NAMES, CLASSES


def is_valid_class(sentiment: Column) -> Column:
    """Return whether the code is one of the four classes."""
    return sentiment.between(min(CLASS_CODES), max(CLASS_CODES))


def _lookup_class_name(sentiment: Column, names: Sequence[str]) -> Column:
    if len(names) != len(CLASS_CODES):
        raise ValueError(
            f"expected one name for each of the codes {CLASS_CODES}, got {names}"
        )
    return F.coalesce(
        *(F.when(sentiment == code, name) for code, name in zip(CLASS_CODES, names))
    )


def sentiment_display_label(
    sentiment: Column, names: Sequence[str] = CLASS_NAMES
) -> Column:
    """Map a code to its chart label. Unknown and null codes default to the news label."""
    return F.coalesce(_lookup_class_name(sentiment, names), F.lit(names[-1]))


def recode_sentiment(sentiment: Column, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a code to its class name. Unknown codes are cast to string, and nulls are preserved."""
    return F.coalesce(_lookup_class_name(sentiment, names), sentiment.cast("string"))


def count_per_class(sentiment: Column) -> list[Column]:
    """Return one row-count aggregate per class, aliased to the class name."""
    return [F.count_if(sentiment == code).alias(name) for code, name in CLASSES.items()]


def class_total() -> Column:
    """Sum the columns produced by ``count_per_class``."""
    return sum(F.col(name) for name in CLASS_NAMES)


def majority_class() -> Column:
    """Return the code with the highest ``count_per_class``: lowest code on ties, null if all 0."""
    max_count = F.greatest(*CLASS_NAMES)
    top_codes = (
        F.when(F.col(name) == max_count, code) for code, name in CLASSES.items()
    )
    return F.when(max_count > 0, F.coalesce(*top_codes))

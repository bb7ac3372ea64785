"""Extract ids, authors, hashtags and retweet sources from the columns of a tweet record."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tweet_id() -> Column:
    """Parse ``id_str`` as a 64-bit integer; null if invalid. A double would lose precision."""
    id_str = F.col("id_str")
    return F.when(id_str.rlike(r"^\s*[+-]?\d+\s*\z"), id_str.try_cast("long"))


def author_id() -> Column:
    """Return the author's id, which is stable across handle changes."""
    return F.col("user.id_str")


def author_handle() -> Column:
    """Return the author's lowercased handle, which retweets use to reference the account."""
    return F.lower("user.screen_name")


def hashtag_count() -> Column:
    """Return the size of the hashtag array, including null entries; null if the array is null."""
    return F.array_size("entities.hashtags")


def hashtag_texts() -> Column:
    """Return hashtags in order, keeping case, duplicates and nulls; null if the array is null."""
    return F.col("entities.hashtags.text")


def joined_hashtags() -> Column:
    """Join the non-null hashtags into a space-separated string; null if the array is null."""
    return F.array_join(hashtag_texts(), " ")


def retweet_source() -> Column:
    """Extract the lowercased handle from a leading ``RT @handle:``; null for non-retweets."""
    return F.nullif(
        F.lower(F.regexp_extract("full_text", r"^RT @(\w+):", 1)), F.lit("")
    )


def retweet_body() -> Column:
    """Extract the text after a retweet's ``RT @handle:`` prefix."""
    return F.substr("full_text", F.instr("full_text", ":") + 1)

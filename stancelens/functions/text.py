"""Tokenize messages, filter out noise, and extract terms, mentions and links."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is noise if it contains a mention, a hashtag or a link. Any ASCII character from "0" to
# "z" after "@" counts as a mention, so "@:" and e-mail addresses are noise too.
NOISE_PATTERN = r'@[0-z]|#[a-z0-9_]|(https?://|www\.)[^<>"]'

# Prefilter: every regex match contains one of these substrings, which are far cheaper to check.
_NOISE_MARKERS = ("@", "#", "://", "www.")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def tokenize(text: Column) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Leading or repeated whitespace produces empty tokens and trailing whitespace does not, matching
    ``pyspark.ml.feature.Tokenizer``. Unlike ``Tokenizer``, this returns null for null input.
    """
    # Splitting on a literal space is faster than on a regex, which is recompiled for each row.
    tokens = F.split(F.lower(F.rtrim(F.regexp_replace(text, r"[\t-\r]", " "))), " ")
    return F.when(
        (text != "") & is_blank(text), F.array().cast("array<string>")
    ).otherwise(tokens)


def starts_with_rt(text: Column) -> Column:
    """Return whether the first token is ``rt``, without tokenizing the text."""
    return text.rlike(r"^[Rr][Tt](\s|\z)")


def is_original(text: Column) -> Column:
    """Return whether the text has at least one token and the first is not ``rt``."""
    return ~starts_with_rt(text) & ((text == "") | ~is_blank(text))


def is_noise(token: Column) -> Column:
    """Return whether a lowercase token is empty or contains a mention, a hashtag or a link."""
    has_marker = reduce(
        operator.or_, (token.contains(marker) for marker in _NOISE_MARKERS)
    )
    return (token == "") | (has_marker & token.rlike(NOISE_PATTERN))


def remove_noise(tokens: Column) -> Column:
    """Filter out noise tokens, preserving order."""
    return F.filter(tokens, lambda token: ~is_noise(token))


def extract_terms(text: Column) -> Column:
    """Extract the distinct lowercased words, hashtags and handles, without punctuation."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?U)[@#]?\w+"), 0)
    )


def extract_mentions(text: Column) -> Column:
    """Extract the distinct lowercased handles mentioned in the text, ignoring e-mail addresses."""
    handles = F.regexp_extract_all(text, F.lit(r"@(?<!\w@)(\w+)"))
    return F.array_distinct(F.transform(handles, lambda handle: F.lower(handle)))


def extract_link_hosts(text: Column) -> Column:
    """Extract the distinct lowercased URL hosts from the text, without a leading ``www.``."""
    hosts = F.regexp_extract_all(
        F.lower(text), F.lit(r"https?://(?=(?:www\.)?([a-z0-9.-]*))")
    )
    return F.array_distinct(F.array_remove(hosts, ""))


def fingerprint(*values: Column | str) -> Column:
    """Hash the values to a 16-byte digest, for use as a compact key in place of long texts."""
    as_json = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return F.unhex(F.substring(F.sha2(as_json, 256), 1, 32))

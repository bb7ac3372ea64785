"""Text cleaning, word counts and word rankings for the labelled messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES, PRO
from stancelens.operators import cleaning, words
from stancelens.operators.terms import TOP_TERMS, build_bar_chart_rows, with_opinion
from stancelens.plans.inputs import (
    CLEAN_MESSAGES_SQL,
    ENRICHED_SQL,
    OPINION_SQL,
    read_clean_messages,
    read_clean_words,
)
from stancelens.sources import exports
from stancelens.sources.deliveries import read_stop_words
from stancelens.sources.files import path_exists
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_table
from stancelens.workspace import materialize


def token_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message's tokens at every cleaning stage, to debug token filtering.

    Retweets are included and flagged. Each token list is joined by spaces.
    """
    labeled = read_table(spark, data_dir, "labeled")
    stages = cleaning.build_token_stages(labeled, read_stop_words(spark, data_dir))
    token_columns = ("tokens", "tokens_nostop", "tokens_clean")
    return stages.withColumns({name: F.array_join(name, " ") for name in token_columns})


TOKEN_STAGES_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}
SELECT tweetid, sentiment, len(tokens)::INT AS n_tokens,
       coalesce(array_to_string(tokens, ' '), '') AS tokens,
       coalesce(array_to_string(tokens_nostop, ' '), '') AS tokens_nostop,
       coalesce(array_to_string(tokens_clean, ' '), '') AS tokens_clean,
       coalesce(tokens[1] = 'rt', false) AS is_retweet
FROM stages
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in the input and after dropping duplicates, retweets and empty token lists."""
    return cleaning.compute_cleaning_funnel(
        read_table(spark, data_dir, "labeled"), read_stop_words(spark, data_dir)
    )


CLEANING_FUNNEL_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}
SELECT (SELECT count(*) FROM labeled) AS n_input, (SELECT count(*) FROM valid) AS n_valid,
       (SELECT count(*) FROM stages WHERE tokens[1] <> 'rt') AS n_original,
       (SELECT count(*) FROM corpus) AS n_clean
"""


def clean_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_files: int = exports.CORPUS_FILES,
) -> DataFrame:
    """Export the cleaned tokens of every original message as JSON Lines, for use in other tools.

    Writes ``n_files`` files to ``corpus``, which must not exist yet. The result is read back from
    those files, with the tokens joined by spaces.
    """
    corpus_dir = Outputs(spark, out_dir).path("corpus")
    exports.write_corpus(read_clean_messages(spark, data_dir), corpus_dir, n_files)
    return exports.read_corpus(spark, corpus_dir).select(
        "tweetid", "sentiment", F.array_join("tokens_clean", " ").alias("tokens_clean")
    )


CLEAN_CORPUS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}
SELECT tweetid, sentiment, array_to_string(tokens_clean, ' ') AS tokens_clean FROM corpus
"""


def word_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each class's complete vocabulary with its counts, as text files in ``word_counts``.

    The result is read back from those files.
    """
    counts_dir = Outputs(spark, out_dir).path("word_counts")
    exports.write_word_counts(
        words.count_words(read_clean_words(spark, data_dir)), counts_dir
    )
    return exports.read_word_counts(spark, counts_dir)


WORD_COUNTS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL} SELECT sentiment, word, count(*) AS frequency FROM words GROUP BY ALL
"""


def top_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP_TERMS
) -> DataFrame:
    """Rank the ``k`` most frequent words in each class to show its main topics.

    The ranking is also saved as one JSON line in ``word_ranking/ranking.json``.
    """
    ranking = materialize(words.rank_words(read_clean_words(spark, data_dir), k))
    Outputs(spark, out_dir).publish(
        "word_ranking", partial(exports.write_ranking, ranking)
    )
    return ranking


TOP_WORDS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY frequency DESC, word)::INT AS rank
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_words_for_class(
    spark: SparkSession, data_dir: str, sentiment: int = PRO, k: int = TOP_TERMS
) -> DataFrame:
    """Rank the most frequent words in one class. The class filter is pushed down to the scan."""
    return words.rank_words(read_clean_words(spark, data_dir), k, sentiment).drop(
        "sentiment"
    )


TOP_WORDS_FOR_CLASS_SQL = (
    f"SELECT word, frequency, rank FROM ({TOP_WORDS_SQL}) WHERE sentiment = 1"
)


def keyword_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = CLASS_NAMES,
    ranking_file: str | None = None,
) -> DataFrame:
    """Format a saved word ranking as rows for four bar charts, each in ascending frequency order.

    Only ``ranking_file`` is read. It defaults to the ranking in ``out_dir``, which is computed and
    saved first if it does not exist.
    """
    if ranking_file is None:
        outputs = Outputs(spark, out_dir)
        ranking_file = outputs.path(f"word_ranking/{exports.RANKING_FILE}")
        if not path_exists(spark, ranking_file):
            ranking = words.rank_words(read_clean_words(spark, data_dir))
            outputs.publish("word_ranking", partial(exports.write_ranking, ranking))
    return with_opinion(
        build_bar_chart_rows(exports.read_ranking(spark, ranking_file), "word"), names
    )


KEYWORD_REPORT_SQL = f"""
SELECT sentiment, {OPINION_SQL} AS opinion, word, frequency,
       row_number() OVER (PARTITION BY sentiment ORDER BY frequency, word)::INT AS position
FROM ({TOP_WORDS_SQL})
"""


def monthly_top_words(
    spark: SparkSession, data_dir: str, k: int = TOP_TERMS
) -> DataFrame:
    """Rank words per class and month to track how topics change over time.

    Each message uses the month of its earliest tweet. Messages without a dated tweet are excluded.
    """
    labeled = read_table(spark, data_dir, "labeled")
    tweets = read_table(spark, data_dir, "tweets")
    return words.rank_words_by_month(
        labeled, tweets, read_stop_words(spark, data_dir), k
    )


MONTHLY_TOP_WORDS_SQL = f"""
WITH {ENRICHED_SQL}, {CLEAN_MESSAGES_SQL},
months AS (
    SELECT tweetid, date_trunc('month', min(date))::DATE AS month FROM parsed
    WHERE date IS NOT NULL GROUP BY tweetid
)
SELECT month, sentiment, word, count(*) AS frequency,
       row_number() OVER (PARTITION BY month, sentiment ORDER BY count(*) DESC, word)::INT AS rank
FROM words JOIN months USING (tweetid) GROUP BY month, sentiment, word QUALIFY rank <= 10
"""


def distinctive_words(
    spark: SparkSession, data_dir: str, k: int = TOP_TERMS
) -> DataFrame:
    """Rank each class's most distinctive words, by lift rather than raw frequency.

    ``frequency`` is the word's count in the class, ``others`` is its count in the other three, and
    ``lift`` is the ratio of the two smoothed rates.
    """
    return words.rank_distinctive_words(read_clean_words(spark, data_dir), k)


DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS ({WORD_COUNTS_SQL}),
sized AS (
    SELECT *, (sum(frequency) OVER (PARTITION BY word) - frequency)::BIGINT AS others,
           sum(frequency) OVER (PARTITION BY sentiment) AS t, sum(frequency) OVER () AS total,
           count(DISTINCT word) OVER () AS v
    FROM counts
)
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment
                          ORDER BY (frequency + 1) / (others + 1) DESC, word)::INT AS rank,
       word, frequency, others,
       ((frequency + 1) / (t + v)) / ((others + 1) / (total - t + v)) AS lift
FROM sized QUALIFY rank <= 10
"""


def top_word_pairs(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Rank each class's bigrams of cleaned tokens, which give context to individual words."""
    return words.rank_phrases(read_clean_messages(spark, data_dir), k)


TOP_WORD_PAIRS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL},
phrases AS (
    SELECT sentiment,
           unnest([tokens_clean[i] || ' ' || tokens_clean[i + 1]
                   FOR i IN range(1, len(tokens_clean))]) AS phrase
    FROM corpus WHERE sentiment IN (-1, 0, 1, 2)
)
SELECT sentiment, phrase, count(*) AS frequency,
       row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, phrase)::INT AS rank
FROM phrases GROUP BY sentiment, phrase QUALIFY rank <= 10
"""


def top_mentions(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Rank the handles mentioned or retweeted in each class by message count."""
    return words.rank_mentions(read_table(spark, data_dir, "labeled"), k)


TOP_MENTIONS_SQL = rf"""
WITH {CLEAN_MESSAGES_SQL},
pieces AS (
    SELECT sentiment, string_split(message, '@') AS piece FROM valid
    WHERE sentiment IN (-1, 0, 1, 2)
),
mentions AS (
    SELECT sentiment,
           unnest(list_distinct([lower(regexp_extract(piece[i + 1], '^\w+'))
                                 FOR i IN range(1, len(piece))
                                 IF NOT regexp_matches(piece[i], '\w$')])) AS handle
    FROM pieces
)
SELECT sentiment, handle, count(*) AS n_messages,
       row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, handle)::INT AS rank
FROM mentions WHERE handle <> '' GROUP BY sentiment, handle QUALIFY rank <= 10
"""


def top_link_hosts(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Rank the URL hosts linked in each class by message count.

    ``class_share`` is the class's share of all links to the host, which highlights partisan sources.
    """
    return words.rank_link_hosts(read_table(spark, data_dir, "labeled"), k)


TOP_LINK_HOSTS_SQL = rf"""
WITH {CLEAN_MESSAGES_SQL},
pieces AS (
    SELECT sentiment, string_split(lower(message), '://') AS piece FROM valid
    WHERE sentiment IN (-1, 0, 1, 2)
),
links AS (
    SELECT sentiment,
           unnest(list_distinct([regexp_extract(piece[i + 1], '^(www\.)?([a-z0-9.-]*)', 2)
                                 FOR i IN range(1, len(piece))
                                 IF regexp_matches(piece[i], 'https?$')])) AS host
    FROM pieces
)
SELECT sentiment, host, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY host) AS class_share,
       row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, host)::INT AS rank
FROM links WHERE host <> '' GROUP BY sentiment, host QUALIFY rank <= 10
"""

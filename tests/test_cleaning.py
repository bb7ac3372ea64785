import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from stancelens.operators import cleaning
from stancelens.sources.deliveries import read_stop_words
from stancelens.sources.tables import read_table
from tests.support import BASE_ID, bag, make_df, make_label, collect_tuples

EXPECTED_TOKENS = {
    "RT @bob: Warm seas": None,
    " RT warm seas": ["rt", "warm", "seas"],
    "RT: warm": ["rt:", "warm"],
    "Warm  seas ": ["warm", "seas"],
    "The ice, the ICE ice": ["ice,", "ice", "ice"],
    "ice\xa0melt\nis": ["ice\xa0melt"],
    "don't don’t &amp;": ["don’t", "&amp;"],
    "#news https://example.org/b": None,
    "": None,
    "   ": None,
    None: None,
}


@pytest.fixture
def labeled(spark):
    return make_df(
        spark,
        "labeled",
        [make_label(n, 1, text) for n, text in enumerate(EXPECTED_TOKENS)] * 2,
    )


def test_clean_messages_deduplicates_and_tokenizes(labeled, stop_words):
    corpus_df = cleaning.clean_messages(labeled, stop_words).select(
        "tweetid", "tokens_clean"
    )
    expected = [
        (BASE_ID + n, tokens)
        for n, tokens in enumerate(EXPECTED_TOKENS.values())
        if tokens
    ]
    assert bag(corpus_df) == bag(expected)


@pytest.mark.parametrize("max_inline", [1000, 2])
def test_exploded_tokens_match_corpus_tokens(labeled, stop_words, max_inline):
    originals_df = cleaning.filter_original_labels(labeled).distinct()
    words_df = cleaning.explode_clean_tokens(originals_df, stop_words, max_inline)
    assert bag(words_df) == bag(
        cleaning.words_of(cleaning.clean_messages(labeled, stop_words))
    )


def test_cleaning_funnel_counts_rows_after_each_stage(labeled, stop_words):
    assert collect_tuples(cleaning.compute_cleaning_funnel(labeled, stop_words)) == [
        (22, 10, 8, 6)
    ]


def test_long_message_is_not_truncated(spark, stop_words):
    labeled_df = make_df(
        spark, "labeled", [make_label(1, 1, "the ice " * 50_000 + "end")]
    )
    tokens = cleaning.clean_messages(labeled_df, stop_words).first().tokens_clean
    assert tokens == ["ice"] * 50_000 + ["end"]


@pytest.mark.parametrize("max_inline", [1000, 10])
def test_inline_and_join_stop_word_removal_match_mllib(
    spark, small_dir, tmp_path, max_inline
):
    labeled_df = read_table(spark, small_dir, "labeled").dropna()
    tokenized_df = Tokenizer(inputCol="message", outputCol="tokens").transform(
        labeled_df
    )
    comparison_df = StopWordsRemover(inputCol="tokens", outputCol="expected").transform(
        tokenized_df
    )
    default_stop_words = read_stop_words(spark, str(tmp_path))
    rows = cleaning.remove_stop_words(
        comparison_df, "tokens", default_stop_words, max_inline
    ).collect()
    assert len(rows) == labeled_df.count()
    assert all(row.tokens == row.expected for row in rows)

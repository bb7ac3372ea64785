"""End-to-end tests that check the ML jobs' output invariants on the sample tables."""

from collections import Counter

import numpy as np
import pytest

from stancelens.plans import learning
from stancelens.plans.inputs import read_clean_messages
from stancelens.sources.outputs import Outputs
from tests.support import bag


@pytest.fixture(scope="module")
def messages(spark, medium_dir):
    return read_clean_messages(spark, medium_dir).collect()


def compute_document_frequencies(messages):
    counts = Counter(word for message in messages for word in set(message.tokens_clean))
    return {word: n for word, n in counts.items() if n >= 5}


def test_each_frequent_word_has_ten_neighbours_in_descending_similarity(
    spark, medium_dir, messages
):
    rows = learning.similar_words(spark, medium_dir).orderBy("word", "rank").collect()
    assert Counter(row.word for row in rows) == dict.fromkeys(
        compute_document_frequencies(messages), 10
    )
    pairs = {(row.word, row.neighbour) for row in rows if row.word != row.neighbour}
    assert len(pairs) == len(rows)
    assert (np.diff(np.reshape([row.similarity for row in rows], (-1, 10))) <= 0).all()


def test_word_topics_cover_vocabulary_and_report_token_share_per_class(
    spark, medium_dir, messages, out_dir
):
    rows = learning.word_topics(spark, medium_dir, out_dir).collect()
    topic_by_word = dict(
        Outputs(spark, out_dir).read("word_topics").select("word", "topic").collect()
    )
    assert topic_by_word.keys() == compute_document_frequencies(messages).keys()
    pro_tokens = (
        word for row in messages if row.sentiment == 1 for word in row.tokens_clean
    )
    topic_counts = Counter(
        topic_by_word[word] for word in pro_tokens if word in topic_by_word
    )
    for row in rows:
        assert {topic_by_word[word] for word in row.words.split(" ")} == {row.topic}
        assert row.pro == pytest.approx(topic_counts[row.topic] / topic_counts.total())


def test_all_ten_clusters_are_used_and_reported(spark, medium_dir, messages, out_dir):
    rows = learning.message_clusters(spark, medium_dir, out_dir).collect()
    vocabulary = compute_document_frequencies(messages)
    expected = [
        (m.tweetid, m.sentiment, vocabulary.keys().isdisjoint(m.tokens_clean))
        for m in messages
    ]
    assert bag(
        [(row.tweetid, row.sentiment, row.cluster is None) for row in rows]
    ) == bag(expected)
    sizes = Counter(row.cluster for row in rows if row.cluster is not None)
    assert sizes.keys() == set(range(10))
    clusters_df = Outputs(spark, out_dir).read("clusters")
    assert dict(clusters_df.select("cluster", "size").collect()) == sizes


def test_loss_gradient_is_near_zero_at_fitted_stance_weights(
    spark, medium_dir, messages
):
    train_rows = [message for message in messages if message.sentiment in (-1, 1)]
    words, counts, weights = zip(
        *learning.stance_word_weights(spark, medium_dir).collect()
    )
    assert dict(zip(words, counts)) == compute_document_frequencies(train_rows) | {
        "": len(train_rows)
    }
    features = np.array(
        [np.isin(words, ["", *message.tokens_clean]) for message in train_rows], float
    )
    residuals = 1 / (1 + np.exp(-features @ weights)) - [
        message.sentiment == 1 for message in train_rows
    ]
    gradient = residuals @ features / len(train_rows) + 0.001 * np.multiply(
        weights, np.not_equal(words, "")
    )
    assert np.abs(gradient).max() < 2e-5

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancelens.models import (
    clusters,
    naive_bayes,
    stance,
    topics,
    vocabulary,
    word_vectors,
)
from stancelens.plans import learning
from stancelens.sources.outputs import Outputs
from stancelens.workspace import materialize
from tests.support import (
    bag,
    connect,
    get_executed_plan,
    make_label,
    collect_tuples,
    tweet,
    write_tables,
)


def corpus(spark, messages):
    """Build a corpus DataFrame from (sentiment, tokens) pairs, with IDs starting at 0."""
    rows = [(n, n, sentiment, words) for n, (sentiment, words) in enumerate(messages)]
    schema = "message_id long, tweetid long, sentiment int, tokens_clean array<string>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


@pytest.fixture(scope="module")
def themed():
    """Generate messages from a 12-word vocabulary per class, plus a shared and a rare word each."""
    rng = random.Random(0)

    def sample_words(label):
        class_words = [
            f"{'abcd'[label + 1]}{rng.randrange(12)}"
            for _ in range(rng.randrange(3, 8))
        ]
        return [*class_words, f"x{rng.randrange(4)}", f"rare{rng.randrange(2000)}"]

    return [
        (label, sample_words(label))
        for label in rng.choices([-1, 0, 1, 2], [1, 1, 3, 1], k=600)
    ]


def test_naive_bayes_handles_ties_unknown_words_and_long_messages(spark):
    model = naive_bayes.train(
        corpus(spark, [(0, ["a", "a", "b"]), (2, ["a", "b", "b"])])
    )
    cases = [["b"], ["new"], ["a", "b"] * 3, ["a", "b"] * 20_000 + ["b", "b"]]
    scored = naive_bayes.classify(corpus(spark, [(1, words) for words in cases]), model)
    rows = scored.orderBy("message_id").collect()
    assert [row.predicted for row in rows] == [2, 0, 0, 2]
    assert [row.probability for row in rows] == pytest.approx([3 / 5, 0.5, 0.5, 9 / 13])


def test_cross_validation_does_not_leak_held_out_labels(spark, themed):
    messages = corpus(spark, themed)
    in_fold = F.col("tweetid") % 5 == 3
    relabeled = messages.withColumn(
        "sentiment", F.when(in_fold, 0).otherwise(F.col("sentiment"))
    )
    before, after = (
        naive_bayes.cross_validate(df, 5).filter(in_fold).orderBy("tweetid").collect()
        for df in (messages, relabeled)
    )
    assert [row.predicted for row in before] == [row.predicted for row in after]
    assert [row.probability for row in before] == pytest.approx(
        [row.probability for row in after]
    )


def test_cross_validation_handles_single_message(spark):
    assert (
        naive_bayes.cross_validate(corpus(spark, [(1, ["a"])]), 5).first().predicted
        == -1
    )


def test_cross_validation_beats_majority_baseline_and_writes_metrics(
    spark, medium_dir, out_dir
):
    rows = learning.sentiment_cross_validation(spark, medium_dir, out_dir).collect()
    confusion = Counter((row.sentiment, row.predicted) for row in rows)
    actual = Counter(row.sentiment for row in rows)
    predicted = Counter(row.predicted for row in rows)
    assert sum(confusion[c, c] for c in actual) >= max(actual.values()) + 0.15 * len(
        rows
    )
    assert predicted.keys() == {-1, 0, 1, 2}

    def read_report(name):
        return bag(Outputs(spark, out_dir).read(name))

    assert read_report("confusion_matrix") == bag(
        [(*cell, n) for cell, n in confusion.items()]
    )
    scores = [
        (c, confusion[c, c] / predicted[c], confusion[c, c] / actual[c]) for c in actual
    ]
    assert read_report("class_scores") == bag(scores)
    fold_hits = [
        [r.sentiment == r.predicted for r in rows if r.tweetid % 5 == f]
        for f in range(5)
    ]
    accuracies = [
        (fold, len(hits), sum(hits) / len(hits)) for fold, hits in enumerate(fold_hits)
    ]
    assert read_report("fold_accuracy") == bag(accuracies)


def test_predictions_beat_majority_baseline_on_unused_duplicate_labels(
    spark, medium_dir
):
    query = """
        SELECT tweetid::VARCHAR, min(sentiment) FROM labeled GROUP BY tweetid
        HAVING count(*) > 1 AND count(DISTINCT sentiment) = 1"""
    unused = dict(connect(medium_dir).execute(query).fetchall())
    rows = learning.predict_missing_sentiment(spark, medium_dir).collect()
    outcomes = [
        (unused[row.id_str], row.predicted) for row in rows if row.id_str in unused
    ]
    n_majority = max(Counter(actual for actual, _ in outcomes).values())
    assert sum(
        actual == predicted for actual, predicted in outcomes
    ) >= n_majority + 0.1 * len(outcomes)
    assert all(0.25 <= row.confidence <= 1 for row in rows)
    assert len({row[1:] for row in rows}) == len({row.full_text for row in rows})


def test_predicts_each_unlabeled_text_once_without_training_data(spark, tmp_path):
    tweets = [tweet("x", ""), tweet("x", ""), tweet("y", None), tweet(None), tweet(1)]
    data_dir = write_tables(tmp_path, tweets=tweets, labeled=[make_label(1, 9)])
    assert collect_tuples(learning.predict_missing_sentiment(spark, data_dir)) == [
        ("x", "", -1, 0.25)
    ]


def fit_newton_weights(messages):
    """Fit exact L2-regularized logistic regression weights; the empty word holds the intercept."""
    doc_freq = Counter(word for _, words in messages for word in {"", *words})
    vocab = sorted(word for word, n in doc_freq.items() if n >= 5)
    features = np.array(
        [[term in ("", *words) for term in vocab] for _, words in messages], float
    )
    is_pro = np.array([label == 1 for label, _ in messages], float)
    penalty, weights = np.diag([0.001 * bool(term) for term in vocab]), np.zeros(
        len(vocab)
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        grad = features.T @ (p - is_pro) / len(p) + penalty @ weights
        weights -= np.linalg.solve(
            (features.T * p * (1 - p)) @ features / len(p) + penalty, grad
        )
    return {(term, doc_freq[term]): weight for term, weight in zip(vocab, weights)}


def collect_weights(df):
    return {(row.word, row.n_messages): row.weight for row in df.collect()}


def test_stance_weights_match_newton_solution(spark, themed):
    messages = [(label, [*words, "always"]) for label, words in themed]
    expected = fit_newton_weights(
        [message for message in messages if message[0] in (-1, 1)]
    )
    weights = stance.fit_word_weights(corpus(spark, messages))
    assert collect_weights(weights) == pytest.approx(expected, abs=0.005)


def test_stance_fits_words_beyond_max_shared_words(spark):
    messages = [
        (1, ["ice"]),
        (1, ["ice"]),
        (-1, ["ice"]),
        (-1, ["sun"]),
        (1, ["sun", "ice"]),
    ] * 900
    messages += (
        [(1, ["sun", "thaw"])] * 8 + [(-1, ["ice", "hoax"])] * 6 + [(1, ["once"])]
    )
    weights = stance.fit_word_weights(corpus(spark, messages), max_shared_words=2)
    assert collect_weights(weights) == pytest.approx(
        fit_newton_weights(messages), abs=0.005
    )


def test_stance_requires_both_classes_but_allows_empty_vocabulary(spark):
    assert (
        collect_weights(
            stance.fit_word_weights(corpus(spark, [(1, ["a"]), (0, ["a"])] * 5))
        )
        == {}
    )
    small_corpus = corpus(spark, [(1, ["a"]), (1, ["b"]), (-1, ["c"])])
    assert collect_weights(stance.fit_word_weights(small_corpus)) == pytest.approx(
        {("", 3): math.log(2)}
    )


@pytest.mark.parametrize("max_shared_words", [1000, 16])
def test_clusters_converge_with_exact_centroid_distances(
    spark, themed, max_shared_words
):
    messages = [*themed, (9, themed[0][1] * 2), (1, ["unheard"])]
    corpus_df = corpus(spark, messages)
    clustered = clusters.cluster_messages(
        corpus_df, 4, max_shared_words=max_shared_words
    )
    *rows, out_of_vocab_row = clustered.orderBy("message_id").collect()
    assert (out_of_vocab_row.cluster, out_of_vocab_row.distance) == (None, None)
    assert rows[0].cluster == rows[-1].cluster

    doc_freq = Counter(word for _, words in messages for word in set(words))
    vocab = sorted(word for word, n in doc_freq.items() if n >= 5)
    vectors = np.array(
        [[words.count(term) for term in vocab] for _, words in messages[:-1]], float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assignments = np.array([row.cluster for row in rows])
    centroids = np.array(
        [vectors[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(assignments)), assignments]
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99

    for row in clusters.describe_clusters(clustered, n_words=3).collect():
        assert row.words == [
            vocab[index] for index in np.argsort(-centroids[row.cluster])[:3]
        ]
        assert row["size"] == np.sum(assignments == row.cluster)
        assert row.pro == sum(
            r.cluster == row.cluster and r.sentiment == 1 for r in rows
        )


def test_fewer_distinct_messages_than_clusters(spark):
    rows = clusters.cluster_messages(
        corpus(spark, [(1, ["a"]), (0, ["b"])] * 5)
    ).collect()
    assert (
        len({(r.sentiment, r.cluster) for r in rows})
        == len({r.cluster for r in rows})
        == 2
    )
    assert [row.distance for row in rows] == pytest.approx([0] * 10, abs=1e-6)


def test_empty_clusters_are_reseeded(spark, themed, monkeypatch):
    def assign_single_cluster(messages, *_):
        return messages.select("message_id", F.lit(2).alias("cluster"))

    monkeypatch.setattr(clusters, "_group_by_common_words", assign_single_cluster)
    messages = [(label, [f"own{label}", "shared"]) for label, _ in themed]
    rows = clusters.cluster_messages(corpus(spark, messages), 3).collect()
    assert {row.cluster for row in rows} == {0, 1, 2}
    assert len({(row.sentiment, row.cluster) for row in rows}) == 4


def test_rare_language_words_get_vectors_and_are_nearest_neighbours(spark, themed):
    rare_words = ["uno", "dos", "tres", "cuatro"]
    messages = corpus(
        spark,
        themed + [(1, rare_words)] * 5 + [(1, ["lone", f"once{n}"]) for n in range(5)],
    )
    nearest = word_vectors.nearest_words(
        word_vectors.learn_vectors(messages, n_dimensions=8), k=1
    )
    neighbours = dict(nearest.select("word", "neighbour").collect())
    assert "lone" in neighbours and all(
        neighbours[word] in rare_words for word in rare_words
    )


def test_approximate_nearest_neighbour_recall_exceeds_90_percent(spark):
    points = np.random.default_rng(0).normal(size=(6000, 12))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(n), point.tolist()) for n, point in enumerate(points)]
    vectors = materialize(
        spark.createDataFrame(rows, "word string, vector array<float>")
    )
    expected = np.argsort(-points @ points.T)[:, 1:11]
    actual = word_vectors.nearest_words(vectors).collect()
    assert len(actual) == expected.size
    assert (
        np.mean([int(row.neighbour) in expected[int(row.word)] for row in actual]) > 0.9
    )


@pytest.fixture(scope="module")
def vectors(spark, themed):
    return word_vectors.learn_vectors(corpus(spark, themed), n_dimensions=8)


def test_nearest_words_match_brute_force_and_share_a_class(vectors):
    vocab, _, points = zip(*vectors.collect())
    similarities = np.array(points) @ np.array(points).T
    np.fill_diagonal(similarities, -2)
    rows = word_vectors.nearest_words(vectors, k=5, block_size=12).collect()
    assert len(rows) == 5 * len(vocab)
    for word, rank, neighbour, similarity in rows:
        word_similarities = similarities[vocab.index(word)]
        assert similarity == pytest.approx(
            word_similarities[vocab.index(neighbour)], abs=1e-5
        )
        assert similarity == pytest.approx(np.sort(word_similarities)[-rank], abs=1e-5)
        assert word[0] in (neighbour[0], "x")


def test_nearest_neighbour_search_is_exact_in_large_blocks(spark):
    points = np.random.default_rng(0).normal(size=(1003, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(n), point.tolist()) for n, point in enumerate(points)]
    vectors = materialize(
        spark.createDataFrame(rows, "word string, vector array<float>")
    )
    actual = word_vectors.nearest_words(vectors, k=3).orderBy(
        F.col("word").cast("int"), "rank"
    )
    expected = np.argsort(-points @ points.T)[:, 1:4]
    assert [int(row.neighbour) for row in actual.collect()] == expected.ravel().tolist()


def test_topics_recover_class_specific_words(spark, themed, vectors):
    assignments = topics.assign_topics(vectors, 4)
    rows = topics.describe_topics(assignments, corpus(spark, themed), 8).collect()
    for prefix, class_name in zip("abcd", ["anti", "neutral", "pro", "news"]):
        dominant_topic = max(rows, key=lambda row: row[class_name])
        assert {word[0] for word in dominant_topic.words} == {prefix}
        assert dominant_topic[class_name] > 0.8
        assert sum(row[class_name] for row in rows) == pytest.approx(1)


def test_lookup_broadcasts_common_words_and_shuffle_joins_rare_words(
    spark, themed, as_if_large
):
    messages = corpus(spark, [*themed, *[(1, ["long" * 100])] * 500])
    occurrences = messages.select("message_id", F.explode("tokens_clean").alias("word"))
    vocab_df = materialize(vocabulary.build_vocabulary(messages, 2))
    joined_df = vocabulary.look_up_words(
        occurrences, vocab_df, "n_messages", max_shared=50
    )
    assert {"BroadcastHashJoin", "SortMergeJoin"} <= set(
        re.findall(r"\w+", get_executed_plan(joined_df))
    )
    assert bag(joined_df) == bag(occurrences.join(vocab_df, "word"))

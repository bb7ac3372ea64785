"""Word vectors from co-occurrence counts, and approximate nearest neighbour search.

Each word is represented by its positive pointwise mutual information (PMI) with its context words.
Context words are hashed into a fixed number of slots, and the resulting matrix is projected onto
its top singular vectors (Levy and Goldberg, 2014). Co-occurrences are counted once, whereas
Word2Vec would need many passes over the messages and hold the model on one machine.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.models.vocabulary import MIN_MESSAGES, build_vocabulary
from stancelens.operators.counting import count_by
from stancelens.operators.spreading import join_lookup, top_per_group
from stancelens.workspace import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_SLOTS = 1024
N_DIMENSIONS = 64
WINDOW = 5
N_PROBES = 32
BLOCK_SIZE = 16_384
_MIN_CELL_SIZE = 32
_QUERIES_PER_BATCH = 1024
_GROUP_SIZE = 16

# A context word with this many co-occurrences gets half weight; rarer ones are less informative.
_SHRINKAGE_COUNT = 1000
# PMI floor for pairs that co-occur no more often than chance, so that no profile is empty.
_MIN_PMI = 1e-3
# Weight of the random projection added to the eigenvectors. It is the only signal left for words
# that share no context with the majority, such as those of a rare language.
_RANDOM_SHARE = 1e-3


def learn_vectors(
    messages: DataFrame,
    min_messages: int = MIN_MESSAGES,
    n_slots: int = N_SLOTS,
    n_dimensions: int = N_DIMENSIONS,
) -> DataFrame:
    """Return ``word``, ``n_messages`` and a unit ``vector`` learned from all messages.

    A word gets a vector if it occurs in at least ``min_messages`` messages and has a context word.
    """
    vocabulary = build_vocabulary(messages, min_messages)
    profiles = materialize(_build_pmi_profiles(messages, vocabulary, n_slots))
    random_projection = np.random.default_rng(0).standard_normal(
        (n_slots, n_dimensions)
    )
    directions = (
        _compute_top_eigenvectors(profiles, n_slots, n_dimensions)
        + _RANDOM_SHARE * random_projection
    )
    schema = "word string, n_messages long, vector array<float>"
    return materialize(profiles.mapInArrow(partial(_project, directions), schema))


def nearest_words(
    vectors: DataFrame,
    k: int = 10,
    n_probes: int = N_PROBES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each word's ``k`` approximate nearest neighbours.

    Returns ``word``, ``rank``, ``neighbour`` and cosine ``similarity``. K-means partitions the
    words into cells, and each word's ``n_probes`` nearest cells are searched exhaustively. A task
    compares at most about ``block_size`` queries with as many targets.
    """
    n_words = vectors.count()
    n_cells = min(math.isqrt(n_words * n_probes), n_words // _MIN_CELL_SIZE)
    indexed = materialize(
        _with_nearest_cells(vectors.select("word", "vector"), n_cells, n_probes)
    )
    queries = indexed.select("word", "vector", F.explode("cells").alias("cell"))
    targets = indexed.select("word", "vector", F.col("cells")[0].alias("cell"))
    sizes = (
        count_by(queries, "cell")
        .toDF("cell", "row")
        .join(count_by(targets, "cell").toDF("cell", "column"), "cell")
    )
    sizes = materialize(sizes)

    def assign_blocks(words: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        n_buckets, n_replicas = (
            F.ceil(F.col(axis) / block_size) for axis in (hash_axis, replica_axis)
        )
        blocked = join_lookup(words, sizes, "cell", "inner")
        blocked = blocked.withColumn(hash_axis, F.pmod(F.xxhash64("word"), n_buckets))
        return blocked.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )

    candidates = (
        assign_blocks(queries.withColumn("asks", F.lit(True)), "row", "column")
        .unionByName(
            assign_blocks(targets.withColumn("asks", F.lit(False)), "column", "row")
        )
        .groupBy("cell", "row", "column")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, k),
            "word string, neighbour string, similarity double",
        )
        .filter(F.col("word") != F.col("neighbour"))
    )
    nearest = top_per_group(
        candidates, ["word"], [F.desc("similarity"), "neighbour"], k
    )
    return nearest.select("word", "rank", "neighbour", "similarity")


def _with_nearest_cells(vectors: DataFrame, n_cells: int, n_probes: int) -> DataFrame:
    """Add ``cells``: the ``n_probes`` cells with the nearest centroids, the word's own first."""
    if n_cells < 2:
        return vectors.withColumn("cells", F.lit([0]))
    points = vectors.select(array_to_vector(F.col("vector")).alias("features"))
    kmeans = KMeans(
        k=n_cells, initMode="random", maxIter=5, distanceMeasure="cosine", seed=0
    )
    centres = np.array(kmeans.fit(points).clusterCenters(), np.float32)
    schema = "word string, vector array<float>, cells array<long>"
    return vectors.mapInArrow(
        partial(_probe, centres, min(n_probes, len(centres))), schema
    )


def _probe(
    centres: np.ndarray, n_probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            words = batch[start : start + _QUERIES_PER_BATCH]
            dot_products = (
                np.stack(words["vector"].to_numpy(zero_copy_only=False)) @ centres.T
            )
            cells = _top_n_indices(dot_products, n_probes)
            order = np.argsort(-np.take_along_axis(dot_products, cells, axis=1))
            yield words.append_column(
                "cells", _to_list_array(np.take_along_axis(cells, order, axis=1))
            )


def _build_pmi_profiles(
    messages: DataFrame, vocabulary: DataFrame, n_slots: int
) -> DataFrame:
    """Build each word's hashed positive PMI vector as sparse ``slots`` and ``weights``.

    Each context word gets a pseudorandom sign so that hash collisions don't bias similarities.
    """
    position = F.col("place")
    n_before = F.least(position, F.lit(WINDOW))
    left_context = F.slice("tokens_clean", position - n_before + 1, n_before)
    right_context = F.slice("tokens_clean", position + 2, WINDOW)
    pairs = messages.select(
        "tokens_clean", F.posexplode("tokens_clean").alias("place", "word")
    )
    pairs = pairs.select(
        "word", F.explode(F.concat(left_context, right_context)).alias("near")
    )
    counts = materialize(count_by(pairs, "word", "near"))
    totals = materialize(counts.groupBy("word").agg(F.sum("n").alias("n_word")))
    n_pairs = float(totals.agg(F.sum("n_word")).first()[0] or 0)
    counts = join_lookup(counts, totals.join(vocabulary, "word"), "word", "inner")
    counts = join_lookup(counts, totals.toDF("near", "n_near"), "near", "inner")
    pmi = F.log(F.col("n") * n_pairs / F.col("n_word") / F.col("n_near"))
    shrinkage = F.col("n_near") / (F.col("n_near") + _SHRINKAGE_COUNT)
    sign = F.when(F.xxhash64("near") < 0, -1).otherwise(1)
    weight = sign * shrinkage * F.greatest(pmi, F.lit(_MIN_PMI))
    slot = F.pmod(F.xxhash64("near"), F.lit(n_slots)).alias("slot")
    return (
        counts.groupBy("word", "n_messages", slot)
        .agg(F.sum(weight).alias("weight"))
        .groupBy("word", "n_messages")
        .agg(F.collect_list(F.struct("slot", "weight")).alias("cells"))
        .select("word", "n_messages", "cells.slot", "cells.weight")
        .toDF("word", "n_messages", "slots", "weights")
    )


def _compute_top_eigenvectors(
    profiles: DataFrame, n_slots: int, n_dimensions: int
) -> np.ndarray:
    """Return the leading eigenvectors of the profiles' ``n_slots`` x ``n_slots`` Gram matrix."""
    rows = (
        profiles.select("slots", "weights")
        .mapInArrow(
            partial(_compute_partial_gram, n_slots), "slot long, sums array<double>"
        )
        .groupBy("slot")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
    )
    gram = np.zeros((n_slots, n_slots))
    for slot, sums in rows.collect():
        gram[slot] = sums.toArray()
    return np.linalg.eigh(gram).eigenvectors[:, -n_dimensions:]


def _to_dense_matrix(profiles: pa.RecordBatch, n_slots: int) -> np.ndarray:
    matrix = np.zeros((profiles.num_rows, n_slots))
    rows = pc.list_parent_indices(profiles["slots"]).to_numpy()
    matrix[rows, profiles["slots"].flatten().to_numpy()] = profiles["weights"].flatten()
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_partial_gram(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((n_slots, n_slots))
    for batch in batches:
        matrix = _to_dense_matrix(batch, n_slots)
        gram += matrix.T @ matrix
    yield pa.record_batch({"slot": np.arange(n_slots), "sums": _to_list_array(gram)})


def _project(
    directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_dense_matrix(batch, len(directions)) @ directions
        vectors[~vectors.any(axis=1), 0] = 1
        unit_vectors = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).astype(np.float32)
        yield batch.select(["word", "n_messages"]).append_column(
            "vector", _to_list_array(unit_vectors)
        )


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` + 1 nearest targets per query (``asks``), as one may be the word itself."""
    query_rows = block.filter(block["asks"])
    target_rows = block.filter(pc.invert(block["asks"]))
    n_best = min(k + 1, target_rows.num_rows)
    indices = np.zeros((query_rows.num_rows, n_best), dtype=np.int64)
    similarities = np.zeros(indices.shape)
    if indices.size:
        queries, targets = (
            np.stack(table["vector"].to_numpy()) for table in (query_rows, target_rows)
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            chunk = slice(start, start + _QUERIES_PER_BATCH)
            dot_products = queries[chunk] @ targets.T
            indices[chunk] = _top_n_indices(dot_products, n_best)
            similarities[chunk] = np.take_along_axis(
                dot_products, indices[chunk], axis=1
            )
    return pa.table(
        {
            "word": query_rows["word"].take(
                np.repeat(np.arange(query_rows.num_rows), n_best)
            ),
            "neighbour": target_rows["word"].take(indices.ravel()),
            "similarity": similarities.ravel().clip(-1, 1),
        }
    )


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's ``n`` largest values.

    These must be in the ``n`` column groups with the largest maxima or in the ungrouped remainder.
    Computing group maxima first is several times faster than partitioning whole rows.
    """
    n_rows, n_columns = values.shape
    n_groups = n_columns // _GROUP_SIZE
    candidates = np.broadcast_to(np.arange(n_columns), values.shape)
    if n_groups > n:
        n_grouped = n_groups * _GROUP_SIZE
        maxima = (
            values[:, :n_grouped].reshape(n_rows, _GROUP_SIZE, n_groups).max(axis=1)
        )
        top_groups = np.argpartition(maxima, -n)[:, -n:]
        group_columns = [top_groups + start for start in range(0, n_grouped, n_groups)]
        candidates = np.hstack([*group_columns, candidates[:, n_grouped:]])
    top_indices = np.argpartition(np.take_along_axis(values, candidates, axis=1), -n)[
        :, -n:
    ]
    return np.take_along_axis(candidates, top_indices, axis=1)

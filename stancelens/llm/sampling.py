"""Draw size-bounded samples of labeled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.llm.documents import sanitize_text
from stancelens.operators.spreading import join_lookup


def sampling_key(text_column: str) -> Column:
    """Return a text's sampling key: a struct of its hash (``lot``) and size (``n_bytes``)."""
    text = sanitize_text(text_column)
    return F.struct(
        F.xxhash64(text).alias("lot"), F.octet_length(text).alias("n_bytes")
    )


def sample_texts(
    docs: DataFrame,
    text_column: str,
    labeled_keys: DataFrame,
    max_documents: int,
    max_bytes: int,
) -> pa.Table:
    """Return a stratified sample of at most ``max_documents`` texts and ``max_bytes`` in total.

    ``labeled_keys`` has a ``sampling_key`` column named ``ticket`` and a ``label``. The result has
    ``label``, the untruncated ``text`` and ``n``, the label's text count before sampling. Labels
    are roughly balanced where they have enough texts. Duplicates count once, and the sample is
    deterministic.
    """
    distinct_keys = labeled_keys.select("ticket.*", "label").dropna().distinct()
    label_counts = distinct_keys.groupBy("label").agg(F.count("*").alias("n"))
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("n")
    sample = (
        join_lookup(distinct_keys, label_counts, "label", "inner")
        .filter(expected_rank <= max_documents)
        .orderBy(expected_rank, "lot", "label")
        .limit(max_documents)
        .toArrow()
    )
    within_budget = np.zeros(len(sample), bool)
    for index, n_bytes in enumerate(sample["n_bytes"].to_pylist()):
        if n_bytes <= max_bytes:
            within_budget[index], max_bytes = True, max_bytes - n_bytes
    sample = sample.filter(within_budget)
    sampled_hashes = F.broadcast(
        docs.sparkSession.createDataFrame(sample.select(["lot"]))
    )
    texts = docs.select(
        sampling_key(text_column)["lot"].alias("lot"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.join(sampled_hashes, "lot", "left_semi").distinct().toArrow()
    sorted_sample = sample.join(texts, "lot").sort_by(
        [("lot", "ascending"), ("label", "ascending")]
    )
    return sorted_sample.select(["label", "n", "text"])

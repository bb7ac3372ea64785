"""Helpers for processing embedding columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.llm.arrays import flatten_lists


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all of its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def count_blocks(
    df: DataFrame, values_per_block: int, overhead_per_row: int = 1
) -> int:
    """Count the blocks needed for column ``vector`` plus ``overhead_per_row`` values per row."""
    n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(-(-n_rows * ((max_dim or 0) + overhead_per_row) // values_per_block), 1)


def assign_block(n_blocks: int) -> Column:
    """Assign a block by hashing ``id``, independently of the vector, to avoid skew."""
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks))


def explode_block_ids(n_blocks: int) -> Column:
    """Generate one row per block id."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding shorter ones."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix

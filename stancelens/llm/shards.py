"""Write a table as numbered shards sorted by id, and commit them with a manifest.

A task writes each file under a temporary name and renames it on completion. File names and rows
depend only on the data, so task retries are idempotent. The manifest is written last, and readers
use only the files it lists.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.arrays import find_run_offsets
from stancelens.sources.files import hadoop_path, list_names, path_exists

_SAMPLES_PER_RANGE = 16


def compute_range_boundaries(
    df: DataFrame, size: Column, range_bytes: int | None = None
) -> np.ndarray:
    """Return the ids that split ``df`` into ranges whose total ``size`` is about ``range_bytes``.

    ``range_bytes`` defaults to ``spark.sql.files.maxPartitionBytes``. A few ids per range are
    sampled by hash, so unlike with ``repartitionByRange`` the boundaries don't depend on the input
    partitioning.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    range_bytes = range_bytes or sql_conf.filesMaxPartitionBytes()
    stride = max(range_bytes // _SAMPLES_PER_RANGE, 1)
    sample = (
        df.select("id", size.cast("long").alias("size"))
        .filter(F.pmod(F.xxhash64("id"), F.lit(stride)) < F.col("size"))
        .groupBy("id")
        .agg(F.greatest(F.sum("size"), F.lit(stride)).alias("size"))
        .toArrow()
        .sort_by("id")
    )
    sizes = sample["size"].to_numpy()
    return sample["id"].to_numpy()[
        find_run_offsets((np.cumsum(sizes) - sizes) // range_bytes)[1:-1]
    ]


def range_partition_and_sort(
    df: DataFrame, boundaries: np.ndarray, *then_by: Column | str
) -> DataFrame:
    """Partition ``df`` by the ``range`` of ids between ``boundaries``, and sort each by ``id``."""
    with_range = df.withColumn("range", _bisect_right(F.col("id"), boundaries))
    return with_range.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("id", *then_by)


def _bisect_right(value: Column, sorted_values: np.ndarray) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    values_array = F.lit(sorted_values)
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(values_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


class ShardFolder:
    """A shard directory that tasks read and write directly, on a file system pyarrow supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        file_system, jvm_path = hadoop_path(spark, path)
        self.path = path
        uri = file_system.makeQualified(jvm_path).toUri().toASCIIString()
        self._uri = re.sub("^s3a:", "s3:", uri)

    @classmethod
    def unused(cls, spark: SparkSession, path: str) -> "ShardFolder":
        """Return an output directory, which must be empty or absent to avoid overwriting data."""
        if list_names(spark, path):
            raise FileExistsError(f"{path} is not empty")
        return cls(spark, path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is renamed to ``name`` on success."""
        file_system, directory = FileSystem.from_uri(self._uri)
        file_system.create_dir(directory)
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}.tmp"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, f"{directory}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for random-access reads."""
        file_system, directory = FileSystem.from_uri(self._uri)
        return file_system.open_input_file(f"{directory}/{name}")

    def commit(self, files: DataFrame) -> DataFrame:
        """Run the write tasks behind ``files`` and save its rows, one per file, as the manifest."""
        writer = files.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/manifest")
        return self.manifest(files.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, which has one row per committed file."""
        if not path_exists(spark, f"{self.path}/manifest/_SUCCESS"):
            raise FileNotFoundError(f"{self.path} holds no finished write")
        return spark.read.parquet(f"{self.path}/manifest")

    def file_tasks(self, spark: SparkSession) -> DataFrame:
        """Return the manifest with one partition per range of files."""
        files = self.manifest(spark)
        return files.repartitionById(
            (files.agg(F.max("range")).first()[0] or 0) + 1, "range"
        )

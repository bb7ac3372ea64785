"""Shared scratch storage that lets intermediate data survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stancelens.sources.files import hadoop_path

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stancelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/stancelens/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to truncate their lineage.

    Unlike ``checkpoint()``, a Parquet table supports column pruning and gives the optimizer the
    actual size instead of an estimate whose error compounds with every iteration.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Materializes each iteration's output and retains only the last ``keep`` checkpoints.

    This keeps scratch storage from growing with the number of iterations. Only directories created
    by this instance are ever deleted.
    """

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._written: list[str] = []

    def hand_on(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. An expired checkpoint is deleted only after the write succeeds."""
        folder = new_scratch_path(rows.sparkSession, "pass")
        materialized_df = _materialize(rows, folder)
        self._written.append(folder)
        if len(self._written) > self._keep:
            file_system, oldest_path = hadoop_path(
                rows.sparkSession, self._written.pop(0)
            )
            file_system.delete(oldest_path, True)
        return materialized_df


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to keep the cluster busy between their stages."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration within a ``with`` block and restore it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

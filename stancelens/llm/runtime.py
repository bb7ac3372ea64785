"""Run this package's numpy code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import stancelens
from stancelens.llm.words import chunk_bounds
from stancelens.sources.files import hadoop_path
from stancelens.workspace import new_scratch_path

State = TypeVar("State")
Batches = Iterator[pa.RecordBatch]

_MAX_TASKS = 1 << 20
_shipped_app_ids: set[str] = set()
_worker_states: dict[str, object] = {}


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(stancelens.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    file_system, path = hadoop_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    stream = file_system.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toUri().toString())
    _shipped_app_ids.add(sc.applicationId)


class WorkerState(Generic[State]):
    """Per-worker cache of ``build(model)``, lazily built from a broadcast model of bounded size.

    Each Python worker caches only the latest state, so memory doesn't accumulate across stages.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., State], model: object
    ) -> None:
        ship_library(spark)
        self._name = uuid.uuid4().hex
        self._build = build
        self._model = spark.sparkContext.broadcast(model)

    def get(self) -> State:
        """Return the current worker's state, building it if it isn't cached."""
        if self._name not in _worker_states:
            _worker_states.clear()
            _worker_states[self._name] = self._build(self._model.value)
        return _worker_states[self._name]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to the executors first."""

    @wraps(func)
    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release the freed memory that Arrow pools for reuse, since the worker may now go idle."""
    pa.default_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func`` to each group, whose size must be bounded.

    Small groups are sent to Python in shared batches, which is much faster than ``applyInArrow``.
    For expensive groups numbered from 0, pass ``n_groups`` to run each in its own task.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for group_batches in split_batches_by_key(batches, key):
            yield from func(pa.concat_batches(group_batches))

    if n_groups is None:
        partitioned = df.repartition(key)
    else:
        n_tasks = min(n_groups, _MAX_TASKS)
        partitioned = df.repartitionById(n_tasks, (F.col(key) % n_tasks).cast("int"))
    return map_batches(partitioned.sortWithinPartitions(key), apply_to_groups, schema)


def split_batches_by_key(batches: Batches, key: str) -> Iterator[Batches]:
    """Split a stream of batches into one stream per run of equal ``key`` values."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start], batch[start:stop]

    return (
        map(itemgetter(1), run)
        for _, run in groupby(iter_keyed_slices(), key=itemgetter(0))
    )


def make_text_udf(
    state: WorkerState[Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls the worker's ``state`` on a few megabytes of text at a time.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for a later filter.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [state.get()(texts[start:stop]) for start, stop in chunk_bounds(texts)]
            )
        _release_memory()

    return F.arrow_udf(apply, result_type).asNondeterministic()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

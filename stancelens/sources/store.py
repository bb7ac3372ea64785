"""Persistent, versioned tables with atomic writes.

Each write is a regular Spark write to a new numbered subdirectory, and is committed once Spark
creates the ``_SUCCESS`` marker there. The directory name records the parent version, so readers
follow that chain and skip the rest of the history. Nothing is overwritten or deleted, so a failed
job leaves the table unchanged. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stancelens.operators.screening import split_by_bloom_filter
from stancelens.operators.spreading import join_lookup
from stancelens.sources.files import list_names, path_exists

DELETED_COLUMN = "is_deleted"

_VERSIONS_PER_SHELF = 100
_MAX_UPDATES = 8
_FOLDER_NAME_PATTERN = re.compile(
    r"(\d+)-after-(\d+)(?:-by-(\w+))?(?:-from-(\w+))?-[0-9a-f]+"
)
_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


class _Write(NamedTuple):
    version: int
    after: int
    key: str | None = None
    basis: str | None = None
    folder: str | None = None


class StoredTable:
    """A versioned table under ``root``: the latest full snapshot plus later appends and updates.

    A write may specify its ``version``. It is skipped if the table has already reached that
    version, which makes it idempotent across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.file_format = file_format
        self._schema_just_written: dict[str, StructType] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((write.version for write in self._live_writes()), 0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def basis(self) -> str | None:
        """Return the input fingerprint recorded with the latest full snapshot."""
        return next(
            (write.basis for write in self._live_writes() if not write.after), None
        )

    def folders(self, version: int | None = None) -> list[str]:
        """List the data directories as of ``version`` (default: latest), oldest first."""
        return [write.folder for write in self._live_writes(version)][::-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), filling missing columns with null."""
        writes = list(self._live_writes(version))
        if not writes:
            raise FileNotFoundError(f"no finished table at {self.root}")
        return self._combine(writes[::-1])

    def keys_since(self, folder: str, key: str) -> DataFrame | None:
        """Return the ``key`` of each row inserted, updated or deleted after ``folder`` was written.

        ``folder`` must come from ``folders()``. Return ``None`` if a later update used a different
        key column, since the changed keys are then unknown.
        """
        later_writes = list(
            takewhile(lambda write: write.folder != folder, self._live_writes())
        )
        if any(write.key not in (None, key) for write in later_writes):
            return None
        if not later_writes:
            return self.read().select(key).limit(0)
        return self._load([write.folder for write in later_writes], False).select(key)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically append ``df``."""
        latest_version = self.version()
        if version is None or version > latest_version:
            self._write(df, _Write(version or latest_version + 1, latest_version))

    def replace(
        self, df: DataFrame, version: int | None = None, basis: str | None = None
    ) -> None:
        """Atomically replace the table with ``df``, which may be derived from the table itself."""
        latest_version = self.version()
        if version is None or version > latest_version:
            self._write(df, _Write(version or latest_version + 1, 0, basis=basis))

    def update(self, df: DataFrame, key: str) -> None:
        """Upsert ``df``, replacing all rows with a matching ``key`` without rewriting the others.

        Rows where ``DELETED_COLUMN`` is true are tombstones and only delete. Updates are merged on
        read until enough accumulate to trigger compaction.
        """
        latest_version = self.version()
        self._write(df, _Write(latest_version + 1, latest_version, key))
        if sum(write.key is not None for write in self._live_writes()) > _MAX_UPDATES:
            self.compact()

    def ensure(
        self, build_fn: Callable[[], DataFrame], basis: str | None = None
    ) -> DataFrame:
        """Read the table, building it first if it is missing or a given ``basis`` doesn't match."""
        if not self.exists() or basis not in (None, self.basis()):
            self.replace(build_fn(), basis=basis)
        return self.read()

    def compact(self) -> None:
        """Rewrite the table into a single directory, preserving its rows, version and basis."""
        self._write(self.read(), _Write(self.version(), 0, basis=self.basis()))

    def _combine(self, writes: list[_Write]) -> DataFrame:
        """Merge ``writes`` in order. Base rows ruled out by a Bloom filter skip the anti joins."""
        (key, base_df), *deltas = (
            (
                update and update.key,
                self._load([write.folder for write in group], bool(update)),
            )
            for update, group in groupby(
                writes, lambda write: write if write.key else None
            )
        )
        unaffected_df = _drop_deleted_rows(base_df, key)
        candidate_dfs = []
        for key_col in dict.fromkeys(
            key for key, _ in deltas if key in base_df.columns
        ):
            keys_df = reduce(
                _union_by_name,
                (df.select(key_col) for key, df in deltas if key == key_col),
            )
            candidate_df, unaffected_df = split_by_bloom_filter(
                unaffected_df, keys_df, key_col
            )
            candidate_dfs.append(candidate_df)
        merged_df = reduce(_union_by_name, candidate_dfs or [unaffected_df])
        for key, delta_df in deltas:
            if key:
                keys_df = delta_df.select(key).distinct()
                merged_df = join_lookup(merged_df, keys_df, key, "left_anti").select(
                    *merged_df.columns
                )
            merged_df = _union_by_name(merged_df, _drop_deleted_rows(delta_df, key))
        return _union_by_name(unaffected_df, merged_df) if candidate_dfs else merged_df

    def _load(self, folders: list[str], is_update: bool) -> DataFrame:
        schema = self.schema or self._schema_just_written.get(folders[0])
        if self.schema and is_update:
            schema = StructType([*schema, StructField(DELETED_COLUMN, BooleanType())])
        return self.spark.read.load(folders, self.file_format, schema, mergeSchema=True)

    def _write(self, df: DataFrame, write: _Write) -> None:
        name = f"{write.version:08d}-after-{write.after}"
        name += f"-by-{write.key}" * bool(write.key) + f"-from-{write.basis}" * bool(
            write.basis
        )
        shard_dir = self._shelf(write.version // _VERSIONS_PER_SHELF)
        folder = f"{shard_dir}/{name}-{uuid.uuid4().hex[:12]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        writer.save(folder, self.file_format)
        self._schema_just_written = {folder: df.schema}

    def _shelf(self, shard_id: int) -> str:
        return f"{self.root}/{shard_id:06d}"

    def _live_writes(self, max_version: int | None = None) -> Iterator[_Write]:
        """Yield committed writes, from the newest back to the latest full snapshot."""
        shard_ids = [
            int(name) for name in list_names(self.spark, self.root) if name.isdecimal()
        ]
        for shard_id in sorted(shard_ids, reverse=True):
            if max_version is None or shard_id * _VERSIONS_PER_SHELF <= max_version:
                for write in self._writes_on(shard_id):
                    in_range = max_version is None or write.version <= max_version
                    if in_range and path_exists(self.spark, f"{write.folder}/_SUCCESS"):
                        yield write
                        if not (max_version := write.after):
                            return

    def _writes_on(self, shard_id: int) -> list[_Write]:
        """List a directory shard's writes, newest first, breaking ties by lowest parent version."""
        shard_dir = self._shelf(shard_id)
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, list_names(self.spark, shard_dir))
        )
        writes = (
            _Write(int(m[1]), int(m[2]), m[3], m[4], f"{shard_dir}/{m[0]}")
            for m in matches
        )
        return sorted(writes, key=lambda write: (-write.version, write.after))


def _drop_deleted_rows(df: DataFrame, key: str | None) -> DataFrame:
    if key and DELETED_COLUMN in df.columns:
        return df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
    return df


class CompactingTable(StoredTable):
    """A stored table with tiered compaction, for frequent same-schema appends such as a stream's.

    Every ``fan_in`` appends are compacted into one directory, then every ``fan_in`` of those, and
    so on. Both the number of live directories and the write amplification grow logarithmically.
    """

    fan_in = 16

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically append ``df``, then run any compaction that is due."""
        self.schema = self.schema or df.schema
        super().append(df, version)
        latest_version, span = self.version(), 1
        while latest_version % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            to_compact = list(
                takewhile(
                    lambda write: write.version > latest_version - span,
                    self._live_writes(),
                )
            )
            self._write(
                self._condense(self._combine(to_compact[::-1])),
                _Write(latest_version, to_compact[-1].after),
            )

    def _condense(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(CompactingTable):
    """A stored table with one row per key, where upserts write only the changed rows.

    ``merge`` aggregates to one row per key and must give the same result regardless of batching,
    as sum and max do. Upserts are appended and merged on read.
    """

    def __init__(
        self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self.merge = merge

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per key as of ``version`` (default: latest)."""
        return self.merge(super().read(version))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the distinct keys in ``keys_df``, filtering before the merge."""
        return self.merge(
            join_lookup(super().read(), keys_df, keys_df.columns, "left_semi")
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically merge ``df`` into the table."""
        self.append(self.merge(df), version)

    def _condense(self, df: DataFrame) -> DataFrame:
        return self.merge(df)

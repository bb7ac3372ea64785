"""Manage a job's output directory: its tables and the files exported for other tools."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stancelens.operators.counting import sum_by
from stancelens.schemas import CORPUS_SCHEMA
from stancelens.sources.files import list_names, move, path_exists, touch
from stancelens.sources.store import CompactingTable, KeyedTable, StoredTable
from stancelens.workspace import new_scratch_path


class Outputs:
    """Named output tables under ``folder``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the table or export directory ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a versioned Parquet table."""
        return StoredTable(self.spark, self.path(name))

    def growing_table(self, name: str) -> CompactingTable:
        """Return an auto-compacting Parquet table for streaming appends."""
        return CompactingTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        """Return a Parquet table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), merge)

    def count_table(self, name: str, *keys: str) -> KeyedTable:
        """Return a Parquet table of counts by ``keys``, where upserts increment the counts."""
        return self.keyed_table(name, lambda counts_df: sum_by(counts_df, *keys))

    def corpus_table(self, name: str) -> CompactingTable:
        """Return a JSON Lines table of cleaned messages for streaming appends."""
        return CompactingTable(self.spark, self.path(name), CORPUS_SCHEMA, "json")

    def read(self, name: str) -> DataFrame:
        """Read the Parquet table ``name``."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame, basis: str | None = None) -> DataFrame:
        """Replace a Parquet table with ``df`` and return the rows read back from storage."""
        table = self.table(name)
        table.replace(df, basis=basis)
        return table.read()

    def publish(
        self, name: str, write_fn: Callable[[str], None], basis: str | None = None
    ) -> str:
        """Run ``write_fn`` on a staging directory, promote it to ``name`` and return the path.

        The previous output is archived under ``_superseded``. Publishing is skipped if the
        existing output has the same ``basis`` (the fingerprint of its inputs).
        """
        path = self.path(name)
        versioned_name = f"{name}-{uuid.uuid4().hex[:12]}"
        if basis and path_exists(self.spark, f"{path}/_from-{basis}"):
            return path
        write_fn(staging_dir := self.path(f"_staged/{versioned_name}"))
        if basis:
            touch(self.spark, f"{staging_dir}/_from-{basis}")
        if path_exists(self.spark, path):
            move(self.spark, path, self.path(f"_superseded/{versioned_name}"))
        move(self.spark, staging_dir, path)
        return path

    def publish_more(
        self, name: str, write_fn: Callable[[str], None], part_id: int
    ) -> None:
        """Add the files written by ``write_fn`` to the directory ``name``, once per ``part_id``."""
        staging_dir = self.publish(f"_parts/{name}-{part_id}", write_fn, basis="once")
        for file_name in list_names(self.spark, staging_dir):
            if not file_name.startswith(("_", ".")):
                move(
                    self.spark,
                    f"{staging_dir}/{file_name}",
                    self.path(f"{name}/{file_name}"),
                )

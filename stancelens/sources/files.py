"""Utilities for Hadoop-compatible file systems and for loading raw files as DataFrames."""

import posixpath
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's entries; none if there is no such folder."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(jvm_path)
    )
    joined = _to_scala_seq(spark, paths).mkString("\0")
    return [posixpath.basename(path) for path in joined.split("\0") if path]


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array in a Scala ``Seq`` to avoid a Py4J round trip per element."""
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def get_path_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint of the path's modification time and size, or ``None`` if missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    modified_at = file_system.getFileStatus(jvm_path).getModificationTime()
    return f"{modified_at}-{file_system.getContentSummary(jvm_path).getLength()}"


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not exist."""
    (file_system, src), (_, dst) = hadoop_path(spark, path), hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"can't move {path} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


class RawFiles:
    """Reader for the files at or under ``paths`` whose names match the glob ``pattern``.

    Every row has a ``source`` column containing its file's URI.
    """

    def __init__(
        self, spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
    ) -> None:
        self.spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            self._paths, file_format, **self._options, **options
        )

    def exist(self) -> bool:
        """Return whether any matching file exists."""
        return len(self._scan("binaryFile")._jdf.inputFiles()) > 0

    def names(self) -> DataFrame:
        """Return each file's ``source`` and ``file_name``, including empty files that scans skip."""
        uris = _to_scala_seq(self.spark, self._scan("binaryFile")._jdf.inputFiles())
        encoder = self.spark._jvm.org.apache.spark.sql.Encoders.STRING()
        files = DataFrame(
            self.spark._jsparkSession.createDataset(uris, encoder).toDF(), self.spark
        )
        encoded_name = F.replace(
            F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
        )
        return files.select(
            _normalize_uri("value"), F.url_decode(encoded_name).alias("file_name")
        )

    def contents(self) -> DataFrame:
        """Return each file's ``source`` and binary ``content``. Each file must be under 2 GB."""
        scanned = self._scan("binaryFile").select(_normalize_uri(), "content")
        empty_files = (
            self.names()
            .select("source")
            .join(scanned.select("source"), "source", "left_anti")
        )
        return scanned.unionByName(empty_files.withColumn("content", F.lit(b"")))

    def lines(self) -> DataFrame:
        """Return one row per ``line``, preserving any trailing carriage return.

        The other columns are ``source``, ``modified_at``, ``line_hash``, ``is_only_block``, and
        ``block`` and ``place``, which order the lines within a file. Large files are split into
        blocks and read in parallel. Block boundaries depend on the current executor count, so
        materialize derived results before reusing them.
        """
        metadata = F.col("_metadata")
        return self._scan("text", lineSep="\n").select(
            _normalize_uri(),
            metadata["file_modification_time"].alias("modified_at"),
            (metadata["file_block_length"] == metadata["file_size"]).alias(
                "is_only_block"
            ),
            metadata["file_block_start"].alias("block"),
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"),
            F.xxhash64("value").alias("line_hash"),
            F.col("value").alias("line"),
        )


def _normalize_uri(uri_column: str = "_metadata.file_path") -> Column:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without a host."""
    return F.replace(F.col(uri_column), F.lit(":///"), F.lit(":/")).alias("source")


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return ``first_place``, ``n_lines`` and the file ``digest`` per block of ``RawFiles.lines``.

    The digest is based on the sum of line hashes weighted by line number. Each block's partial sums
    are computed before its line offset is known, so the digest is independent of block boundaries
    and no lines are shuffled.
    """
    line_hash = F.col("line_hash").cast("decimal(19)")
    blocks = lines.groupBy("source", "block").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("n_lines"),
        F.sum(line_hash).alias("plain"),
        F.sum(line_hash * F.col("place")).alias("by_place"),
    )
    file_window = Window.partitionBy("source")
    first_line_number = (
        F.sum("n_lines").over(file_window.orderBy("block")) - F.col("n_lines") + 1
    )
    partial_sum = F.col("by_place") + (
        first_line_number - F.col("first_place")
    ) * F.col("plain")
    blocks = blocks.withColumn("part", partial_sum)
    digest = F.md5(F.sum("part").over(file_window).cast("string")).alias("digest")
    return blocks.select("source", "block", "first_place", "n_lines", digest)

"""Batch and streaming readers for landing folders of invoice files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from itemflow.functions.paths import file_extension, file_name, is_monitored
from itemflow.schemas import MONITORED_EXTENSIONS
from itemflow.sources.filesystem import FileSystem

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NO_AGE_LIMIT_DAYS = 365_000
MAX_CACHED_FILES = (1 << 31) - 1
TASKS_PER_CORE = 4


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per file. Spark skips empty files and names that start with `_` or `.`."""
    return spark.read.format("binaryFile").schema(FILE_SCHEMA).load(folder)


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files like `read_folder`, escaping any glob characters in their paths."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.format("binaryFile").schema(FILE_SCHEMA).load(escaped_paths)


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream one row per new path in the folder, oldest modification time first.

    `maxFileAge` is effectively disabled because it would silently drop files. Each listing is cached
    and fully processed before the next one, so a backlog is not listed again for every micro-batch.
    """
    FileSystem(spark, folder).make_folder(folder)
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxCachedFiles", MAX_CACHED_FILES)
        .option("maxFileAge", f"{NO_AGE_LIMIT_DAYS}d")
        .load(folder)
    )


def coalesce_file_partitions(files: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core. Spark would otherwise create one per 32 files, however small."""
    return files.coalesce(
        TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )


def list_invoices(
    files: DataFrame, extensions: Sequence[str] = MONITORED_EXTENSIONS
) -> DataFrame:
    """Return the name, extension, modification time, size and checksum of each monitored file from `read_folder`."""
    return files.filter(is_monitored("path", extensions)).select(
        file_name("path").alias("file_name"),
        file_extension("path").alias("extension"),
        col("modificationTime").alias("modification_time"),
        col("length").alias("byte_length"),
        sha2("content", 256).alias("content_sha256"),
    )

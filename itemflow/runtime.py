"""Spark session utilities for shared storage, checkpointing and size estimation."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

Argument = TypeVar("Argument")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.itemflow.broadcastBytes"
BLOCK_BYTES = "spark.itemflow.blockBytes"
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead in a broadcast join's hash table, in addition to the row's values.
_TABLE_BYTES_PER_ROW = 80
_TINY_BYTES = 64 << 10
_TASK_BYTES = 64 << 20
_broadcast_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's `BROADCAST_BYTES` or `BLOCK_BYTES` limit.

    The broadcast limit defaults to 64 MiB. The block limit defaults to 1/16 of the executor memory
    per core, at least 16 MiB. Blocks live in Python, outside the JVM heap, so it is capped at 64 MiB.
    """
    if (configured := spark.conf.get(config_key, None)) is not None:
        return int(configured)
    if config_key == BROADCAST_BYTES:
        return _TASK_BYTES
    mib_per_core = spark.sparkContext._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "4")
    )
    return min(max(mib_per_core // 16, 16) << 20, _TASK_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default suits small rows. With whole documents or packed vectors, each in-flight copy of
    a batch uses tens of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="itemflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/itemflow-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and evaluate the named numeric aggregates in the same pass.

    The returned metrics always include the row count (`rows`) and estimated size (`bytes`).
    """
    metrics = {
        "rows": count("*"),
        "bytes": zeroifnull(F.sum(estimate_row_bytes(df))),
        **metrics,
    }
    observed_df = df.observe(
        "size", *(metric.alias(name) for name, metric in metrics.items())
    )
    materialized_df = materialize(observed_df)
    # In Spark 4.1 an `Observation` leaves the session unserializable, which breaks MLlib models.
    values = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("size").json()
    )
    _broadcast_size_cache[materialized_df] = (values["bytes"] or 0) + values[
        "rows"
    ] * _TABLE_BYTES_PER_ROW
    return materialized_df, values


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size in bytes."""
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and data_type.elementType in (
        FloatType(),
        IntegerType(),
    ):
        payload_bytes = array_size(value) * 4
    elif isinstance(data_type, ArrayType) and data_type.elementType in (
        DoubleType(),
        LongType(),
    ):
        payload_bytes = array_size(value) * word_size
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, AtomicType):
        return word_size
    else:
        payload_bytes = octet_length(value.cast("string"))
    return word_size + zeroifnull(payload_bytes)


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize a small result with many partitions, then coalesce it so later stages run fewer tasks."""
    spark = df.sparkSession
    materialized_df, metrics = materialize_with_metrics(df)
    n_blocks = metrics["bytes"] // get_size_limit(spark, BLOCK_BYTES)
    coalesced_df = materialized_df.coalesce(
        max(n_blocks, spark.sparkContext.defaultParallelism)
    )
    _broadcast_size_cache[coalesced_df] = _broadcast_size_cache[materialized_df]
    return coalesced_df


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it with a flag for whether it is small enough to broadcast.

    A DataFrame that has already been materialized and measured needs no extra pass.
    """
    materialized_df = (
        df if df in _broadcast_size_cache else materialize_with_metrics(df)[0]
    )
    return materialized_df, _broadcast_size_cache[materialized_df] <= get_size_limit(
        df.sparkSession, BROADCAST_BYTES
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether `df` has been measured and is too small to justify the jobs needed to distribute it."""
    limit = min(_TINY_BYTES, get_size_limit(df.sparkSession, BROADCAST_BYTES))
    return df in _broadcast_size_cache and _broadcast_size_cache[df] <= limit


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

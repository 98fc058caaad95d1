"""Adapters that wrap plain Python functions as stages, run on executors as Arrow UDFs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from itemflow.backends.base import (
    Embedder,
    FallibleStage,
    Stage,
    Standardizer,
    make_request_standardizer,
)

TEXTS_TYPE = pa.list_(pa.string())
VECTOR_TYPE = pa.list_(pa.float32())
MAPPINGS_TYPE = pa.list_(
    pa.struct([("raw_item", pa.string()), ("processed_item", pa.string())])
)


def pdf_reader(read_pages: Callable[[bytes], Sequence[str]]) -> FallibleStage:
    """Build a PDF reader from a function that returns the text of each page of a file."""
    return _make_stage(read_pages, TEXTS_TYPE)


def ocr(read_text: Callable[[bytes], str]) -> FallibleStage:
    """Build an OCR stage from a function that returns a file's text."""
    return _make_stage(read_text, pa.string())


def item_extractor(
    extract_items: Callable[[str], Sequence[str]], concurrency: int = 1
) -> Stage:
    """Build an item extractor from a function that returns an invoice's item names."""
    return _make_stage(extract_items, TEXTS_TYPE, concurrency)


def standardizer(
    standardize: Callable[[list[str]], Mapping[str, str]], concurrency: int = 1
) -> Standardizer:
    """Build a standardizer from a function that maps one request's texts to standardized names."""
    return make_request_standardizer(
        _make_stage(
            lambda texts: list(standardize(texts).items()), MAPPINGS_TYPE, concurrency
        )
    )


def chat(send_request: Callable[[str], str], concurrency: int = 1) -> FallibleStage:
    """Build a chat stage from a function that returns the response to one request body."""
    return _make_stage(send_request, pa.string(), concurrency)


def embedder(
    name: str,
    dimension: int,
    embed_batch: Callable[[list[str]], Sequence[Sequence[float]]],
    batch_size: int = 512,
    concurrency: int = 1,
) -> Embedder:
    """Build an embedder from a function that returns one vector per text in a batch.

    A batch contains texts from many files. A failed batch is bisected and retried until the
    failing texts are isolated, so only the files that contain them fail.
    """

    def embed_with_bisection(texts: list[str]) -> pa.Array:
        try:
            vectors = pa.array(list(embed_batch(texts)), VECTOR_TYPE)
            if len(vectors) != len(texts):
                raise ValueError(
                    f"{len(vectors)} vectors came back for {len(texts)} texts"
                )
            return _build_results(vectors)
        except Exception as error:
            error_result = _handle_error(error, VECTOR_TYPE)
        if len(texts) == 1:
            return error_result
        mid = len(texts) // 2
        return pa.concat_arrays(
            [embed_with_bisection(texts[:mid]), embed_with_bisection(texts[mid:])]
        )

    empty_results = _build_results(pa.nulls(0, VECTOR_TYPE))

    @arrow_udf(from_arrow_type(empty_results.type))
    def embed_texts(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        )
        return pa.concat_arrays(
            [
                empty_results,
                *_map_concurrently(embed_with_bisection, batches, concurrency),
            ]
        )

    def embed(texts_df: DataFrame) -> DataFrame:
        result = col("embedding")
        embedded_df = texts_df.withColumn(
            "embedding", embed_texts.asNondeterministic()("raw_item")
        )
        return embedded_df.withColumns(
            {"embedding": result.value, "error": result.error}
        )

    return Embedder(name, dimension, embed)


def _make_stage(
    func: Callable[[Any], Any], return_type: pa.DataType, concurrency: int = 1
) -> FallibleStage:
    """Build a stage that calls `func` on each non-null value. Errors and type mismatches yield null."""

    def try_call(value: Any) -> pa.Array:
        try:
            return _build_results(
                pa.array([None if value is None else func(value)], return_type)
            )
        except Exception as error:
            return _handle_error(error, return_type)

    empty_results = _build_results(pa.nulls(0, return_type))

    @arrow_udf(from_arrow_type(empty_results.type))
    def call_backend(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                empty_results,
                *_map_concurrently(try_call, column.to_pylist(), concurrency),
            ]
        )

    # Calls may be billed, so mark the UDF nondeterministic to stop the optimizer duplicating or reordering it.
    return FallibleStage(call_backend.asNondeterministic())


def _map_concurrently(
    func: Callable[[Any], pa.Array], values: Iterable, concurrency: int
) -> list[pa.Array]:
    if concurrency == 1:
        return [func(value) for value in values]
    with ThreadPoolExecutor(concurrency) as pool:
        return list(pool.map(func, values))


def _build_results(values: pa.Array, error: str | None = None) -> pa.StructArray:
    errors = pa.array([error] * len(values), pa.string())
    return pa.StructArray.from_arrays([values, errors], ["value", "error"])


def _handle_error(error: Exception, return_type: pa.DataType) -> pa.StructArray:
    """Return an error result for a single input. Re-raise fatal errors that would affect every input."""
    if isinstance(error, ImportError) or getattr(error, "stops_the_job", False):
        raise error
    return _build_results(pa.nulls(1, return_type), repr(error))

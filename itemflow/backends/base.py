"""Interfaces for the pluggable pipeline stages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform

# Returns null for null input or on failure.
Stage = Callable[[Column], Column]
# Maps rows of `request` and `texts` to rows of `request` and `mappings`, an array of
# `(raw_item, processed_item)`. A failed request has null mappings or no output row.
Standardizer = Callable[[DataFrame], DataFrame]


class BackendUnavailable(RuntimeError):
    """Raised when a stage cannot run at all, e.g. because a library or API key is missing.

    Other errors fail a single file. This one aborts the job, which would otherwise record every
    file as failed.
    """

    # Tasks may hold a pickled copy of this class, so they check this flag instead of using `isinstance`.
    stops_the_job = True


@dataclass(frozen=True)
class FallibleStage:
    """A stage that also reports an error message on failure.

    Attributes:
        call: maps the input to a struct of the raw `value` and an `error` message.
        finish: maps the input and that raw value to the stage's final result.
    """

    call: Stage
    finish: Callable[[Column, Column], Column] = lambda _input_col, value: value

    def __call__(self, input_col: Column) -> Column:
        return self.finish(input_col, self.call(input_col).value)


def try_apply_stage(
    df: DataFrame, stage: Stage, input_col: Column, output_col: str
) -> DataFrame:
    """Apply a stage once per row and add a struct of its `value` and `error` (null if none is reported)."""
    if isinstance(stage, FallibleStage):
        df = df.withColumn(output_col, stage.call(input_col))
        value = stage.finish(input_col, col(output_col).value)
        error = col(output_col).error
    else:
        value = stage(input_col)
        error = lit(None).cast("string")
    return df.withColumn(output_col, struct(value.alias("value"), error.alias("error")))


@dataclass(frozen=True)
class RuleBasedStandardizer:
    """A standardizer that applies a column function to each text, so texts need not be grouped."""

    name: Stage

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        def to_mapping(text: Column) -> Column:
            return struct(
                text.alias("raw_item"), self.name(text).alias("processed_item")
            )

        return requests_df.select(
            "request", transform("texts", to_mapping).alias("mappings")
        )


@dataclass(frozen=True)
class Embedder:
    """Adds an `embedding` column to distinct `raw_item` rows, null where embedding fails.

    It may also add an `error` column with the failure reason.
    """

    name: str
    dimension: int
    embed: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Backends:
    """The implementation to use for each ingestion stage.

    Attributes:
        pdf_reader: extracts the text layer of each page from file bytes.
        ocr: recognizes text in file bytes.
        item_extractor: extracts item names from invoice text, in order.
        embedder: maps item texts to vectors.
        standardizer: maps each request's item texts to standardized names.
    """

    pdf_reader: Stage
    ocr: Stage
    item_extractor: Stage
    embedder: Embedder
    standardizer: Standardizer


def make_request_standardizer(stage: Stage) -> Standardizer:
    """Build a standardizer from a stage that returns the mappings for one request's texts."""
    return lambda requests_df: requests_df.select(
        "request", stage(requests_df["texts"]).alias("mappings")
    )

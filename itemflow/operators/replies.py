"""Data quality checks on model call logs. A call may be logged twice, so logs are deduplicated by `reply_id`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    transform,
    when,
    zeroifnull,
)

from itemflow.functions.replies import parse_items, parse_mappings
from itemflow.functions.text import fold
from itemflow.functions.times import utc_date
from itemflow.operators.documents import explode_items


def parse_replies(extraction_replies: DataFrame) -> DataFrame:
    """Deduplicate replies and parse their `items`, which is null if the reply is missing or invalid."""
    deduplicated = extraction_replies.dropDuplicates(["reply_id"])
    return deduplicated.withColumn("items", parse_items("reply_body"))


def ungrounded_items(extraction_replies: DataFrame) -> DataFrame:
    """Return extracted items that do not appear in their invoice text, ignoring case and whitespace."""

    def null_if_grounded(item: Column) -> Column:
        return when((fold(item) == "") | ~col("folded_text").contains(fold(item)), item)

    normalized = extraction_replies.select(
        "reply_id", "reply_body", fold("invoice_text").alias("folded_text")
    )
    return explode_items(
        parse_replies(normalized), transform("items", null_if_grounded), "reply_id"
    )


def summarize_reply_outcomes(
    extraction_replies: DataFrame, naming_replies: DataFrame
) -> DataFrame:
    """Count missing, invalid, empty and successful replies per stage and day."""

    def parse_outcomes(
        stage: str, replies: DataFrame, parse: Callable[[str], Column]
    ) -> DataFrame:
        return replies.dropDuplicates(["reply_id"]).select(
            lit(stage).alias("stage"),
            utc_date("reply_time").alias("reply_day"),
            col("reply_body").isNull().alias("missing"),
            array_size(parse("reply_body")).alias("length"),
        )

    is_missing = col("missing")
    length = col("length")
    return (
        parse_outcomes("extract", extraction_replies, parse_items)
        .unionByName(parse_outcomes("standardize", naming_replies, parse_mappings))
        .groupBy("stage", "reply_day")
        .agg(
            count("*").alias("n_replies"),
            count_if(is_missing).alias("n_missing"),
            count_if(~is_missing & length.isNull()).alias("n_invalid"),
            count_if(length == 0).alias("n_empty"),
            count_if(length > 0).alias("n_ok"),
            F.sum(zeroifnull(length)).alias("n_values"),
        )
    )

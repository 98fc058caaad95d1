"""Name standardization for items with no catalog match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    max_by,
    posexplode,
    posexplode_outer,
    reverse,
    struct,
    transform,
)

from itemflow.backends.base import RuleBasedStandardizer, Standardizer
from itemflow.functions.lists import collect_in_order
from itemflow.functions.prompts import NAMING, bullet_list
from itemflow.functions.replies import parse_mappings
from itemflow.operators.documents import explode_items
from itemflow.operators.sequence import number_rows
from itemflow.runtime import materialize, materialize_with_metrics

TEXTS_PER_BUNDLE = 128


def standardize_items(items: DataFrame, standardizer: Standardizer) -> DataFrame:
    """Add `processed_item` and `is_fallback` to each item, using one request per file regardless of its size."""
    if isinstance(standardizer, RuleBasedStandardizer):
        return _apply_naming_rule(items, standardizer)
    keyed = items.withColumn("request", col("file_seq"))
    return apply_mappings(
        keyed, standardizer(_group_into_requests(keyed, "item_pos"))
    ).drop("request")


def standardize_texts(texts: DataFrame, standardizer: Standardizer) -> DataFrame:
    """Like `standardize_items`, but for distinct `raw_item` rows, sent in batches rather than per file.

    Failed batches are split in half and retried until the failing texts are isolated.
    """
    if isinstance(standardizer, RuleBasedStandardizer):
        return _apply_naming_rule(texts, standardizer)
    pending = number_rows(texts, ["raw_item"], "text_no")
    batch_size = TEXTS_PER_BUNDLE
    results = []
    while True:
        keyed = pending.withColumn("request", expr(f"text_no div {batch_size}"))
        responses = materialize(
            standardizer(_group_into_requests(keyed, "text_no")).dropna()
        )
        pending, pending_metrics = materialize_with_metrics(
            keyed.join(responses, "request", "left_anti")
        )
        if batch_size == 1 or not pending_metrics["rows"]:
            return reduce(
                DataFrame.unionByName, results, apply_mappings(keyed, responses)
            ).drop("request", "text_no")
        results.append(
            apply_mappings(keyed.join(responses, "request", "left_semi"), responses)
        )
        batch_size //= 2


def standardize_logged_items(
    naming_replies: DataFrame, standardizer: Standardizer
) -> DataFrame:
    """Replay each logged request through the standardizer once and return one row per requested item."""
    requests = naming_replies.dropDuplicates(["reply_id"]).withColumnRenamed(
        "reply_id", "request"
    )
    items = explode_items(requests, "unknown_items", "request")
    if isinstance(standardizer, RuleBasedStandardizer):
        standardized = _apply_naming_rule(items, standardizer)
    else:
        standardized = apply_mappings(
            items,
            standardizer(requests.withColumn("texts", array_compact("unknown_items"))),
        )
    return standardized.withColumnRenamed("request", "reply_id")


def apply_logged_responses(naming_replies: DataFrame) -> DataFrame:
    """Like `standardize_logged_items`, but use the model response logged in the same row as each request."""

    def with_name(raw_item: Column) -> Column:
        position = array_position("asked", raw_item).cast("int")
        return struct(
            raw_item.alias("raw_item"), get("names", position - 1).alias("name")
        )

    replies = naming_replies.dropDuplicates(["reply_id"]).withColumn(
        "mappings", parse_mappings("reply_body")
    )
    # Reverse the arrays so that `array_position` finds the last mapping for each text.
    raw_items = reverse("mappings.raw_item")
    names = reverse("mappings.processed_item")
    mapping_struct = struct(raw_items.alias("asked"), names.alias("names"))
    reply_mappings = replies.select(
        "reply_id", "unknown_items", inline(array(mapping_struct))
    )
    items = reply_mappings.select(
        "reply_id",
        posexplode(transform("unknown_items", with_name)).alias("item_pos", "item"),
    )
    return items.filter(col("item.raw_item").isNotNull()).select(
        "reply_id",
        "item_pos",
        "item.raw_item",
        coalesce("item.name", "item.raw_item").alias("processed_item"),
        col("item.name").isNull().alias("is_fallback"),
    )


def apply_mappings(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Set `processed_item` from the last mapping for each item's exact text in the response to its `request`.

    Items with no mapping fall back to their raw text and have `is_fallback` set to true.
    """
    names = (
        responses.select(
            "request", posexplode_outer("mappings").alias("place", "mapping")
        )
        .groupBy("request", col("mapping.raw_item").alias("raw_item"))
        .agg(max_by("mapping.processed_item", "place").alias("name"))
    )
    return items.join(names, ["request", "raw_item"], "left").select(
        *items.columns,
        coalesce("name", "raw_item").alias("processed_item"),
        col("name").isNull().alias("is_fallback"),
    )


def naming_requests(unknown_items: DataFrame) -> DataFrame:
    """Per file, the list of its unknown items and the message that asks for their names."""
    item_list = bullet_list(collect_in_order("raw_item", "item_pos"))
    return (
        unknown_items.groupBy("file_seq")
        .agg(count("*").alias("n_unknown"), item_list.alias("item_list"))
        .withColumn("user_message", NAMING.user_message(col("item_list")))
    )


def _group_into_requests(items: DataFrame, order_by: str) -> DataFrame:
    return items.groupBy("request").agg(
        collect_in_order("raw_item", order_by).alias("texts")
    )


def _apply_naming_rule(items: DataFrame, rule: RuleBasedStandardizer) -> DataFrame:
    name = rule.name(col("raw_item"))
    return items.withColumns(
        {"processed_item": coalesce(name, "raw_item"), "is_fallback": name.isNull()}
    )

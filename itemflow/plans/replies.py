"""Jobs that process the LLM call logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itemflow.backends.base import Standardizer
from itemflow.backends.offline import rule_standardizer
from itemflow.operators import naming, replies
from itemflow.operators.documents import explode_items
from itemflow.runtime import materialize
from itemflow.sources.tables import read_table, save_tables


def parse_extraction_replies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse extraction replies into item rows, writing unparseable ones to `invalid_replies`."""
    reply_log = read_table(spark, data_dir, "extraction_replies").drop("invoice_text")
    parsed = materialize(replies.parse_replies(reply_log))
    invalid = parsed.filter(col("items").isNull()).drop("items")
    save_tables(spark, output_dir, invalid_replies=invalid)
    return explode_items(parsed, "items", "reply_id")


def find_ungrounded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted items absent from their invoice text, before they reach the catalog."""
    return replies.ungrounded_items(read_table(spark, data_dir, "extraction_replies"))


def standardize_unknown_items(
    spark: SparkSession,
    data_dir: str,
    *,
    standardizer: Standardizer = rule_standardizer
) -> DataFrame:
    """Put the logged bundles of unknown items to a standardizer; a failed call leaves them raw."""
    reply_log = read_table(spark, data_dir, "naming_replies").select(
        "reply_id", "unknown_items"
    )
    return naming.standardize_logged_items(reply_log, standardizer).drop("is_fallback")


def apply_naming_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unknown item to its name in the logged LLM reply, falling back to the raw text."""
    return naming.apply_logged_responses(read_table(spark, data_dir, "naming_replies"))


def model_reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and empty LLM replies per stage and day, as ingestion does not surface them."""
    return replies.summarize_reply_outcomes(
        read_table(spark, data_dir, "extraction_replies"),
        read_table(spark, data_dir, "naming_replies"),
    )

"""Reporting jobs over extracted and stored invoice items."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators import reports
from itemflow.sources.tables import read_table


def daily_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily catalog hit rate, LLM calls made and avoided, and catalog growth."""
    return reports.cache_savings(read_table(spark, data_dir, "invoice_items"))


def invoice_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored items into one row per invoice, with its standard names in order."""
    return reports.summarize_invoices(read_table(spark, data_dir, "invoice_items"))


def top_products_by_month(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the most frequently invoiced products for each month."""
    return reports.top_products(read_table(spark, data_dir, "invoice_items"), count)


def product_spelling_variants(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """List the raw spellings mapped to each standard name, to assess standardization quality."""
    return reports.spelling_variants(
        read_table(spark, data_dir, "invoice_items"), count
    )


def item_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each text whose standard name changed over time."""
    return reports.name_history(read_table(spark, data_dir, "invoice_items"))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct text counts, to budget embedding calls."""
    return reports.vocabulary_growth(read_table(spark, data_dir, "extracted_items"))

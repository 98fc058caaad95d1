"""Build a deduplicated, mixed and tokenized training set from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes Parquet, which the next stage reads. Every stage handles nulls in any column,
texts of any length and duplicate rows as documented by its operator, passes extra columns through,
and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from itemflow.functions.names import unique_column_name
from itemflow.llm.documents import read_documents
from itemflow.llm.line_dedup import dedup_lines
from itemflow.llm.mixing import cycled_weights, mix_documents
from itemflow.llm.quality import filter_by_quality
from itemflow.llm.reports import SOURCE_WEIGHT_CYCLE, encode_with_digests
from itemflow.llm.simhash import drop_near_duplicates
from itemflow.session import get_session
from itemflow.sources.tables import resolve_output_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents from `text` and recompute `n_chars`. No rows are dropped."""
    lines_col = unique_column_name("lines", docs)
    text = col(lines_col).text
    updated_columns = {"text": text, "n_chars": length(text).cast("long")}
    return (
        dedup_lines(docs, name=lines_col).withColumns(updated_columns).drop(lines_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates or of texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the target source weights. Copies keep their id."""
    return mix_documents(docs, cycled_weights(docs, SOURCE_WEIGHT_CYCLE))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token `ids`, a token count, and digests of the ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each to a new subdirectory of `output_dir`."""
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training set."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.output_dir)

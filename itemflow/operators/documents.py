"""Extract text and item names from binary files without shuffling the file content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    nullif,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from itemflow.backends.base import Backends, Stage, try_apply_stage
from itemflow.functions.paths import file_extension, is_monitored
from itemflow.functions.prompts import EXTRACTION
from itemflow.functions.text import join_pages, strip
from itemflow.functions.times import utc_date
from itemflow.operators.deliveries import first_deliveries
from itemflow.schemas import MONITORED_EXTENSIONS

_INVALID_ITEM_LIST_ERROR = "The extractor gave no valid list of items."


def read_text(
    files: DataFrame,
    backends: Backends,
    extensions: Sequence[str] = MONITORED_EXTENSIONS,
) -> DataFrame:
    """Replace `content` with `invoice_text`, `text_method` ('pdf', 'ocr' or 'failed') and `error`.

    The PDF text layer is tried first, with OCR as a fallback for monitored files that still have
    no text. If both fail, `invoice_text` is empty and `error` holds any errors they raised.
    """
    pdf_result, ocr_result, pdf_text, ocr_text = map(
        col, ("_pdf", "_picture", "_layer", "_seen")
    )
    needs_ocr = (pdf_text == "") & is_monitored("file_path", extensions)
    method = when(pdf_text != "", "pdf").when(ocr_text != "", "ocr").otherwise("failed")
    errors = when(
        method == "failed",
        nullif(concat_ws("; ", pdf_result.error, ocr_result.error), lit("")),
    )
    result = struct(
        concat(pdf_text, ocr_text).alias("invoice_text"),
        method.alias("text_method"),
        errors.alias("error"),
    )
    texts = try_apply_stage(files, backends.pdf_reader, _pdf_content(), "_pdf")
    texts = texts.withColumn(
        "_layer", coalesce(strip(join_pages(pdf_result.value)), lit(""))
    )
    texts = try_apply_stage(
        texts, backends.ocr, when(needs_ocr, col("content")), "_picture"
    )
    texts = texts.withColumn("_seen", coalesce(strip(ocr_result.value), lit("")))
    return texts.select(*files.drop("content").columns, _expand_struct_once(result))


def extract_item_lists(texts: DataFrame, item_extractor: Stage) -> DataFrame:
    """Replace `invoice_text` with `items`, which is empty if there is no text or the call fails.

    A failed call also sets `error`, which distinguishes it from a document that has no items.
    """
    text = nullif("invoice_text", lit(""))
    response = col("_answer")
    is_failed = text.isNotNull() & response.value.isNull()
    output_cols = {
        "items": coalesce(array_compact(response.value), array().cast("array<string>")),
        "error": when(
            is_failed, coalesce(response.error, lit(_INVALID_ITEM_LIST_ERROR))
        ).otherwise(col("error")),
    }
    return (
        try_apply_stage(texts, item_extractor, text, "_answer")
        .withColumns(output_cols)
        .drop("invoice_text", "_answer")
    )


def explode_items(
    df: DataFrame, items: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Return one row with `item_pos` and `raw_item` for each non-null element of `items`."""
    exploded = df.select(
        *keep_cols, posexplode_outer(items).alias("item_pos", "raw_item")
    )
    return exploded.filter(col("raw_item").isNotNull())


def build_extraction_requests(deliveries: DataFrame, backends: Backends) -> DataFrame:
    """Build the item extraction chat messages for each invoice, with the text's length and checksum."""
    texts = read_text(first_deliveries(deliveries), backends).filter(
        col("invoice_text") != ""
    )
    return texts.select(
        "file_seq",
        lit(EXTRACTION.system_message).alias("system_message"),
        EXTRACTION.user_message(col("invoice_text")).alias("user_message"),
        length("invoice_text").cast("long").alias("text_chars"),
        sha2("invoice_text", 256).alias("text_sha256"),
    )


def find_partly_read_pdfs(files: DataFrame, pdf_reader: Stage) -> DataFrame:
    """Return PDFs that have both blank and readable pages, with `n_pages` and 1-based `blank_pages`."""
    page_numbers = transform("pages", lambda page, i: when(strip(page) == "", i + 1))
    blank_pages = F.filter(page_numbers, lambda number: number.isNotNull())
    page_stats = struct(
        size("pages").alias("n_pages"), blank_pages.alias("blank_pages")
    )
    return (
        files.select("file_seq", pdf_reader(_pdf_content()).alias("pages"))
        .select("file_seq", _expand_struct_once(page_stats))
        .filter(size("blank_pages").between(1, col("n_pages") - 1))
    )


def summarize_daily_text_methods(
    deliveries: DataFrame, backends: Backends
) -> DataFrame:
    """Count files by extraction method and sum the bytes sent to OCR, per arrival day and extension."""
    texts = read_text(
        first_deliveries(deliveries).filter(is_monitored("file_path")), backends
    )
    method = col("text_method")
    return texts.groupBy(
        utc_date("arrival_time").alias("arrival_day"),
        file_extension("file_path").alias("extension"),
    ).agg(
        count("*").alias("n_files"),
        *(
            count_if(method == name).alias(f"n_{name}")
            for name in ("pdf", "ocr", "failed")
        ),
        F.sum(when(method == "pdf", 0).otherwise(col("byte_length"))).alias(
            "ocr_bytes"
        ),
    )


def _pdf_content() -> Column:
    return when(file_extension("file_path") == "pdf", col("content"))


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns, preventing predicate pushdown from duplicating their expressions."""
    return inline(array(struct_col))

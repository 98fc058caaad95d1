"""DuckDB reference queries for the `documents` jobs."""

from itemflow.functions.prompts import EXTRACTION
from itemflow.plans.inputs_sql import (
    FILES_CTE,
    MONITORED_EXTENSIONS,
    WHITESPACE_PATTERN,
    usable,
    utc_date,
)

FILE_TEXTS = f"WITH {FILES_CTE} SELECT file_seq, invoice_text, text_method FROM files"

INVOICE_ITEMS = rf"""
WITH {FILES_CTE},
split AS (SELECT file_seq, regexp_split_to_array(invoice_text, '\r?\n') AS lines FROM files),
lines AS (SELECT file_seq, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split)
SELECT file_seq, (row_number() OVER (PARTITION BY file_seq ORDER BY n) - 1)::INT AS item_pos,
       regexp_extract(line, '\A[0-9]+ x (.+) @ [0-9.]+\z', 1) AS raw_item
FROM lines WHERE raw_item <> ''
"""

EXTRACTION_REQUESTS = f"""
WITH {FILES_CTE}
SELECT file_seq, $${EXTRACTION.system_message}$$ AS system_message,
       $${EXTRACTION.instruction}$$ || invoice_text AS user_message,
       length(invoice_text) AS text_chars, sha256(invoice_text) AS text_sha256
FROM files WHERE is_first AND invoice_text <> ''
"""

RESENT_INVOICES = f"""
WITH {FILES_CTE}
SELECT file_seq, file_path, first(file_seq) OVER copies AS original_seq,
       first(file_path) OVER copies AS original_path, row_number() OVER copies - 1 AS copy_no
FROM files WHERE is_first AND extension IN {MONITORED_EXTENSIONS} AND octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY file_seq)
QUALIFY copy_no > 0
"""

PARTLY_READ_PDFS = f"""
WITH {FILES_CTE}
SELECT * FROM (
    SELECT file_seq, len(pages)::INT AS n_pages,
           list_filter(generate_series(1, len(pages)),
                       lambda n: regexp_full_match(pages[n], '{WHITESPACE_PATTERN}*'))::INT[] AS blank_pages
    FROM files
) WHERE len(blank_pages) BETWEEN 1 AND n_pages - 1
"""

DAILY_TEXT_METHODS = f"""
WITH {FILES_CTE}
SELECT {utc_date("arrival_time")} AS arrival_day, extension, count(*) AS n_files,
       count(*) FILTER (text_method = 'pdf') AS n_pdf,
       count(*) FILTER (text_method = 'ocr') AS n_ocr,
       count(*) FILTER (text_method = 'failed') AS n_failed,
       coalesce(sum(byte_length) FILTER (text_method <> 'pdf'), 0)::BIGINT AS ocr_bytes
FROM files WHERE is_first AND extension IN {MONITORED_EXTENSIONS} GROUP BY ALL
"""

FAILED_FILES = f"""
WITH {FILES_CTE},
unembedded AS (
    SELECT file_seq, arg_min(raw_item, item_pos) AS failed_item, arg_min(embedding IS NULL, item_pos) AS missing
    FROM ({INVOICE_ITEMS}) LEFT JOIN item_vectors USING (raw_item) WHERE NOT {usable("embedding")} GROUP BY file_seq
),
judged AS (
    SELECT file_seq, file_path, failed_item,
           CASE WHEN coalesce(octet_length(content), 0) = 0 THEN 'no_content'
                WHEN NOT regexp_matches(content::VARCHAR, '^(PDF|SCAN|IMG):') THEN 'unknown_format'
                WHEN starts_with(content::VARCHAR, 'PDF:') AND extension <> 'pdf' THEN 'wrong_type'
                WHEN body IS NULL THEN 'damaged'
                WHEN invoice_text = '' THEN 'blank'
                WHEN file_seq NOT IN (SELECT file_seq FROM ({INVOICE_ITEMS})) THEN 'no_items'
                WHEN missing THEN 'vector_missing' WHEN NOT missing THEN 'vector_malformed' END AS reason
    FROM files LEFT JOIN unembedded USING (file_seq) WHERE is_first AND extension IN {MONITORED_EXTENSIONS}
)
SELECT file_seq, file_path,
       CASE WHEN reason = 'no_items' THEN 'extract' WHEN failed_item IS NULL THEN 'read' ELSE 'embed' END AS stage,
       reason, failed_item, reason NOT IN ('blank', 'no_items') AS has_error
FROM judged WHERE reason IS NOT NULL
"""

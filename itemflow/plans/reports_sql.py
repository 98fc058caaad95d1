"""DuckDB SQL equivalents of the jobs in `reports`."""

from itemflow.plans.inputs_sql import METHOD_COUNTS, utc_date

CACHE_SAVINGS = f"""
WITH days AS (
    SELECT {utc_date("ingestion_time")} AS ingestion_day,
           count(DISTINCT (file_name, ingestion_time)) AS n_invoices, {METHOD_COUNTS},
           count(DISTINCT (file_name, ingestion_time)) FILTER (extraction_method = 'LLM') AS asked
    FROM invoice_items GROUP BY ALL
)
SELECT * EXCLUDE (asked), n_known / n_items AS hit_rate, 2 * n_invoices + asked AS model_calls,
       n_invoices - asked AS calls_saved,
       (sum(n_unknown) OVER (ORDER BY ingestion_day))::BIGINT AS entries_learned
FROM days
"""

INVOICE_SUMMARIES = f"""
SELECT file_name, ingestion_time, min(id) AS first_id, {METHOD_COUNTS},
       count(DISTINCT processed_item_description) AS n_products,
       list(processed_item_description ORDER BY id) AS products
FROM invoice_items GROUP BY ALL
"""

TOP_PRODUCTS = f"""
WITH dated AS (
    SELECT date_trunc('month', {utc_date("ingestion_time")})::DATE AS month_start,
           (file_name, ingestion_time) AS invoice, processed_item_description AS product
    FROM invoice_items
),
months AS (SELECT month_start, count(DISTINCT invoice) AS total FROM dated GROUP BY ALL),
products AS (
    SELECT month_start, product, count(DISTINCT invoice) AS n_invoices, count(*) AS n_items
    FROM dated WHERE product <> '' GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start
                           ORDER BY n_invoices DESC, n_items DESC, product))::INT AS product_rank,
       product, n_invoices, n_items, n_invoices / total AS invoice_share
FROM products JOIN months USING (month_start) QUALIFY product_rank <= 20
"""

SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT processed_item_description AS product, raw_item_description AS raw, {METHOD_COUNTS},
           min(ingestion_time) AS first_time, max(ingestion_time) AS last_time
    FROM invoice_items GROUP BY ALL
)
SELECT product, sum(n_items)::BIGINT AS n_items, count(*) AS n_spellings,
       sum(n_unknown)::BIGINT AS n_model_named,
       list(raw ORDER BY spellings.n_items DESC, raw)[:5] AS top_spellings,
       min(first_time) AS first_time, max(last_time) AS last_time
FROM spellings GROUP BY product
"""

NAME_HISTORY = """
WITH marked AS (
    SELECT *, processed_item_description IS DISTINCT FROM lag(processed_item_description)
              OVER (PARTITION BY raw_item_description ORDER BY ingestion_time, id) AS opens
    FROM invoice_items
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY raw_item_description ORDER BY ingestion_time, id) AS span_no
    FROM marked
),
spans AS (
    SELECT raw_item_description, span_no, processed_item_description, count(*) AS n_items,
           first(id ORDER BY ingestion_time, id) AS first_id, min(ingestion_time) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY raw_item_description ORDER BY span_no) AS valid_to
FROM spans QUALIFY count(*) OVER (PARTITION BY raw_item_description) > 1
"""

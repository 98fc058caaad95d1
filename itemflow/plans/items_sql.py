"""DuckDB reference queries for the `items` jobs."""

from itemflow.plans.inputs_sql import (
    MATCHES_CTE,
    VALID_WRITES_CTE,
    VECTORS_CTE,
    similarity,
)

APPENDED_ROWS = f"""
WITH {VALID_WRITES_CTE},
elements AS (
    SELECT file_name, ingestion_time, unnest(raw_items) AS raw_item_description,
           unnest(processed_items) AS processed_item_description,
           unnest(extraction_methods) AS extraction_method, write_id,
           generate_subscripts(raw_items, 1) AS place
    FROM writes
)
SELECT (SELECT coalesce(max(id), 0) FROM invoice_items)
           + row_number() OVER (ORDER BY write_id, place) AS id,
       * EXCLUDE (place)
FROM elements
"""

RESTATED_NAMES = f"""
WITH {MATCHES_CTE}
SELECT id, processed_item_description AS old_name, processed_item_name AS new_name, entry_id
FROM invoice_items JOIN nearest ON raw_item = raw_item_description JOIN entries USING (entry_id)
WHERE is_known AND old_name <> new_name
"""

ROWS_WITHOUT_REPLAYS = """
WITH writes AS (
    SELECT file_name, ingestion_time, list_sort(list(raw_item_description)) AS items
    FROM invoice_items GROUP BY ALL
),
replays AS (
    SELECT w.file_name, w.ingestion_time FROM writes w JOIN writes earlier USING (file_name, items)
    WHERE epoch_us(w.ingestion_time) - epoch_us(earlier.ingestion_time) BETWEEN 1 AND 3600000000
)
SELECT * FROM invoice_items ANTI JOIN replays USING (file_name, ingestion_time)
"""

PUBLISHED_ROWS = "SELECT * FROM invoice_items"

NAME_ORIGINS = f"""
WITH {VECTORS_CTE},
items AS (SELECT * FROM invoice_items LEFT JOIN vectors ON raw_item = raw_item_description),
close AS (
    SELECT * FROM (
        SELECT v.raw_item, s.id AS source_id, s.file_name AS source_file_name,
               s.processed_item_description AS source_name, {similarity("v.point", "s.point")} AS similarity
        FROM vectors v, (SELECT * FROM items WHERE extraction_method = 'LLM' AND point IS NOT NULL) s
    ) WHERE similarity >= 0.9
)
SELECT id, source_id, source_file_name, similarity,
       CASE WHEN point IS NULL THEN 'no_vector' WHEN source_id IS NULL THEN 'no_source'
            WHEN source_name <> processed_item_description THEN 'other_name' ELSE 'traced' END AS finding
FROM items LEFT JOIN close ON items.raw_item = close.raw_item AND source_id < id
WHERE extraction_method = 'VECTORSTORE'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY similarity DESC, source_id) = 1
"""

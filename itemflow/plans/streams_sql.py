"""DuckDB SQL queries that reproduce the final output of the jobs in `streams`."""

from itemflow.plans.catalog_sql import APPENDED_ENTRIES
from itemflow.plans.inputs_sql import (
    ENTRIES_CTE,
    FILES_CTE,
    MATCHES_CTE,
    METHOD_COUNTS,
    MONITORED_EXTENSIONS,
    VALID_WRITES_CTE,
    VECTORS_CTE,
    similarity,
)

DISCOVERED_FILES = f"""
WITH {FILES_CTE}
SELECT file_seq,
       CASE WHEN starts_with(file_path, 'file://') THEN file_path[8:]
            WHEN starts_with(file_path, 'file:/') THEN file_path[6:]
            ELSE file_path END AS local_path,
       file_name, extension, extension IN {MONITORED_EXTENSIONS} AS is_monitored,
       arrival_time AS ingestion_time
FROM files WHERE is_first
"""

FILE_AGES = f"""
WITH {FILES_CTE}
SELECT file_seq, modification_time,
       max(modification_time)
           OVER (ORDER BY file_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       coalesce(modification_time < newest_before - INTERVAL 720 HOURS, false) AS too_old
FROM files WHERE is_first
"""

FIRST_OCCURRENCES = f"""
WITH {VECTORS_CTE}
SELECT raw_item, file_seq AS first_file_seq, item_pos AS first_item_pos,
       extracted_time AS first_time, point IS NULL AS needs_vector
FROM extracted_items LEFT JOIN vectors USING (raw_item)
QUALIFY row_number() OVER (PARTITION BY raw_item ORDER BY file_seq, item_pos) = 1
"""

UNKNOWN_ITEMS = f"""
WITH {MATCHES_CTE}
SELECT raw_item, count(*) AS n_items, min(extracted_time) AS first_time,
       max(extracted_time) AS last_time
FROM (SELECT DISTINCT * FROM extracted_items) JOIN nearest USING (raw_item)
WHERE NOT is_known GROUP BY raw_item
"""

HOURLY_HIT_RATE = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time) AS hour_start, {METHOD_COUNTS},
       count(*) FILTER (extraction_method = 'LLM'
                        AND processed_item_description = raw_item_description) AS n_fallback,
       n_known / n_items AS hit_rate
FROM invoice_items GROUP BY hour_start
"""

PRODUCT_TOTALS = f"""
WITH {VALID_WRITES_CTE},
counted AS (
    SELECT processed_item_description AS product, ingestion_time, false AS is_new FROM invoice_items
    UNION ALL SELECT unnest(processed_items), ingestion_time, true FROM writes
)
SELECT product, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_new,
       max(ingestion_time) AS last_time
FROM counted GROUP BY product
"""

MATCH_CHANGES = f"""
WITH {VECTORS_CTE}, {ENTRIES_CTE},
arrivals AS (
    SELECT entry_id, processed_item_name AS name, point, NULL::BIGINT AS addition_id FROM entries
    UNION ALL SELECT entry_id, processed_item_name, embedding::DOUBLE[], addition_id FROM ({APPENDED_ENTRIES})
),
offers AS (
    SELECT raw_item, addition_id, min({{'rank': -similarity, 'entry_id': entry_id, 'name': name}}) AS offer
    FROM (SELECT *, {similarity("v.point", "a.point")} AS similarity FROM vectors v, arrivals a)
    WHERE similarity >= 0.9 GROUP BY raw_item, addition_id
),
judged AS (
    SELECT *, min(offer) OVER (PARTITION BY raw_item ORDER BY addition_id NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM offers
)
SELECT raw_item, addition_id, held.entry_id AS old_entry_id, held.name AS old_name,
       offer.entry_id AS new_entry_id, offer.name AS new_name, -offer.rank AS similarity
FROM judged WHERE addition_id IS NOT NULL AND (held IS NULL OR offer.rank < held.rank)
"""

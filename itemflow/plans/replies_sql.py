"""DuckDB reference queries for the `replies` jobs."""

from itemflow.plans.inputs_sql import json_list, rule_name, utc_date

_EXTRACTIONS = f"""
extractions AS (
    SELECT DISTINCT *, {json_list("reply_body", "items")} AS answer FROM extraction_replies
),
answered AS (
    SELECT reply_id, invoice_text, (generate_subscripts(answer, 1) - 1)::INT AS item_pos,
           unnest(answer) ->> '$' AS raw_item
    FROM extractions
)"""

_NAMINGS = f"""
namings AS (
    SELECT DISTINCT *, {json_list("reply_body", "mappings", "raw_item", "processed_item")} AS answer
    FROM naming_replies
),
asked AS (
    SELECT * FROM (
        SELECT reply_id, answer, (generate_subscripts(unknown_items, 1) - 1)::INT AS item_pos,
               unnest(unknown_items) AS raw_item
        FROM namings
    ) WHERE raw_item IS NOT NULL
)"""

EXTRACTED_REPLY_ITEMS = (
    f"WITH {_EXTRACTIONS} SELECT reply_id, item_pos, raw_item FROM answered"
)

UNGROUNDED_ITEMS = rf"""
WITH {_EXTRACTIONS},
folded AS (
    SELECT *, trim(regexp_replace(lower(raw_item), '[ \t-\r]+', ' ', 'g'), ' ') AS needle,
           trim(regexp_replace(lower(invoice_text), '[ \t-\r]+', ' ', 'g'), ' ') AS haystack
    FROM answered
)
SELECT reply_id, item_pos, raw_item FROM folded WHERE needle = '' OR NOT contains(haystack, needle)
"""

RULE_BASED_NAMES = f"""
WITH {_NAMINGS}
SELECT reply_id, item_pos, raw_item, {rule_name("raw_item")} AS processed_item FROM asked
"""

MODEL_ASSIGNED_NAMES = f"""
WITH {_NAMINGS},
named AS (
    SELECT *, list_filter(answer, lambda m: (m ->> 'raw_item') = raw_item)[-1] ->> 'processed_item'
              AS name
    FROM asked
)
SELECT reply_id, item_pos, raw_item, coalesce(name, raw_item) AS processed_item,
       name IS NULL AS is_fallback
FROM named
"""

REPLY_OUTCOMES = f"""
WITH {_EXTRACTIONS}, {_NAMINGS},
calls AS (
    SELECT 'extract' AS stage, reply_time, reply_body, answer FROM extractions
    UNION ALL SELECT 'standardize', reply_time, reply_body, answer FROM namings
)
SELECT stage, {utc_date("reply_time")} AS reply_day, count(*) AS n_replies,
       count(*) - count(reply_body) AS n_missing, count(reply_body) - count(answer) AS n_invalid,
       count(*) FILTER (len(answer) = 0) AS n_empty, count(*) FILTER (len(answer) > 0) AS n_ok,
       coalesce(sum(len(answer)), 0)::BIGINT AS n_values
FROM calls GROUP BY ALL
"""

"""DuckDB reference queries for the `catalog` jobs."""

from itemflow.plans.inputs_sql import (
    ENTRIES_CTE,
    MATCHES_CTE,
    VECTORS_CTE,
    json_list,
    are_parallel_lists,
    rule_name,
    similarity,
    usable,
)

_STORES_CTE = f"""
parsed AS (
    SELECT *, {json_list("metadata_json", "items", "raw_item_name", "processed_item_name")} AS names
    FROM legacy_stores
),
stores AS (
    SELECT *, if(metadata_json IS NULL, 0, len(names)) AS n_names,
           coalesce(len(vectors), 0) AS n_vectors,
           CASE WHEN n_names IS NULL THEN 'bad_names'
                WHEN n_names <> n_vectors THEN 'misaligned'
                WHEN n_vectors = 0 THEN 'empty'
                WHEN len(list_filter(vectors, lambda v: NOT {usable("v")})) > 0 THEN 'bad_vectors'
                ELSE 'ok' END AS status
    FROM parsed
)"""

_LINKS_CTE = f"""{ENTRIES_CTE},
links AS MATERIALIZED (
    SELECT a.entry_id AS older_id, b.entry_id AS newer_id,
           {similarity("a.point", "b.point")} AS similarity,
           a.processed_item_name = b.processed_item_name AS same_name
    FROM entries a, entries b WHERE similarity >= 0.9
)"""

APPENDED_ENTRIES = f"""
WITH additions AS (
    SELECT DISTINCT * FROM pending_entries
    WHERE {are_parallel_lists("raw_items", "processed_items", "embeddings")}
      AND len(list_filter(embeddings, lambda v: NOT {usable("v")})) = 0
),
elements AS (
    SELECT unnest(raw_items) AS raw_item_name, unnest(processed_items) AS processed_item_name,
           TRY_CAST(unnest(embeddings) AS FLOAT[]) AS embedding, addition_id,
           generate_subscripts(raw_items, 1) AS place
    FROM additions
)
SELECT (SELECT coalesce(max(entry_id), -1) FROM catalog_entries)
           + row_number() OVER (ORDER BY addition_id, place) AS entry_id,
       * EXCLUDE (place)
FROM elements
"""

EXPORTED_NAMES = """
SELECT row_number() OVER (ORDER BY entry_id) - 1 AS entry_pos, entry_pos // 1000 AS document_no,
       raw_item_name, processed_item_name
FROM catalog_entries
"""

STORE_AUDIT = (
    f"WITH {_STORES_CTE} SELECT store_id, status, n_names, n_vectors FROM stores"
)

STORE_ENTRIES = f"""
WITH {_STORES_CTE}
SELECT store_id, (generate_subscripts(names, 1) - 1)::INT AS entry_pos,
       unnest(names) ->> 'raw_item_name' AS raw_item_name,
       unnest(names) ->> 'processed_item_name' AS processed_item_name, unnest(vectors) AS embedding
FROM stores WHERE status = 'ok'
"""

REBUILT_CATALOG = f"""
WITH {VECTORS_CTE}
SELECT row_number() OVER (ORDER BY id) - 1 AS entry_id, raw_item_description AS raw_item_name,
       processed_item_description AS processed_item_name, point::FLOAT[] AS embedding,
       id AS source_id
FROM invoice_items JOIN vectors ON raw_item = raw_item_description WHERE extraction_method = 'LLM'
"""

COMPACTED_CATALOG = f"""
WITH {ENTRIES_CTE},
kept AS (SELECT * FROM entries QUALIFY entry_id = min(entry_id) OVER (PARTITION BY point))
SELECT k.entry_id, k.raw_item_name, k.processed_item_name, count(*) - 1 AS n_removed,
       count(*) FILTER (e.processed_item_name <> k.processed_item_name) AS n_other_names
FROM kept k JOIN entries e USING (point) GROUP BY ALL
"""

NEAR_DUPLICATE_PAIRS = (
    f"WITH {_LINKS_CTE} SELECT * FROM links WHERE older_id < newer_id"
)

DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(entry_id, other) AS (
    SELECT entry_id, entry_id FROM catalog_entries
    UNION SELECT entry_id, newer_id FROM reach JOIN links ON older_id = other
),
members AS (
    SELECT entry_id, min(other) AS group_id, any_value(processed_item_name) AS name
    FROM reach JOIN catalog_entries USING (entry_id) GROUP BY entry_id
),
votes AS (SELECT group_id, name, count(*) AS n, min(entry_id) AS oldest FROM members GROUP BY ALL),
summaries AS (
    SELECT group_id, sum(n)::BIGINT AS group_size, count(*) AS n_names,
           first(name ORDER BY n DESC, oldest) AS suggested_name
    FROM votes GROUP BY group_id
)
SELECT entry_id, summaries.* FROM members JOIN summaries USING (group_id)
"""

REPAIRED_NAMES = f"""
SELECT entry_id, raw_item_name AS old_name, {rule_name("raw_item_name")} AS new_name,
       (SELECT count(*) FROM invoice_items WHERE processed_item_description = raw_item_name)
           AS n_item_rows
FROM catalog_entries WHERE processed_item_name = raw_item_name AND new_name <> old_name
"""

CATALOG_ITEM_MISMATCHES = """
WITH named AS (
    SELECT raw_item_description AS raw_item_name, processed_item_description AS processed_item_name,
           count(*) AS n, min(id) AS first_id
    FROM invoice_items WHERE extraction_method = 'LLM' GROUP BY ALL
),
learned AS (
    SELECT raw_item_name, processed_item_name, count(*) AS n, min(entry_id) AS first_entry_id
    FROM catalog_entries GROUP BY ALL
)
SELECT raw_item_name, processed_item_name, coalesce(named.n, 0) AS n_llm_rows,
       coalesce(learned.n, 0) AS n_entries,
       if(n_llm_rows > n_entries, 'entries_missing', 'rows_missing') AS finding,
       first_id, first_entry_id
FROM named FULL JOIN learned USING (raw_item_name, processed_item_name)
WHERE n_llm_rows <> n_entries
"""

CORRECTION_ENTRIES = f"""
WITH {MATCHES_CTE},
verdicts AS (
    SELECT raw_item, entry_id, arg_max(same_product, (review_time, review_id)) AS verdict
    FROM match_reviews WHERE same_product IS NOT NULL GROUP BY ALL
),
confirmed AS (
    SELECT raw_item, arg_min(entry_id, (round(pow(list_distance(v.point, e.point), 2), 6), entry_id)) AS named_after_id
    FROM verdicts JOIN vectors v USING (raw_item) JOIN entries e USING (entry_id) WHERE verdict GROUP BY ALL
),
findings AS (
    SELECT raw_item, named_after_id,
           CASE WHEN is_known AND NOT verdict AND similarity < 1 THEN 'false_hit'
                WHEN NOT is_known AND named_after_id IS NOT NULL THEN 'missed_hit' END AS finding
    FROM nearest LEFT JOIN verdicts USING (raw_item, entry_id) LEFT JOIN confirmed USING (raw_item)
)
SELECT (SELECT coalesce(max(entry_id), -1) FROM catalog_entries) + row_number() OVER (ORDER BY raw_item) AS entry_id,
       raw_item AS raw_item_name, coalesce(e.processed_item_name, {rule_name("raw_item")}) AS processed_item_name,
       finding, named_after_id
FROM findings LEFT JOIN entries e ON e.entry_id = named_after_id WHERE finding IS NOT NULL
"""

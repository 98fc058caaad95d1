"""DuckDB reference queries for the `matching` jobs."""

from itemflow.functions.prompts import NAMING
from itemflow.plans.inputs_sql import (
    BACKLOG_CTE,
    ENTRIES_CTE,
    MATCHES_CTE,
    VECTORS_CTE,
    rule_name,
    similarity,
    usable,
)

_THRESHOLD_PERCENTAGES = "(SELECT range::INT AS threshold_pct FROM range(80, 100))"

FILE_VECTOR_VALIDATION = f"""
WITH looked_up AS (
    SELECT DISTINCT file_seq, item_pos, embedding IS NULL AS missing, {usable("embedding")} AS sound
    FROM extracted_items LEFT JOIN item_vectors USING (raw_item)
)
SELECT file_seq, count(*) AS n_items, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (NOT missing AND NOT sound) AS n_malformed,
       min(item_pos) FILTER (NOT sound) AS first_bad_pos, bool_and(sound) AS accepted
FROM looked_up GROUP BY file_seq
"""

NEAREST_ENTRIES = f"""
WITH {MATCHES_CTE}
SELECT raw_item, entry_id, raw_item_name AS similar_raw_item_name,
       processed_item_name AS similar_processed_item_name, similarity, is_known
FROM nearest LEFT JOIN entries USING (entry_id)
"""

FROZEN_CATALOG_NAMES = f"""
WITH {BACKLOG_CTE}
SELECT file_seq, item_pos, raw_item,
       if(is_known, processed_item_name, {rule_name("raw_item")}) AS processed_item,
       if(is_known, 'VECTORSTORE', 'LLM') AS extraction_method,
       if(is_known, entry_id, NULL) AS entry_id,
       (row_number() OVER (PARTITION BY file_seq ORDER BY NOT is_known, item_pos) - 1)::INT
           AS write_pos
FROM backlog LEFT JOIN entries USING (entry_id)
"""

NAMING_REQUESTS = f"""
WITH {BACKLOG_CTE}
SELECT file_seq, count(*) AS n_unknown,
       string_agg('- ' || raw_item, chr(10) ORDER BY item_pos) AS item_list,
       $${NAMING.instruction}$$ || item_list AS user_message
FROM backlog WHERE NOT is_known GROUP BY file_seq
"""

CANDIDATES_FOR_UNMATCHED = f"""
WITH {MATCHES_CTE},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY raw_item ORDER BY similarity DESC, entry_id))::INT
              AS candidate_rank
    FROM pairs WHERE raw_item IN (SELECT raw_item FROM nearest WHERE NOT is_known)
    QUALIFY candidate_rank <= 5
)
SELECT raw_item, candidate_rank, entry_id, processed_item_name, similarity
FROM ranked JOIN entries USING (entry_id)
"""

AMBIGUOUS_MATCHES = f"""
WITH {MATCHES_CTE},
near AS (
    SELECT raw_item, entry_id, processed_item_name AS name, similarity
    FROM pairs JOIN entries USING (entry_id) WHERE similarity >= 0.9
),
chosen AS (SELECT * FROM near SEMI JOIN nearest USING (raw_item, entry_id))
SELECT c.raw_item, count(DISTINCT r.name) OVER (PARTITION BY c.raw_item) + 1 AS n_names,
       c.entry_id, c.name AS chosen_name, c.similarity,
       r.entry_id AS rival_entry_id, r.name AS rival_name, r.similarity AS rival_similarity
FROM chosen c JOIN near r ON r.raw_item = c.raw_item AND r.name <> c.name
QUALIFY row_number() OVER (PARTITION BY c.raw_item ORDER BY r.similarity DESC, r.entry_id) = 1
"""

ENTRY_USAGE = f"""
WITH {BACKLOG_CTE}
SELECT c.entry_id, count(file_seq) AS n_hits, count(DISTINCT raw_item) AS n_texts,
       count(DISTINCT file_seq) AS n_files, max(extracted_time) AS last_hit_time,
       min(similarity) AS lowest_similarity
FROM catalog_entries c LEFT JOIN backlog b ON b.entry_id = c.entry_id AND is_known GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH {BACKLOG_CTE},
judged AS (
    SELECT threshold_pct, file_seq, raw_item, coalesce(similarity >= threshold_pct / 100, false) AS hit
    FROM {_THRESHOLD_PERCENTAGES} LEFT JOIN backlog ON true
)
SELECT threshold_pct, count(file_seq) AS n_items, count(*) FILTER (hit) AS n_known,
       n_known / nullif(n_items, 0) AS hit_rate,
       count(DISTINCT raw_item) FILTER (NOT hit) AS n_unknown_texts,
       count(DISTINCT file_seq) FILTER (NOT hit) AS n_naming_calls
FROM judged GROUP BY threshold_pct
"""

THRESHOLD_AGREEMENT = f"""
WITH {VECTORS_CTE}, {ENTRIES_CTE},
verdicts AS (
    SELECT same_product, {similarity("v.point", "e.point")} AS similarity
    FROM match_reviews JOIN vectors v USING (raw_item) JOIN entries e USING (entry_id)
),
counted AS (
    SELECT threshold_pct,
           count(*) FILTER (same_product AND similarity >= threshold_pct / 100) AS true_hits,
           count(*) FILTER (NOT same_product AND similarity >= threshold_pct / 100) AS false_hits,
           count(*) FILTER (same_product AND similarity < threshold_pct / 100) AS missed_hits,
           2 * true_hits / greatest(2 * true_hits + false_hits + missed_hits, 1) AS f1
    FROM {_THRESHOLD_PERCENTAGES} LEFT JOIN verdicts ON true GROUP BY threshold_pct
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best FROM counted
"""

"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The `*_sql` modules favor simplicity over performance, so they use cross joins and unpartitioned
windows freely. They never run on Spark.
"""

MONITORED_EXTENSIONS = "('pdf', 'jpg', 'jpeg', 'png')"
WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"


def usable(vector: str) -> str:
    """Return a SQL predicate checking that a vector has 64 elements, all finite as float32."""
    finite_values = f"list_filter({vector}, lambda x: isfinite(TRY_CAST(x AS FLOAT)))"
    return f"coalesce(len({vector}) = 64 AND len({finite_values}) = 64, false)"


def similarity(left: str, right: str) -> str:
    """Return SQL for the similarity of two `point` columns."""
    return f"1 / (1 + round(pow(list_distance({left}, {right}), 2), 6))"


def rule_name(text: str) -> str:
    """Return SQL that standardizes a text the same way as the offline standardizer."""
    return rf"regexp_replace(lower({text}), '(?s)[ \t-\r]+brand#[0-9].*', '')"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def json_list(body: str, key: str, *fields: str) -> str:
    """Return SQL that extracts the JSON array of strings, or objects with string fields, at `key`.

    The expression is null for any other document. DuckDB accepts trailing commas and duplicate
    keys, so those cases are tested separately.
    """
    document = f"CASE WHEN json_valid({body}) THEN {body} END"
    elements = f"json_extract({document}, '$.{key}[*]')"
    paths = [f"$.{field}" for field in fields] or ["$"]
    is_invalid = " OR ".join(
        f"json_type(e, '{path}') IS DISTINCT FROM 'VARCHAR'" for path in paths
    )
    return f"""CASE WHEN json_type({document}, '$.{key}') = 'ARRAY'
        AND len(list_filter({elements}, lambda e: {is_invalid})) = 0 THEN {elements} END"""


def are_parallel_lists(*lists: str) -> str:
    """Return a SQL predicate checking that lists are non-empty, equal in length and null-free."""
    return " AND ".join(
        f"len({name}) > 0 AND len({name}) = len({lists[0]}) AND list_count({name}) = len({name})"
        for name in lists
    )


FILES_CTE = rf"""
decoded AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           lower(regexp_extract(ltrim(file_name, '.'), '\.([^.]*)\z', 1)) AS extension,
           try(decode(content)) AS body,
           file_seq = min(file_seq) OVER (PARTITION BY file_path) AS is_first
    FROM landing_files
),
paged AS (
    SELECT *, CASE WHEN extension = 'pdf' AND starts_with(body, 'PDF:')
                   THEN string_split(body[5:], chr(12)) END AS pages,
           CASE WHEN extension IN {MONITORED_EXTENSIONS}
                THEN regexp_extract(body, '(?s)\A(?:SCAN|IMG):(.*)', 1) END AS picture
    FROM decoded
),
files AS (
    SELECT *, regexp_replace(
               coalesce(array_to_string(list_filter(pages, lambda p: p <> ''), chr(10)), picture, ''),
               '\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z', '', 'g') AS invoice_text,
           CASE WHEN invoice_text = '' THEN 'failed' WHEN pages IS NULL THEN 'ocr' ELSE 'pdf' END
               AS text_method
    FROM paged
)"""

VECTORS_CTE = f"""
vectors AS MATERIALIZED (
    SELECT raw_item, TRY_CAST(embedding AS FLOAT[])::DOUBLE[] AS point
    FROM item_vectors WHERE {usable("embedding")}
)"""

ENTRIES_CTE = f"""
entries AS MATERIALIZED (
    SELECT *, embedding::DOUBLE[] AS point FROM catalog_entries WHERE {usable("embedding")}
)"""

MATCHES_CTE = f"""{VECTORS_CTE}, {ENTRIES_CTE},
pairs AS (
    SELECT raw_item, entry_id, {similarity("v.point", "e.point")} AS similarity
    FROM vectors v, entries e
),
nearest AS (
    SELECT raw_item, arg_min(entry_id, (-similarity, entry_id)) AS entry_id,
           max(similarity) AS similarity, coalesce(max(similarity) >= 0.9, false) AS is_known
    FROM vectors LEFT JOIN pairs USING (raw_item) GROUP BY raw_item
)"""

BACKLOG_CTE = f"""{MATCHES_CTE},
backlog AS (
    SELECT * FROM (SELECT DISTINCT * FROM extracted_items) LEFT JOIN nearest USING (raw_item)
    QUALIFY bool_and(is_known IS NOT NULL) OVER (PARTITION BY file_seq)
)"""

VALID_WRITES_CTE = f"""
writes AS (
    SELECT DISTINCT * FROM pending_writes
    WHERE file_name IS NOT NULL AND ingestion_time IS NOT NULL
      AND {are_parallel_lists("raw_items", "processed_items", "extraction_methods")}
)"""

METHOD_COUNTS = """count(*) AS n_items,
    count(*) FILTER (extraction_method = 'VECTORSTORE') AS n_known,
    count(*) FILTER (extraction_method = 'LLM') AS n_unknown"""

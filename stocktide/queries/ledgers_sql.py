"""DuckDB SQL equivalents of the `ledgers` queries that read tables rather than files."""

from stocktide.queries.series_sql import DAILY_PANEL, WHITESPACE_PATTERN

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_TYPED_RAW_LEDGER = f"""
WITH stripped AS (
    SELECT *, regexp_replace(requisition_date, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS date_text,
           regexp_replace(requisition_qty, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS qty_text
    FROM raw_requisitions
)
SELECT *,
       CASE WHEN regexp_full_match(date_text, '{_TIMESTAMP_PATTERN}') AND NOT starts_with(date_text, '0000')
            THEN try_cast(date_text AS TIMESTAMP) END AS ts,
       CASE WHEN regexp_full_match(qty_text, '{_NUMBER_PATTERN}') AND isfinite(try_cast(qty_text AS DOUBLE))
            THEN try_cast(qty_text AS DOUBLE) END AS signed_qty
FROM stripped
"""

CLEAN_RAW_LEDGER = f"""
SELECT material, description, material_group, uom, site, item_class, ts, abs(signed_qty) AS qty, data_type
FROM ({_TYPED_RAW_LEDGER})
"""

RAW_LEDGER_QUALITY = f"""
SELECT site, count(*) AS n_rows, count(*) - count(material) AS missing_material,
       count(*) - count(requisition_date) AS missing_date, count(requisition_date) - count(ts) AS bad_date,
       count(*) - count(requisition_qty) AS missing_qty, count(requisition_qty) - count(signed_qty) AS bad_qty,
       count(*) FILTER (signed_qty < 0) AS negative_qty,
       count(*) - count(DISTINCT (material, description, material_group, uom, item_class,
                                  requisition_date, requisition_qty, data_type)) AS repeated_rows
FROM ({_TYPED_RAW_LEDGER}) GROUP BY site
"""

SORTED_LEDGER = "SELECT row_number() OVER (ORDER BY ts NULLS LAST, row_id) AS sort_order, * FROM requisitions"

MERGED_LEDGER = """
SELECT row_id, ts, material, qty, item_class, site, note, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN row_id IN (SELECT row_id FROM requisitions) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM requisitions UNION ALL BY NAME SELECT * FROM requisition_updates)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC NULLS LAST) = 1
"""

REFRESHED_DAILY_PANEL = f"""
SELECT refreshed.*, stored.qty AS previous_qty
FROM ({DAILY_PANEL.replace("FROM requisitions", f"FROM ({MERGED_LEDGER})")}) AS refreshed
LEFT JOIN ({DAILY_PANEL}) AS stored USING (material, day)
"""

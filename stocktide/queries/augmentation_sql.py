"""DuckDB SQL reference queries for the `augmentation` stages that involve no randomness."""

from stocktide.queries.ledgers_sql import CLEAN_RAW_LEDGER

DAILY_TRANSACTION_COUNTS = f"""
WITH active AS (
    SELECT site, ts::DATE AS day, count(*) AS n FROM ({CLEAN_RAW_LEDGER}) WHERE ts IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT site, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM active GROUP BY site
),
counts AS (
    SELECT calendar.*, coalesce(n, 0) AS n_rows
    FROM calendar LEFT JOIN active ON calendar.site IS NOT DISTINCT FROM active.site AND calendar.day = active.day
)
SELECT *, min(n_rows) OVER (PARTITION BY site) AS min_rows, max(n_rows) OVER (PARTITION BY site) AS max_rows,
       CASE WHEN min_rows = max_rows THEN 0 ELSE (n_rows - min_rows) / (max_rows - min_rows) END AS scaled
FROM counts
"""

COUNT_WINDOWS = f"""
WITH series AS (
    SELECT site, min(day) AS first_day, list(scaled ORDER BY day) AS scaled,
           unnest(range(count(*) - 15))::INT AS window_no
    FROM ({DAILY_TRANSACTION_COUNTS}) GROUP BY site
)
SELECT site, first_day + window_no AS start_day, window_no, scaled[window_no + 1:window_no + 15] AS scaled_counts
FROM series
"""

BACKFILL_PLAN = f"""
WITH profile AS (
    SELECT CASE WHEN grouping(site) = 1 THEN 'ledger' ELSE 'site' END AS scope, site, count(*) AS n_rows,
           min(ts) AS first_ts, max(ts) AS last_ts, avg(qty) AS mean_qty
    FROM ({CLEAN_RAW_LEDGER}) GROUP BY ROLLUP (site)
)
SELECT *, (epoch_us(last_ts) - epoch_us(first_ts)) // 86400000000 + 1 AS span_days, n_rows / span_days AS rows_per_day,
       CASE WHEN first_ts IS NOT NULL THEN greatest(first_ts::DATE - DATE '2020-01-01', 0) END AS fill_days,
       fill_days // 15 + 1 AS n_segments, 4 * n_rows * fill_days // span_days AS target_rows,
       coalesce(fill_days > 0 AND last_ts::DATE - first_ts::DATE >= 15, false) AS can_fill
FROM profile
"""

CALIBRATED_VOLUME = f"""
WITH series AS (SELECT site, list(n_rows ORDER BY day) AS counts FROM ({DAILY_TRANSACTION_COUNTS}) GROUP BY site),
days AS (
    SELECT plan.site, target_rows, counts, unnest(range(fill_days))::INT AS day_no
    FROM ({BACKFILL_PLAN}) AS plan JOIN series ON plan.site IS NOT DISTINCT FROM series.site
    WHERE scope = 'site' AND can_fill
)
SELECT site, DATE '2020-01-01' + day_no AS day, height::DOUBLE AS curve_value,
       (height * target_rows // sum(height) OVER (PARTITION BY site))::BIGINT AS calibrated_rows
FROM (SELECT *, counts[day_no % len(counts) + 1] AS height FROM days)
"""

ITEM_WEIGHTS = """
WITH records AS (
    SELECT material, description, material_group, uom, site, item_class, count(*) AS record_weight
    FROM raw_requisitions GROUP BY ALL
),
weighted AS (
    SELECT *, (CASE WHEN material IS NULL THEN 1 ELSE sum(record_weight) OVER (PARTITION BY material) END)::BIGINT
              AS id_weight
    FROM records
)
SELECT *, id_weight / sum(id_weight) OVER () AS id_share FROM weighted
"""

"""DuckDB SQL equivalents of the `series` queries, using a simple date spine, joins and window functions."""

# Regex character class matching any Unicode whitespace.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

DAILY_DEMAND = """
SELECT material, ts::DATE AS day,
       coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS qty,
       count(*) AS n_rows,
       last(item_class ORDER BY ts, row_id) FILTER (item_class IS NOT NULL) AS item_class
FROM requisitions
WHERE material IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

DAILY_PANEL = f"""
WITH demand AS ({DAILY_DEMAND}),
calendar AS (
    SELECT material, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM demand GROUP BY material
)
SELECT material, day, (row_number() OVER days)::INT AS day_no, coalesce(qty, 0) AS qty,
       coalesce(item_class, '0') AS day_class,
       coalesce(last_value(item_class IGNORE NULLS) OVER days,
                first_value(item_class IGNORE NULLS) OVER (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                '0') AS carried_class
FROM calendar LEFT JOIN demand USING (material, day)
WINDOW days AS (PARTITION BY material ORDER BY day)
"""

SERIES_CATALOG = f"""
WITH spans AS (
    SELECT material, min(day) AS first_day, max(day) AS last_day, sum(n_rows)::BIGINT AS n_rows,
           coalesce(last(item_class ORDER BY day), '0') AS on_last_day,
           coalesce(last(item_class ORDER BY day) FILTER (item_class IS NOT NULL), '0') AS last_stated
    FROM ({DAILY_DEMAND}) GROUP BY material
)
SELECT material, first_day, last_day, last_day - first_day + 1 AS n_days, n_rows,
       upper(regexp_replace(on_last_day, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')) AS item_class,
       (CASE item_class WHEN 'A' THEN 2.33 WHEN 'C' THEN 1.28 ELSE 1.645 END)::DOUBLE AS z,
       upper(regexp_replace(last_stated, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')) AS known_class,
       (CASE known_class WHEN 'A' THEN 2.33 WHEN 'C' THEN 1.28 ELSE 1.645 END)::DOUBLE AS known_z
FROM spans
"""

LEDGER_END = "SELECT max(ts)::DATE FROM requisitions WHERE material IS NOT NULL"

SERIES_ELIGIBILITY = f"""
WITH panel AS (SELECT *, max(day) OVER (PARTITION BY material) - 90 AS cut FROM ({DAILY_PANEL}))
SELECT material, count(*) AS n_days,
       count(*) FILTER (day_no > 30 AND day < DATE '2024-05-01') AS train_days,
       count(*) FILTER (day_no > 30 AND day >= DATE '2024-05-01') AS test_days,
       train_days >= 30 AND test_days >= 1 AS can_backtest,
       n_days >= 60 AS can_forecast,
       min(cut) AS holdout_start,
       count(*) FILTER (day >= cut) AS holdout_days,
       count(*) FILTER (day_no > 30 AND day < cut) AS fit_days,
       fit_days > 10 AS can_validate
FROM panel GROUP BY material
"""

_CALENDAR_FEATURES = """
    (isodow(day) - 1)::INT AS day_of_week, (isodow(day) > 5)::INT AS is_weekend,
    CASE WHEN month(day) IN (6, 12) THEN 0 ELSE sin(2 * pi() * month(day) / 12) END AS month_sin
"""

MODEL_FEATURES = f"""
SELECT material, day, qty, CASE WHEN day < DATE '2024-05-01' THEN 'train' ELSE 'test' END AS split,
       {_CALENDAR_FEATURES}, day_class,
       lag(qty, 1) OVER days AS lag_1, lag(qty, 7) OVER days AS lag_7,
       lag(qty, 14) OVER days AS lag_14, lag(qty, 28) OVER days AS lag_28,
       avg(qty) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
       avg(qty) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30,
       stddev_samp(qty) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS std_30
FROM ({DAILY_PANEL})
WINDOW days AS (PARTITION BY material ORDER BY day)
QUALIFY day_no > 30
"""

HOLDOUT_FEATURES = f"""
SELECT material, day, (day - holdout_start + 1)::INT AS holdout_no, features.* EXCLUDE (material, day, split)
FROM ({MODEL_FEATURES}) AS features JOIN ({SERIES_ELIGIBILITY}) USING (material)
WHERE can_validate AND day >= holdout_start
"""

SERIES_ENDS = f"""
WITH ends AS (
    SELECT material, max(day) + 1 AS next_day, count(*) AS n_days, arg_max(day_class, day) AS day_class,
           list(qty ORDER BY day DESC) AS back
    FROM ({DAILY_PANEL}) GROUP BY material
)
SELECT material, next_day, n_days, day_class,
       back[1] AS lag_1, coalesce(back[7], 0) AS lag_7, coalesce(back[14], 0) AS lag_14,
       coalesce(back[28], 0) AS lag_28,
       CASE WHEN n_days >= 7 THEN list_avg(back[1:7]) ELSE 0 END AS mean_7,
       CASE WHEN n_days >= 30 THEN list_avg(back[1:30]) ELSE 0 END AS mean_30,
       CASE WHEN n_days >= 30 THEN list_stddev_samp(back[1:30]) ELSE 0 END AS std_30
FROM ends
"""

NEXT_STEP_FEATURES = f"""
SELECT material, day, (day - next_day)::INT AS idle_days, {_CALENDAR_FEATURES},
       day_class, lag_1, lag_7, lag_14, lag_28, mean_7, mean_30, std_30
FROM (SELECT *, ({LEDGER_END}) + 1 AS day FROM ({SERIES_ENDS}))
WHERE n_days >= 60
"""

CLASS_CODES = f"""
SELECT material, day_class, (rank() OVER (PARTITION BY material ORDER BY day_class) - 1)::INT AS class_code,
       count(*) AS n_days
FROM ({DAILY_PANEL}) GROUP BY material, day_class
"""

FUTURE_CALENDAR = f"""
WITH steps AS (
    SELECT material, item_class, z, unnest(generate_series(1, DATE '2025-12-31' - ({LEDGER_END})))::INT AS step_no
    FROM ({SERIES_CATALOG}) WHERE n_days >= 60
)
SELECT material, day, step_no, day >= DATE '2025-06-01' AS reported, {_CALENDAR_FEATURES}, item_class, z
FROM (SELECT *, ({LEDGER_END}) + step_no AS day FROM steps)
"""

DEMAND_INTERMITTENCY = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (qty > 0) OVER (PARTITION BY material ORDER BY day) AS run FROM ({DAILY_PANEL})
),
runs AS (SELECT *, count(*) FILTER (qty <= 0) OVER (PARTITION BY material, run) AS run_days FROM marked)
SELECT material, count(*) AS n_days, count(*) FILTER (qty > 0) AS demand_days,
       count(*) FILTER (qty <= 0) / count(*) AS idle_share,
       avg(qty) FILTER (qty > 0) AS mean_size, stddev_samp(qty) FILTER (qty > 0) AS size_std,
       max(run_days) AS longest_idle_run, ({LEDGER_END}) - max(day) AS stale_days
FROM runs GROUP BY material
"""

"""DuckDB SQL equivalents of the `baselines` queries. Forecasts are recursive, one day per step."""

from stocktide.queries.series_sql import (
    DAILY_PANEL,
    LEDGER_END,
    MODEL_FEATURES,
    SERIES_CATALOG,
    SERIES_ELIGIBILITY,
)

_SCORED_PLAN = f"""
WITH scored AS (
    SELECT material, day, qty, greatest(mean_7, 0) AS prediction,
           stddev_pop(qty - greatest(mean_7, 0)) OVER (PARTITION BY material) AS sigma
    FROM ({MODEL_FEATURES})
    WHERE split = 'test' AND material IN (SELECT material FROM ({SERIES_ELIGIBILITY}) WHERE can_backtest)
)
SELECT day, material, qty AS actual_qty, round_even(prediction, 0)::BIGINT AS predicted_qty, item_class,
       ceil(z * sigma - 1e-9)::BIGINT AS safety_stock,
       ceil(prediction + z * sigma - 1e-9)::BIGINT AS recommended_qty, z, sigma
FROM scored JOIN ({SERIES_CATALOG}) USING (material)
"""

BASELINE_BACKTEST_PLAN = f"SELECT * EXCLUDE (z, sigma) FROM ({_SCORED_PLAN})"

BASELINE_BACKTEST_METRICS = f"""
WITH metrics AS (
    SELECT material, item_class, z, count(*) AS test_days, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss) FILTER (actual_qty > 0)) AS nonzero_rmse,
           avg(abs(miss)) FILTER (actual_qty > 0) AS nonzero_mae,
           min(sigma) AS sigma, min(safety_stock) AS safety_stock
    FROM (SELECT *, actual_qty - predicted_qty AS miss FROM ({_SCORED_PLAN}))
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY item_class, round(rmse, 6), material) AS sort_order FROM metrics
"""

SERVICE_LEVEL_ATTAINMENT = f"""
SELECT item_class, strftime(day, '%Y-%m') AS month,
       (CASE item_class WHEN 'A' THEN 0.99 WHEN 'C' THEN 0.90 ELSE 0.95 END)::DOUBLE AS target_level,
       count(DISTINCT material) AS n_materials, count(*) AS plan_days,
       count(*) FILTER (actual_qty <= recommended_qty) AS covered_days,
       covered_days / plan_days AS attained_level,
       coalesce(sum(actual_qty - recommended_qty) FILTER (actual_qty > recommended_qty), 0) AS shortfall_qty,
       coalesce(sum(recommended_qty - actual_qty) FILTER (actual_qty <= recommended_qty), 0) AS surplus_qty
FROM ({BASELINE_BACKTEST_PLAN}) GROUP BY 1, 2
"""

BASELINE_SAFETY_STOCK = f"""
WITH catalog AS ({SERIES_CATALOG}),
errors AS (
    SELECT material, stddev_pop(qty - greatest((lag_7 + lag_14 + lag_28) / 3, 0)) AS measured
    FROM ({MODEL_FEATURES}) JOIN catalog USING (material)
    WHERE n_days >= 132 AND day >= last_day - 90 GROUP BY material
)
SELECT material, n_days >= 132 AS validated, coalesce(measured, 1) AS sigma, item_class, z,
       ceil(z * sigma - 1e-9)::BIGINT AS safety_stock, ceil(1.28 * sigma - 1e-9)::BIGINT AS stock_90,
       ceil(1.645 * sigma - 1e-9)::BIGINT AS stock_95, ceil(2.33 * sigma - 1e-9)::BIGINT AS stock_99
FROM catalog LEFT JOIN errors USING (material) WHERE n_days >= 60
"""

# Forecast steps for three runs per material: 'padded' zero-fills the history up to the ledger's end, 'spliced'
# continues directly from the last observed quantity, and 'hidden' holds out and forecasts the material's last 91 days.
# `back` is the quantity history, newest first.
_FORECAST_STEPS = f"""
WITH RECURSIVE series AS (
    SELECT material, max(day) AS last_day, ({LEDGER_END}) AS ledger_end, list(qty ORDER BY day DESC) AS back
    FROM ({DAILY_PANEL}) GROUP BY material HAVING count(*) >= 60
),
starts AS (
    SELECT 'padded' AS run, material, ledger_end AS day, DATE '2025-12-31' AS until,
           list_resize([]::DOUBLE[], ledger_end - last_day, 0) || back AS back
    FROM series
    UNION ALL SELECT 'spliced', material, ledger_end, DATE '2025-12-31', back FROM series
    UNION ALL SELECT 'hidden', material, last_day - 91, last_day, back[92:] FROM series WHERE len(back) >= 132
),
steps AS (
    SELECT run, material, day, until, back[1:28] AS back, 0 AS step_no FROM starts
    UNION ALL
    SELECT run, material, day + 1, until,
           [CASE WHEN isodow(day + 1) > 5 OR prediction < 0.6 THEN 0 ELSE round_even(prediction, 0) END] || back[1:27],
           step_no + 1
    FROM (SELECT *, (back[7] + back[14] + back[28]) / 3 AS prediction FROM steps) WHERE day < until
)
SELECT run, material, day, step_no, back[1]::BIGINT AS forecast_qty FROM steps WHERE step_no > 0
"""

BASELINE_FORECAST_DAILY = f"""
SELECT day, material, item_class, forecast_qty, safety_stock
FROM ({_FORECAST_STEPS}) JOIN ({BASELINE_SAFETY_STOCK}) USING (material)
WHERE run = 'padded' AND day >= DATE '2025-06-01'
"""

BASELINE_FORECAST_MONTHLY = f"""
WITH months AS (
    SELECT material, item_class, strftime(day, '%Y-%m') AS month, sum(forecast_qty)::BIGINT AS forecast_qty,
           count(*) FILTER (forecast_qty > 0) AS demand_days
    FROM ({BASELINE_FORECAST_DAILY}) GROUP BY ALL
),
year_before AS (
    SELECT material, strftime(day + INTERVAL 1 YEAR, '%Y-%m') AS month, sum(qty) AS qty
    FROM ({DAILY_PANEL}) GROUP BY ALL
)
SELECT months.*, coalesce(qty, 0) AS last_year_qty FROM months LEFT JOIN year_before USING (material, month)
"""

IDLE_TAIL_EFFECT = f"""
SELECT material, (({LEDGER_END}) - min(last_day))::INT AS idle_days,
       coalesce(sum(forecast_qty) FILTER (run = 'padded' AND day >= DATE '2025-06-01'), 0)::BIGINT AS padded_qty,
       coalesce(sum(forecast_qty) FILTER (run = 'spliced' AND day >= DATE '2025-06-01'), 0)::BIGINT AS spliced_qty,
       spliced_qty - padded_qty AS excess_qty
FROM ({SERIES_CATALOG}) LEFT JOIN ({_FORECAST_STEPS}) USING (material)
WHERE n_days >= 60 GROUP BY material
"""

HORIZON_ERROR = f"""
SELECT item_class, step_no, count(*) AS n_materials, avg(qty - forecast_qty) AS bias,
       avg(abs(qty - forecast_qty)) AS mae, sqrt(avg((qty - forecast_qty) ^ 2)) AS rmse
FROM ({_FORECAST_STEPS}) JOIN ({DAILY_PANEL}) USING (material, day) JOIN ({SERIES_CATALOG}) USING (material)
WHERE run = 'hidden' GROUP BY ALL
"""

"""DuckDB SQL batch queries that compute the expected final results of the `streams` queries."""

from stocktide.queries.baselines_sql import BASELINE_BACKTEST_PLAN
from stocktide.queries.ledgers_sql import CLEAN_RAW_LEDGER, MERGED_LEDGER
from stocktide.queries.series_sql import DAILY_DEMAND

PLAN_BREACHES = f"""
SELECT material, day, plan.item_class, recommended_qty, qty AS actual_qty, n_rows, qty - recommended_qty AS excess_qty
FROM ({BASELINE_BACKTEST_PLAN}) AS plan JOIN ({DAILY_DEMAND}) USING (material, day)
WHERE qty > recommended_qty
"""

TRANSACTION_COUNTS = f"""
SELECT site, ts::DATE AS day, count(*) AS n_rows, count(qty) AS n_quantities, avg(qty) AS mean_qty
FROM ({CLEAN_RAW_LEDGER}) GROUP BY ALL
"""

CORRECTED_MONTHLY_DEMAND = f"""
SELECT material, strftime(ts, '%Y-%m') AS month, count(*) AS n_rows, count(update_id) AS updated_rows,
       coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS qty
FROM ({MERGED_LEDGER}) WHERE material IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

"""DuckDB reference queries over a dataset's tables for the exactly reproducible model outputs."""

from strata.silver.sql import VALID_SALES, join_dimensions_sql

CUSTOMER_RFM_FEATURES = f"""
SELECT id_cliente, greatest(DATE '2026-07-21' - max(dt), 0)::INT AS recency_days,
       count(*) AS qtd_vendas, sum(cents) / 100 AS receita
FROM {VALID_SALES} GROUP BY ALL"""

PURCHASE_HISTORY = f"""
SELECT id_cliente, count(*) FILTER (dt < DATE '2026-06-01') AS n_history,
       (DATE '2026-06-01' - max(dt) FILTER (dt < DATE '2026-06-01'))::INT AS recency_days,
       bool_or(ano = 2026 AND mes = 6) AS bought
FROM {VALID_SALES} GROUP BY id_cliente HAVING n_history > 0"""

REVENUE_FORECAST = f"""
WITH daily AS (
         SELECT cliente_regiao, produto_categoria, dt - DATE '2025-07-22' AS t,
                sum(cents) / 100 AS y
         FROM {join_dimensions_sql(VALID_SALES)} WHERE dt BETWEEN DATE '2025-07-22' AND DATE '2026-07-20'
         GROUP BY ALL),
     calendar AS (
         SELECT *, unnest(range(364 + 14)) AS t
         FROM (SELECT DISTINCT cliente_regiao, produto_categoria FROM daily)),
     centred AS (
         SELECT cliente_regiao, produto_categoria, t, coalesce(y, 0) AS revenue,
                avg(coalesce(y, 0)) FILTER (t < 364) OVER weekday AS mean_y,
                t - avg(t) FILTER (t < 364) OVER weekday AS x
         FROM calendar LEFT JOIN daily USING (cliente_regiao, produto_categoria, t)
         WINDOW weekday AS (PARTITION BY cliente_regiao, produto_categoria, t % 7)),
     fitted AS (
         SELECT *, regr_slope(revenue - mean_y, x) FILTER (t < 364)
                       OVER (PARTITION BY cliente_regiao, produto_categoria) AS slope
         FROM centred)
SELECT cliente_regiao, produto_categoria, DATE '2025-07-22' + t::INT AS dt,
       mean_y + slope * x AS forecast, slope AS daily_trend
FROM fitted WHERE t >= 364"""

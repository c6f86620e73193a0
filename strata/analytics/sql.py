"""DuckDB reference SQL for the analytics queries, run against a dataset's tables."""

from string import ascii_lowercase, ascii_uppercase

from strata.gold.sql import MEAN_TICKET
from strata.silver.sql import (
    CURRENT_SALES,
    VALID_SALES,
    customers,
    join_dimensions_sql,
    products,
)

_PURCHASE_WINDOW = "PARTITION BY id_cliente ORDER BY data_venda, id_venda"

CUSTOMER_TOTALS_OF_DAY = f"""
SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, id_cliente NULLS LAST) AS position
FROM (SELECT id_cliente, sum(cents) / 100 AS total
      FROM {CURRENT_SALES} WHERE dt = DATE '2026-06-01' GROUP BY ALL)"""

CUSTOMER_YEAR_TOTALS = f"""
SELECT id_cliente, ano, count(*) AS qtd_pedidos, count(cents) AS n_priced,
       sum(cents) / 100 AS total, {MEAN_TICKET} AS ticket_medio, max(data_venda) AS ultima_venda
FROM {CURRENT_SALES} GROUP BY ALL"""

BUYING_CUSTOMERS = f"""
SELECT id_cliente, nome, regiao FROM {customers()}
WHERE id_cliente IN (SELECT id_cliente FROM {VALID_SALES})"""

SALES_WITH_ADDRESS = f"""
SELECT id_venda, id_cliente, data_venda, valor_total, regiao, cidade
FROM {CURRENT_SALES} s JOIN clientes_pii USING (id_cliente)"""

TOP_PURCHASES = " UNION ALL ".join(
    f"""
SELECT id_cliente, '{criterion}' AS criterion,
       (row_number() OVER (PARTITION BY id_cliente ORDER BY {column} DESC, id_venda))::INT
           AS position,
       id_venda, data_venda, valor_total
FROM {VALID_SALES} QUALIFY position <= 3"""
    for criterion, column in (("largest", "cents"), ("latest", "data_venda"))
)

FIRST_AND_LAST_PURCHASE = f"""
WITH s AS (SELECT *, row_number() OVER ({_PURCHASE_WINDOW}) AS place,
                  count(*) OVER (PARTITION BY id_cliente) AS n FROM {VALID_SALES})
SELECT f.id_cliente, f.n AS qtd_vendas,
       f.id_venda AS first_id_venda, f.data_venda AS first_data_venda,
       trim(f.canal, ' ') AS first_canal, f.valor_total AS first_valor_total,
       l.id_venda AS last_id_venda, l.data_venda AS last_data_venda,
       trim(l.canal, ' ') AS last_canal, l.valor_total AS last_valor_total
FROM s f JOIN s l ON f.id_cliente = l.id_cliente WHERE f.place = 1 AND l.place = l.n"""

PURCHASE_GAPS = f"""
SELECT id_venda, id_cliente, data_venda,
       lag(id_venda) OVER w AS prev_id_venda, lead(id_venda) OVER w AS next_id_venda,
       (epoch_us(data_venda) - epoch_us(lag(data_venda) OVER w)) // 1000000 AS seconds_since_prev,
       (epoch_us(lead(data_venda) OVER w) - epoch_us(data_venda)) // 1000000 AS seconds_to_next
FROM {VALID_SALES} WINDOW w AS ({_PURCHASE_WINDOW})"""

RUNNING_TOTALS = f"""
SELECT id_venda, id_cliente, row_number() OVER ({_PURCHASE_WINDOW}) AS purchase_number, valor_total,
       sum(cents) OVER ({_PURCHASE_WINDOW}) / 100 AS running_total,
       avg(cents::DOUBLE) OVER ({_PURCHASE_WINDOW} ROWS 2 PRECEDING) / 100 AS moving_average
FROM {VALID_SALES}"""

# Exact distinct counts, used to validate the monthly estimates.
MONTHLY_BUYERS = f"""
WITH s AS (SELECT *, row_number() OVER ({_PURCHASE_WINDOW}) = 1 AS is_first FROM {VALID_SALES})
SELECT ano, mes, count(*) AS qtd_vendas, count(DISTINCT id_cliente) AS customers,
       (sum(count(*) FILTER (is_first)) OVER (ORDER BY ano, mes))::BIGINT AS customers_to_date
FROM s GROUP BY ano, mes"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE
    numbers AS (
        SELECT id_cliente, unnest(['cpf', 'telefone']) AS kind,
               regexp_replace(unnest([cpf, telefone]), '[^0-9]', '', 'g') AS value
        FROM clientes_pii),
    identifiers AS (
        SELECT * FROM numbers WHERE length(value) = 11 AND value <> '00000000000'
        UNION ALL
        SELECT id_cliente, 'email',
               translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
        FROM clientes_pii WHERE contains(email, '@')),
    spokes AS (SELECT id_cliente AS a, min(id_cliente) OVER (PARTITION BY kind, value) AS b
               FROM identifiers),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached(origin, id_cliente) AS (
        SELECT id_cliente, id_cliente FROM clientes_pii
        WHERE id_cliente NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT origin, b FROM reached JOIN links ON a = id_cliente WHERE b > origin)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id_cliente, min(origin) AS group_id FROM reached GROUP BY ALL)"""

PRODUCT_COVERAGE = f"""
SELECT p.id_produto, categoria, marca, count(id_venda) AS qtd_vendas,
       coalesce(sum(quantidade), 0)::BIGINT AS n_units, coalesce(sum(cents), 0) / 100 AS receita,
       max(data_venda) AS ultima_venda
FROM {products()} p LEFT JOIN {VALID_SALES} s ON p.id_produto = s.id_produto GROUP BY ALL"""

BRAND_RANKS = f"""
SELECT *, (rank() OVER w)::INT AS sales_rank, (dense_rank() OVER w)::INT AS sales_tier
FROM (SELECT ano, mes, produto_categoria, produto_marca, count(*) AS qtd_vendas,
             sum(cents) / 100 AS receita
      FROM {join_dimensions_sql(VALID_SALES)} WHERE produto_marca IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY ano, mes, produto_categoria ORDER BY qtd_vendas DESC)"""

TRAILING_PRODUCT_REVENUE = f"""
SELECT id_produto, dt, cents / 100 AS receita, sum(cents) OVER w / 100 / 7 AS average_7d,
       (count(*) OVER w)::INT AS active_days_7d
FROM (SELECT id_produto, dt, sum(cents) AS cents
      FROM {VALID_SALES} WHERE id_produto IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY id_produto ORDER BY dt RANGE INTERVAL 6 DAY PRECEDING)"""

JULY_BY_REGION_AND_CATEGORY = f"""
SELECT *, (row_number() OVER (ORDER BY receita DESC NULLS LAST, cliente_regiao, produto_categoria))
              ::INT AS position
FROM (SELECT cliente_regiao, produto_categoria, sum(cents) / 100 AS receita
      FROM {join_dimensions_sql(CURRENT_SALES)} WHERE ano = 2026 AND mes = 7 GROUP BY ALL)"""

VALUE_BAND_MIX = f"""
SELECT ano, mes,
       CASE WHEN valor_total < 100 THEN 'baixo' WHEN valor_total < 1000 THEN 'medio' ELSE 'alto' END
           AS faixa_valor,
       count(*) AS qtd_vendas, sum(cents) / 100 AS receita,
       sum(cents) / sum(sum(cents)) OVER (PARTITION BY ano, mes) AS revenue_share
FROM {VALID_SALES} GROUP BY 1, 2, 3"""

CAMPAIGN_TOTALS = f"""
SELECT id_campanha, nome, count(id_venda) AS qtd_vendas, coalesce(sum(cents), 0) / 100 AS receita,
       count(DISTINCT id_cliente) AS n_customers
FROM campanhas LEFT JOIN {VALID_SALES} s
  ON inicio <= data_venda AND data_venda < coalesce(fim, TIMESTAMP 'infinity')
GROUP BY ALL"""

LARGE_SALES_IN_ORDER = f"""
SELECT row_number() OVER (ORDER BY cents DESC, id_venda) AS position,
       id_venda, id_cliente, data_venda, valor_total
FROM {CURRENT_SALES} WHERE valor_total > 100"""

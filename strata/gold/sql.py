"""DuckDB reference queries over a dataset's tables, used by the tests to verify the Gold jobs."""

from strata.silver.sql import (
    CURRENT_SALES,
    VALID_SALES,
    apply_corrections_sql,
    derive_columns_sql,
    join_dimensions_sql,
    latest,
)

# Mean of ``cents``, rounded half away from zero. Integer arithmetic keeps ties exact.
MEAN_TICKET = """
    ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0))
    * sign(sum(cents)) / 100"""

_HEADLINE_MEASURES = f"""
    sum(cents) / 100 AS receita, count(*) AS qtd_vendas, {MEAN_TICKET} AS ticket_medio,
    max(data_venda) AS ultima_venda"""


def dashboard_sql(silver: str) -> str:
    return f"""
SELECT cliente_regiao, produto_categoria, ano, mes, {_HEADLINE_MEASURES}
FROM {silver} WHERE is_valid GROUP BY ALL"""


REVENUE_BY_REGION_CATEGORY_MONTH = dashboard_sql(join_dimensions_sql(CURRENT_SALES))

CORRECTED_DASHBOARD = f"""
WITH merged AS {derive_columns_sql(apply_corrections_sql(latest("vendas")))},
     touched AS (SELECT ano, mes FROM (SELECT id_venda, ano, mes FROM {CURRENT_SALES}
                                       UNION ALL SELECT id_venda, ano, mes FROM merged)
                 WHERE id_venda IN (SELECT id_venda FROM correcoes))
SELECT g.*, EXISTS (SELECT 1 FROM touched t WHERE t.ano = g.ano AND t.mes = g.mes) AS refreshed
FROM ({dashboard_sql(join_dimensions_sql("merged"))}) g"""

SALES_BY_CHANNEL_AND_DAY = f"""
SELECT dt, trim(canal, ' ') AS canal, sum(cents) / 100 AS receita, count(*) AS qtd_vendas,
       sum(quantidade)::BIGINT AS n_units, count(DISTINCT id_cliente) AS n_customers,
       {MEAN_TICKET} AS ticket_medio
FROM {VALID_SALES} GROUP BY 1, 2"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY receita DESC, id_cliente))::INT AS position, *
FROM (SELECT id_cliente, cliente_nome, cliente_regiao, {_HEADLINE_MEASURES}
      FROM {join_dimensions_sql(VALID_SALES)} GROUP BY ALL)
ORDER BY 1 LIMIT 100"""

NET_REVENUE = f"""
WITH refunds AS (
    SELECT id_venda, sum((valor_devolvido::DECIMAL(18, 2) * 100)::BIGINT) AS refunded
    FROM (SELECT DISTINCT * FROM devolucoes) WHERE valor_devolvido > 0 GROUP BY ALL)
SELECT produto_categoria, ano, mes, sum(cents) / 100 AS receita, count(*) AS qtd_vendas,
       count(refunded) AS n_returned, coalesce(sum(refunded), 0) / 100 AS valor_devolvido,
       (sum(cents) - coalesce(sum(refunded), 0)) / 100 AS receita_liquida
FROM {join_dimensions_sql(VALID_SALES)} s LEFT JOIN refunds USING (id_venda) GROUP BY ALL"""

GATE_OUTCOMES = f"""
WITH s AS {CURRENT_SALES},
     scopes AS (
         SELECT 'all' AS scope, count(*) AS n_checked,
                count(*) FILTER (cents IS NULL OR cents <= 0) AS n_failed FROM s
         UNION ALL SELECT 'valid', count(*), 0 FROM s WHERE is_valid),
     runs AS (SELECT unnest(['block', 'alert']) AS on_fail, * FROM scopes)
SELECT *, CASE WHEN n_failed = 0 THEN 'passed' ELSE on_fail || 'ed' END AS outcome,
       if(outcome = 'blocked', 0, (SELECT count(*) FROM s WHERE is_valid)) AS n_published,
       if(outcome = 'blocked', 0, (SELECT coalesce(sum(cents), 0) FROM s WHERE is_valid)) / 100
           AS receita
FROM runs"""

LAYER_AGREEMENT = f"""
SELECT cliente_regiao, sum(cents) / 100 AS silver_receita, count(*) AS silver_qtd,
       sum(cents) / 100 AS gold_receita, count(*) AS gold_qtd, true AS agrees
FROM {join_dimensions_sql(VALID_SALES)} GROUP BY 1"""

CELL_SOURCES = f"""
SELECT cliente_regiao, produto_categoria, ano, mes, arquivo_origem, batch_id,
       count(*) AS qtd_vendas, sum(cents) / 100 AS receita,
       sum(cents) / sum(sum(cents)) OVER (PARTITION BY cliente_regiao, produto_categoria, ano, mes)
           AS cell_share
FROM {join_dimensions_sql(VALID_SALES)} GROUP BY 1, 2, 3, 4, 5, 6"""

# Surrogate keys are excluded because their values are arbitrary.
STAR_WITHOUT_KEYS = f"""
SELECT id_venda, id_cliente, id_produto, data_venda, valor_total, cliente_nome, cliente_regiao,
       produto_categoria, produto_marca
FROM {join_dimensions_sql(VALID_SALES)}"""

CUSTOMER_VERSIONS = f"""
WITH opening AS (
         SELECT * FROM {latest("clientes", "id_cliente, ingestao_ts", "nome, regiao")}
         WINDOW w AS (PARTITION BY id_cliente ORDER BY ingestao_ts)
         QUALIFY row_number() OVER w = 1 OR nome IS DISTINCT FROM lag(nome) OVER w
              OR regiao IS DISTINCT FROM lag(regiao) OVER w),
     versions AS (
         SELECT id_cliente, (row_number() OVER w)::INT AS version, nome, regiao,
                ingestao_ts AS valid_from, lead(ingestao_ts) OVER w AS valid_to
         FROM opening WINDOW w AS (PARTITION BY id_cliente ORDER BY ingestao_ts))
SELECT v.*, count(cents) AS qtd_vendas, coalesce(sum(cents), 0) / 100 AS receita
FROM versions v LEFT JOIN {VALID_SALES} s
  ON s.id_cliente = v.id_cliente AND data_venda >= if(version = 1, '-infinity', valid_from)
 AND data_venda < coalesce(valid_to, 'infinity')
GROUP BY ALL"""

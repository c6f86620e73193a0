"""DuckDB reference queries for the data quality reports, run against a dataset's tables."""

from strata.silver.sql import CURRENT_SALES, customers, products

RULE_RESULTS = f"""
WITH sales AS (
         SELECT 'bronze' AS layer, id_venda, valor_unit, data_venda FROM vendas
         UNION ALL SELECT 'silver', id_venda, valor_unit, data_venda FROM {CURRENT_SALES}),
     rules AS (
         SELECT layer, unnest(['id_min', 'price_positive', 'id_unique', 'date_complete']) AS rule
         FROM (VALUES ('bronze'), ('silver')) t(layer)
         UNION ALL SELECT 'pii', unnest(['cpf_length', 'cpf_digits'])),
     checks AS (
         SELECT layer, 'id_min' AS rule, id_venda >= 1 AS sound FROM sales
         UNION ALL SELECT layer, 'price_positive', valor_unit > 0 FROM sales
         UNION ALL SELECT layer, 'id_unique', count(*) OVER (PARTITION BY layer, id_venda) = 1
                   FROM sales
         UNION ALL SELECT layer, 'date_complete', data_venda IS NOT NULL FROM sales
         UNION ALL SELECT 'pii', 'cpf_length', length(cpf) = 11 FROM clientes_pii
         UNION ALL SELECT 'pii', 'cpf_digits', len(regexp_extract_all(cpf, '[0-9]')) = 11
                   FROM clientes_pii),
     counts AS (
         SELECT r.layer, r.rule, count(c.rule) AS checked,
                count(c.rule) FILTER (sound IS NOT TRUE) AS failed
         FROM rules r LEFT JOIN checks c ON r.layer = c.layer AND r.rule = c.rule GROUP BY ALL)
SELECT *, coalesce((checked - failed) / nullif(checked, 0), 1) AS ratio,
       if(rule = 'date_complete', ratio > 0.99, failed = 0) AS passed
FROM counts"""


def _profile_sql(
    column: str, number: str = "NULL", time: str = "NULL", length: str = "NULL"
) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
       count(DISTINCT {column}) AS n_distinct,
       min({number}::DOUBLE) AS min_number, max({number}::DOUBLE) AS max_number,
       min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time,
       min({length}::INT) AS min_length, max({length}::INT) AS max_length
FROM vendas"""


_NUMERIC_COLUMNS = ("id_venda", "id_cliente", "id_produto", "quantidade", "valor_unit")

SALES_PROFILE = " UNION ALL ".join(
    [
        *(_profile_sql(column, number=column) for column in _NUMERIC_COLUMNS),
        _profile_sql("data_venda", time="data_venda"),
        _profile_sql("canal", length="length(canal)"),
    ]
)

FREQUENT_KEY_VALUES = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name,
       (row_number() OVER (ORDER BY n DESC, {column} NULLS FIRST))::INT AS position,
       {column}::VARCHAR AS key_value, n AS n_rows, n / sum(n) OVER () AS row_share,
       n / avg(n) OVER () AS times_mean
FROM (SELECT {column}, count(*) AS n FROM vendas GROUP BY 1) QUALIFY position <= 10"""
    for column in ("id_venda", "id_cliente", "id_produto", "dt_ingestao")
)

# Exact counts used as the baseline for the cardinality estimates.
KEY_CARDINALITIES = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count({column}) AS n_values,
       count(DISTINCT {column}) AS n_distinct FROM vendas"""
    for column in ("id_venda", "id_cliente", "id_produto", "canal", "dt_ingestao")
)

FOREIGN_KEY_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{child}.{key}' AS link, count(*) AS n_rows, count(*) - count({key}) AS n_null,
       count({key}) FILTER (known) AS n_matched, count({key}) FILTER (NOT known) AS n_orphan,
       count(DISTINCT {key}) FILTER (NOT known) AS n_orphan_keys
FROM (SELECT {key}, {key} IN (SELECT {key} FROM {parent}) AS known FROM {child})"""
    for child, key, parent in (
        ("vendas", "id_cliente", "clientes"),
        ("vendas", "id_produto", "produtos"),
        ("devolucoes", "id_venda", "vendas"),
        ("correcoes", "id_venda", "vendas"),
    )
)

ORPHAN_SALES = f"""
SELECT * FROM (
    SELECT id_venda,
           unnest([
               CASE WHEN id_cliente IS NULL THEN 'no_customer'
                    WHEN id_cliente NOT IN (SELECT id_cliente FROM clientes)
                    THEN 'unknown_customer' END,
               CASE WHEN s.id_produto IS NULL THEN 'no_product'
                    WHEN p.id_produto IS NULL THEN 'unknown_product'
                    WHEN p.categoria IS NULL THEN 'no_category' END]) AS problem,
           id_cliente, s.id_produto, valor_total, s.arquivo_origem
    FROM {CURRENT_SALES} s LEFT JOIN {products()} p ON s.id_produto = p.id_produto)
WHERE problem IS NOT NULL"""

DUPLICATE_SALE_IDS = """
WITH loaded AS (
    SELECT id_venda, ingestao_ts, max(ingestao_ts) OVER (PARTITION BY id_venda) AS newest,
           (id_cliente, id_produto, quantidade, valor_unit, data_venda, canal) AS content
    FROM vendas)
SELECT id_venda,
       CASE WHEN count(DISTINCT content) = 1 THEN 'copy'
            WHEN count(DISTINCT content) FILTER (ingestao_ts = newest) > 1 THEN 'conflict'
            ELSE 'revised' END AS kind,
       count(*) AS n_rows, count(DISTINCT content) AS n_contents,
       count(DISTINCT ingestao_ts) AS n_loads,
       min(ingestao_ts) AS first_load, max(ingestao_ts) AS last_load
FROM loaded GROUP BY id_venda HAVING count(*) > 1"""

RECONCILED_CUSTOMERS = f"""
SELECT coalesce(c.id_cliente, p.id_cliente) AS id_cliente,
       CASE WHEN p.id_cliente IS NULL THEN 'only_clientes' WHEN c.id_cliente IS NULL THEN 'only_pii'
            WHEN c.nome IS NOT DISTINCT FROM p.nome AND c.regiao IS NOT DISTINCT FROM p.regiao
            THEN 'same' ELSE 'differs' END AS status,
       c.nome, c.regiao, p.nome AS pii_nome, p.regiao AS pii_regiao
FROM {customers()} c FULL JOIN clientes_pii p ON c.id_cliente = p.id_cliente"""

LOAD_METRICS = f"""
WITH loads AS (
         SELECT batch_id, min(ingestao_ts) AS loaded_at, count(DISTINCT arquivo_origem) AS n_files,
                count(*) AS n_rows FROM vendas GROUP BY ALL),
     firsts AS (SELECT min(batch_id) AS batch_id FROM vendas GROUP BY id_venda),
     s AS {CURRENT_SALES}
SELECT *, n_rows - n_valid - n_invalid AS n_superseded FROM (
    SELECT l.*, (SELECT count(*) FROM firsts f WHERE f.batch_id = l.batch_id) AS n_new,
           (SELECT count(*) FROM s WHERE s.batch_id = l.batch_id AND is_valid) AS n_valid,
           (SELECT count(*) FROM s WHERE s.batch_id = l.batch_id AND NOT is_valid) AS n_invalid
    FROM loads l)"""

ARRIVALS_BY_DAY = """
WITH lines AS (SELECT *, chegada_ts > dt + INTERVAL 26 HOUR AS late
               FROM landing_csv WHERE tabela = 'vendas'),
     calendar AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
                  FROM lines)
SELECT dt,
       CASE WHEN count(arquivo) = 0 THEN 'missing' WHEN bool_and(late) THEN 'late'
            WHEN bool_or(late) THEN 'partial' ELSE 'ready' END AS status,
       count(DISTINCT arquivo) AS n_files, count(DISTINCT arquivo) FILTER (late) AS n_late_files,
       count(arquivo) AS n_lines, count(arquivo) FILTER (late) AS n_late_lines,
       min(chegada_ts) AS first_arrival
FROM calendar LEFT JOIN lines USING (dt) GROUP BY dt"""

ROWS_BY_LOAD_DELAY = """
SELECT *, sum(n_rows) OVER (ORDER BY delay_days NULLS LAST) / (SELECT count(*) FROM vendas)
              AS loaded_share
FROM (SELECT (dt_ingestao - data_venda::DATE)::INT AS delay_days, count(*) AS n_rows
      FROM vendas GROUP BY ALL)"""

_LOADED_SALES = """(
    SELECT *, count(*) OVER (PARTITION BY tabela, ingestao_ts, id_venda) AS copies
    FROM (SELECT 'vendas' AS tabela, * FROM vendas
          UNION ALL BY NAME SELECT 'correcoes' AS tabela, * FROM correcoes))"""

RULE_RESULTS_PER_LOAD = f"""
WITH judged AS (
    SELECT tabela, ingestao_ts, unnest([1, 3, 4, 5]) AS rule_number,
           unnest(['id_venda', 'valor_unit', 'id_venda', 'data_venda']) AS column_name,
           unnest([id_venda >= 1, valor_unit > 0, copies = 1, data_venda IS NOT NULL]) AS sound
    FROM {_LOADED_SALES}
    UNION ALL SELECT 'clientes_pii', NULL, 2, 'cpf', length(cpf) = 11 FROM clientes_pii)
SELECT tabela, ingestao_ts, rule_number, column_name, count(*) AS checked,
       count(*) FILTER (sound IS NOT TRUE) AS failed,
       if(rule_number = 5, 100 * failed < checked, failed = 0) AS passed
FROM judged GROUP BY tabela, ingestao_ts, rule_number, column_name"""

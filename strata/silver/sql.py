"""Reference DuckDB queries over a dataset's tables, used by the tests to verify the Silver jobs.

The functions return subqueries that other packages reuse in their own SQL.
"""

SALE_COLUMNS = (
    "id_venda, id_cliente, id_produto, quantidade, valor_unit, data_venda, canal"
)
SALE_ORDER = (
    "ingestao_ts, data_venda, id_cliente, id_produto, quantidade, valor_unit, canal"
)
LINEAGE_ORDER = f"{SALE_ORDER}, arquivo_origem, batch_id"


def latest(source: str, key: str = "id_venda", order: str = SALE_ORDER) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order.split(", "))
    return f"""(
    SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def derive_columns_sql(source: str) -> str:
    return f"""(
    SELECT *, cents / 100 AS valor_total, data_venda::DATE AS dt,
           year(data_venda)::INT AS ano, month(data_venda)::INT AS mes,
           coalesce(cents > 0 AND id_cliente IS NOT NULL AND data_venda IS NOT NULL, false)
               AS is_valid
    FROM (SELECT *, if(valor_unit::DECIMAL(18, 2)::DOUBLE = valor_unit,
                       (valor_unit::DECIMAL(18, 2) * 100)::BIGINT * quantidade,
                       (valor_unit * quantidade * 100)::BIGINT) AS cents
          FROM {source}))"""


def customers(source: str = "clientes") -> str:
    return latest(source, "id_cliente", "ingestao_ts, nome, regiao")


def products(source: str = "produtos") -> str:
    return latest(source, "id_produto", "ingestao_ts, categoria, marca")


def join_dimensions_sql(
    sales: str, customer_source: str = "clientes", product_source: str = "produtos"
) -> str:
    return f"""(
    SELECT s.*, c.nome AS cliente_nome, coalesce(c.regiao, 'NAO_INFORMADO') AS cliente_regiao,
           coalesce(p.categoria, 'SEM_CATEGORIA') AS produto_categoria, p.marca AS produto_marca
    FROM {sales} s
    LEFT JOIN {customers(customer_source)} c ON s.id_cliente = c.id_cliente
    LEFT JOIN {products(product_source)} p ON s.id_produto = p.id_produto)"""


def apply_corrections_sql(sales: str, corrections: str = "correcoes") -> str:
    return f"""(
    SELECT {SALE_COLUMNS}, ingestao_ts FROM {sales}
    WHERE id_venda NOT IN (SELECT id_venda FROM {corrections})
    UNION ALL SELECT {SALE_COLUMNS}, ingestao_ts FROM {latest(corrections)})"""


def watermark_sql(table: str) -> str:
    return f"(SELECT max(watermark) FROM controle_carga WHERE tabela = '{table}')"


CURRENT_SALES = derive_columns_sql(latest("vendas", order=LINEAGE_ORDER))
VALID_SALES = f"(SELECT * FROM {CURRENT_SALES} WHERE is_valid)"

_SILVER_COLUMNS = """
    id_venda, id_cliente, id_produto, data_venda, dt, trim(canal, ' ') AS canal, cliente_nome,
    cliente_regiao, produto_categoria, produto_marca, quantidade, valor_unit, valor_total, is_valid,
    ano, mes, ingestao_ts"""

SILVER_SALES = f"SELECT {_SILVER_COLUMNS} FROM {join_dimensions_sql(CURRENT_SALES)}"

CORRECTED_SILVER_SALES = f"""
SELECT {_SILVER_COLUMNS} FROM {join_dimensions_sql(derive_columns_sql(apply_corrections_sql(latest("vendas"))))}"""

_EDITED_SALES = latest(
    "(SELECT 0 AS fix, * FROM vendas UNION ALL BY NAME SELECT 1 AS fix, * FROM correcoes)",
    order=SALE_ORDER.replace("ingestao_ts", "ingestao_ts, fix"),
)

EDITED_SILVER_SALES = f"""
SELECT {_SILVER_COLUMNS} FROM {join_dimensions_sql(derive_columns_sql(_EDITED_SALES))} s
WHERE NOT EXISTS (SELECT 1 FROM exclusoes e WHERE e.id_venda = s.id_venda)
  AND NOT EXISTS (SELECT 1 FROM exclusoes e WHERE e.id_cliente = s.id_cliente)"""


def _quarantine_reasons_sql(sales: str) -> str:
    return f"""(
    SELECT {SALE_COLUMNS}, ingestao_ts, valor_total,
           nullif(concat_ws(',', CASE WHEN cents IS NULL THEN 'total_missing' END,
                                 CASE WHEN cents <= 0 THEN 'total_not_positive' END,
                                 CASE WHEN id_cliente IS NULL THEN 'customer_missing' END,
                                 CASE WHEN data_venda IS NULL THEN 'date_missing' END), '')
               AS reasons
    FROM {sales})"""


QUARANTINED_SALES = (
    f"SELECT * FROM {_quarantine_reasons_sql(CURRENT_SALES)} WHERE reasons IS NOT NULL"
)

SALES_AFTER_RELEASE = f"""
WITH before AS {_quarantine_reasons_sql(CURRENT_SALES)},
     fixed AS (
         SELECT c.* FROM {_quarantine_reasons_sql(derive_columns_sql(latest("correcoes")))} c
         JOIN before b USING (id_venda)
         WHERE b.reasons IS NOT NULL AND c.ingestao_ts >= b.ingestao_ts),
     after AS (FROM fixed UNION ALL FROM before ANTI JOIN fixed USING (id_venda))
SELECT a.*, b.reasons AS old_reasons, if(a.reasons IS NULL, 'valid', 'quarantine') AS stored_in
FROM after a JOIN before b USING (id_venda)"""

MASKED_CUSTOMERS = f"""
SELECT c.id_cliente, c.nome, coalesce(c.regiao, 'NAO_INFORMADO') AS regiao,
       repeat('*', length(p.cpf)) AS cpf, sha256(p.email) AS email_hash, c.ingestao_ts
FROM {customers()} c LEFT JOIN clientes_pii p ON c.id_cliente = p.id_cliente"""

SALES_AFTER_DELETIONS = f"""
SELECT id_venda, id_cliente, data_venda, valor_total, ano, mes FROM {CURRENT_SALES} s
WHERE NOT EXISTS (SELECT 1 FROM exclusoes e WHERE e.id_venda = s.id_venda)
  AND NOT EXISTS (SELECT 1 FROM exclusoes e WHERE e.id_cliente = s.id_cliente)"""

MONTHS_BY_VERSION = f"""
WITH early AS (SELECT * FROM correcoes WHERE ingestao_ts < TIMESTAMP '2026-07-21'),
     later AS (SELECT * FROM correcoes WHERE ingestao_ts >= TIMESTAMP '2026-07-21'),
     v0 AS (SELECT {SALE_COLUMNS}, ingestao_ts FROM {latest("vendas")}),
     v1 AS {apply_corrections_sql("v0", "early")},
     v2 AS {apply_corrections_sql("v1", "later")},
     versions AS (SELECT 0 AS version, * FROM v0 UNION ALL SELECT 1, * FROM v1
                  UNION ALL SELECT 2, * FROM v2)
SELECT version, ano, mes, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid,
       coalesce(sum(cents) FILTER (is_valid), 0) / 100 AS receita
FROM {derive_columns_sql("versions")} GROUP BY ALL"""

SALE_CHANGES = f"""
WITH b AS {CURRENT_SALES},
     a AS (SELECT * FROM {derive_columns_sql(apply_corrections_sql(latest("vendas")))} s
           WHERE NOT EXISTS (SELECT 1 FROM exclusoes e WHERE e.id_venda = s.id_venda))
SELECT coalesce(b.id_venda, a.id_venda) AS id_venda,
       CASE WHEN b.id_venda IS NULL THEN 'added' WHEN a.id_venda IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN a.id_venda = b.id_venda THEN concat_ws(',',
           CASE WHEN b.id_cliente IS DISTINCT FROM a.id_cliente THEN 'id_cliente' END,
           CASE WHEN b.id_produto IS DISTINCT FROM a.id_produto THEN 'id_produto' END,
           CASE WHEN b.quantidade IS DISTINCT FROM a.quantidade THEN 'quantidade' END,
           CASE WHEN b.valor_unit IS DISTINCT FROM a.valor_unit THEN 'valor_unit' END,
           CASE WHEN b.data_venda IS DISTINCT FROM a.data_venda THEN 'data_venda' END,
           CASE WHEN b.canal IS DISTINCT FROM a.canal THEN 'canal' END) END AS changed_columns,
       b.valor_total AS total_before, a.valor_total AS total_after
FROM b FULL JOIN a ON a.id_venda = b.id_venda
WHERE changed_columns IS DISTINCT FROM ''"""

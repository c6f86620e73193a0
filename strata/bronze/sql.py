"""DuckDB SQL equivalents of the Bronze queries, run against a dataset's tables."""

from strata.silver.sql import SALE_COLUMNS, LINEAGE_ORDER, latest, watermark_sql

_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?\d+(\.\d+)?",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def parse_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts ``expr`` to ``sql_type``, or gives null if the format does not match."""
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{_TYPE_PATTERNS[sql_type]}')
                    THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"""


def _split_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f))"""


LINES = f"""(
    SELECT *, list_transform(header, lambda h: replace(lower(trim(h, ' ')), ' ', '_')) AS names
    FROM (SELECT *, {_split_fields_sql("cabecalho")} AS header, {_split_fields_sql("linha")} AS fields
          FROM landing_csv))"""

CELLS = f"""(
    SELECT *, names[place] AS column_name, nullif(fields[place], '') AS cell
    FROM (SELECT *, unnest(generate_series(1, len(names))) AS place FROM {LINES}))"""

_NARROWEST_TYPE_CASES = " ".join(
    f"WHEN count({parse_sql('cell', name)}) = count(cell) THEN '{name.lower()}'"
    for name in ("INT", "BIGINT", "DOUBLE", "TIMESTAMP")
)

INFERRED_TYPES = f"""
SELECT arquivo, place::INT AS column_position, column_name, count(cell) AS n_values,
       CASE WHEN count(cell) = 0 THEN 'string' {_NARROWEST_TYPE_CASES} ELSE 'string' END AS inferred_type
FROM {CELLS} GROUP BY 1, 2, 3"""

SCHEMA_DRIFT = f"""
WITH lines AS (
         SELECT *, CASE tabela WHEN 'vendas' THEN {SALE_COLUMNS.split(", ")}
                               WHEN 'clientes' THEN ['id_cliente', 'nome', 'regiao']
                               WHEN 'produtos' THEN ['id_produto', 'categoria', 'marca']
                   END AS wanted
         FROM {LINES} WHERE wanted IS NOT NULL),
     files AS (
         SELECT tabela, arquivo, header, names, wanted, count(*) AS n,
                count(*) - count(nullif(fields[list_position(names, wanted[1])], '')) AS n_no_key
         FROM lines GROUP BY 1, 2, 3, 4, 5),
     placed AS (
         SELECT *, list_position(names, column_name) AS found,
                list_position(wanted, column_name) AS due
         FROM (SELECT *, unnest(list_distinct(names || wanted)) AS column_name FROM files))
SELECT tabela, arquivo, column_name, finding, if(finding = 'null_key', n_no_key, n) AS n_lines
FROM (SELECT *, unnest([
          CASE WHEN found IS NULL THEN 'missing' WHEN due IS NULL THEN 'extra'
               WHEN found <> due THEN 'moved' END,
          CASE WHEN due IS NOT NULL AND header[found] <> column_name THEN 'respelled' END,
          CASE WHEN due = 1 AND found IS NOT NULL AND n_no_key > 0 THEN 'null_key' END]) AS finding
      FROM placed)
WHERE finding IS NOT NULL"""

DISTINCT_SALES = f"SELECT {SALE_COLUMNS}, count(*) AS n_copies FROM vendas GROUP BY ALL"

SALES_AS_OF_JULY = f"""
WITH known AS (SELECT * FROM vendas WHERE ingestao_ts <= TIMESTAMP '2026-07-01')
SELECT {SALE_COLUMNS}, ingestao_ts, batch_id,
       id_venda IN (SELECT id_venda FROM vendas WHERE ingestao_ts > TIMESTAMP '2026-07-01')
           AS reloaded_later
FROM {latest("known", order=LINEAGE_ORDER)}"""

SALES_IN_ENGLISH = f"""
SELECT id_venda::VARCHAR AS sale_id, id_cliente AS customer_id,
       try_cast(quantidade AS TINYINT) AS quantity,
       try_cast(valor_unit AS DECIMAL(18, 2)) AS unit_price, data_venda::DATE AS sale_date,
       canal AS channel, {parse_sql("batch_id", "BIGINT")} AS batch_number
FROM vendas"""

SALES_WITH_NULL_POLICY = """
SELECT id_venda, id_cliente, id_produto, quantidade, coalesce(v.valor_unit, 0) AS valor_unit,
       data_venda, canal,
       id_cliente IS NOT NULL AND id_produto IS NOT NULL AND v.valor_unit IS NOT NULL
           AND data_venda IS NOT NULL AND canal IS NOT NULL AS is_complete
FROM vendas v WHERE quantidade IS NOT NULL"""

DISCOUNTED_PRICES = """
SELECT id_venda, valor_unit, valor_unit * 0.9 AS com_desc, valor_unit * 0.9 AS com_desc_batch
FROM vendas"""

BUILT_IN_DISCOUNTS = (
    "SELECT id_venda, valor_unit, valor_unit * 0.9 AS com_desc FROM vendas"
)

_MESSAGES = """(
    SELECT id_mensagem, recebido_ts, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc
          FROM landing_json))"""

ORDERS = f"""
SELECT id_mensagem, recebido_ts, if(doc IS NULL, 'corrupt', 'ok') AS status,
       doc ->> '$.pedido' AS pedido,
       {parse_sql("(doc ->> '$.data_venda')", "TIMESTAMP")} AS data_venda,
       doc ->> '$.canal' AS canal, try_cast(doc ->> '$.cliente.id_cliente' AS BIGINT) AS id_cliente,
       doc ->> '$.cliente.entrega.cidade' AS cidade,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.itens'), 0) END::INT
           AS n_itens
FROM {_MESSAGES}"""

ORDER_ITEMS = f"""
WITH orders AS (SELECT *, json_extract(doc, '$.itens[*]') AS items FROM {_MESSAGES}),
     items AS (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS place FROM orders)
SELECT id_mensagem, place::INT AS item_index, doc ->> '$.pedido' AS pedido,
       try_cast(doc ->> '$.cliente.id_cliente' AS BIGINT) AS id_cliente,
       try_cast(item ->> '$.id_venda' AS BIGINT) AS id_venda,
       try_cast(item ->> '$.id_produto' AS BIGINT) AS id_produto,
       try_cast(item ->> '$.quantidade' AS INT) AS quantidade,
       CASE WHEN json_type(item, '$.valor_unit') = 'VARCHAR'
            THEN {parse_sql("replace(item ->> '$.valor_unit', ',', '.')", "DOUBLE")}
            ELSE try_cast(item ->> '$.valor_unit' AS DOUBLE) END AS valor_unit,
       CASE WHEN json_type(item, '$.valor_unit') = 'VARCHAR' THEN 'string'
            WHEN valor_unit IS NULL THEN 'missing' ELSE 'number' END AS price_kind
FROM items"""

_INCREMENTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, {watermark_sql(table)} AS old_mark,
           coalesce(max(ingestao_ts), {watermark_sql(table)}) AS new_mark,
           count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches
    FROM {table} WHERE coalesce(ingestao_ts > {watermark_sql(table)}, true)"""
    for table in ("vendas", "clientes", "produtos")
)

EXTRACTED_INCREMENTS = f"""
WITH first_run AS ({_INCREMENTS})
SELECT 1 AS run, * FROM first_run
UNION ALL SELECT 2, tabela, new_mark, new_mark, 0, 0 FROM first_run"""

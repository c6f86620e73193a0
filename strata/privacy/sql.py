"""DuckDB reference queries that compute the privacy jobs' results from a dataset's tables."""

from strata.silver.sql import CURRENT_SALES, VALID_SALES, join_dimensions_sql

_PII_PATTERNS = {
    "cpf": r"\d{3}\.\d{3}\.\d{3}-\d\d",
    "phone": r"\(\d\d\) \d{5}-\d{4}",
    "bare_number": r"(^|\D)\d{11}(\D|$)",
    "email": r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}",
}
_TEXT_COLUMNS = {
    "clientes_pii": ("nome", "regiao", "cpf", "email", "telefone", "cidade"),
    "devolucoes": ("motivo",),
}

PERSONAL_DATA_HITS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS tabela, '{column}' AS column_name, '{pii_type}' AS kind,
       count({column}) AS n_values,
       count(*) FILTER (regexp_matches({column}, '{pattern}')) AS n_hits FROM {table}"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
    for pii_type, pattern in _PII_PATTERNS.items()
)

PSEUDONYMIZED_SALES = f"""
SELECT id_venda, sha256('demo-salt' || id_cliente::VARCHAR) AS cliente_token,
       sha256('demo-salt' || nullif(regexp_replace(cpf, '[^0-9]', '', 'g'), '')) AS cpf_token,
       id_produto, dt, valor_total
FROM {VALID_SALES} s LEFT JOIN clientes_pii USING (id_cliente)"""

SALES_BY_ROLE = f"""
SELECT DISTINCT papel, id_venda, cliente_regiao, data_venda, valor_total
FROM {join_dimensions_sql(CURRENT_SALES)} s JOIN permissoes g ON g.regiao IN ('*', s.cliente_regiao)"""

REGISTRY_BY_ROLE = """
WITH granted AS (
    SELECT papel, id_cliente, bool_or(sensibilidade = 'interno') AS interno,
           bool_or(sensibilidade = 'pii') AS pii
    FROM clientes_pii c JOIN permissoes g ON g.regiao IN ('*', coalesce(c.regiao, 'NAO_INFORMADO'))
    GROUP BY ALL HAVING bool_or(sensibilidade = 'publico'))
SELECT papel, id_cliente, regiao, if(interno, nome, NULL) AS nome,
       if(interno, cidade, NULL) AS cidade, if(pii, cpf, NULL) AS cpf,
       if(pii, email, NULL) AS email, if(pii, telefone, NULL) AS telefone
FROM granted JOIN clientes_pii USING (id_cliente)"""

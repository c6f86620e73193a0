"""DuckDB reference SQL over a dataset's tables for the deterministic output of the layout jobs."""

RAW_SALES_BY_MONTH = """
SELECT year(data_venda)::INT AS ano, month(data_venda)::INT AS mes, count(*) AS n_rows,
       min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM vendas GROUP BY ALL"""

"""DuckDB SQL for what the trend reports return."""

from cadastra.plans.registry_sql import ACTIVE_COMPANIES_FACT_SQL

SEGMENT_GROWTH_SQL = f"""WITH opened AS (
  SELECT uf, cod_cnae_principal, CAST(year(data_inicio_atividade) AS INTEGER) AS ano
  FROM ({ACTIVE_COMPANIES_FACT_SQL}) f WHERE data_inicio_atividade IS NOT NULL),
years AS (SELECT CAST(unnest(range(2015, 2025)) AS INTEGER) AS ano)
SELECT o.uf, o.cod_cnae_principal, y.ano,
  count(*) FILTER (WHERE o.ano = y.ano) AS empresas,
  count(*) FILTER (WHERE o.ano = y.ano - 1) AS empresas_ano_anterior
FROM opened o JOIN years y ON o.ano IN (y.ano, y.ano - 1)
GROUP BY ALL"""

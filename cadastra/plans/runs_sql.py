"""DuckDB SQL stating what the sampling, sink and run jobs return."""

from __future__ import annotations

from cadastra.plans.capital_history_sql import CAPITAL_HISTORY_SNAPSHOT_SQL
from cadastra.plans.quality_sql import QUALITY_REPORT_SQL
from cadastra.plans.registry_sql import (
    ACTIVE_COMPANIES_FACT_SQL,
    DIM_CNAE_SQL,
    DIM_EMPRESA_SQL,
    DIM_NATUREZA_JURIDICA_SQL,
    STG_CNAES_SQL,
    STG_EMPRESAS_SQL,
    STG_ENRICHMENT_SQL,
    STG_ESTABELECIMENTOS_SQL,
    STG_NATUREZAS_SQL,
    STG_SIMPLES_SQL,
    STG_SOCIOS_SQL,
    STD_ESTABELECIMENTOS_SQL,
    RUN_AT,
    RUN_ID,
)
from cadastra.sources.tables import LAYOUTS

_ESTAB = LAYOUTS["estabelecimentos"]
_STD_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "cnpj_basico", "cnpj_ordem", "cod_matriz_filial", "matriz_filial", "nome_fantasia",
    "cod_situacao_cadastral", "situacao_cadastral", "data_situacao_cadastral",
    "data_inicio_atividade", "cod_cnae_principal", "uf", "cod_municipio", "cep",
    "correio_eletronico"])
_REST = [c for c in _ESTAB if c not in ("cnpj_basico", "cnpj_ordem", "cnpj_dv")]
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                   ["carregado_em", "cnpj_basico", "cnpj_ordem", "cnpj_dv", *_REST])

HEAD_SAMPLE_SQL = f"SELECT * FROM estabelecimentos ORDER BY {_ORDER} LIMIT 10000"

ENRICHMENT_CANDIDATES_SQL = f"""SELECT cnpj_basico FROM (
  SELECT DISTINCT cnpj_basico FROM ({HEAD_SAMPLE_SQL}) WHERE cnpj_basico IS NOT NULL)
ORDER BY cnpj_basico LIMIT 0"""

FILTER_BY_KEYS_SQL = """SELECT * FROM socios WHERE cnpj_basico IN (
  SELECT cnpj_basico FROM estabelecimentos
  WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL)"""

COHERENT_SAMPLE_SQL = f"""WITH anchor AS ({HEAD_SAMPLE_SQL}),
keys AS (SELECT DISTINCT cnpj_basico FROM anchor WHERE cnpj_basico IS NOT NULL),
e AS (SELECT * FROM empresas WHERE cnpj_basico IN (SELECT cnpj_basico FROM keys)),
roots AS (SELECT DISTINCT cnpj_basico FROM e WHERE cnpj_basico IS NOT NULL),
s AS (SELECT * FROM socios WHERE cnpj_basico IN (SELECT cnpj_basico FROM keys)),
r AS (SELECT * FROM simples WHERE cnpj_basico IN (SELECT cnpj_basico FROM keys))
SELECT 'empresas' AS tabela, count(*) AS linhas, 0::BIGINT AS descartadas FROM e
UNION ALL SELECT 'estabelecimentos',
  count(*) FILTER (WHERE cnpj_basico IN (SELECT cnpj_basico FROM roots)),
  count(*) FILTER (WHERE cnpj_basico IS NULL OR cnpj_basico NOT IN (SELECT cnpj_basico FROM roots))
  FROM anchor
UNION ALL SELECT 'socios',
  count(*) FILTER (WHERE cnpj_basico IN (SELECT cnpj_basico FROM roots)),
  count(*) FILTER (WHERE cnpj_basico IS NULL OR cnpj_basico NOT IN (SELECT cnpj_basico FROM roots))
  FROM s
UNION ALL SELECT 'simples',
  count(*) FILTER (WHERE cnpj_basico IN (SELECT cnpj_basico FROM roots)),
  count(*) FILTER (WHERE cnpj_basico IS NULL OR cnpj_basico NOT IN (SELECT cnpj_basico FROM roots))
  FROM r
UNION ALL SELECT 'cnaes', count(*), 0 FROM cnaes
UNION ALL SELECT 'naturezas', count(*), 0 FROM naturezas"""

CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in LAYOUTS["socios"]) + " FROM socios"

_RAW = ["empresas", "estabelecimentos", "socios", "simples", "respostas_api", "cnaes", "naturezas"]

LAND_PARTITIONED_BY_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, CAST(carregado_em AT TIME ZONE 'UTC' AS DATE) AS dt, "
    f"count(*) AS linhas FROM {t} GROUP BY 2" for t in _RAW)

WRITE_MONTHLY_LAYOUT_SQL = f"""SELECT CAST(date_trunc('month', data_situacao_cadastral) AS DATE) AS mes,
  count(*) AS linhas FROM ({STG_ESTABELECIMENTOS_SQL}) GROUP BY 1"""

_WIDE = ", ".join(_ESTAB[:21])
_NULLS = ", ".join(f"NULL::VARCHAR AS {c}" for c in _ESTAB[21:])
WIDEN_SCHEMA_APPEND_SQL = f"""SELECT {_WIDE}, {_NULLS}, carregado_em FROM estabelecimentos
WHERE carregado_em < TIMESTAMPTZ '2024-07-01 00:00:00+00'
UNION ALL
SELECT {', '.join(_ESTAB)}, carregado_em FROM estabelecimentos
WHERE carregado_em >= TIMESTAMPTZ '2024-07-01 00:00:00+00'"""

RETAIN_RECENT_LOADS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, "
    f"count(*) FILTER (WHERE CAST(carregado_em AT TIME ZONE 'UTC' AS DATE) >= DATE '2024-10-03') "
    f"AS mantidas, "
    f"count(*) FILTER (WHERE CAST(carregado_em AT TIME ZONE 'UTC' AS DATE) < DATE '2024-10-03') "
    f"AS removidas FROM {t}" for t in _RAW)

REGISTRY_FULL_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [
        ("capital_history_snapshot", CAPITAL_HISTORY_SNAPSHOT_SQL),
        ("stg_empresas", STG_EMPRESAS_SQL), ("stg_estabelecimentos", STG_ESTABELECIMENTOS_SQL),
        ("stg_socios", STG_SOCIOS_SQL), ("stg_simples", STG_SIMPLES_SQL),
        ("stg_cnaes", STG_CNAES_SQL), ("stg_naturezas", STG_NATUREZAS_SQL),
        ("stg_enrichment", STG_ENRICHMENT_SQL), ("dim_cnae", DIM_CNAE_SQL),
        ("dim_natureza_juridica", DIM_NATUREZA_JURIDICA_SQL), ("dim_empresa", DIM_EMPRESA_SQL),
        ("active_companies_fact", ACTIVE_COMPANIES_FACT_SQL),
        ("quality_report", QUALITY_REPORT_SQL),
    ])

APPROX_TOP_MUNICIPALITIES_SQL = """WITH g AS (
  SELECT trim(municipio) AS cod_municipio, count(*) AS n FROM estabelecimentos GROUP BY 1)
SELECT cod_municipio, CAST(n AS DOUBLE) AS linhas_estimadas FROM g
WHERE cod_municipio IS NOT NULL AND n >= 0.01 * (SELECT count(*) FROM estabelecimentos)"""

ESTABLISHMENTS_INCREMENTAL_SQL = f"""WITH std AS ({STD_ESTABELECIMENTOS_SQL})
SELECT * EXCLUDE (rn_, null_stamp_), {RUN_AT} AS atualizado_em, {RUN_ID} AS execucao_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj, null_stamp_ ORDER BY carregado_em DESC, {_STD_TIES}) AS rn_
  FROM (SELECT *, CASE WHEN cnpj IS NULL THEN carregado_em END AS null_stamp_ FROM std))
WHERE rn_ = 1"""

STREAM_ACTIVE_BY_STATE_SQL = f"""SELECT uf, count(*) AS estabelecimentos,
  count(*) FILTER (WHERE cod_situacao_cadastral = '02') AS ativos
FROM ({STG_ESTABELECIMENTOS_SQL}) GROUP BY uf"""

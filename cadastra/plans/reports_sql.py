"""DuckDB SQL stating what the analytical reports return."""

from __future__ import annotations

from cadastra.plans.capital_history_sql import CAPITAL_HISTORY_SNAPSHOT_SQL
from cadastra.plans.registry_sql import (
    ACTIVE_COMPANIES_FACT_SQL,
    AMOUNT,
    DIM_EMPRESA_SQL,
    ESTABLISHMENTS_PER_COMPANY_SQL,
    NZ,
    PARTNERS_PER_COMPANY_SQL,
    SECTION,
    STG_EMPRESAS_SQL,
    STG_ESTABELECIMENTOS_SQL,
    STG_SIMPLES_SQL,
    STG_SOCIOS_SQL,
    YMD,
    _f,
)

COMPANY_PROFILE_SQL = f"""SELECT s.cnpj_basico, d.razao_social, d.porte, d.capital_social,
  d.situacao_receitaws,
  coalesce(e.qtd_estabelecimentos, 0) AS qtd_estabelecimentos,
  coalesce(e.qtd_estabelecimentos_ativos, 0) AS qtd_estabelecimentos_ativos,
  coalesce(p.qtd_socios, 0) AS qtd_socios,
  coalesce(r.optante_simples, false) AS optante_simples,
  coalesce(h.n, 0) AS versoes_capital
FROM ({STG_EMPRESAS_SQL}) s
LEFT JOIN ({DIM_EMPRESA_SQL}) d USING (cnpj_basico)
LEFT JOIN ({ESTABLISHMENTS_PER_COMPANY_SQL}) e USING (cnpj_basico)
LEFT JOIN ({PARTNERS_PER_COMPANY_SQL}) p USING (cnpj_basico)
LEFT JOIN ({STG_SIMPLES_SQL}) r USING (cnpj_basico)
LEFT JOIN (SELECT cnpj_basico, count(*) AS n FROM ({CAPITAL_HISTORY_SNAPSHOT_SQL}) GROUP BY 1) h
  USING (cnpj_basico)"""

CAPITAL_DIVERGENCE_SQL = f"""SELECT cnpj_basico, capital_social, capital_social_receitaws,
  CAST(capital_social_receitaws - capital_social AS DECIMAL(19,2)) AS diferenca
FROM ({DIM_EMPRESA_SQL})
WHERE capital_social IS NOT NULL AND capital_social_receitaws IS NOT NULL
  AND capital_social <> capital_social_receitaws"""

STATUS_TRANSITIONS_SQL = f"""WITH r AS (
  SELECT lpad(trim(cnpj_basico), 8, '0') || lpad(trim(cnpj_ordem), 4, '0')
           || lpad(trim(cnpj_dv), 2, '0') AS cnpj,
    {_f(NZ, 'situacao_cadastral')} AS status, carregado_em
  FROM estabelecimentos WHERE nullif(trim(cnpj_basico), '') IS NOT NULL),
p AS (SELECT cnpj, carregado_em, min(status) AS status FROM r WHERE cnpj IS NOT NULL GROUP BY 1, 2),
s AS (SELECT carregado_em, lag(status) OVER w AS de, status AS para, row_number() OVER w AS n
      FROM p WINDOW w AS (PARTITION BY cnpj ORDER BY carregado_em))
SELECT de, para, CAST(date_trunc('month', carregado_em AT TIME ZONE 'UTC') AS DATE) AS mes,
  count(*) AS transicoes
FROM s WHERE n > 1 AND de IS DISTINCT FROM para GROUP BY 1, 2, 3"""

OPENINGS_BY_MONTH_STATE_SQL = f"""SELECT CAST(date_trunc('month', data_inicio_atividade) AS DATE) AS mes,
  uf, count(*) AS aberturas, count(*) FILTER (WHERE cod_situacao_cadastral = '02') AS ativas
FROM ({STG_ESTABELECIMENTOS_SQL}) WHERE data_inicio_atividade IS NOT NULL GROUP BY 1, 2"""

CLOSURES_BY_MONTH_SECTION_SQL = f"""SELECT CAST(date_trunc('month', data_situacao_cadastral) AS DATE) AS mes,
  {_f(SECTION, 'cod_cnae_principal')} AS cod_secao, count(*) AS baixas
FROM ({STG_ESTABELECIMENTOS_SQL}) WHERE cod_situacao_cadastral = '08' GROUP BY 1, 2"""

MULTI_COMPANY_PARTNERS_SQL = f"""SELECT documento_socio, nome_socio, count(DISTINCT cnpj_basico) AS empresas
FROM ({STG_SOCIOS_SQL})
WHERE cod_tipo_socio = '2' AND documento_socio IS NOT NULL AND nome_socio IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT cnpj_basico) >= 2"""

REGIME_EXITS_BY_MONTH_SQL = f"""WITH s AS ({STG_SIMPLES_SQL})
SELECT 'SIMPLES' AS regime, CAST(date_trunc('month', data_exclusao_simples) AS DATE) AS mes,
  count(*) AS saidas FROM s WHERE data_exclusao_simples IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'MEI', CAST(date_trunc('month', data_exclusao_mei) AS DATE), count(*)
FROM s WHERE data_exclusao_mei IS NOT NULL GROUP BY 2"""

MEI_SHARE_BY_STATE_SQL = f"""SELECT uf, count(*) AS empresas, count(*) FILTER (WHERE optante_mei) AS mei,
  count(*) FILTER (WHERE optante_mei) / count(*) AS participacao
FROM ({ACTIVE_COMPANIES_FACT_SQL}) GROUP BY uf"""

MUNICIPALITY_DENSITY_SQL = f"""WITH g AS (
  SELECT cod_municipio, count(*) AS estabelecimentos,
    count(*) FILTER (WHERE cod_situacao_cadastral = '02') AS ativos
  FROM ({STG_ESTABELECIMENTOS_SQL}) GROUP BY 1)
SELECT cod_municipio, estabelecimentos, ativos,
  CASE WHEN sum(ativos) OVER () > 0 THEN ativos / sum(ativos) OVER () ELSE 0.0 END AS participacao
FROM g"""

STATUS_AGREEMENT_SQL = f"""SELECT coalesce(e.qtd_estabelecimentos_ativos > 0, false) AS ativa_registro,
  d.situacao_receitaws, count(*) AS empresas
FROM ({DIM_EMPRESA_SQL}) d LEFT JOIN ({ESTABLISHMENTS_PER_COMPANY_SQL}) e USING (cnpj_basico)
WHERE d.situacao_receitaws IS NOT NULL GROUP BY 1, 2"""


def _parse_failure(table: str, col: str, parsed: str) -> str:
    t = f"trim({col})"
    fails = f"{t} IS NOT NULL AND {t} <> '' AND {t} NOT IN ('0', '00000000') AND ({parsed}) IS NULL"
    return (f"SELECT '{table}' AS tabela, '{col}' AS coluna, count(*) FILTER (WHERE {fails}) AS falhas, "
            f"min(CASE WHEN {fails} THEN {t} END) AS exemplo FROM {table}")


RAW_PARSE_FAILURES_SQL = " UNION ALL ".join([
    _parse_failure("empresas", "capital_social", _f(AMOUNT, "capital_social")),
    _parse_failure("estabelecimentos", "data_situacao_cadastral", _f(YMD, "data_situacao_cadastral")),
    _parse_failure("estabelecimentos", "data_inicio_atividade", _f(YMD, "data_inicio_atividade")),
    _parse_failure("socios", "data_entrada_sociedade", _f(YMD, "data_entrada_sociedade")),
    _parse_failure("simples", "data_opcao_simples", _f(YMD, "data_opcao_simples")),
    _parse_failure("simples", "data_exclusao_simples", _f(YMD, "data_exclusao_simples")),
    _parse_failure("simples", "data_opcao_mei", _f(YMD, "data_opcao_mei")),
    _parse_failure("simples", "data_exclusao_mei", _f(YMD, "data_exclusao_mei")),
])


def _duplicates(table: str, keys: list[str], first: str) -> str:
    key_exprs = ", ".join(f"trim({k})" for k in keys)
    return (f"SELECT '{table}' AS tabela, (SELECT count(*) FROM {table}) AS linhas, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS repetidas, (SELECT count(*) FROM (SELECT {key_exprs}, carregado_em FROM "
            f"(SELECT DISTINCT * FROM {table}) WHERE nullif(trim({first}), '') IS NOT NULL "
            f"GROUP BY ALL HAVING count(*) > 1)) AS conflitos")


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join([
    _duplicates("empresas", ["cnpj_basico"], "cnpj_basico"),
    _duplicates("simples", ["cnpj_basico"], "cnpj_basico"),
    _duplicates("respostas_api", ["cnpj_basico"], "cnpj_basico"),
    _duplicates("estabelecimentos", ["cnpj_basico", "cnpj_ordem", "cnpj_dv"], "cnpj_basico"),
    _duplicates("socios", ["cnpj_basico", "cnpj_cpf_socio", "qualificacao_socio"], "cnpj_basico"),
    _duplicates("cnaes", ["codigo"], "codigo"),
    _duplicates("naturezas", ["codigo"], "codigo"),
])

SEGMENT_ACTIVE_COMPANIES_SQL = f"""SELECT cnpj_basico, razao_social, uf, cod_cnae_principal, cod_porte,
  data_inicio_atividade FROM ({ACTIVE_COMPANIES_FACT_SQL})
WHERE data_inicio_atividade >= DATE '2015-01-01' AND uf = 'SP' AND cod_cnae_principal = '4728525'"""

SUMMARY_BY_STATE_ACTIVITY_SQL = f"""SELECT uf, cod_cnae_principal, count(*) AS qtd_empresas,
  CAST(sum(capital_social) AS DECIMAL(38,2)) AS capital_total,
  sum(qtd_estabelecimentos_ativos) AS qtd_estabelecimentos_ativos
FROM ({ACTIVE_COMPANIES_FACT_SQL}) GROUP BY 1, 2"""


def _orphans(table: str) -> str:
    orphan = (f"cnpj_basico IS NOT NULL AND cnpj_basico NOT IN "
              f"(SELECT cnpj_basico FROM empresas WHERE cnpj_basico IS NOT NULL)")
    return (f"SELECT '{table}' AS tabela, count(*) AS linhas, count(*) FILTER (WHERE {orphan}) AS orfaos, "
            f"count(DISTINCT CASE WHEN {orphan} THEN cnpj_basico END) AS raizes_orfas FROM {table}")


ORPHAN_REPORT_SQL = " UNION ALL ".join(_orphans(t) for t in ("estabelecimentos", "socios", "simples"))

LOAD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, carregado_em, count(*) AS linhas, "
    f"count(*) FILTER (WHERE nullif(trim({k}), '') IS NULL) AS chaves_vazias FROM {t} GROUP BY 2"
    for t, k in [("empresas", "cnpj_basico"), ("estabelecimentos", "cnpj_basico"),
                 ("socios", "cnpj_basico"), ("simples", "cnpj_basico"),
                 ("respostas_api", "cnpj_basico"), ("cnaes", "codigo"), ("naturezas", "codigo")])

PARTNER_NETWORK_HUBS_SQL = f"""SELECT substr(documento_socio, 1, 8) AS cnpj_basico,
  count(DISTINCT cnpj_basico) AS empresas_participadas
FROM ({STG_SOCIOS_SQL})
WHERE cod_tipo_socio = '1' AND regexp_full_match(documento_socio, '[0-9]{{14}}')
  AND cnpj_basico <> substr(documento_socio, 1, 8)
GROUP BY 1 HAVING count(DISTINCT cnpj_basico) >= 2"""

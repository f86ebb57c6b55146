"""DuckDB SQL stating what the quality checks and their report return."""

from __future__ import annotations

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
)

MODELS = f"""WITH stg_empresas AS ({STG_EMPRESAS_SQL}),
stg_estabelecimentos AS ({STG_ESTABELECIMENTOS_SQL}),
stg_socios AS ({STG_SOCIOS_SQL}),
stg_simples AS ({STG_SIMPLES_SQL}),
stg_cnaes AS ({STG_CNAES_SQL}),
stg_naturezas AS ({STG_NATUREZAS_SQL}),
stg_enrichment AS ({STG_ENRICHMENT_SQL}),
dim_cnae AS ({DIM_CNAE_SQL}),
dim_natureza_juridica AS ({DIM_NATUREZA_JURIDICA_SQL}),
dim_empresa AS ({DIM_EMPRESA_SQL}),
active_companies_fact AS ({ACTIVE_COMPANIES_FACT_SQL})
"""


def _unique(m: str, c: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(*) FROM ("
            f"SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures")


def _not_null(m: str, c: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, "
            f"(SELECT count(*) FROM {m} WHERE {c} IS NULL) AS failures")


def _accepted(m: str, c: str, values: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(DISTINCT {c}) FROM {m} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) AS failures")


def _relationship(m: str, c: str, p: str, f: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(*) FROM {m} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL)) "
            "AS failures")


UNIQUE_PART = " UNION ALL ".join([
    _unique("stg_empresas", "cnpj_basico"), _unique("stg_estabelecimentos", "cnpj"),
    _unique("stg_simples", "cnpj_basico"), _unique("stg_cnaes", "cod_cnae"),
    _unique("stg_naturezas", "cod_natureza_juridica"), _unique("stg_enrichment", "cnpj_basico"),
    _unique("dim_cnae", "cod_cnae"), _unique("dim_natureza_juridica", "cod_natureza_juridica"),
    _unique("dim_empresa", "cnpj_basico"), _unique("active_companies_fact", "cnpj_basico")])

NOT_NULL_PART = " UNION ALL ".join([
    _not_null("stg_empresas", "cnpj_basico"), _not_null("stg_estabelecimentos", "cnpj"),
    _not_null("stg_estabelecimentos", "cnpj_basico"), _not_null("stg_socios", "cnpj_basico"),
    _not_null("stg_simples", "cnpj_basico"), _not_null("stg_cnaes", "cod_cnae"),
    _not_null("stg_naturezas", "cod_natureza_juridica"), _not_null("dim_cnae", "cod_cnae"),
    _not_null("dim_cnae", "cod_secao"),
    _not_null("dim_natureza_juridica", "cod_natureza_juridica"),
    _not_null("dim_natureza_juridica", "exige_socios"), _not_null("dim_empresa", "cnpj_basico"),
    _not_null("active_companies_fact", "cnpj_basico")])

ACCEPTED_PART = " UNION ALL ".join([
    _accepted("stg_empresas", "cod_porte", "'00', '01', '03', '05'"),
    _accepted("stg_estabelecimentos", "cod_matriz_filial", "'1', '2'"),
    _accepted("stg_estabelecimentos", "cod_situacao_cadastral", "'01', '02', '03', '04', '08'"),
    _accepted("stg_socios", "cod_tipo_socio", "'1', '2', '3'"),
    _accepted("active_companies_fact", "uf",
              "'AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', "
              "'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', "
              "'TO', 'EX'")])

RELATIONSHIP_PART = " UNION ALL ".join([
    _relationship("stg_estabelecimentos", "cnpj_basico", "stg_empresas", "cnpj_basico"),
    _relationship("stg_socios", "cnpj_basico", "stg_empresas", "cnpj_basico"),
    _relationship("active_companies_fact", "cod_cnae_principal", "dim_cnae", "cod_cnae"),
    _relationship("active_companies_fact", "cod_natureza_juridica", "dim_natureza_juridica",
                  "cod_natureza_juridica")])

COMBINATION_PART = ("SELECT 'stg_estabelecimentos' AS model, 'cnpj_basico,cnpj_ordem' AS column_name, "
                    "(SELECT count(*) FROM (SELECT cnpj_basico, cnpj_ordem FROM stg_estabelecimentos "
                    "GROUP BY ALL HAVING count(*) > 1)) AS failures")

EXPRESSION_PART = (
    "SELECT 'stg_empresas' AS model, 'capital_social >= 0' AS column_name, "
    "(SELECT count(*) FROM stg_empresas WHERE capital_social < 0) AS failures UNION ALL "
    "SELECT 'stg_socios', 'nome_socio is not null or documento_socio is not null', "
    "(SELECT count(*) FROM stg_socios WHERE nome_socio IS NULL AND documento_socio IS NULL)")

RANGE_PART = (
    "SELECT 'active_companies_fact' AS model, 'qtd_estabelecimentos_ativos' AS column_name, "
    "(SELECT count(*) FROM active_companies_fact WHERE qtd_estabelecimentos_ativos < 1) AS failures "
    "UNION ALL SELECT 'active_companies_fact', 'qtd_socios', "
    "(SELECT count(*) FROM active_companies_fact WHERE qtd_socios < 0)")

RULE_ROWS = ("SELECT f.cnpj_basico, f.cod_natureza_juridica, f.qtd_socios FROM active_companies_fact f "
             "WHERE f.qtd_socios = 0 AND f.cod_natureza_juridica IN "
             "(SELECT cod_natureza_juridica FROM dim_natureza_juridica WHERE exige_socios)")

CHECK_UNIQUE_SQL = MODELS + UNIQUE_PART
CHECK_NOT_NULL_SQL = MODELS + NOT_NULL_PART
CHECK_ACCEPTED_VALUES_SQL = MODELS + ACCEPTED_PART
CHECK_RELATIONSHIPS_SQL = MODELS + RELATIONSHIP_PART
CHECK_UNIQUE_COMBINATION_SQL = MODELS + COMBINATION_PART
CHECK_EXPRESSIONS_SQL = MODELS + EXPRESSION_PART
CHECK_RANGES_SQL = MODELS + RANGE_PART
PARTNERSHIPS_WITHOUT_PARTNERS_SQL = MODELS + RULE_ROWS

QUALITY_REPORT_SQL = MODELS + f""", checks AS (
  SELECT 'check_unique' AS check_type, * FROM ({UNIQUE_PART})
  UNION ALL SELECT 'check_not_null', * FROM ({NOT_NULL_PART})
  UNION ALL SELECT 'check_accepted_values', * FROM ({ACCEPTED_PART})
  UNION ALL SELECT 'check_relationships', * FROM ({RELATIONSHIP_PART})
  UNION ALL SELECT 'check_unique_combination', * FROM ({COMBINATION_PART})
  UNION ALL SELECT 'check_expressions', * FROM ({EXPRESSION_PART})
  UNION ALL SELECT 'check_ranges', * FROM ({RANGE_PART}))
SELECT check_type, model, column_name, failures,
  CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status FROM checks
UNION ALL
SELECT 'partnerships_without_partners', 'active_companies_fact', '', count(*),
  CASE WHEN count(*) > 100 THEN 'error' WHEN count(*) > 0 THEN 'warn' ELSE 'pass' END
FROM ({RULE_ROWS})"""

"""DuckDB SQL stating what the registry models return, used to test them.

Each ``*_SQL`` constant is a complete query over the raw tables
registered as views under their own names (``empresas``,
``estabelecimentos``, ...). The run parameters are the defaults of
``RunParams``. Ties on the load stamp are broken as ``dedup_latest`` does:
remaining columns in table order, greatest first, NULL last.
"""

from __future__ import annotations

RUN_AT = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
RUN_ID = "'registry-2025-01-01'"
AS_OF = "DATE '2025-01-01'"

# Expression templates; {c} is a column expression.
TRIM = "trim({c})"
NZ = "nullif(trim({c}), '')"
CLEAN = r"nullif(upper(trim(regexp_replace({c}, '[ \t\n\f\r]+', ' ', 'g'))), '')"
AMOUNT = (r"CASE WHEN regexp_full_match(replace(trim({c}), ',', '.'), "
          r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
          r"THEN try_cast(replace(trim({c}), ',', '.') AS DECIMAL(18,2)) END")
AMOUNT_DOT = (r"CASE WHEN regexp_full_match(trim({c}), "
              r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
              r"THEN try_cast(trim({c}) AS DECIMAL(18,2)) END")
YMD = (r"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') AND substr(trim({c}), 1, 4) <> '0000' "
       r"THEN CAST(try_strptime(trim({c}), '%Y%m%d') AS DATE) END")
DMY = (r"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
       r"AND NOT suffix(trim({c}), '/0000') "
       r"THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END")
SIZE = ("CASE trim({c}) WHEN '00' THEN 'NAO INFORMADO' WHEN '01' THEN 'MICRO EMPRESA' "
        "WHEN '03' THEN 'EMPRESA DE PEQUENO PORTE' WHEN '05' THEN 'DEMAIS' "
        "ELSE 'NAO INFORMADO' END")
HEAD_OFFICE = "CASE trim({c}) WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL' ELSE 'NAO INFORMADO' END"
STATUS = ("CASE trim({c}) WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA' WHEN '03' THEN 'SUSPENSA' "
          "WHEN '04' THEN 'INAPTA' WHEN '08' THEN 'BAIXADA' ELSE 'NAO INFORMADO' END")
PARTNER_TYPE = ("CASE trim({c}) WHEN '1' THEN 'PESSOA JURIDICA' WHEN '2' THEN 'PESSOA FISICA' "
                "WHEN '3' THEN 'ESTRANGEIRO' ELSE 'NAO INFORMADO' END")
SECTION = """CASE
  WHEN NOT regexp_full_match(substr({c}, 1, 2), '[0-9]{{1,2}}') THEN NULL
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 1 AND 3 THEN 'A'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 5 AND 9 THEN 'B'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 10 AND 33 THEN 'C'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 35 THEN 'D'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 36 AND 39 THEN 'E'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 41 AND 43 THEN 'F'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 45 AND 47 THEN 'G'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 49 AND 53 THEN 'H'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 55 AND 56 THEN 'I'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 58 AND 63 THEN 'J'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 64 AND 66 THEN 'K'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 68 THEN 'L'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 69 AND 75 THEN 'M'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 77 AND 82 THEN 'N'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 84 THEN 'O'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 85 THEN 'P'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 86 AND 88 THEN 'Q'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 90 AND 93 THEN 'R'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 94 AND 96 THEN 'S'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 97 THEN 'T'
  WHEN CAST(substr({c}, 1, 2) AS INTEGER) = 99 THEN 'U'
END"""
SECTION_LABEL = """CASE {c}
  WHEN 'A' THEN 'AGRICULTURA, PECUARIA, PRODUCAO FLORESTAL, PESCA E AQUICULTURA'
  WHEN 'B' THEN 'INDUSTRIAS EXTRATIVAS'
  WHEN 'C' THEN 'INDUSTRIAS DE TRANSFORMACAO'
  WHEN 'D' THEN 'ELETRICIDADE E GAS'
  WHEN 'E' THEN 'AGUA, ESGOTO, GESTAO DE RESIDUOS E DESCONTAMINACAO'
  WHEN 'F' THEN 'CONSTRUCAO'
  WHEN 'G' THEN 'COMERCIO E REPARACAO DE VEICULOS AUTOMOTORES E MOTOCICLETAS'
  WHEN 'H' THEN 'TRANSPORTE, ARMAZENAGEM E CORREIO'
  WHEN 'I' THEN 'ALOJAMENTO E ALIMENTACAO'
  WHEN 'J' THEN 'INFORMACAO E COMUNICACAO'
  WHEN 'K' THEN 'ATIVIDADES FINANCEIRAS, DE SEGUROS E SERVICOS RELACIONADOS'
  WHEN 'L' THEN 'ATIVIDADES IMOBILIARIAS'
  WHEN 'M' THEN 'ATIVIDADES PROFISSIONAIS, CIENTIFICAS E TECNICAS'
  WHEN 'N' THEN 'ATIVIDADES ADMINISTRATIVAS E SERVICOS COMPLEMENTARES'
  WHEN 'O' THEN 'ADMINISTRACAO PUBLICA, DEFESA E SEGURIDADE SOCIAL'
  WHEN 'P' THEN 'EDUCACAO'
  WHEN 'Q' THEN 'SAUDE HUMANA E SERVICOS SOCIAIS'
  WHEN 'R' THEN 'ARTES, CULTURA, ESPORTE E RECREACAO'
  WHEN 'S' THEN 'OUTRAS ATIVIDADES DE SERVICOS'
  WHEN 'T' THEN 'SERVICOS DOMESTICOS'
  WHEN 'U' THEN 'ORGANISMOS INTERNACIONAIS E OUTRAS INSTITUICOES EXTRATERRITORIAIS'
END"""
LEGAL_CATEGORY = ("CASE trim({c}) WHEN '0' THEN 'NAO INFORMADA' WHEN '1' THEN 'ADMINISTRACAO PUBLICA' "
                  "WHEN '2' THEN 'ENTIDADES EMPRESARIAIS' WHEN '3' THEN 'ENTIDADES SEM FINS LUCRATIVOS' "
                  "WHEN '4' THEN 'PESSOAS FISICAS' WHEN '5' THEN 'ORGANIZACOES INTERNACIONAIS' "
                  "ELSE 'NAO INFORMADO' END")


def _f(template: str, c: str) -> str:
    return template.format(c=c)


def _latest(std_sql: str, keys: str, ties: str) -> str:
    """Latest row per key over a standardized subquery."""
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {keys} ORDER BY carregado_em DESC, {ties}) AS rn_ "
            f"FROM ({std_sql})) WHERE rn_ = 1")


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


STD_EMPRESAS_SQL = f"""SELECT
  trim(cnpj_basico) AS cnpj_basico,
  {_f(CLEAN, 'razao_social')} AS razao_social,
  lpad({_f(NZ, 'natureza_juridica')}, 4, '0') AS cod_natureza_juridica,
  {_f(NZ, 'qualificacao_responsavel')} AS cod_qualificacao_responsavel,
  {_f(AMOUNT, 'capital_social')} AS capital_social,
  {_f(NZ, 'porte')} AS cod_porte,
  {_f(SIZE, 'porte')} AS porte,
  {_f(CLEAN, 'ente_federativo_responsavel')} AS ente_federativo_responsavel,
  carregado_em
FROM empresas WHERE nullif(trim(cnpj_basico), '') IS NOT NULL"""

STG_EMPRESAS_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(STD_EMPRESAS_SQL, "cnpj_basico", _desc([
        "razao_social", "cod_natureza_juridica", "cod_qualificacao_responsavel",
        "capital_social", "cod_porte", "porte", "ente_federativo_responsavel"]))
    + ")")

STD_ESTABELECIMENTOS_SQL = f"""SELECT
  lpad(trim(cnpj_basico), 8, '0') || lpad(trim(cnpj_ordem), 4, '0') || lpad(trim(cnpj_dv), 2, '0') AS cnpj,
  trim(cnpj_basico) AS cnpj_basico,
  trim(cnpj_ordem) AS cnpj_ordem,
  {_f(NZ, 'identificador_matriz_filial')} AS cod_matriz_filial,
  {_f(HEAD_OFFICE, 'identificador_matriz_filial')} AS matriz_filial,
  {_f(CLEAN, 'nome_fantasia')} AS nome_fantasia,
  {_f(NZ, 'situacao_cadastral')} AS cod_situacao_cadastral,
  {_f(STATUS, 'situacao_cadastral')} AS situacao_cadastral,
  {_f(YMD, 'data_situacao_cadastral')} AS data_situacao_cadastral,
  {_f(YMD, 'data_inicio_atividade')} AS data_inicio_atividade,
  lpad({_f(NZ, 'cnae_fiscal_principal')}, 7, '0') AS cod_cnae_principal,
  upper({_f(NZ, 'uf')}) AS uf,
  trim(municipio) AS cod_municipio,
  {_f(NZ, 'cep')} AS cep,
  lower({_f(NZ, 'correio_eletronico')}) AS correio_eletronico,
  carregado_em
FROM estabelecimentos WHERE nullif(trim(cnpj_basico), '') IS NOT NULL"""

STG_ESTABELECIMENTOS_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(STD_ESTABELECIMENTOS_SQL, "cnpj", _desc([
        "cnpj_basico", "cnpj_ordem", "cod_matriz_filial", "matriz_filial", "nome_fantasia",
        "cod_situacao_cadastral", "situacao_cadastral", "data_situacao_cadastral",
        "data_inicio_atividade", "cod_cnae_principal", "uf", "cod_municipio", "cep",
        "correio_eletronico"]))
    + ")")

STD_SOCIOS_SQL = f"""SELECT
  trim(cnpj_basico) AS cnpj_basico,
  {_f(NZ, 'identificador_socio')} AS cod_tipo_socio,
  {_f(PARTNER_TYPE, 'identificador_socio')} AS tipo_socio,
  {_f(CLEAN, 'nome_socio')} AS nome_socio,
  trim(cnpj_cpf_socio) AS documento_socio,
  {_f(NZ, 'qualificacao_socio')} AS cod_qualificacao_socio,
  {_f(YMD, 'data_entrada_sociedade')} AS data_entrada_sociedade,
  {_f(NZ, 'faixa_etaria')} AS cod_faixa_etaria,
  carregado_em
FROM socios WHERE nullif(trim(cnpj_basico), '') IS NOT NULL"""

STG_SOCIOS_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(STD_SOCIOS_SQL, "cnpj_basico, documento_socio, cod_qualificacao_socio", _desc([
        "cod_tipo_socio", "tipo_socio", "nome_socio", "data_entrada_sociedade",
        "cod_faixa_etaria"]))
    + ")")

STD_SIMPLES_SQL = f"""SELECT
  trim(cnpj_basico) AS cnpj_basico,
  trim(opcao_simples) = 'S' AS optante_simples,
  {_f(YMD, 'data_opcao_simples')} AS data_opcao_simples,
  {_f(YMD, 'data_exclusao_simples')} AS data_exclusao_simples,
  trim(opcao_mei) = 'S' AS optante_mei,
  {_f(YMD, 'data_opcao_mei')} AS data_opcao_mei,
  {_f(YMD, 'data_exclusao_mei')} AS data_exclusao_mei,
  carregado_em
FROM simples WHERE nullif(trim(cnpj_basico), '') IS NOT NULL"""

STG_SIMPLES_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(STD_SIMPLES_SQL, "cnpj_basico", _desc([
        "optante_simples", "data_opcao_simples", "data_exclusao_simples", "optante_mei",
        "data_opcao_mei", "data_exclusao_mei"]))
    + ")")

STG_CNAES_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(f"SELECT lpad(trim(codigo), 7, '0') AS cod_cnae, {_f(CLEAN, 'descricao')} AS descricao_cnae, "
              "carregado_em FROM cnaes WHERE nullif(trim(codigo), '') IS NOT NULL",
              "cod_cnae", _desc(["descricao_cnae"]))
    + ")")

STG_NATUREZAS_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(f"SELECT lpad(trim(codigo), 4, '0') AS cod_natureza_juridica, "
              f"{_f(CLEAN, 'descricao')} AS descricao_natureza_juridica, "
              "carregado_em FROM naturezas WHERE nullif(trim(codigo), '') IS NOT NULL",
              "cod_natureza_juridica", _desc(["descricao_natureza_juridica"]))
    + ")")

ENRICHMENT_LANDING_SQL = """SELECT
  cnpj_basico,
  json_extract_string(body, '$.situacao') AS situacao,
  json_extract_string(body, '$.porte') AS porte,
  json_extract_string(body, '$.abertura') AS abertura,
  json_extract_string(body, '$.capital_social') AS capital_social,
  json_extract_string(body, '$.atividade_principal[0].code') AS atividade_principal,
  carregado_em
FROM (SELECT * FROM respostas_api WHERE body IS NOT NULL AND json_valid(body))
WHERE json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.status') IS DISTINCT FROM 'ERROR'"""

STD_ENRICHMENT_SQL = f"""SELECT
  trim(cnpj_basico) AS cnpj_basico,
  {_f(CLEAN, 'situacao')} AS situacao_receitaws,
  {_f(CLEAN, 'porte')} AS porte_receitaws,
  {_f(DMY, 'abertura')} AS data_abertura_receitaws,
  {_f(AMOUNT_DOT, 'capital_social')} AS capital_social_receitaws,
  regexp_replace(atividade_principal, '[^0-9]', '', 'g') AS cod_cnae_receitaws,
  carregado_em
FROM ({ENRICHMENT_LANDING_SQL}) WHERE nullif(trim(cnpj_basico), '') IS NOT NULL"""

STG_ENRICHMENT_SQL = (
    "SELECT *, " + RUN_AT + " AS atualizado_em, " + RUN_ID + " AS execucao_id FROM ("
    + _latest(STD_ENRICHMENT_SQL, "cnpj_basico", _desc([
        "situacao_receitaws", "porte_receitaws", "data_abertura_receitaws",
        "capital_social_receitaws", "cod_cnae_receitaws"]))
    + ")")

ESTABLISHMENTS_PER_COMPANY_SQL = f"""WITH s AS ({STG_ESTABELECIMENTOS_SQL}),
pick_uf AS (
  SELECT cnpj_basico, uf FROM (
    SELECT cnpj_basico, uf, row_number() OVER (PARTITION BY cnpj_basico
      ORDER BY (cod_matriz_filial = '1') DESC, cnpj DESC NULLS LAST) AS r
    FROM s WHERE uf IS NOT NULL AND cod_matriz_filial IS NOT NULL) WHERE r = 1),
pick_cnae AS (
  SELECT cnpj_basico, cod_cnae_principal FROM (
    SELECT cnpj_basico, cod_cnae_principal, row_number() OVER (PARTITION BY cnpj_basico
      ORDER BY (cod_matriz_filial = '1') DESC, cnpj DESC NULLS LAST) AS r
    FROM s WHERE cod_cnae_principal IS NOT NULL AND cod_matriz_filial IS NOT NULL) WHERE r = 1),
agg AS (
  SELECT cnpj_basico, count(*) AS qtd_estabelecimentos,
    count(*) FILTER (WHERE cod_situacao_cadastral = '02') AS qtd_estabelecimentos_ativos,
    min(data_inicio_atividade) AS data_inicio_atividade,
    max(carregado_em) AS carregado_em
  FROM s GROUP BY cnpj_basico)
SELECT agg.cnpj_basico, qtd_estabelecimentos, qtd_estabelecimentos_ativos,
  data_inicio_atividade, pick_uf.uf AS uf_matriz, pick_cnae.cod_cnae_principal, carregado_em
FROM agg LEFT JOIN pick_uf USING (cnpj_basico) LEFT JOIN pick_cnae USING (cnpj_basico)"""

PARTNERS_PER_COMPANY_SQL = f"""SELECT cnpj_basico, count(*) AS qtd_socios,
  count(*) FILTER (WHERE cod_tipo_socio = '1') AS qtd_socios_pessoa_juridica,
  count(*) FILTER (WHERE cod_tipo_socio = '2') AS qtd_socios_pessoa_fisica,
  min(data_entrada_sociedade) AS data_entrada_primeiro_socio
FROM ({STG_SOCIOS_SQL}) GROUP BY cnpj_basico"""

DIM_CNAE_SQL = f"""SELECT cod_cnae, descricao_cnae,
  substr(cod_cnae, 1, 5) AS cod_classe, substr(cod_cnae, 1, 3) AS cod_grupo,
  substr(cod_cnae, 1, 2) AS cod_divisao, cod_secao,
  {_f(SECTION_LABEL, 'cod_secao')} AS descricao_secao,
  {RUN_AT} AS atualizado_em, {RUN_ID} AS execucao_id
FROM (SELECT *, {_f(SECTION, 'cod_cnae')} AS cod_secao FROM ({STG_CNAES_SQL}))"""

DIM_NATUREZA_JURIDICA_SQL = f"""SELECT cod_natureza_juridica, descricao_natureza_juridica,
  substr(cod_natureza_juridica, 1, 1) AS cod_categoria,
  {_f(LEGAL_CATEGORY, 'substr(cod_natureza_juridica, 1, 1)')} AS categoria,
  coalesce(substr(cod_natureza_juridica, 1, 1) = '2'
           AND cod_natureza_juridica NOT IN ('2135', '2305', '2313'), false) AS exige_socios,
  {RUN_AT} AS atualizado_em, {RUN_ID} AS execucao_id
FROM ({STG_NATUREZAS_SQL})"""

DIM_EMPRESA_SQL = f"""SELECT e.cnpj_basico, e.razao_social, e.cod_natureza_juridica,
  e.cod_qualificacao_responsavel, e.cod_porte, e.porte, e.capital_social,
  e.ente_federativo_responsavel, r.situacao_receitaws, r.capital_social_receitaws,
  {RUN_AT} AS atualizado_em, {RUN_ID} AS execucao_id
FROM ({STG_EMPRESAS_SQL}) e LEFT JOIN ({STG_ENRICHMENT_SQL}) r USING (cnpj_basico)"""

ACTIVE_COMPANIES_FACT_SQL = f"""SELECT d.cnpj_basico, d.razao_social, d.cod_natureza_juridica,
  e.cod_cnae_principal, e.uf_matriz AS uf, d.cod_porte, d.porte, e.data_inicio_atividade,
  d.capital_social, e.qtd_estabelecimentos, e.qtd_estabelecimentos_ativos,
  coalesce(p.qtd_socios, 0) AS qtd_socios,
  coalesce(p.qtd_socios_pessoa_juridica, 0) AS qtd_socios_pessoa_juridica,
  coalesce(s.optante_simples, false) AS optante_simples,
  coalesce(s.optante_mei, false) AS optante_mei,
  CAST(year({AS_OF}) - year(e.data_inicio_atividade) AS BIGINT) AS anos_atividade,
  e.carregado_em, {RUN_AT} AS atualizado_em, {RUN_ID} AS execucao_id
FROM ({DIM_EMPRESA_SQL}) d
JOIN ({ESTABLISHMENTS_PER_COMPANY_SQL}) e USING (cnpj_basico)
LEFT JOIN ({PARTNERS_PER_COMPANY_SQL}) p USING (cnpj_basico)
LEFT JOIN ({STG_SIMPLES_SQL}) s USING (cnpj_basico)
WHERE e.qtd_estabelecimentos_ativos > 0"""

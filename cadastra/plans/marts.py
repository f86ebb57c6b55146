"""Company-grain rollups, dimensions and the active-company fact.

The rollups aggregate before any join, so every join in the fact is
one-to-one on ``cnpj_basico``. Each rollup is a single ``groupBy`` with
partial aggregation, which keeps a company holding a large share of the
establishments from landing whole on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.functions.codes import (
    cnae_section,
    decode_domain,
    requires_partners,
    section_label,
)
from cadastra.functions.parse import year_boundaries
from cadastra.operators.relational import fill_defaults, prefer, stamp_audit

KEY = "cnpj_basico"


def establishments_per_company(stg_estab: DataFrame,
                               active: str = domains.ACTIVE_STATUS,
                               keys: list[str] | None = None) -> DataFrame:
    """Per root: establishment and active counts, earliest opening over all
    establishments, head-office state and activity (a closed head office
    still wins; otherwise the branch with the greatest ``cnpj``), and the
    latest load stamp."""
    hq = F.col("cod_matriz_filial") == F.lit("1")
    return stg_estab.groupBy(*(keys or [KEY])).agg(
        F.count(F.lit(1)).alias("qtd_estabelecimentos"),
        F.count_if(F.col("cod_situacao_cadastral") == F.lit(active))
        .alias("qtd_estabelecimentos_ativos"),
        F.min("data_inicio_atividade").alias("data_inicio_atividade"),
        prefer("uf", hq, "cnpj").alias("uf_matriz"),
        prefer("cod_cnae_principal", hq, "cnpj").alias("cod_cnae_principal"),
        F.max("carregado_em").alias("carregado_em"),
    )


def partners_per_company(stg_partners: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per root: partner count, corporate and individual counts (foreign and
    unknown partners count only in the total) and the first entry date."""
    kind = F.col("cod_tipo_socio")
    return stg_partners.groupBy(*(keys or [KEY])).agg(
        F.count(F.lit(1)).alias("qtd_socios"),
        F.count_if(kind == F.lit(domains.CORPORATE_PARTNER)).alias("qtd_socios_pessoa_juridica"),
        F.count_if(kind == F.lit(domains.INDIVIDUAL_PARTNER)).alias("qtd_socios_pessoa_fisica"),
        F.min("data_entrada_sociedade").alias("data_entrada_primeiro_socio"),
    )


def dim_cnae(stg_cnaes: DataFrame, run_at, run_id: str) -> DataFrame:
    """Activity hierarchy: subclass, class, group, division, section."""
    code = F.col("cod_cnae")
    out = stg_cnaes.select(
        "cod_cnae", "descricao_cnae",
        F.substring(code, 1, 5).alias("cod_classe"),
        F.substring(code, 1, 3).alias("cod_grupo"),
        F.substring(code, 1, 2).alias("cod_divisao"),
        cnae_section(code).alias("cod_secao"),
    ).withColumn("descricao_secao", section_label("cod_secao"))
    return stamp_audit(out, run_at, run_id)


def dim_natureza_juridica(stg_naturezas: DataFrame, run_at, run_id: str) -> DataFrame:
    """Legal forms with category, label and whether partners are required."""
    code = F.col("cod_natureza_juridica")
    out = stg_naturezas.select(
        "cod_natureza_juridica", "descricao_natureza_juridica",
        F.substring(code, 1, 1).alias("cod_categoria"),
        decode_domain(F.substring(code, 1, 1), domains.LEGAL_CATEGORY_LABELS).alias("categoria"),
        requires_partners(code).alias("exige_socios"),
    )
    return stamp_audit(out, run_at, run_id)


def dim_empresa(stg_companies: DataFrame, stg_enrich: DataFrame, run_at, run_id: str) -> DataFrame:
    """Every company, with the lookup's status and capital beside the
    registry's. The lookup table may be empty."""
    enrich = stg_enrich.select(KEY, "situacao_receitaws", "capital_social_receitaws")
    out = stg_companies.join(enrich, on=KEY, how="left").select(
        KEY, "razao_social", "cod_natureza_juridica", "cod_qualificacao_responsavel",
        "cod_porte", "porte", "capital_social", "ente_federativo_responsavel",
        "situacao_receitaws", "capital_social_receitaws",
    )
    return stamp_audit(out, run_at, run_id)


FACT_COLUMNS = [
    "cnpj_basico", "razao_social", "cod_natureza_juridica", "cod_cnae_principal", "uf",
    "cod_porte", "porte", "data_inicio_atividade", "capital_social",
    "qtd_estabelecimentos", "qtd_estabelecimentos_ativos", "qtd_socios",
    "qtd_socios_pessoa_juridica", "optante_simples", "optante_mei", "anos_atividade",
    "carregado_em", "atualizado_em", "execucao_id",
]


def active_companies(dim: DataFrame, per_estab: DataFrame, per_partner: DataFrame,
                     stg_regimes: DataFrame, as_of: dt.date | Column, run_at, run_id: str,
                     keys: list[str] | None = None) -> DataFrame:
    """One row per company with at least one active establishment.

    Companies are inner-joined to the establishment rollup and left-joined
    to the partner rollup and the regime table; missing counts become 0
    and missing or NULL flags false. ``anos_atividade`` counts calendar
    year boundaries from the earliest opening to ``as_of``.
    """
    keys = keys or [KEY]
    estab = per_estab.where(F.col("qtd_estabelecimentos_ativos") > 0).select(
        *keys, "cod_cnae_principal", F.col("uf_matriz").alias("uf"), "data_inicio_atividade",
        "qtd_estabelecimentos", "qtd_estabelecimentos_ativos", "carregado_em")
    partners = per_partner.select(*keys, "qtd_socios", "qtd_socios_pessoa_juridica")
    regimes = stg_regimes.select(*keys, "optante_simples", "optante_mei")
    companies = dim.select(*keys, "razao_social", "cod_natureza_juridica", "cod_porte",
                           "porte", "capital_social")
    joined = (companies.join(estab, on=keys, how="inner")
              .join(partners, on=keys, how="left")
              .join(regimes, on=keys, how="left"))
    joined = fill_defaults(joined, {"qtd_socios": 0, "qtd_socios_pessoa_juridica": 0,
                                    "optante_simples": False, "optante_mei": False})
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    joined = joined.withColumn("anos_atividade",
                               year_boundaries("data_inicio_atividade", as_of_col))
    extra = [k for k in keys if k != KEY]
    return stamp_audit(joined, run_at, run_id).select(*extra, *FACT_COLUMNS)

"""Staging models: typed, standardized, one latest row per natural key.

Each builder takes a raw DataFrame (all-string extract columns plus the
load stamp) and returns the staged DataFrame. The order is always:
drop blank keys, standardize, keep the latest row per key, stamp the run.
Ties on the load stamp are broken deterministically by ``dedup_latest``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.functions.codes import decode_domain, flag_equals
from cadastra.functions.parse import parse_amount, parse_dmy, parse_ymd
from cadastra.functions.text import (
    blank_to_null,
    clean_text,
    compose_key,
    keep_digits,
    pad_code,
    strip_spaces,
)
from cadastra.operators.relational import dedup_latest, drop_blank_keys, stamp_audit

TS = "carregado_em"


def standardize_companies(raw: DataFrame) -> DataFrame:
    """Company rows standardized, before dedup (one row per raw row)."""
    return drop_blank_keys(raw, "cnpj_basico").select(
        strip_spaces("cnpj_basico").alias("cnpj_basico"),
        clean_text("razao_social").alias("razao_social"),
        pad_code(blank_to_null("natureza_juridica"), 4).alias("cod_natureza_juridica"),
        blank_to_null("qualificacao_responsavel").alias("cod_qualificacao_responsavel"),
        parse_amount("capital_social").alias("capital_social"),
        blank_to_null("porte").alias("cod_porte"),
        decode_domain("porte", domains.SIZE_LABELS).alias("porte"),
        clean_text("ente_federativo_responsavel").alias("ente_federativo_responsavel"),
        F.col(TS),
    )


def stg_empresas(raw: DataFrame, run_at, run_id: str) -> DataFrame:
    """One standardized row per company root, from its latest load."""
    return stamp_audit(dedup_latest(standardize_companies(raw), ["cnpj_basico"]),
                       run_at, run_id)


def standardize_establishments(raw: DataFrame, as_sent: Sequence[str] = ()) -> DataFrame:
    """Establishment rows standardized, before dedup; columns ``as_sent`` follow as they are."""
    return drop_blank_keys(raw, "cnpj_basico").select(
        compose_key([("cnpj_basico", 8), ("cnpj_ordem", 4), ("cnpj_dv", 2)]).alias("cnpj"),
        strip_spaces("cnpj_basico").alias("cnpj_basico"),
        strip_spaces("cnpj_ordem").alias("cnpj_ordem"),
        blank_to_null("identificador_matriz_filial").alias("cod_matriz_filial"),
        decode_domain("identificador_matriz_filial",
                      domains.HEAD_OFFICE_LABELS).alias("matriz_filial"),
        clean_text("nome_fantasia").alias("nome_fantasia"),
        blank_to_null("situacao_cadastral").alias("cod_situacao_cadastral"),
        decode_domain("situacao_cadastral", domains.STATUS_LABELS).alias("situacao_cadastral"),
        parse_ymd("data_situacao_cadastral").alias("data_situacao_cadastral"),
        parse_ymd("data_inicio_atividade").alias("data_inicio_atividade"),
        pad_code(blank_to_null("cnae_fiscal_principal"), 7).alias("cod_cnae_principal"),
        F.upper(blank_to_null("uf")).alias("uf"),
        strip_spaces("municipio").alias("cod_municipio"),
        blank_to_null("cep").alias("cep"),
        F.lower(blank_to_null("correio_eletronico")).alias("correio_eletronico"),
        F.col(TS), *as_sent,
    )


def stg_estabelecimentos(raw: DataFrame, run_at, run_id: str) -> DataFrame:
    """One standardized row per 14-digit establishment key (full build).

    All rows whose key cannot be built (a NULL part) share the NULL key
    and keep one row, as in any grouping.
    """
    return stamp_audit(dedup_latest(standardize_establishments(raw), ["cnpj"]),
                       run_at, run_id)


PARTNER_KEY = ["cnpj_basico", "documento_socio", "cod_qualificacao_socio"]


def standardize_partners(raw: DataFrame) -> DataFrame:
    """Partner rows standardized, before dedup."""
    return drop_blank_keys(raw, "cnpj_basico").select(
        strip_spaces("cnpj_basico").alias("cnpj_basico"),
        blank_to_null("identificador_socio").alias("cod_tipo_socio"),
        decode_domain("identificador_socio", domains.PARTNER_TYPE_LABELS).alias("tipo_socio"),
        clean_text("nome_socio").alias("nome_socio"),
        strip_spaces("cnpj_cpf_socio").alias("documento_socio"),
        blank_to_null("qualificacao_socio").alias("cod_qualificacao_socio"),
        parse_ymd("data_entrada_sociedade").alias("data_entrada_sociedade"),
        blank_to_null("faixa_etaria").alias("cod_faixa_etaria"),
        F.col(TS),
    )


def stg_socios(raw: DataFrame, run_at, run_id: str, key=PARTNER_KEY) -> DataFrame:
    """One row per (root, document, qualification). The key leaves out the
    name, so people sharing a masked or NULL document collapse."""
    return stamp_audit(dedup_latest(standardize_partners(raw), list(key)), run_at, run_id)


def standardize_regimes(raw: DataFrame) -> DataFrame:
    """Tax-regime rows standardized, before dedup."""
    return drop_blank_keys(raw, "cnpj_basico").select(
        strip_spaces("cnpj_basico").alias("cnpj_basico"),
        flag_equals("opcao_simples", "S").alias("optante_simples"),
        parse_ymd("data_opcao_simples").alias("data_opcao_simples"),
        parse_ymd("data_exclusao_simples").alias("data_exclusao_simples"),
        flag_equals("opcao_mei", "S").alias("optante_mei"),
        parse_ymd("data_opcao_mei").alias("data_opcao_mei"),
        parse_ymd("data_exclusao_mei").alias("data_exclusao_mei"),
        F.col(TS),
    )


def stg_simples(raw: DataFrame, run_at, run_id: str) -> DataFrame:
    """One row per root with nullable regime flags and four dates."""
    return stamp_audit(dedup_latest(standardize_regimes(raw), ["cnpj_basico"]),
                       run_at, run_id)


def _code_list(raw: DataFrame, width: int, code: str, desc: str) -> DataFrame:
    std = drop_blank_keys(raw, "codigo").select(
        pad_code(strip_spaces("codigo"), width).alias(code),
        clean_text("descricao").alias(desc),
        F.col(TS),
    )
    return dedup_latest(std, [code])


def stg_cnaes(raw: DataFrame, run_at, run_id: str) -> DataFrame:
    """Activity codes padded to seven digits, one latest row per code."""
    return stamp_audit(_code_list(raw, 7, "cod_cnae", "descricao_cnae"), run_at, run_id)


def stg_naturezas(raw: DataFrame, run_at, run_id: str) -> DataFrame:
    """Legal-form codes padded to four digits, one latest row per code."""
    return stamp_audit(
        _code_list(raw, 4, "cod_natureza_juridica", "descricao_natureza_juridica"),
        run_at, run_id)


def standardize_enrichment(landed: DataFrame) -> DataFrame:
    """Flattened enrichment rows typed, before dedup."""
    return drop_blank_keys(landed, "cnpj_basico").select(
        strip_spaces("cnpj_basico").alias("cnpj_basico"),
        clean_text("situacao").alias("situacao_receitaws"),
        clean_text("porte").alias("porte_receitaws"),
        parse_dmy("abertura").alias("data_abertura_receitaws"),
        parse_amount("capital_social", decimal_mark=".").alias("capital_social_receitaws"),
        keep_digits("atividade_principal").alias("cod_cnae_receitaws"),
        F.col(TS),
    )


def stg_enrichment(landed: DataFrame, run_at, run_id: str) -> DataFrame:
    """Typed enrichment lookups, one latest row per root."""
    return stamp_audit(dedup_latest(standardize_enrichment(landed), ["cnpj_basico"]),
                       run_at, run_id)

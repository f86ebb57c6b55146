"""Raw registry tables: fixed positional layouts and Parquet readers.

Every extract column is a nullable string; the landing step appends the
load stamp ``carregado_em``. The layouts name the columns of the
headerless extract files in file order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_STAMP = "carregado_em"

# Column order of each headerless extract, as published by the registry.
LAYOUTS: dict[str, list[str]] = {
    "empresas": [
        "cnpj_basico", "razao_social", "natureza_juridica",
        "qualificacao_responsavel", "capital_social", "porte",
        "ente_federativo_responsavel",
    ],
    "estabelecimentos": [
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial",
        "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
        "motivo_situacao_cadastral", "nome_cidade_exterior", "pais",
        "data_inicio_atividade", "cnae_fiscal_principal",
        "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero",
        "complemento", "bairro", "cep", "uf", "municipio", "ddd_1",
        "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax",
        "correio_eletronico", "situacao_especial", "data_situacao_especial",
    ],
    "socios": [
        "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio",
        "qualificacao_socio", "data_entrada_sociedade", "pais",
        "representante_legal", "nome_representante",
        "qualificacao_representante", "faixa_etaria",
    ],
    "simples": [
        "cnpj_basico", "opcao_simples", "data_opcao_simples",
        "data_exclusao_simples", "opcao_mei", "data_opcao_mei",
        "data_exclusao_mei",
    ],
    "cnaes": ["codigo", "descricao"],
    "naturezas": ["codigo", "descricao"],
}

# Landed enrichment responses: the root asked for and the JSON body.
RESPONSES_LAYOUT = ["cnpj_basico", "body"]

# File-name patterns of each extract entity.
FILE_PATTERNS = {
    "empresas": "*.EMPRECSV",
    "estabelecimentos": "*.ESTABELE",
    "socios": "*.SOCIOCSV",
    "simples": "*SIMPLES*",
    "cnaes": "*.CNAECSV",
    "naturezas": "*.NATJUCSV",
}

RAW_TABLES = [
    "empresas", "estabelecimentos", "socios", "simples", "respostas_api",
    "cnaes", "naturezas",
]

# Natural key of each raw table, used to find same-load conflicts.
NATURAL_KEYS = {
    "empresas": ["cnpj_basico"],
    "simples": ["cnpj_basico"],
    "respostas_api": ["cnpj_basico"],
    "estabelecimentos": ["cnpj_basico", "cnpj_ordem", "cnpj_dv"],
    "socios": ["cnpj_basico", "cnpj_cpf_socio", "qualificacao_socio"],
    "cnaes": ["codigo"],
    "naturezas": ["codigo"],
}


def raw_schema(name: str, with_stamp: bool = True) -> T.StructType:
    """All-string schema of a raw table, optionally with its load stamp."""
    cols = RESPONSES_LAYOUT if name == "respostas_api" else LAYOUTS[name]
    fields = [T.StructField(c, T.StringType(), True) for c in cols]
    if with_stamp:
        fields.append(T.StructField(LOAD_STAMP, T.TimestampType(), True))
    return T.StructType(fields)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven raw tables under ``root``, by name."""
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}

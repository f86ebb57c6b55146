"""Staging models, rollups, dimensions and the fact against DuckDB SQL."""

from __future__ import annotations

import pytest

from cadastra import jobs
from cadastra.plans import registry_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("stg_empresas", sql.STG_EMPRESAS_SQL),
    ("stg_estabelecimentos", sql.STG_ESTABELECIMENTOS_SQL),
    ("stg_socios", sql.STG_SOCIOS_SQL),
    ("stg_simples", sql.STG_SIMPLES_SQL),
    ("stg_cnaes", sql.STG_CNAES_SQL),
    ("stg_naturezas", sql.STG_NATUREZAS_SQL),
    ("enrichment_landing", sql.ENRICHMENT_LANDING_SQL),
    ("stg_enrichment", sql.STG_ENRICHMENT_SQL),
    ("establishments_per_company", sql.ESTABLISHMENTS_PER_COMPANY_SQL),
    ("partners_per_company", sql.PARTNERS_PER_COMPANY_SQL),
    ("dim_cnae", sql.DIM_CNAE_SQL),
    ("dim_natureza_juridica", sql.DIM_NATUREZA_JURIDICA_SQL),
    ("dim_empresa", sql.DIM_EMPRESA_SQL),
    ("active_companies_fact", sql.ACTIVE_COMPANIES_FACT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, folder, name, query):
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), root, query)

"""Stored layouts: partition pruning and pushed filters reach the scan."""

from __future__ import annotations

import datetime as dt

from cadastra import jobs
from cadastra.plans.reports import segment, segment_from_layout, write_fact_layout
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_from_layout_prunes_and_matches(spark, scratch_dir):
    root = data_dir("sf0.01")
    fact = jobs.active_companies_fact(spark, root)
    write_fact_layout(fact, f"{scratch_dir}/fact")
    since = dt.date(2015, 1, 1)
    stored = segment_from_layout(spark, f"{scratch_dir}/fact", since, "SP", "4728525")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(mes" in plan and "(mes#" in plan
    assert "EqualTo(uf,SP)" in plan and "EqualTo(cod_cnae_principal,4728525)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "qtd_socios" not in read_schema and "capital_social" not in read_schema
    direct = segment(fact, since, "SP", "4728525")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_segment_requires_since(spark):
    fact = jobs.active_companies_fact(spark, data_dir("sf0.001"))
    try:
        segment(fact, None, "SP", "4728525")
        raise AssertionError("expected a refusal")
    except ValueError:
        pass

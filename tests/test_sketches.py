"""Approximate summaries checked against exact answers within their bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra import jobs
from tests.conftest import data_dir


def test_distinct_roots_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r["uf"]: r["raizes_estimadas"] for r in jobs.approx_distinct_roots_by_state(spark, root).collect()}
    stg = jobs.stg_estabelecimentos(spark, root)
    exact = {r["uf"]: r["n"] for r in stg.groupBy("uf").agg(F.count_distinct("cnpj_basico").alias("n")).collect()}
    assert set(est) == set(exact)
    for uf, n in exact.items():
        assert abs(est[uf] - n) <= 0.05 * n


def test_capital_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    out = jobs.approx_capital_quantiles(spark, root).collect()
    stg = jobs.stg_empresas(spark, root).where(F.col("capital_social").isNotNull())
    groups = {}
    for r in stg.select("cod_porte", F.col("capital_social").cast("double").alias("c")).collect():
        groups.setdefault(r["cod_porte"], []).append(r["c"])
    assert {r["cod_porte"] for r in out} == set(groups)
    for r in out:
        values = sorted(groups[r["cod_porte"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            assert min(abs(k / n - q) for k in ranks) <= 0.01 + 1.0 / n

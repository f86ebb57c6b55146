"""The derived incremental tables against a literal load-by-load replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastra.operators.relational import upsert
from cadastra.plans.registry import Registry, RunParams
from cadastra.plans.staging import stg_estabelecimentos
from tests.conftest import data_dir

AUDIT = ("atualizado_em", "execucao_id")


def _prefix(raw, n_steps):
    stamps = sorted(r[0] for r in raw["estabelecimentos"].select("carregado_em").distinct().collect())
    last = stamps[n_steps - 1]
    cut = {k: v.where(F.col("carregado_em") <= F.lit(last)) for k, v in raw.items()}
    return cut, stamps[:n_steps]


def _rows(df):
    cols = [c for c in df.columns if c not in AUDIT]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def literal_replay(spark, raw, stamps, retract=False):
    """The daily job applied once per load: full fact on inputs up to the
    load, batch above the high-water mark, upsert, optional delete."""
    fact = None
    for s in stamps:
        upto = {k: v.where(F.col("carregado_em") <= F.lit(s)) for k, v in raw.items()}
        params = RunParams(as_of=s.astimezone(dt.timezone.utc).date())
        full = Registry(upto, params).active_companies_fact
        if fact is None:
            batch = full
            new = batch
        else:
            mark = fact.agg(F.max("carregado_em")).first()[0]
            batch = full if mark is None else full.where(F.col("carregado_em") > F.lit(mark))
            if retract:
                lacking = full.join(fact, "cnpj_basico", "left_anti")
                batch = batch.unionByName(lacking).distinct()
            new = upsert(fact, batch, "cnpj_basico")
        if retract:
            new = new.join(full.select("cnpj_basico"), "cnpj_basico", "left_semi")
        fact = spark.createDataFrame(new.collect(), new.schema)
    return fact


def test_pinned_models_are_read_by_column(spark):
    reg = Registry.from_path(spark, data_dir("odd")).pin(["stg_naturezas"])
    assert reg.stg_naturezas.inputFiles()[0].endswith(".parquet")
    assert _rows(reg.stg_naturezas) == _rows(Registry.from_path(spark, data_dir("odd")).stg_naturezas)

"""One load at a time on stored tables, against a literal replay of all loads."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cadastra import jobs
from cadastra.plans.capital_history import capital_history
from cadastra.sources.tables import read_all_raw
from tests.conftest import data_dir
from tests.test_incremental import _prefix, _rows


@pytest.fixture(scope="module")
def loads(spark):
    """Four loads; from the third on, some roots arrive without leading zeros."""
    raw, stamps = _prefix(read_all_raw(spark, data_dir("odd")), 4)
    short = (F.col("carregado_em") >= F.lit(stamps[2])) & F.col("cnpj_basico").rlike("[02468]$")
    for name in ("empresas", "estabelecimentos"):
        raw[name] = raw[name].withColumn("cnpj_basico", F.when(
            short, F.regexp_replace("cnpj_basico", "^0+", "")).otherwise(F.col("cnpj_basico")))
    return {name: rows.cache() for name, rows in raw.items()}, stamps


def test_newest_load_completes_the_history(spark):
    companies = read_all_raw(spark, data_dir("odd"))["empresas"]
    got = jobs.capital_history_apply(spark, data_dir("odd"))
    expected = capital_history(companies)
    assert got.columns == expected.columns and _rows(got) == _rows(expected)

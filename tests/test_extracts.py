"""Reading headerless Latin-1 extracts and landing them as raw tables."""

from __future__ import annotations

import datetime as dt
import os

from cadastra.plans.runs import land_extracts

UTC = dt.timezone.utc


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(text)


def test_absent_entity_keeps_old_table(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    _write(f"{scratch_dir}/ext/K.CNAECSV", '"0111301";"cultivo"\n')
    first = dt.datetime(2025, 1, 1, tzinfo=UTC)
    land_extracts(spark, f"{scratch_dir}/ext", raw, first)
    _write(f"{scratch_dir}/ext2/K.NATJUCSV", '"2062";"sociedade"\n')
    out = {r["entidade"]: r["linhas"] for r in
           land_extracts(spark, f"{scratch_dir}/ext2", raw, dt.datetime(2025, 1, 2, tzinfo=UTC)).collect()}
    assert out == {"naturezas": 1}
    cnaes = spark.read.parquet(f"{raw}/cnaes.parquet").collect()
    assert len(cnaes) == 1 and cnaes[0]["carregado_em"] == first.replace(tzinfo=None) or \
        cnaes[0]["carregado_em"].replace(tzinfo=UTC) == first

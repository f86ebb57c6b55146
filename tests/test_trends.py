"""Changes, growth, survival and related activities, on literal rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from cadastra import jobs
from cadastra.domains import CNAE_SECTION_RANGES
from cadastra.plans.trends_sql import SEGMENT_GROWTH_SQL
from tests.conftest import data_dir


def test_cohorts_equal_counting_each_year(spark):
    rows = [r.asDict() for r in jobs.stg_estabelecimentos(spark, data_dir("odd")).collect()]
    cohorts = defaultdict(list)
    for r in rows:
        opened, changed = r["data_inicio_atividade"], r["data_situacao_cadastral"]
        closed = r["cod_situacao_cadastral"] == "08"
        if opened and opened.year <= 2024 and not (closed and not changed):
            division = (r["cod_cnae_principal"] or "")[:2]
            section = next((s for lo, hi, s in CNAE_SECTION_RANGES if division.isdigit() and lo <= int(division) <= hi), None)
            cohorts[opened.year, section].append(changed.year if closed else 9999)
    want = {(year, section, age, len(ends), sum(e > year + age for e in ends))
            for (year, section), ends in cohorts.items() for age in range(2024 - year + 1)}
    got = jobs.cohort_survival(spark, data_dir("odd")).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(r["taxa"] == r["sobreviventes"] / r["abertas"] for r in got)

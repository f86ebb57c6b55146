"""Sampling, sinks and whole runs against DuckDB SQL."""

from __future__ import annotations

import pytest

from cadastra import jobs
from cadastra.plans import capital_history_sql, registry_sql
from cadastra.plans import runs_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("head_sample", sql.HEAD_SAMPLE_SQL),
    ("enrichment_candidates", sql.ENRICHMENT_CANDIDATES_SQL),
    ("filter_by_keys", sql.FILTER_BY_KEYS_SQL),
    ("coherent_sample", sql.COHERENT_SAMPLE_SQL),
    ("csv_roundtrip", sql.CSV_ROUNDTRIP_SQL),
    ("land_partitioned_by_load", sql.LAND_PARTITIONED_BY_LOAD_SQL),
    ("write_monthly_layout", sql.WRITE_MONTHLY_LAYOUT_SQL),
    ("widen_schema_append", sql.WIDEN_SCHEMA_APPEND_SQL),
    ("retain_recent_loads", sql.RETAIN_RECENT_LOADS_SQL),
    ("registry_full_run", sql.REGISTRY_FULL_RUN_SQL),
    ("approx_top_municipalities", sql.APPROX_TOP_MUNICIPALITIES_SQL),
    ("establishments_incremental", sql.ESTABLISHMENTS_INCREMENTAL_SQL),
    ("stream_active_by_state", sql.STREAM_ACTIVE_BY_STATE_SQL),
    ("stream_establishments_upsert", registry_sql.STG_ESTABELECIMENTOS_SQL),
    ("stream_capital_history", capital_history_sql.CAPITAL_HISTORY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_run_matches_sql(spark, name, query):
    root = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, root), root, query)

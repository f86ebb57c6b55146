"""History, quality checks and reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from cadastra import jobs
from cadastra.plans import capital_history_sql as hsql
from cadastra.plans import quality_sql as qsql
from cadastra.plans import reports_sql as rsql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("capital_history_snapshot", hsql.CAPITAL_HISTORY_SNAPSHOT_SQL),
    ("history_as_of", hsql.HISTORY_AS_OF_SQL),
    ("history_between", hsql.HISTORY_BETWEEN_SQL),
    ("capital_changes_by_month", hsql.CAPITAL_CHANGES_BY_MONTH_SQL),
    ("check_unique", qsql.CHECK_UNIQUE_SQL),
    ("check_not_null", qsql.CHECK_NOT_NULL_SQL),
    ("check_accepted_values", qsql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", qsql.CHECK_RELATIONSHIPS_SQL),
    ("check_unique_combination", qsql.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_expressions", qsql.CHECK_EXPRESSIONS_SQL),
    ("check_ranges", qsql.CHECK_RANGES_SQL),
    ("partnerships_without_partners", qsql.PARTNERSHIPS_WITHOUT_PARTNERS_SQL),
    ("quality_report", qsql.QUALITY_REPORT_SQL),
    ("company_profile", rsql.COMPANY_PROFILE_SQL),
    ("capital_divergence", rsql.CAPITAL_DIVERGENCE_SQL),
    ("status_transitions", rsql.STATUS_TRANSITIONS_SQL),
    ("openings_by_month_state", rsql.OPENINGS_BY_MONTH_STATE_SQL),
    ("closures_by_month_section", rsql.CLOSURES_BY_MONTH_SECTION_SQL),
    ("multi_company_partners", rsql.MULTI_COMPANY_PARTNERS_SQL),
    ("regime_exits_by_month", rsql.REGIME_EXITS_BY_MONTH_SQL),
    ("mei_share_by_state", rsql.MEI_SHARE_BY_STATE_SQL),
    ("municipality_density", rsql.MUNICIPALITY_DENSITY_SQL),
    ("status_agreement", rsql.STATUS_AGREEMENT_SQL),
    ("raw_parse_failures", rsql.RAW_PARSE_FAILURES_SQL),
    ("duplicate_rows_report", rsql.DUPLICATE_ROWS_REPORT_SQL),
    ("segment_active_companies", rsql.SEGMENT_ACTIVE_COMPANIES_SQL),
    ("summary_by_state_activity", rsql.SUMMARY_BY_STATE_ACTIVITY_SQL),
    ("orphan_report", rsql.ORPHAN_REPORT_SQL),
    ("load_report", rsql.LOAD_REPORT_SQL),
    ("partner_network_hubs", rsql.PARTNER_NETWORK_HUBS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, query):
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), root, query)

"""DuckDB SQL stating what the capital history and its views return."""

from __future__ import annotations

from cadastra.plans.registry_sql import AMOUNT, CLEAN, _f

CAPITAL_HISTORY_SNAPSHOT_SQL = f"""WITH src AS (
  SELECT trim(cnpj_basico) AS cnpj_basico, {_f(CLEAN, 'razao_social')} AS razao_social,
    {_f(AMOUNT, 'capital_social')} AS capital_social, trim(porte) AS cod_porte, carregado_em
  FROM empresas WHERE nullif(trim(cnpj_basico), '') IS NOT NULL),
per_load AS (
  SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_basico, carregado_em
    ORDER BY razao_social DESC NULLS LAST, capital_social DESC NULLS LAST,
             cod_porte DESC NULLS LAST) AS r FROM src) WHERE r = 1),
marked AS (
  SELECT *, row_number() OVER w AS n,
    lag(capital_social) OVER w AS prev_capital, lag(cod_porte) OVER w AS prev_porte
  FROM per_load WINDOW w AS (PARTITION BY cnpj_basico ORDER BY carregado_em)),
opened AS (
  SELECT * FROM marked WHERE n = 1 OR capital_social IS DISTINCT FROM prev_capital
    OR cod_porte IS DISTINCT FROM prev_porte)
SELECT cnpj_basico, razao_social, capital_social, cod_porte,
  md5(cnpj_basico || '|' || CAST(epoch_us(carregado_em) AS VARCHAR)) AS scd_id,
  carregado_em AS updated_at, carregado_em AS valid_from,
  lead(carregado_em) OVER (PARTITION BY cnpj_basico ORDER BY carregado_em) AS valid_to
FROM opened"""

HISTORY_AS_OF_SQL = f"""SELECT cnpj_basico, razao_social, capital_social, cod_porte, valid_from, valid_to
FROM ({CAPITAL_HISTORY_SNAPSHOT_SQL})
WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-07-01 00:00:00+00')"""

HISTORY_BETWEEN_SQL = f"""SELECT cnpj_basico, razao_social, capital_social, cod_porte, valid_from, valid_to
FROM ({CAPITAL_HISTORY_SNAPSHOT_SQL})
WHERE valid_from < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-04-01 00:00:00+00')"""

CAPITAL_CHANGES_BY_MONTH_SQL = f"""WITH v AS (
  SELECT capital_social AS cur, valid_from,
    lag(capital_social) OVER (PARTITION BY cnpj_basico ORDER BY valid_from) AS prev,
    row_number() OVER (PARTITION BY cnpj_basico ORDER BY valid_from) AS n
  FROM ({CAPITAL_HISTORY_SNAPSHOT_SQL}))
SELECT CAST(date_trunc('month', valid_from AT TIME ZONE 'UTC') AS DATE) AS mes,
  count(*) FILTER (WHERE cur > prev) AS aumentos,
  count(*) FILTER (WHERE cur < prev) AS reducoes,
  count(*) FILTER (WHERE cur IS NULL OR prev IS NULL OR cur = prev) AS outras
FROM v WHERE n > 1 GROUP BY 1"""

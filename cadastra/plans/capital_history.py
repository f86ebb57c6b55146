"""Type 2 history of each company's share capital and size code.

The history reads the raw companies table, not staging: the size code is
stripped but a blank one is kept as ''. Only capital and size open new
versions; a name change alone is not recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.parse import parse_amount, utc_month
from cadastra.functions.text import clean_text, strip_spaces
from cadastra.operators.history import (
    scd2_apply,
    versions_as_of,
    versions_between,
    versions_from_loads,
)
from cadastra.operators.relational import dedup_latest, drop_blank_keys

KEY = "cnpj_basico"
CHECKED = ["capital_social", "cod_porte"]
HISTORY_COLUMNS = ["cnpj_basico", "razao_social", "capital_social", "cod_porte",
                   "scd_id", "updated_at", "valid_from", "valid_to"]


def capital_source(raw_companies: DataFrame) -> DataFrame:
    """Standardized snapshot rows: root, name, capital, size code, stamp."""
    return drop_blank_keys(raw_companies, KEY).select(
        strip_spaces(KEY).alias(KEY),
        clean_text("razao_social").alias("razao_social"),
        parse_amount("capital_social").alias("capital_social"),
        strip_spaces("porte").alias("cod_porte"),
        "carregado_em",
    )


def capital_history(raw_companies: DataFrame) -> DataFrame:
    """Every version from applying all company loads in stamp order."""
    return versions_from_loads(capital_source(raw_companies), KEY, CHECKED).select(
        *HISTORY_COLUMNS)


def merge_company_load(history: DataFrame, companies: DataFrame, load) -> DataFrame:
    """The history after the raw company rows of one load, stamped ``load``.

    Merging the same load again changes nothing.
    """
    source = dedup_latest(capital_source(companies), [KEY]).drop("carregado_em")
    return scd2_apply(history, source, KEY, CHECKED, load).select(*HISTORY_COLUMNS)


def history_as_of(history: DataFrame, t) -> DataFrame:
    """Capital and size in force at instant ``t``: at most one row per root."""
    return versions_as_of(history, t).select(
        KEY, "razao_social", "capital_social", "cod_porte", "valid_from", "valid_to")


def history_between(history: DataFrame, start, end) -> DataFrame:
    """Versions in force at any moment of [start, end)."""
    return versions_between(history, start, end).select(
        KEY, "razao_social", "capital_social", "cod_porte", "valid_from", "valid_to")


def capital_changes_by_month(history: DataFrame) -> DataFrame:
    """Per UTC month of a version start: capital increases, reductions and
    other changes (a NULL on either side, or only the size changed)."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    prev = F.lag("capital_social").over(w)
    ordinal = F.row_number().over(w)
    cur = F.col("capital_social")
    versions = history.select(KEY, "valid_from", cur, prev.alias("_prev"),
                              ordinal.alias("_n"))
    later = versions.where(F.col("_n") > 1)
    return later.groupBy(utc_month("valid_from").alias("mes")).agg(
        F.count_if(cur > F.col("_prev")).alias("aumentos"),
        F.count_if(cur < F.col("_prev")).alias("reducoes"),
        F.count_if(cur.isNull() | F.col("_prev").isNull() | (cur == F.col("_prev")))
        .alias("outras"),
    )

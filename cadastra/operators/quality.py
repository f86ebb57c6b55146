"""Data-quality checks as DataFrames of failing rows.

Each check returns the rows (or values) that fail it; ``summarize`` turns
a check into a one-row count, and ``grade`` turns counts into pass, warn
or error. A failing check never raises, so the report is always whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value that occurs in more than one row."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    """Each row where ``col`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def accepted_values_failures(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact match)."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).count())


def relationship_failures(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Each child row whose non-NULL ``col`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def unique_combination_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each tuple held by more than one row; NULLs group together."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def expression_failures(df: DataFrame, predicate: Column) -> DataFrame:
    """Each row where ``predicate`` is false; NULL passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def range_failures(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Each row outside the inclusive bounds; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return df.where(F.coalesce(bad, F.lit(False)))


def summarize(failing: DataFrame, model: str, column_name: str,
              check_type: str | None = None) -> DataFrame:
    """One row: the declaration and its number of failing rows."""
    labels = [F.lit(model).alias("model"), F.lit(column_name).alias("column_name")]
    if check_type is not None:
        labels.insert(0, F.lit(check_type).alias("check_type"))
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(*labels, "failures")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def grade(failures: Column, warn_above: int | None = None,
          error_above: int = 0) -> Column:
    """pass when 0; warn above ``warn_above``; error above ``error_above``."""
    status = F.when(failures > F.lit(error_above), F.lit("error"))
    if warn_above is not None:
        status = status.when(failures > F.lit(warn_above), F.lit("warn"))
    return status.otherwise(F.lit("pass"))

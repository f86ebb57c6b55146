"""Type 2 history: versions with validity intervals.

Two ways to build the same table:

* ``versions_from_loads`` derives every version in one pass from all
  loads, with window functions per key. A key's window holds at most one
  row per load (rows are first reduced per key and load), so it stays
  bounded however many rows a key gathers within a load.
* ``scd2_apply`` merges one load into an existing history, for daily
  maintenance: it closes changed open versions and opens new ones.

Checked columns compare NULL-safely: NULL equals only NULL. Only checked
columns open versions; other columns keep the value of the version start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.relational import dedup_latest

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def scd_id(key: str, valid_from: str = "valid_from") -> Column:
    """Version id: MD5 of the key and the start instant in microseconds."""
    return F.md5(F.concat_ws("|", F.col(key), F.unix_micros(F.col(valid_from)).cast("string")))


def _changed(checked: Sequence[str], prev: dict[str, Column]) -> Column:
    same = F.lit(True)
    for c in checked:
        same = same & F.col(c).eqNullSafe(prev[c])
    return ~same


def versions_from_loads(rows: DataFrame, key: str, checked: Sequence[str],
                        ts: str = "carregado_em") -> DataFrame:
    """Versions that result from applying every load stamp in ascending order.

    ``rows`` holds one standardized row per source row. At each stamp a key
    takes its latest row (ties broken deterministically); a key absent
    from a stamp keeps its state. A version opens at a key's first stamp
    and whenever a checked column differs from the open version.
    """
    per_load = dedup_latest(rows, [key, ts], order_by=ts)
    w = Window.partitionBy(key).orderBy(ts)
    marked = per_load.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in checked],
        (F.row_number().over(w) == 1).alias("_first"))
    prev = {c: F.col(f"_prev_{c}") for c in checked}
    opened = marked.where(F.col("_first") | _changed(checked, prev))
    wv = Window.partitionBy(key).orderBy(ts)
    others = [c for c in rows.columns if c not in (key, ts)]
    return opened.select(
        key, *others,
        scd_id(key, ts).alias("scd_id"),
        F.col(ts).alias("updated_at"),
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(wv).alias("valid_to"),
    )


def scd2_apply(history: DataFrame | None, source: DataFrame, key: str,
               checked: Sequence[str], at) -> DataFrame:
    """Merge one source snapshot (one row per key) into a history at ``at``.

    New keys open a version; a checked change closes the open version with
    ``valid_to = at`` and opens a new one; keys absent from the source and
    unchanged keys keep their rows. Applying the same source twice changes
    nothing.
    """
    at_col = F.lit(at).cast("timestamp")
    attrs = [c for c in source.columns if c != key]
    cols = [key, *attrs, *VERSION_COLUMNS]

    def opened_from(df: DataFrame) -> DataFrame:
        return df.select(
            key, *attrs,
            F.md5(F.concat_ws("|", F.col(key), F.unix_micros(at_col).cast("string")))
            .alias("scd_id"),
            at_col.alias("updated_at"), at_col.alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )

    if history is None:
        return opened_from(source)
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull()).select(*cols)
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in attrs],
                        F.lit(True).alias("_in_src"))
    joined = open_rows.join(src, on=key, how="full_outer")
    in_hist = F.col("valid_from").isNotNull()
    present = F.coalesce(F.col("_in_src"), F.lit(False))
    changed = F.lit(False)
    for c in checked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_src_{c}"))
    keep_open = joined.where(in_hist & (~present | ~changed)).select(*cols)
    closed_now = (joined.where(in_hist & present & changed)
                  .withColumn("valid_to", at_col).select(*cols))
    opened = opened_from(joined.where(present & (~in_hist | changed))
                         .select(key, *[F.col(f"_src_{c}").alias(c) for c in attrs]))
    return closed_rows.unionByName(keep_open).unionByName(closed_now).unionByName(opened)


def versions_as_of(history: DataFrame, t) -> DataFrame:
    """Versions in force at instant ``t``: valid_from <= t < valid_to."""
    at = F.lit(t).cast("timestamp")
    return history.where((F.col("valid_from") <= at) &
                         (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def versions_between(history: DataFrame, start, end) -> DataFrame:
    """Versions in force at any moment of the half-open window [start, end)."""
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    return history.where((F.col("valid_from") < e) &
                         (F.col("valid_to").isNull() | (F.col("valid_to") > s)))

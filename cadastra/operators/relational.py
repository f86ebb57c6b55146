"""Generic table operators: latest-row dedup, filters, joins and rollups.

All operators are pure functions from DataFrames to DataFrames; none of
them collects table data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import is_blank


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or holds only spaces."""
    return df.where(~is_blank(key))


def dedup_latest(df: DataFrame, keys: Sequence[str],
                 order_by: str = "carregado_em") -> DataFrame:
    """Keep one row per key: the row with the greatest ``order_by``.

    NULL keys form one group. Rows that tie on ``order_by`` are broken by
    the remaining columns in table order (greatest first, a NULL counting
    as smaller than any value), so the survivor is deterministic.

    This is a ``groupBy`` with a ``max`` over a struct rather than a
    window: Spark aggregates partially before the shuffle, so a key that
    holds a large share of the rows ships one row per map task instead of
    all of them to one reducer.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ranked = [order_by] + [c for c in others if c != order_by]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                        for c in df.columns])


def stamp_audit(df: DataFrame, run_at, run_id: str) -> DataFrame:
    """Append the run timestamp and run id of the job that wrote a row."""
    return df.withColumns({
        "atualizado_em": F.lit(run_at).cast("timestamp"),
        "execucao_id": F.lit(run_id).cast("string"),
    })


def prefer(value: str, preferred: Column, tie_break: str) -> Column:
    """Aggregate ``value`` from the most preferred row of the group.

    Rows where ``value`` is NULL or ``preferred`` is NULL are never used;
    rows where ``preferred`` is true beat the others; among equals the row
    with the greatest ``tie_break`` wins.
    """
    v = F.col(value)
    order = F.when(v.isNotNull() & preferred.isNotNull(),
                   F.struct(preferred.alias("p"), F.col(tie_break).alias("t")))
    return F.max_by(v, order)


def preferred_row(value: str, preferred: Column, tie_break: str) -> Column:
    """Like ``prefer``, but keeps what the choice was made by next to the
    ``value``, so that the greatest of several such results is the choice
    among all their rows."""
    v = F.col(value)
    return F.max(F.when(v.isNotNull() & preferred.isNotNull(),
                        F.struct(preferred.alias("p"), F.col(tie_break).alias("t"), v.alias("value"))))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs left by outer joins with defaults (counts, flags)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v))
                           for c, v in defaults.items()})


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key is in the batch, then add the batch.

    Rows with a NULL key are never matched, so they are never replaced.
    """
    keep = target.join(batch.select(key).where(F.col(key).isNotNull()).distinct(),
                       on=key, how="left_anti")
    return keep.unionByName(batch)


def newer_than(source: DataFrame, high_water, ts: str = "carregado_em") -> DataFrame:
    """Rows strictly newer than ``high_water``; all rows when it is None."""
    if high_water is None:
        return source
    return source.where(F.col(ts) > F.lit(high_water))

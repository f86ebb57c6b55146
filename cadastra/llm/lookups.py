"""Joins of a large table with one small row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.sources.workspace import store

BROADCAST_ROWS = 50_000


def with_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``lookup``, which has one row per
    key; null keys match null keys, and rows without a match get nulls.

    The lookup is written and counted first. Up to ``BROADCAST_ROWS`` rows it
    is broadcast, so that the large side, hot keys included, stays where it
    is; beyond that it is an ordinary join, which splits hot keys.
    """
    lookup = store(lookup, "lookup")
    if lookup.count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    renamed = lookup.withColumnsRenamed({k: f"_lookup_{k}" for k in keys})
    same = reduce(lambda a, b: a & b,
                  (rows[f"`{k}`"].eqNullSafe(renamed[f"_lookup_{k}"]) for k in keys))
    return rows.join(renamed, same, "left").drop(*(f"_lookup_{k}" for k in keys))

"""Per-load type 2 merge against the all-loads derivation."""

from __future__ import annotations

import datetime as dt

from cadastra.operators.history import scd2_apply, versions_from_loads

T = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]


def test_apply_loads_one_by_one_equals_derivation(spark):
    # Made-up company loads: a change, a NULL, a name-only change, an absent
    # key and a repeated load.
    loads = {
        T[0]: [("a", "N1", 10, "01"), ("b", "M", None, "03")],
        T[1]: [("a", "N1", 20, "01"), ("b", "M", None, "03")],
        T[2]: [("a", "N2", 20, "01"), ("c", "K", 5, "")],
        T[3]: [("a", "N2", None, "01"), ("b", "M", None, "05"), ("c", "K", 5, "")],
    }
    schema = "k string, name string, cap int, size string"
    history = None
    for at, rows in loads.items():
        source = spark.createDataFrame(rows, schema)
        history = scd2_apply(history, source, "k", ["cap", "size"], at)
        history = spark.createDataFrame(history.collect(), history.schema)
    again = scd2_apply(history, spark.createDataFrame(loads[T[3]], schema), "k",
                       ["cap", "size"], T[3])
    all_rows = [(*r, at) for at, rows in loads.items() for r in rows]
    derived = versions_from_loads(
        spark.createDataFrame(all_rows, schema + ", carregado_em timestamp"),
        "k", ["cap", "size"])

    def key(df):
        return sorted((r["k"], r["name"], r["cap"], r["size"], r["valid_from"], r["valid_to"])
                      for r in df.collect())
    assert key(history) == key(derived)
    assert key(again) == key(history)
    assert history.where("valid_to IS NULL").groupBy("k").count().where("count > 1").count() == 0

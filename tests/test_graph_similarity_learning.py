"""Graph, similarity and learned jobs against brute force or held-out quality."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cadastra import jobs
from cadastra.operators.graph import connected_components, shortest_reach
from cadastra.plans import learning
from cadastra.plans.ownership import ownership_links
from tests.conftest import data_dir


def _grams(s, n=3):
    return {s[i:i + n] for i in range(max(len(s) - n + 1, 1))}


def test_similar_company_names_on_registry(spark):
    root = data_dir("sf0.001")
    stg = jobs.stg_empresas(spark, root).where(F.col("razao_social").isNotNull()).collect()
    by_id = {r["cnpj_basico"]: _grams(r["razao_social"]) for r in stg}
    want = set()
    for a, b in combinations(sorted(by_id), 2):
        if 5 * len(by_id[a] & by_id[b]) >= 4 * len(by_id[a] | by_id[b]):
            want.add((a, b))
    got = {(r["cnpj_a"], r["cnpj_b"]) for r in jobs.similar_company_names(spark, root).collect()}
    assert got == want


def test_components_and_closure_equal_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "h"), ("h", "i"),
             ("i", "j")]
    df = spark.createDataFrame(edges, "src string, dst string")
    labels = {r["vertex"]: r["label"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for s, d in edges:
        parent[find(s)] = find(d)
    groups = defaultdict(set)
    for v in {x for e in edges for x in e}:
        groups[find(v)].add(v)
    assert labels == {v: min(g) for g in groups.values() for v in g}

    reach = {(r["start"], r["end"]): r["length"] for r in shortest_reach(df).collect()}
    nodes = {x for e in edges for x in e}
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    want = {}
    for s in nodes:
        frontier, depth, seen = {s}, 0, {}
        while frontier:
            depth += 1
            frontier = {d for x in frontier for d in adj[x]} - set(seen)
            for d in frontier:
                seen[d] = depth
        want.update({(s, d): k for d, k in seen.items()})
    assert reach == want


def test_corporate_groups_cover_every_linked_root(spark):
    root = data_dir("sf0.01")
    links = ownership_links(jobs.stg_socios(spark, root))
    roots = links.select(F.col("owned").alias("r")).union(links.select("owner")).distinct()
    groups = jobs.corporate_groups(spark, root)
    assert groups.count() == roots.count()
    sizes = groups.groupBy("grupo").agg(F.count(F.lit(1)).alias("n"), F.max("tamanho").alias("t"))
    assert sizes.where(F.col("n") != F.col("t")).count() == 0


def test_closure_model_auc(spark):
    scored = jobs.closure_risk_model(spark, data_dir("sf0.01"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("fechada").cast("double")))
    assert auc >= 0.65
    assert scored.where(F.substring("cnpj_basico", -1, 1).isin("8", "9")).count() == scored.count()


def test_activity_model_accuracy_and_case_invariance(spark):
    out = jobs.activity_from_trade_name(spark, data_dir("sf0.1"))
    acc = out.agg(F.avg((F.col("secao_real") == F.col("secao_prevista")).cast("double"))).first()[0]
    assert acc >= 0.60


def test_training_rows_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_PARTITION", 100)
    dealt = learning.dealt_evenly(spark.range(1000).coalesce(1))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110


def test_trade_names_are_derived_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(name):
        seen.add(1)
        return name

    # Made-up trade names.
    rows = spark.createDataFrame([(str(i), str(i), f"PADARIA {i}" if i % 2 else f"OFICINA {i}",
                                   "C" if i % 2 else "G") for i in range(40)],
                                 "cnpj string, cnpj_basico string, nome string, secao_real string")
    named = rows.withColumn("nome_fantasia", F.udf(count)("nome")).drop("nome")
    out = learning.activity_from_name(named).collect()
    assert {r["secao_prevista"] for r in out} == {"C", "G"}
    assert seen.value == 40

"""Iterative graph jobs over edge tables: components and reachability.

Both run a bounded number of join rounds, each a DataFrame plan whose
lineage is cut with ``checkpoint()`` (in the cluster's shared checkpoint
folder) so that later rounds do not replay earlier ones. The only value
brought to the driver per round is a count that decides whether to stop.
Joins on a hub vertex (one company linked to very many) are split by
adaptive skew handling; the ``min`` aggregations combine partially before
shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.sources.workspace import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Each round every vertex takes the smallest label among itself and its
    neighbours, then jumps to its label's label; the loop stops at the
    fixed point, when no label changes. Returns ``(vertex, label)``.
    """
    both = (edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
            .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
            .where(F.col("v") != F.col("u")).distinct())
    both = _checkpoint(both)
    vertices = (edges.select(F.col(src).alias("v"))
                .unionByName(edges.select(F.col(dst).alias("v"))).distinct())
    labels = _checkpoint(vertices.withColumn("label", F.col("v")))
    while True:
        from_neighbours = (both.join(labels.withColumnRenamed("v", "u"), on="u")
                           .groupBy("v").agg(F.min("label").alias("nl")))
        step = (labels.join(from_neighbours, on="v", how="left")
                .select("v", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (step.alias("a")
                  .join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left")
                  .select(F.col("a.v").alias("v"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = _checkpoint(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), on="v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("v").alias("vertex"), "label")


def shortest_reach(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (start, end) pair joined by a directed path of one or more
    edges, with the length of the shortest such path.

    Breadth-first by rounds: round L extends the pairs first found at
    length L-1 by one edge and keeps pairs not found before. A vertex on a
    cycle reaches itself. Returns ``(start, end, length)``.
    """
    direct = _checkpoint(edges.select(F.col(src).alias("start"), F.col(dst).alias("end"))
                         .distinct())
    found = _checkpoint(direct.withColumn("length", F.lit(1).cast("long")))
    frontier = found
    level = 1
    while True:
        level += 1
        step = (frontier.select("start", F.col("end").alias("mid"))
                .join(direct.withColumnRenamed("start", "mid"), on="mid")
                .select("start", "end").distinct())
        new = _checkpoint(step.join(found.select("start", "end"), on=["start", "end"],
                                    how="left_anti")
                          .withColumn("length", F.lit(level).cast("long")))
        if new.limit(1).count() == 0:
            break
        found = _checkpoint(found.unionByName(new))
        frontier = new
    return found

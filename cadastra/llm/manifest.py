"""A Merkle manifest: one root digest that vouches for every document.

Each document is a leaf. Leaves of one source stand in key order; every
``FANOUT`` neighbours become one parent, until the source has a single
subroot, and the subroots form a tree in the same way. Who knows the root can
check any one document with the siblings along its path (its proof), without
reading the others.

Parents come from a slot pivot: conditional aggregates spread the children of a
parent over ``FANOUT`` columns. Joined and hashed they are the parent; without
the column of the row's own slot they are its siblings. ``LEVELS`` levels are
built per shuffle, because their nodes lie next to each other, so a block holds
at most ``FANOUT ** LEVELS`` rows however large its source is. The blocks' roots
are the nodes of the next, much smaller pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.sources.workspace import store

FANOUT = 3
LEVELS = 5
BLOCK = FANOUT ** LEVELS

# Columns of a node: its tree, its place there, how many nodes that level has, its digest.
TREE, AT, NODES, NODE = "_tree", "_at", "_nodes", "_node"
PROOF = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of the fields in order. Each is written with its
    length, and a null as ``-``, so that different records never read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def document_digest(text: Column | None = None) -> Column:
    """The leaf of a row of documents, or what it would be with another text."""
    return record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")],
                         F.col("text") if text is None else text)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree and its size.

    Rows are dealt out by ranges of the order, so a tree with many nodes is
    spread over tasks; only one count per tree and range is summed up.
    """
    ranged = nodes.repartitionByRange(TREE, *order).sortWithinPartitions(TREE, *order)
    rows = store(ranged.withColumn("_row", F.monotonically_increasing_id()), "manifest-nodes")
    # The id of a row holds its partition in the upper bits.
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    runs = rows.groupBy(TREE, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy(TREE)
    runs = runs.select(
        TREE, "_range", F.sum("_n").over(tree).alias(NODES),
        (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (rows.join(runs, [TREE, "_range"]).withColumn(AT, F.col("_row") + F.col("_shift"))
            .drop("_row", "_range", "_shift"))


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Every node with its block, the block's root in place of its own digest,
    and ``_proof``, its siblings on the way there. A tree that has come down
    to one node grows no further."""
    rows = (nodes.withColumn("_block", F.floor(F.col(AT) / BLOCK)).repartition(TREE, "_block")
            .withColumn("_proof", F.array().cast(PROOF)))
    for level in range(LEVELS):
        width = FANOUT ** level
        slot = F.floor(F.col(AT) / width) % FANOUT
        family = Window.partitionBy(TREE, "_block", F.floor(F.col(AT) / (width * FANOUT)))
        slots = [f"_slot{i}" for i in range(FANOUT)]
        rows = rows.withColumns({c: F.max(F.when(slot == i, F.col(NODE))).over(family)
                                 for i, c in enumerate(slots)})
        siblings = F.struct(
            F.concat_ws("", *[F.when(slot > i, F.col(c)) for i, c in enumerate(slots)]).alias("left"),
            F.concat_ws("", *[F.when(slot < i, F.col(c)) for i, c in enumerate(slots)]).alias("right"))
        grows = F.col(NODES) > width
        rows = rows.withColumns({
            "_proof": F.when(grows, F.concat("_proof", F.array(siblings))).otherwise(F.col("_proof")),
            NODE: F.when(grows, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col(NODE)),
        }).drop(*slots)
    return rows


def _blocks(nodes: DataFrame) -> DataFrame:
    """The blocks of all trees as nodes of the next pass."""
    return store(_block_roots(nodes).groupBy(TREE, F.col("_block").alias(AT)).agg(
        F.max(NODE).alias(NODE), F.ceil(F.max(NODES) / BLOCK).alias(NODES)), "manifest-blocks")


def _joined(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Nodes with their whole proof and the root of their tree, given those of their blocks."""
    above = blocks.select(TREE, F.col(AT).alias("_block"), F.col("_proof").alias("_above"), "_root")
    return (_block_roots(nodes).join(above, [TREE, "_block"])
            .withColumn("_proof", F.concat("_proof", "_above")).drop("_above", "_block", NODE))


def _proven(nodes: DataFrame) -> DataFrame:
    """(tree, place) of every node with ``_proof`` and the ``_root`` of its tree."""
    if (nodes.agg(F.max(NODES)).first()[0] or 0) <= BLOCK:
        return _block_roots(nodes).withColumnRenamed(NODE, "_root").drop("_block")
    return _joined(nodes, _proven(_blocks(nodes)))


def build_manifest(documents: DataFrame, leaf: Column | None = None, key: str = "doc_id",
                   source: str = "source", received: Column | None = None) -> DataFrame:
    """Per document: key, ``leaf``, ``received``, ``subroot`` of its source,
    ``root`` of the dataset, and ``proof``.

    A proof lists, from the leaf up, the joined digests that stand left and
    right of the document's ancestor. ``received`` is the leaf of a copy to
    be checked, by default the leaf itself. Documents without a source form a
    tree of their own, which comes first. Rows with one key stand in the order
    of their leaves, repeated rows next to each other. A lone document is its
    own subroot, a lone source's subroot the root, and an empty table has no
    rows. Other columns are left out.
    """
    leaf = document_digest() if leaf is None else leaf
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = _placed(documents.select(
        F.col(key).alias("_key"), tree.alias(TREE), leaf.alias(NODE),
        (leaf if received is None else received).alias("_received")), ["_key", NODE, "_received"])
    leaves = leaves.withColumn("_leaf", F.col(NODE))
    blocks = store(_proven(_blocks(leaves)), "manifest-proofs")
    # Each source is one node of the tree above; its name gives the order.
    subroots = blocks.where(F.col(AT) == 0).select(
        F.lit("").alias(TREE), F.col(TREE).alias("_source"), F.col("_root").alias(NODE))
    top = _proven(_placed(subroots, ["_source"])).select(
        F.col("_source").alias(TREE), F.col("_proof").alias("_above"), F.col("_root").alias("root"))
    blocks = blocks.join(top, TREE).withColumn("_proof", F.concat("_proof", "_above")).drop("_above")
    above = blocks.select(TREE, F.col(AT).alias("_block"), "_root", "root",
                          F.col("_proof").alias("_above"))
    return _block_roots(leaves).join(above, [TREE, "_block"]).select(
        F.col("_key").alias(key), F.col("_leaf").alias("leaf"), F.col("_received").alias("received"),
        F.col("_root").alias("subroot"), "root", F.concat("_proof", "_above").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verify(manifest: DataFrame) -> DataFrame:
    """The manifest with a digest of each proof, the root that the received
    leaf leads to, and whether it is the dataset's root."""
    siblings = F.transform("proof", lambda s: F.concat(s["left"], s["right"]))
    return (manifest.withColumns({
        "proof_sha256": F.sha2(F.concat_ws("", siblings), 256),
        "folded_root": folded_root(F.col("received"), F.col("proof"))})
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop("proof", "received"))

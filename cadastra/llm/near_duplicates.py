"""Near-duplicate documents by HyperMinHash sketches.

A sketch divides the shingles of a text among ``REGISTERS`` buckets and keeps
of each bucket's smallest hash only its count of leading zeros and a few
mantissa bits. Two texts agree in a register with probability equal to their
Jaccard similarity (a little more, because compressed registers can collide).

1. Texts with equal shingle sets become one node, so copies cost nothing.
2. Registers are grouped into bands; nodes that share a band are candidates.
   With 42 bands of 6 registers a pair at similarity 0.85 is missed with
   probability below 1e-8.
3. The most connected node of each band's bucket acts as its hub: the other
   members are compared with it, not with everyone. That joins a large group of
   near copies of one text with one comparison per copy.
4. Buckets whose members are still in several components may hide further
   links. Their nodes are compared through their rarest shingles: two sets as
   similar as wanted must share one of them. Edits make rare shingles, so even
   thousands of texts that are almost similar enough yield few candidates.
5. The register agreement, corrected for collisions, drops hopeless pairs; the
   rest are compared on their full shingle sets.

Aggregates per band or component are stored before they are joined back: only
then can adaptive execution split the join where one key holds many rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import WordHashes, mix, shingles, spaced_words
from cadastra.operators.graph import connected_components
from cadastra.sources.workspace import checkpoint_root, store

REGISTERS = 256
BAND = 6
MANTISSA = 10
SHINGLE = 3
MIN_SIMILARITY = 85  # percent

SKETCH = "struct<n_shingles: bigint, node: binary, registers: binary>"
SKETCH_ARROW = pa.struct([("n_shingles", pa.int64()), ("node", pa.binary()),
                          ("registers", pa.binary())])

# For each bucket, the order in which an empty one borrows from the others.
LENDERS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64))
                     .reshape(REGISTERS, REGISTERS), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """16-bit HyperMinHash registers of sorted, distinct 64-bit hashes.

    The top 8 bits choose the bucket, so the first hash of each bucket is its
    smallest. Empty buckets copy the first filled one in their own order.
    """
    bucket = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (hashes[first] << np.uint64(8)) >> np.uint64(11)  # 53 bits: exact as a double
    fraction, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.where(rest > 0, 53 - exponent, 63)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64) * (rest > 0)
    out = np.zeros(REGISTERS, np.uint16)
    filled = np.zeros(REGISTERS, bool)
    out[bucket[first]] = (zeros << MANTISSA) | mantissa
    filled[bucket[first]] = True
    empty = np.flatnonzero(~filled)
    for turn in range(REGISTERS):
        if not len(empty):
            break
        lender = LENDERS[empty, turn]
        lends = filled[lender]
        out[empty[lends]] = out[lender[lends]]
        empty = empty[~lends]
    return out


def _sketch(text: Column, size: int) -> Column:
    """Set size, identity of the set, and registers (null without words)."""
    words = WordHashes()

    def sketch(texts: pa.Array) -> pa.Array:
        counts, nodes, found = [], [], []
        for value in texts:
            hashes = shingles(spaced_words(value.as_py()), size, words)
            counts.append(len(hashes))
            nodes.append(hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None)
            found.append(registers(hashes).tobytes() if len(hashes) else None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.array(found, pa.binary())],
            fields=list(SKETCH_ARROW))

    return F.arrow_udf(lambda texts: sketch(texts), SKETCH)(text)


def _bands(found: Column) -> Column:
    """One key for each run of ``BAND`` registers and its place."""
    width = 2 * BAND
    return F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                       lambda i: F.xxhash64(i, F.substring(found, i * width + 1, F.lit(width))))


def _may_reach(left: Column, right: Column, percent: int) -> Column:
    """Whether register agreement leaves room for the wanted similarity.

    Unrelated buckets agree by chance about once in 2 ** MANTISSA times a small
    constant; that share is taken out of the agreement. A pair is dropped only
    if it lies six standard deviations below the limit, where the deviation
    counts distinct register values because borrowed ones carry no news.
    """
    chance = 1 / (1 << MANTISSA)

    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)
            agreed = (np.mean(x == y) - chance) / (1 - chance)
            news = min(len(np.unique(x)), len(np.unique(y)))
            limit = percent / 100
            out.append(bool(agreed >= limit - 6 * (limit * (1 - limit) / news) ** 0.5))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(lambda a, b: test(a, b), "boolean")(left, right)


def _similar(left: Column, right: Column, size: int, percent: int) -> Column:
    """Whether the full shingle sets reach the similarity."""
    words = WordHashes()

    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out, last, known = [], None, None
        for x, y in zip(a, b, strict=True):
            x, y = x.as_py(), y.as_py()
            if x != last:
                last, known = x, shingles(spaced_words(x), size, words)
            other = shingles(spaced_words(y), size, words)
            shared = len(np.intersect1d(known, other, assume_unique=True))
            out.append(100 * shared >= percent * (len(known) + len(other) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(lambda a, b: test(a, b), "boolean")(left, right)


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Every member of a band with the band's most connected node."""
    hubs = store(members.groupBy("band").agg(F.max(F.struct("score", "node", "size")).alias("hub")),
                 "band-hubs")
    fits = 100 * F.least("size", "hub.size") >= F.col("percent") * F.greatest("size", "hub.size")
    return (members.join(hubs, "band").where(fits & (F.col("node") != F.col("hub.node")))
            .select(F.col("hub.node").alias("hub"), "node").distinct())


def _rare_pairs(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of different components that may be similar, found by prefixes.

    Each node's shingles are put in order of rarity. If the first one that two
    sets share is the i-th of a set of n, they share at most n - i + 1, which
    bounds the size of the other set from above (``reach``). Only shingles whose
    reach still allows some partner are matched.
    """
    words = WordHashes()

    def split(values: pa.Array) -> pa.Array:
        return pa.array([shingles(spaced_words(v.as_py()), size, words).view(np.int64)
                         for v in values], pa.list_(pa.int64()))

    rows = store(texts.select("node", "component", "size", F.explode(
        F.arrow_udf(lambda values: split(values), "array<bigint>")("text")).alias("shingle")),
        "divided-shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # A shingle of one node only matches nothing, but keeps its place in the order.
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle")))
    first = (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int")
    placed = (rows.join(common, "shingle", "left").groupBy("node", "component", "size")
              .agg(order.alias("order"))
              .select("node", "component", "size",
                      F.posexplode(F.slice("order", F.lit(1), first)).alias("before", "entry"))
              .where("entry.n > 1"))
    reach = F.floor((F.col("size") - F.col("before")) * (100 + percent) / percent) - F.col("size")
    placed = store(placed.select("node", "component", "size", "entry.shingle", reach.alias("reach")),
                   "rare-shingles")
    least = placed.groupBy("shingle").agg(F.min("size").alias("least"))
    useful = placed.join(least, "shingle").where("reach >= least").drop("least")
    divided = (useful.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b"))
               .where("a != b").select("shingle"))
    useful = store(useful.join(divided, "shingle", "left_semi"), "useful-shingles")
    a, b = useful.alias("a"), useful.alias("b")
    return (a.join(b, F.expr("""a.shingle = b.shingle and a.component != b.component
                               and (a.size, a.node) < (b.size, b.node)
                               and b.size <= a.reach and a.size <= b.reach"""))
            .select(F.col("a.node").alias("hub"), F.col("b.node").alias("node")).distinct())


def _links(documents: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links whose components are those of all links."""
    nodes = (sketches.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min("text_key").alias("text_key"), F.min("registers").alias("registers"),
                  F.min("n_shingles").alias("size")))
    rows = nodes.select("node", "size", F.explode(_bands(F.col("registers"))).alias("band"))
    shared = store(rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band-counts")
    rows = store(rows.join(shared, "band"), "shared-bands")
    score = rows.groupBy("node").agg(F.sum("n").alias("score"))
    members = store(rows.join(score, "node").withColumn("percent", F.lit(percent)), "band-members")
    keys = store(nodes.join(score.select("node"), "node", "left_semi"), "sketched-nodes")
    # Copies collapse before the shuffle; all later steps read this smaller table.
    texts = (documents.select(F.md5("text").alias("text_key"), "text").dropDuplicates(["text_key"])
             .join(keys.select("node", "text_key"), "text_key").select("node", "text"))
    texts = store(texts, "node-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        known = keys.select("node", "registers")
        hubs = known.toDF("hub", "hub_registers")
        pairs = store(pairs.join(hubs, "hub").join(known, "node")
                      .where(_may_reach(F.col("hub_registers"), F.col("registers"), percent))
                      .select("hub", "node"), "candidate-pairs")
        return store(pairs.join(texts.toDF("hub", "hub_text"), "hub").join(texts, "node")
                     .where(_similar(F.col("hub_text"), F.col("text"), size, percent))
                     .select("hub", "node"), "similar-pairs")

    links = verified(_hub_pairs(members))
    component = connected_components(links, "hub", "node").select(
        F.col("vertex").alias("node"), F.col("label").alias("joined"))
    members = store(members.join(component, "node", "left").select(
        "band", "node", F.coalesce("joined", "node").alias("component")), "joined-members")
    divided = (members.groupBy("band")
               .agg(F.min("component").alias("a"), F.max("component").alias("b"),
                    F.count("*").alias("n"))
               .where("a != b and n > 2").select("band"))  # a pair has just been compared
    rest = (members.join(store(divided, "divided-bands"), "band", "left_semi")
            .select("node", "component").distinct()
            .join(keys.select("node", "size"), "node").join(texts, "node"))
    return links.union(verified(_rare_pairs(rest, size, percent)))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE, percent: int = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Documents are linked when their sets of ``shingle``-word shingles have at
    least ``percent`` % of their union in common; ``component_id`` is the
    smallest id reachable over links, and the document that bears it is kept.
    A text of fewer words is one shingle. Null texts and texts without words
    are linked with nothing and kept. Rows that repeat an id are judged each by
    its own text. A document without an id is kept only if nothing with an id
    is linked to it.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    own = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = store(own.select("doc_id", F.md5("text").alias("text_key"),
                                _sketch(F.col("text"), shingle).alias("s"))
                     .select("doc_id", "text_key", "s.*"), "sketches")
    links = _links(own, sketches, shingle, percent)
    rows = sketches.select("doc_id", "n_shingles", "node")
    component = connected_components(links, "hub", "node").select(
        F.col("vertex").alias("node"), F.col("label").alias("component"))
    rows = rows.join(component, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = (rows.where(F.col("component").isNotNull()).groupBy("component")
             .agg(F.min("doc_id").alias("least")))
    return (rows.join(store(least, "least-ids"), "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, percent: int = MIN_SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, all columns as they were."""
    dropped = (near_duplicate_groups(documents, doc_id, text, shingle, percent)
               .where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")))
    return documents.join(dropped, F.col(doc_id).eqNullSafe(F.col("_dropped")), "left_anti")

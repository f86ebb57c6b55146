"""How many tokens each document has.

Texts are counted where they are read. Long ones are cut into pieces that are
spread over the cluster: each piece yields a map that says how it acts on the
tokenizer's state, whatever that is, so no piece waits for the one before it.
The maps are then composed in the order of the pieces.
"""

from __future__ import annotations

import pickle
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.token_transducer import load_transducer

# Characters per piece.
PIECE = 50_000
LIMIT = 512

MAPS = "head string, state binary, tokens bigint"
MAPS_ARROW = pa.struct([("head", pa.string()), ("state", pa.binary()), ("tokens", pa.int64())])


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 limit: int = LIMIT, piece: int = PIECE) -> DataFrame:
    """Per row: key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether
    these are more than ``limit``.

    ``tokenizer`` is the path of a ``tokenizers`` file of byte-level BPE, read
    here only. No tokens are added around a text; special tokens written in it
    count as one. Null and empty texts have no tokens. Repeated rows stay, other
    columns are left out, and an empty table gives no rows.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def counts(texts: pa.Array) -> pa.Array:
        machine = load_transducer(spec.value)
        return pa.array([machine.count(t.as_py()) for t in texts], pa.int64())

    def maps(pieces: pa.Array) -> pa.Array:
        machine = load_transducer(spec.value)
        found = (machine.piece_map(p.as_py()) for p in pieces)
        return pa.array([(head, state and pickle.dumps(state), n) for head, state, n in found], MAPS_ARROW)

    def totals(texts: pa.Array) -> pa.Array:
        machine = load_transducer(spec.value)
        out = []
        for pieces in texts:
            in_order = ((m["head"], m["state"] and pickle.loads(m["state"]), m["tokens"])
                        for m in (p["map"] for p in pieces.as_py()))
            head, _, tokens = reduce(machine.compose, in_order)
            out.append(machine.run(machine.START, head)[1] + tokens)
        return pa.array(out, pa.int64())

    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                            F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    is_long = F.coalesce(F.length("_text") > piece, F.lit(False))
    short = rows.where(~is_long).select(
        "_key", "n_bytes", F.arrow_udf(lambda t: counts(t), "bigint")("_text").alias("n_tokens"))
    cut = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{piece}}}"), F.lit(0))
    pieces = (rows.where(is_long)
              .select("_key", "n_bytes", F.xxhash64("_text").alias("_hash"), F.posexplode(cut))
              .repartition("_key", "pos")
              .withColumn("map", F.arrow_udf(lambda p: maps(p), MAPS)("col")))
    # Rows repeated as a whole share one set of pieces.
    long = pieces.groupBy("_key", "n_bytes", "_hash").agg(
        F.sort_array(F.collect_set(F.struct("pos", "map"))).alias("_pieces"),
        F.count_if(F.col("pos") == 0).alias("_copies"))
    long = (long.select("_key", "n_bytes", "_copies",
                        F.arrow_udf(lambda t: totals(t), "bigint")("_pieces").alias("n_tokens"))
            .select("_key", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
            .drop("col"))
    return short.unionByName(long).select(
        F.col("_key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

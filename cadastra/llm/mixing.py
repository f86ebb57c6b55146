"""Mix sources to target weights by Poisson replication.

Every document of a source is repeated a Poisson-distributed number of times
whose mean is the source's target repetition rate. The count is the inverse of
that distribution at a uniform number hashed from the document and a seed, so a
lost and repeated task gives the same copies. Independent counts need no
coordination between documents, and the sum over a source comes out close to
its target because sources are large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.lookups import with_lookup

TEMPERATURE = 0.7
SEED = 20240601


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                 source: str = "source", text: str = "text",
                 temperature: float = TEMPERATURE) -> DataFrame:
    """``(source, rate)``: mean copies of each source's documents.

    Shares are measured in characters. ``weights`` gives target shares in any
    unit; sources it does not name have no rate, and pass through once. Without
    weights, a source's target is its size to the power ``temperature``, which
    lifts small sources and lowers dominant ones. The mixture is as large as the
    sources it is made of.
    """
    sizes = (documents.groupBy(F.col(source).alias("source"))
             .agg(F.sum(F.length(text)).alias("size")).where("size > 0"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = documents.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    totals = total.first()
    return sizes.select("source", (F.col("weight") / F.lit(totals["all_weight"])
                                   * F.lit(totals["all_size"]) / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... copies, up to where what is
    left is beyond the precision of a double."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"),
                     F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        below = state["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"),
                        F.concat(state["steps"], F.array(below)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])
                  ).otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) that depends on the seed and the columns only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + F.lit(0.5)) * F.lit(2.0 ** -53)


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None,
                doc_id: str = "doc_id", source: str = "source", text: str = "text",
                temperature: float = TEMPERATURE, seed: int = SEED,
                copy: str = "copy") -> DataFrame:
    """The mixture, in random order over all partitions.

    Returns the columns of ``documents`` and the number of the copy, from 1
    (in place of any column of that name). Documents without a source are a
    source of their own. A source without text, or not named in ``weights``,
    passes through once. Repeated rows are repeated equally often.
    """
    rates = source_rates(documents, weights, source, text, temperature)
    steps = rates.select(F.col("source").alias(source), poisson_steps(F.col("rate")).alias("_steps"))
    key = [F.col(doc_id), F.col(text)]
    drawn = uniform(seed, *key)
    copies = F.when(F.col("_steps").isNull(), 1).otherwise(
        F.size(F.filter("_steps", lambda below: below <= F.col("_drawn"))))
    columns = [F.col(f"`{c}`") for c in documents.columns if c != copy]
    return (with_lookup(documents.withColumn("_drawn", drawn), steps, [source])
            .withColumn("_copies", copies).where("_copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(copy))
            .orderBy(F.xxhash64(F.lit(seed + 1), *key, F.col(copy))))

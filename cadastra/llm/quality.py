"""Quality rules: outliers among text statistics, by robust estimates.

Each document becomes a vector of transformed statistics. For every language
and source, the minimum covariance determinant (MCD) method finds the centre
and spread of the most concentrated three quarters of its documents, which junk
cannot drag along, and documents far from the centre in Mahalanobis distance
are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.lookups import with_lookup
from cadastra.sources.workspace import store

# The vector: name, transformed statistic, and the least standard deviation
# taken for it, so that a statistic that is constant among clean documents does
# not make every small departure an outlier.
VECTOR = [
    ("word_length", "ln(word_chars / n_words)", 0.07),
    ("symbols", "ln(1 + n_symbols / n_words)", 0.05),
    ("repeats", "n_repeat_words / n_words", 0.12),
    ("dup_lines", "ln(1 + n_dup_lines)", 0.4),
]
CORE = 0.75  # share of a group's documents that the estimates rest on
MAX_STEPS = 10
OUTLIER_RATE = 1e-4  # share of documents beyond the limit if all were normal
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SPACE = "[\\x20\\x09-\\x0D]+"
POSITION_BITS = 31


def _sorted_windows(words: Column) -> Column:
    """One number for each 3-word window, sorted: a 33-bit hash, then where the
    window starts. Windows with equal words end up side by side."""
    def key(i: Column) -> Column:
        h = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("bigint"))

    return F.when(F.size(words) >= 3, F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), key)))


def _beside_equal(rows: Column, part: Callable[[Column], Column]) -> Column:
    """Elements of a sorted array equal to a neighbour in ``part``."""
    return F.filter(rows, lambda x, i: (part(x) == part(F.get(rows, i + 1)))
                    | ((i > 0) & (part(x) == part(F.get(rows, i - 1)))))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The given columns except the text, with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text.

    A null text has no words and all counts 0. Each step is linear in the
    length of the text, or a sort of it.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counted = documents.select(
        *others, F.array_remove(F.split(value, SPACE), "").alias("_words"),
        F.length(F.regexp_replace(value, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"))
    windows = counted.select(
        *others, "_words", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _sorted_windows(F.col("_words")).alias("_windows"))
    # Equal hashes are only candidates; their words decide.
    likely = _beside_equal(F.col("_windows"), lambda x: F.shiftright(x, POSITION_BITS))
    likely = windows.withColumn("_likely", likely).drop("_windows")
    words = F.col("_words")

    def window(x: Column) -> Column:
        i = x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        return F.struct(F.struct(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("words"),
                        i.alias("start"))

    compared = likely.withColumn(
        "_likely", F.when(F.size("_likely") > 0, F.sort_array(F.transform("_likely", window))))
    starts = F.sort_array(F.transform(_beside_equal(F.col("_likely"), lambda x: x["words"]),
                                      lambda x: x["start"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n"),
                              (i + 3).alias("end")), lambda s: s["n"])
    return compared.select(
        *others, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _chi_square(x: float, dims: int) -> float:
    """Distribution function for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def _chi_square_quantile(share: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, dims) < share else (low, mid)
    return low


NAMES = [name for name, _, _ in VECTOR]
PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def _estimates(rows: DataFrame, group: list[str], inside: Column) -> DataFrame:
    """Mean and covariance of the rows ``inside``, per group."""
    x = [F.when(inside, F.col(f"_{n}")) for n in NAMES]
    return rows.groupBy(*group).agg(
        *[F.avg(x[i]).alias(f"_m{i}") for i in range(len(x))],
        *[F.covar_pop(x[i], x[j]).alias(f"_c{i}{j}") for i, j in PAIRS])


def _whitening(estimates: DataFrame, group: list[str]) -> DataFrame:
    """Centres, and the inverse Cholesky factor of each covariance, which turns
    Mahalanobis distance into plain distance; also the log determinant."""
    core = _chi_square_quantile(CORE, len(VECTOR))
    inflate = CORE / _chi_square(core, len(VECTOR) + 2)  # the core alone looks too narrow
    e = estimates
    for i, j in PAIRS:
        value = F.col(f"_c{i}{j}") * inflate + (VECTOR[i][2] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
        e = e.withColumn(f"_l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"_l{j}{j}"))
    for i, j in PAIRS:
        rest = F.lit(1.0 if i == j else 0.0)
        for k in range(j, i):
            rest = rest - F.col(f"_l{i}{k}") * F.col(f"_w{k}{j}")
        e = e.withColumn(f"_w{i}{j}", rest / F.col(f"_l{i}{i}"))
    spread = sum((F.log(f"_l{i}{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return e.select(*group, *[f"_m{i}" for i in range(len(VECTOR))],
                    *[f"_w{i}{j}" for i, j in PAIRS], spread.alias("_spread"))


def _distance() -> Column:
    total = F.lit(0.0)
    for i in range(len(VECTOR)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"_w{i}{j}") * (F.col(f"_{NAMES[j]}") - F.col(f"_m{j}"))
        total = total + part * part
    return total


def robust_distances(statistics: DataFrame, group: list[str], eligible: Column) -> DataFrame:
    """``statistics`` with ``distance``: the squared Mahalanobis distance from
    the robust centre of the group, null for rows that are not eligible.

    Starts from medians and, in each concentration step, estimates mean and
    covariance from the nearest ``CORE`` of each group, until no group gets
    more compact. Quantiles, means and covariances are mergeable aggregates, so
    a group that holds most rows is no burden.
    """
    vectors = store(statistics.where(eligible).select(
        *group, *[F.expr(e).alias(f"_{n}") for n, e, _ in VECTOR]), "quality-vectors")
    start = vectors.groupBy(*group).agg(
        *[F.percentile_approx(f"_{n}", 0.5, 1000).alias(f"_m{i}") for i, n in enumerate(NAMES)],
        *[F.lit(0.0).alias(f"_c{i}{j}") for i, j in PAIRS])
    shape, spread = store(_whitening(start, group), "quality-shape"), math.inf
    for _ in range(MAX_STEPS):
        placed = with_lookup(vectors, shape, group).withColumn("_d", _distance())
        limits = placed.groupBy(*group).agg(F.percentile_approx("_d", CORE, 1000).alias("_limit"))
        near = with_lookup(placed.select(*group, *[f"_{n}" for n in NAMES], "_d"), limits, group)
        shape = store(_whitening(_estimates(near, group, F.col("_d") <= F.col("_limit")), group),
                      "quality-shape")
        now = shape.agg(F.sum("_spread")).first()[0]
        if now is None or abs(spread - now) < 1e-3 * max(1.0, abs(now)):
            break
        spread = now
    vector = statistics.withColumns({f"_{n}": F.when(eligible, F.expr(e)) for n, e, _ in VECTOR})
    return (with_lookup(vector, shape, group).withColumn("distance", _distance())
            .select(*statistics.columns, "distance"))


def judge_quality(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance, kept)``, one row per document.

    Texts of under ``MIN_WORDS`` words, null and empty ones included, and those
    made mostly of repeated 3-word windows fail at once. The others are kept
    unless they are outliers in their language and source. Null languages and
    sources form groups of their own; a group of one document has no outlier.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                           F.col(lang).alias("lang"), F.col(source).alias("source"))
    statistics = store(text_statistics(own).withColumn("base_failed", failed), "text-statistics")
    limit = _chi_square_quantile(1 - OUTLIER_RATE, len(VECTOR))
    return (robust_distances(statistics, ["lang", "source"], ~F.col("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
            .drop("lang", "source"))


def keep_good_documents(documents: DataFrame, doc_id: str = "doc_id", **columns: str) -> DataFrame:
    """The documents that pass, all columns as they were. Of rows that share an
    id, all stay if one passes."""
    good = (judge_quality(documents, doc_id, **columns).where("kept")
            .select(F.col("doc_id").alias("_good")).distinct())
    return documents.join(good, F.col(doc_id).eqNullSafe(F.col("_good")), "left_semi")

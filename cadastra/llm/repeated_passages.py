"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts somewhere
else, in another text or the same one. No index of the whole corpus is built;
equal strings are brought together by their content instead:

1. Every string has an *anchor*, the 32-byte gram in it with the smallest hash.
   Equal strings have equal anchors at equal places. Anchors that occur once in
   the corpus end the search for all strings that they stand for.
2. The other strings are taken in runs of up to ``RUN`` neighbouring starts. What
   all strings of a run share (its core) must recur, or none of them does; if
   everything that they cover recurs, all of them do. Two hashes for a run settle
   the inside of matches and of texts without any.
3. Only at the edges of matches are strings compared one by one.

All comparisons are counts per hash, which combine before they are shuffled, so a
passage that a third of all texts share is as cheap as any other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import mix
from cadastra.sources.workspace import store

LENGTH = 400
GRAM = 32
RUN = 32
PLACE_BITS = 31
PLACE = np.uint64((1 << PLACE_BITS) - 1)
BASE = 0x9E3779B97F4A7C15
BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """64-bit hashes of any substring of a text, from one pass over it."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, raw: bytes):
        self.size = len(raw)
        if len(self.up) <= self.size:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(2 * self.size, base, np.uint64)
                powers[0] = 1
                setattr(RollingHash, name, np.cumprod(powers, dtype=np.uint64))
        values = BYTES[np.frombuffer(raw, np.uint8)] * self.up[:self.size]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts])

    def anchors(self) -> np.ndarray:
        """For each start of a string of ``LENGTH`` bytes, where its anchor is
        (the first, if several grams have the smallest hash)."""
        if self.size < LENGTH:
            return np.empty(0, np.int64)
        width = LENGTH - GRAM + 1
        places = np.arange(self.size - GRAM + 1)
        ranked = (self.of(places, GRAM) & ~PLACE) | places.astype(np.uint64)
        padded = np.full(-(-len(ranked) // width) * width, ~np.uint64(0))
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = self.size - LENGTH + 1
        return (np.minimum(after[:starts], before[width - 1:width - 1 + starts]) & PLACE).astype(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _lists(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of structs of longs for each tuple of columns."""
    ends = np.cumsum([0, *(len(r[0]) for r in rows)])
    columns = [pa.array(np.concatenate([np.asarray(r[i]).astype(np.int64) for r in rows])
                        if rows else np.empty(0, np.int64)) for i in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))


def _anchors(text: Column) -> Column:
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            hashes = RollingHash((value.as_py() or "").encode())
            owners = hashes.anchors()
            owners = owners[_changes(owners)]
            rows.append((hashes.of(owners, GRAM).view(np.int64), owners))
        return _lists(rows, ["anchor", "place"])

    return F.arrow_udf(lambda texts: find(texts), "array<struct<anchor: bigint, place: bigint>>")(text)


def _runs(text: Column, places: Column) -> Column:
    """Runs of starts whose anchors are at the places: first and last start, the
    hash of the core, and where everything covered starts, with its hash (or -1
    and the core's where the text ends before)."""
    def find(texts: pa.Array, shared: pa.Array) -> pa.Array:
        rows = []
        for value, at in zip(texts, shared.to_pylist(), strict=True):
            hashes = RollingHash(value.as_py().encode())
            owners = hashes.anchors()
            starts = np.flatnonzero(np.isin(owners, at))
            owners = owners[starts]
            part = (owners - starts) // RUN
            new = _changes(owners, part)
            last = np.append(new[1:], len(starts)) - 1
            core = owners[new] - part[new] * RUN
            cover = core - RUN + 1
            inside = (cover >= 0) & (core + LENGTH <= hashes.size)
            core_hash = hashes.of(core, LENGTH - RUN + 1).view(np.int64)
            cover_hash = core_hash.copy()
            cover_hash[inside] = hashes.of(cover[inside], LENGTH + RUN - 1).view(np.int64)
            rows.append((starts[new], starts[last], core_hash, np.where(inside, cover, -1), cover_hash))
        return _lists(rows, ["first", "last", "core", "cover", "cover_hash"])

    return F.arrow_udf(lambda texts, shared: find(texts, shared), "array<struct<first: bigint, last: bigint, "
                       "core: bigint, cover: bigint, cover_hash: bigint>>")(text, places)


def _strings(text: Column, runs: Column) -> Column:
    """Every start in the runs with the hash of its string."""
    def find(texts: pa.Array, edges: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, edges.to_pylist(), strict=True):
            starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in found])
            rows.append((starts, RollingHash(value.as_py().encode()).of(starts, LENGTH).view(np.int64)))
        return _lists(rows, ["start", "string"])

    return F.arrow_udf(lambda texts, edges: find(texts, edges),
                       "array<struct<start: bigint, string: bigint>>")(text, runs)


CUT_COLUMNS = ["n_removed", "n_spans", "kept", "kept_sha256"]
CUT = "struct<n_removed: bigint, n_spans: bigint, kept: string, kept_sha256: string>"


def _cut(text: Column, spans: Column) -> Column:
    """The text without the spans. A character cut in two leaves no valid text,
    so ``kept`` replaces its rest; the digest is of the exact bytes."""
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts, found.to_pylist(), strict=True):
            raw = value.as_py().encode()
            marks = np.zeros(len(raw) + 1, np.int64)
            np.add.at(marks, [r["start"] for r in runs], 1)
            np.add.at(marks, [r["end"] for r in runs], -1)
            gone = np.cumsum(marks[:-1]) > 0
            rest = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            out.append({"n_removed": int(gone.sum()), "kept": rest.decode(errors="replace"),
                        "n_spans": int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                        "kept_sha256": hashlib.sha256(rest).hexdigest()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept", pa.string()), ("kept_sha256", pa.string())]))

    return F.arrow_udf(lambda texts, found: cut(texts, found), CUT)(text, spans)


def _recurring(rows: DataFrame, key: str, place: str) -> DataFrame:
    """Keys found at two or more places."""
    at = F.struct("text_key", place)
    return (rows.groupBy(key).agg(F.min(at).alias("a"), F.max(at).alias("b"))
            .where("a != b").select(key))


def _repeats(own: DataFrame) -> DataFrame:
    """The distinct texts with repeated strings, and what is left of them."""
    anchors = store(own.select("text_key", F.explode(_anchors(F.col("text"))).alias("a"))
                    .select("text_key", "a.*"), "anchors")
    shared = (anchors.join(_recurring(anchors, "anchor", "place"), "anchor", "left_semi")
              .groupBy("text_key").agg(F.collect_set("place").alias("places")))
    texts = store(own.select("text_key", "text").join(shared, "text_key")
                  .dropDuplicates(["text_key"]), "texts-with-shared-anchors")
    runs = store(texts.select("text_key", F.explode(_runs(F.col("text"), F.col("places"))).alias("r"))
                 .select("text_key", "r.*"), "runs")
    covers = (_recurring(runs.where("cover >= 0"), "cover_hash", "cover")
              .select(F.col("cover_hash").alias("known_cover")))
    runs = (runs.join(_recurring(runs, "core", "first"), "core", "left_semi")
            .join(covers, (F.col("cover") >= 0) & (F.col("cover_hash") == F.col("known_cover")), "left")
            .withColumn("whole", F.col("known_cover").isNotNull()))
    runs = store(runs, "recurring-runs")
    edges = runs.where("not whole")
    # Strings at an edge may recur inside runs that are settled; one of each kind is enough.
    # Two anchors can share a cover, each with its own part of the starts.
    witnesses = (runs.where("whole").join(edges.select("core").distinct(), "core", "left_semi")
                 .groupBy("cover_hash", F.col("first") - F.col("cover"))
                 .agg(F.min(F.struct("text_key", "first", "last")).alias("r"))
                 .select("r.*"))
    compared = (edges.select("text_key", "first", "last").union(witnesses).groupBy("text_key")
                .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    strings = store(texts.join(compared, "text_key")
                    .select("text_key", F.explode(_strings(F.col("text"), F.col("runs"))).alias("s"))
                    .select("text_key", "s.*"), "edge-strings")
    matched = strings.join(_recurring(strings, "string", "start"), "string", "left_semi")
    spans = (matched.select("text_key", "start", (F.col("start") + LENGTH).alias("end"))
             .union(runs.where("whole").select("text_key", "cover", F.col("cover") + LENGTH + RUN - 1))
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (texts.join(spans, "text_key")
            .select("text_key", _cut(F.col("text"), F.col("spans")).alias("cut"))
            .select("text_key", *[F.col(f"cut.{c}").alias(f"cut_{c}") for c in CUT_COLUMNS]))


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``, one row per
    document; ``kept`` is what is left of the text.

    Texts are taken as UTF-8; null texts count as empty. Texts of fewer than
    ``LENGTH`` bytes stay whole, and longer ones that occur in several documents
    go from all of them.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    own = documents.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(value)).alias("text_key"),
                           value.alias("text"))
    # Digests are taken first, so that texts are shuffled only if ``kept`` is used.
    rows = own.withColumns({"n_bytes": F.octet_length("text").cast("bigint"),
                            "sha256": F.sha2("text", 256)})
    copied = (rows.where(F.col("n_bytes") >= LENGTH).groupBy("text_key").agg(F.count("*").alias("n"))
              .where("n > 1").select("text_key", F.lit(True).alias("copied")))
    found = (rows.join(copied, "text_key", "left")
             .join(_repeats(own), "text_key", "left"))
    gone = F.col("copied").isNotNull()

    def either(all_gone: Column, part: str, nothing_gone: Column) -> Column:
        return F.when(gone, all_gone).otherwise(F.coalesce(F.col(f"cut_{part}"), nothing_gone)).alias(part)

    none = F.lit(0).cast("bigint")
    return found.select("doc_id", "n_bytes", either(F.col("n_bytes"), "n_removed", none),
                        either(F.lit(1).cast("bigint"), "n_spans", none),
                        either(F.sha2(F.lit(""), 256), "kept_sha256", F.col("sha256")),
                        either(F.lit(""), "kept", F.col("text")))

"""Ranked lexical search: the best documents for each of a set of queries.

Every task searches the documents that it reads, batch by batch, and passes on
only its best few per query, so no posting is ever shuffled. Within a batch,
a query's terms are split by the length of their lists of documents:

* Short lists are merged term by term (term at a time): their scores are summed
  into accumulators, which then act as one more list with its own highest score.
* Long lists are read document by document, in windows of ascending documents.
  Only documents that can still reach the query's current best are looked up in
  them; all others are skipped.

Scores are whole numbers, so documents rank alike wherever they are scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.words import alphanumeric_words

TOP = 10
# Words of queries searched in one pass over the documents; bounds what is broadcast.
QUERY_WORDS = 500_000
# Lists that together hold up to this share of a batch's documents are summed up first.
SHORT_SHARE = 0.25
WINDOW = 2048


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int
    words: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """Rare terms weigh more."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding[term] + 1)))


@dataclass
class Postings:
    """One term's documents in a batch, ascending, and what it adds to their scores."""

    places: np.ndarray
    scores: np.ndarray
    highest: int = field(init=False)

    def __post_init__(self):
        self.highest = int(self.scores.max()) if len(self.scores) else 0

    def at(self, places: np.ndarray) -> np.ndarray:
        """Scores at ascending places; 0 where the term does not occur."""
        found = np.searchsorted(self.places, places)
        found[found == len(self.places)] = 0
        return np.where(self.places[found] == places, self.scores[found], 0)


def merged(lists: list[Postings]) -> Postings:
    """The sum of several lists."""
    if not lists:
        return Postings(np.empty(0, np.int64), np.empty(0, np.int64))
    places, slot = np.unique(np.concatenate([p.places for p in lists]), return_inverse=True)
    scores = np.zeros(len(places), np.int64)
    np.add.at(scores, slot, np.concatenate([p.scores for p in lists]))
    return Postings(places, scores)


class Best:
    """The best ``size`` documents seen so far: highest score, then lowest id."""

    def __init__(self, size: int):
        self.size = size
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def least(self) -> int:
        """The score that a further document must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[order], scores[order]


def search(lists: list[Postings], ids: np.ndarray, best: Best) -> None:
    """Add the documents of a batch that belong to a query's best.

    ``lists`` holds one entry per distinct term of the query. A document is left
    out only when the highest scores of all lists that may still hold it stay
    under the least score of the best, so ties are never lost.
    """
    lists = sorted(lists, key=lambda p: len(p.places))
    room, n_short = SHORT_SHARE * len(ids), 0
    while n_short < len(lists) and len(lists[n_short].places) <= room:
        room -= len(lists[n_short].places)
        n_short += 1
    short = merged(lists[:n_short])
    long = sorted(lists[n_short:], key=lambda p: -p.highest)
    # rest[i]: the most that lists i, i + 1, ... can add together.
    rest = np.cumsum([0, *(p.highest for p in reversed(long))])[::-1]
    for start in range(0, len(ids), WINDOW):
        least = best.least()
        if short.highest + rest[0] < least:
            return
        # Documents found only in the last lists cannot reach the least score.
        leading = int(np.argmax(rest < least))
        end = start + WINDOW
        places = np.unique(np.concatenate([
            p.places[slice(*np.searchsorted(p.places, (start, end)))] for p in (short, *long[:leading])]))
        scores = short.at(places) if len(short.places) else np.zeros(len(places), np.int64)
        for i, postings in enumerate(long):
            alive = scores + rest[i] >= least
            places, scores = places[alive], scores[alive]
            if not len(places):
                break
            scores = scores + postings.at(places)
        alive = scores >= least
        if alive.any():
            best.add(ids[places[alive]], scores[alive])


def _index(batch: pa.RecordBatch, wanted: dict[bytes, int], corpus: Corpus) -> tuple[dict, np.ndarray]:
    """(postings per wanted term, ids of the documents in place order)."""
    ids, lengths, found = [], [], defaultdict(lambda: ([], []))
    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
        words = alphanumeric_words(text.as_py())
        if not words:
            continue
        for term, times in Counter(filter(wanted.__contains__, words)).items():
            places, counts = found[term]
            places.append(len(ids))
            counts.append(times)
        ids.append(doc_id.as_py())
        lengths.append(len(words))
    # Long documents count each occurrence for less; Python's integers cannot overflow.
    norms = np.array([25 + 75 * n * corpus.documents // corpus.words for n in lengths], np.int64)
    postings = {}
    for term, (places, counts) in found.items():
        at, tf = np.array(places, np.int64), np.array(counts, np.int64)
        postings[term] = (at, wanted[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[at])))
    return postings, np.array(ids, np.int64)


def _statistics(documents: DataFrame, terms) -> Corpus:
    """Counts over all documents; each task sends one row per term it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_words = 0
        holding: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = alphanumeric_words(text.as_py())
                n_docs += bool(words)
                n_words += len(words)
                holding.update(terms.value.intersection(words))
        # No term is empty, so the two totals can go under names with a space.
        totals = {b" docs": n_docs, b" words": n_words} | holding
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.binary()), pa.array(totals.values(), pa.int64())], ["term", "n"])

    rows = (documents.select("text").mapInArrow(count, "term binary, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    found = {bytes(r["term"]): r["n"] for r in rows}
    return Corpus(found.pop(b" docs", 0), found.pop(b" words", 0), found)


def _best_of(documents: DataFrame, queries: dict[int, Counter], top: int) -> DataFrame:
    """Each task's best documents per query."""
    spark = documents.sparkSession
    terms = spark.sparkContext.broadcast({t for q in queries.values() for t in q})
    corpus = _statistics(documents, terms)
    weights = {t: corpus.weight(t) for t in corpus.holding}
    shared = spark.sparkContext.broadcast((corpus, weights, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, weights, queries = shared.value
        best = {q: Best(top) for q in queries}
        for batch in batches:
            postings, ids = _index(batch, weights, corpus)
            for query, words in queries.items():
                search([Postings(at, scores * words[t]) for t in words if t in postings
                        for at, scores in (postings[t],)], ids, best[query])
        for query, b in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(b.ids), pa.int64()), pa.array(b.ids), pa.array(b.scores)],
                ["item_id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")


def _query_blocks(items: DataFrame) -> Iterator[dict[int, Counter]]:
    """Queries with their words, in blocks of bounded size; the driver holds one at a time."""
    block, size = {}, 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = alphanumeric_words(row["text"])
        if size and size + len(words) > QUERY_WORDS:
            yield block
            block, size = {}, 0
        block[row["item_id"]] = Counter(words)
        size += len(words)
    yield block


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    a term repeated in an item counts as often. Only documents that share a term
    with the item are ranked; equal scores rank by document id. Null and empty
    texts hold no terms, so such items have no rows and such documents are
    never found. Ids must be whole numbers, and unique among the items. Further
    columns are ignored. Sets of more than ``QUERY_WORDS`` words take one pass
    over the documents per block of that size.
    """
    found = None
    for queries in _query_blocks(items):
        block = _best_of(documents, queries, top)
        found = block if found is None else found.unionByName(block)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))

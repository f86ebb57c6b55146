"""Benchmark decontamination with a generalised suffix automaton.

All test items, as normalised words, go into one suffix automaton: the
smallest machine that recognises every word sequence occurring in any item.
Documents stream through it word by word while it tracks the longest match
ending at each word. Wherever that match is long enough, the document
repeats a passage of the benchmark.

The items are few beside the corpus but have no proven bound, so they are
split into automata of at most ``ITEM_WORDS`` words, and each automaton is
broadcast for a pass of its own. No pass shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import ALPHANUMERIC, alphanumeric_words
from cadastra.sources.workspace import store

WINDOW = 10
ITEM_WORDS = 200_000
MAX_COVERAGE = 0.5

HITS = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string()))])


class ItemAutomaton:
    """Suffix automaton of the items added, with the windows they hold.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.shortest = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, dict[int, set[str]]] = {}
        # For each state, the one of its match's last ``window`` words, and the
        # nearest one along the links (itself included) that ends a short item.
        self.window_state: list[int] = []
        self.short_state: list[int] = []
        self.texts: list[tuple[str, list[bytes]]] = []
        self.vocabulary: set[bytes] = set()

    def add(self, item: str, words: list[bytes]) -> None:
        if not words:
            return
        self.texts.append((item, words))
        self.vocabulary.update(words)
        self.shortest = min(self.shortest, len(words))
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter strings of ``target`` a state of their own."""
        clone = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            fits = self.length[known] == self.length[last] + 1
            return known if fits else self._split(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position after the word, state, longest match ending there)."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield end, state, length

    def finish(self) -> ItemAutomaton:
        """Note at each window's state the items that hold the window."""
        # Links lead to shorter strings, so these are settled first.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.window_state = [0] * len(self.next)
        for state in order:
            link = self.link[state]
            self.window_state[state] = self.window_state[link] if self.length[link] >= self.window else state
        for item, words in self.texts:
            for end, state, length in self.matches(words):
                if length >= self.window:
                    self.windows.setdefault(self.window_state[state], set()).add(item)
            if len(words) < self.window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.short_state = [0] * len(self.next)
        for state in order:
            self.short_state[state] = state if state in self.whole else self.short_state[self.link[state]]
        self.texts = []
        return self

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans inside occurrences of windows, and the items hit."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(~known), [len(words)]))
        for i in np.flatnonzero(np.diff(gaps) > self.shortest):
            first = int(gaps[i]) + 1
            for end, state, length in self.matches(words[first:int(gaps[i + 1])]):
                if length >= self.window:
                    spans.append((first + end - self.window, first + end))
                    items |= self.windows[self.window_state[state]]
                if self.whole:
                    while state := self.short_state[state]:
                        for size, found in self.whole[state].items():
                            if size <= length:
                                spans.append((first + end - size, first + end))
                                items |= found
                        state = self.link[state]
        return spans, items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _pieces(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(item, words): each item's words, very long items cut into pieces
    that overlap by all but one word of a window, so no window is lost."""

    def cut(batches):
        for batch in batches:
            ids, words = [], []
            for item, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = alphanumeric_words(value)
                for start in range(0, max(1, len(found) - window + 1), ITEM_WORDS):
                    ids.append(item)
                    words.append(b" ".join(found[start:start + ITEM_WORDS + window - 1]).decode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(words, pa.string())],
                                             ["item", "words"])

    return (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text))
            .mapInArrow(cut, "item string, words string"))


def _automata(pieces: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata of bounded size; the driver holds one at a time."""
    automaton, size = ItemAutomaton(window), 0
    for row in pieces.toLocalIterator():
        words = row["words"].encode().split()
        if size and size + len(words) > ITEM_WORDS:
            yield automaton.finish()
            automaton, size = ItemAutomaton(window), 0
        automaton.add(row["item"], words)
        size += len(words)
    yield automaton.finish()


def _match(automaton, text: Column, earlier: Column | None) -> Column:
    """Hits of one automaton, joined to those of earlier passes."""

    def match(texts: pa.Array, *before: pa.Array) -> pa.Array:
        machine = automaton.value
        rows = []
        prior = before[0].to_pylist() if before else [None] * len(texts)
        for value, old in zip(texts, prior, strict=True):
            words = alphanumeric_words(value.as_py())
            spans, items = machine.hits(words)
            if old:
                spans += [(s["start"], s["end"]) for s in old["spans"]]
                items |= set(old["items"])
            rows.append({"n_words": len(words), "items": sorted(items),
                         "spans": [{"start": s, "end": e} for s, e in merged(spans)]})
        return pa.array(rows, HITS_ARROW)

    if earlier is None:
        return F.arrow_udf(lambda texts: match(texts), HITS)(text)
    return F.arrow_udf(lambda texts, old: match(texts, old), HITS)(text, earlier)


def benchmark_hits(documents: DataFrame, items: DataFrame, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   window: int = WINDOW, output: str = "hits") -> DataFrame:
    """Documents with column ``output``: the word count, the spans of words
    that repeat a window of an item, and the ids of those items.

    Null and empty texts have no words and no hits. Repeated items count
    once; an item with a null id is reported as the empty string. Without
    items nothing is hit. Other columns pass through untouched.
    """
    spark = documents.sparkSession
    result, earlier = documents, None
    for automaton in _automata(_pieces(items, item_id, item_text, window), window):
        if earlier is not None:
            result = store(result, "decontamination-pass")
        hits = _match(spark.sparkContext.broadcast(automaton), F.col(text), earlier)
        result = result.withColumn(output, hits)
        earlier = F.col(output)
    return result


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters from each span's first word to its
    last; what stands between spans stays as written."""

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            if value and runs:
                raw = value.encode()
                inside = np.frombuffer(raw.translate(ALPHANUMERIC), np.uint8) != 32
                edges = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0]))))
                kept, at = [], 0
                for run in runs:
                    kept.append(raw[at:edges[2 * run["start"]]])
                    at = edges[2 * run["end"] - 1]
                value = b"".join([*kept, raw[at:]]).decode()
            out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(lambda texts, found: cut(texts, found), "string")(text, spans)


def covered(spans: Column) -> Column:
    """Words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def decontaminate(documents: DataFrame, items: DataFrame, text: str = "text",
                  window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents freed of benchmark passages, with their own columns only.

    Spans that repeat at least ``window`` words of an item are cut out;
    documents of which they cover more than ``max_coverage`` go altogether.
    """
    hits = "_benchmark_hits"
    found = benchmark_hits(documents, items, text, window=window, output=hits)
    n_hit = covered(F.col(f"{hits}.spans"))
    return (found.where(n_hit <= F.lit(max_coverage) * F.col(f"{hits}.n_words"))
            .withColumn(text, F.when(n_hit > 0, _without_spans(F.col(text), F.col(f"{hits}.spans")))
                        .otherwise(F.col(text)))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words hit, items hit and a digest of their ids."""
    found = benchmark_hits(documents.select("doc_id", "text"), items)
    n_hit = covered(F.col("hits.spans"))
    return found.select(
        "doc_id", "hits.n_words", n_hit.alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.col("hits.items").alias("items"),
        F.col("hits.spans").alias("spans"))

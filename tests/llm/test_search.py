"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from cadastra.llm import search
from cadastra.llm.search import rank_documents

SCHEMA = "doc_id long, text string, score int, item_id int"
RANDOM = random.Random(11)
# A few frequent words and many rare ones.
WORDS = ["".join(RANDOM.choices("abcdeé7", k=RANDOM.randint(1, 5))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, weights=[1000 // (i + 1) + 1 for i in range(len(WORDS))], k=n))


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, items, top=10):
    words = {i: terms(t) for i, t in documents if terms(t)}
    total, n = sum(map(len, words.values())), len(words)
    out = set()
    for item, text in items:
        scores = {}
        for term in terms(text):
            df = sum(term in w for w in words.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, w in words.items():
                if tf := w.count(term):
                    m = 25 + 75 * len(w) * n // total
                    scores[i] = scores.get(i, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        ranked = sorted(((-s, i) for i, s in scores.items() if s > 0))[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    docs = [(i, prose(RANDOM.randint(1, 60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " ,;"), (503, prose(20_000)), (-4, "unique Étude")]
    docs += [(600 + i, docs[3][1]) for i in range(15)]  # more ties than ranks
    items = [(i, prose(RANDOM.randint(1, 40))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "absent-word"), (23, docs[3][1]), (24, "UNIQUE unique étude")]
    return docs, items


@pytest.mark.parametrize("query_words", [search.QUERY_WORDS, 60])
def test_equals_scoring_everything(spark, tables, query_words, monkeypatch):
    monkeypatch.setattr(search, "QUERY_WORDS", query_words)
    docs, items = tables
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], SCHEMA).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(frame, queries).collect()
    assert {tuple(r) for r in got} == brute_force(docs, items) and len(got) == len(set(got))


def test_skipping_loses_nothing():
    """Random lists in many windows, searched in batches, against plain sums."""
    rand = np.random.default_rng(5)
    for _ in range(30):
        best, ids, totals = search.Best(10), rand.permutation(30_000), np.zeros(30_000, np.int64)
        sizes = rand.choice([3, 200, 5_000, 12_000], rand.integers(1, 8))
        for start in range(0, 30_000, 15_000):
            lists = []
            for size in sizes:
                places = np.sort(rand.choice(15_000, size, replace=False))
                lists.append(search.Postings(places, rand.integers(1, 6 if size > 200 else 40, size)))
                totals[start + places] += lists[-1].scores
            search.search(lists, ids[start:start + 15_000], best)
        order = np.lexsort((ids, -totals))[:10]
        order = order[totals[order] > 0]
        assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == totals[order].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0
    assert [tuple(r) for r in rank_documents(docs, items).collect()] == [tuple(t) for t in brute_force([(1, "a b")], [(1, "a")])]

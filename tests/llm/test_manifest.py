"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadastra.llm.manifest import build_manifest, document_digest, verify

# ``root``, ``_tree`` and ``leaf`` are names that the operator uses itself.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root int, _tree int, leaf int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (doc_id, source, lang, n_chars, text)])


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each node's siblings (left, right) per level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            proofs[i].append(("".join(run[:place % 3]), "".join(run[place % 3 + 1:])))
            at[i] = place // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows, received) -> set[tuple]:
    by_source: dict = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(r[3], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf_of(r[0], s, r[2], r[4], r[1]) for r in by_source[s]]) for s in sources}
    root, above = grow([trees[s][0] for s in sources])
    out = set()
    for s, higher in zip(sources, above, strict=True):
        for r, lower in zip(by_source[s], trees[s][1], strict=True):
            node = leaf_of(r[0], s, r[2], r[4], received(r))
            for left, right in lower + higher:
                node = digest(left, node, right)
            out.add((r[0], leaf_of(r[0], s, r[2], r[4], r[1]), trees[s][0], root,
                     digest(*[a + b for a, b in lower + higher]), node, node == root))
    return out


@pytest.fixture(scope="module")
def rows():
    rand = random.Random(3)
    sources = ["web"] * 600 + ["é"] * 244 + [None] * 10 + ["books"] * 3 + ["", "Web"]
    texts = [None, "", "line\nbreaks\n", "x" * 100_000, "ação", "same", "same"]
    ids = rand.sample(range(-500, 5000), len(sources))
    return [(i, rand.choice(texts), rand.choice(["pt", None]), s, rand.choice([None, 7]), 1, 2, 3)
            for i, s in zip(ids, sources, strict=True)]


def test_equals_a_tree_in_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = document_digest(F.translate("text", "\n", ""))
    got = verify(build_manifest(docs, received=changed))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    want = expected(rows, lambda r: r[1] and r[1].replace("\n", ""))
    assert {tuple(r) for r in got.collect()} == want
    assert {w[-1] for w in want} == {True, False}


def test_lone_document_and_empty_table(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    assert [tuple(r) for r in verify(build_manifest(one)).collect()] == list(expected(rows[:1], lambda r: r[1]))
    assert verify(build_manifest(one.where("false"))).count() == 0


def test_repeated_rows_stay(spark, rows):
    twice = spark.createDataFrame(rows[:5] + rows[:5], SCHEMA)
    got = verify(build_manifest(twice)).collect()
    assert len(got) == 10 and all(r["verified"] for r in got)

"""Licences told apart by their sentences, names that state none, and long texts."""

from __future__ import annotations

import time

import pytest

from cadastra.llm.licences import SENTENCES, licences, scan_licences, sentences

BSD = [SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary")]
NAMES = SENTENCES["bsd-names"].replace("...", "the Example Project")


def numbered(clauses):
    return f"Copyright 2020 Someone\n\n{clauses[0]}:\n" + "\n".join(f"{i}. {c}." for i, c in enumerate(clauses[1:], 1))


@pytest.mark.parametrize(("clauses", "licence"), [
    (BSD, "BSD-2-Clause"),
    ([*BSD, NAMES], "BSD-3-Clause"),
    ([*BSD, SENTENCES["bsd-advertising"], NAMES], "BSD-4-Clause"),
    ([SENTENCES["zlib-grant"]], "Zlib"),
    ([SENTENCES["boost-grant"]], "BSL-1.0"),
    ([SENTENCES["mit-grant"], SENTENCES["mit-notice"]], "MIT"),
])
def test_full_texts(clauses, licence):
    assert [f["licence"] for f in licences(numbered(clauses))] == [licence]
    assert [f["licence"] for f in licences(numbered(clauses).replace(" ", "\n").upper())] == [licence]


@pytest.mark.parametrize("text", [
    "The book was published by MIT Press.",
    "The course is offered by MIT.",
    "Data provided by Apache helicopters.",
    "It was distributed to MIT.",
])
def test_makers_are_no_licences(text):
    assert licences(text) == []


def test_names_after_by_and_to():
    assert [f["licence"] for f in licences("Use is governed by the MIT License.")] == ["MIT"]
    assert [f["licence"] for f in licences("It is subject to the ISC License.")] == ["ISC"]


def test_a_line_without_full_stop_before_a_sentence():
    text = "the licence of this tool\n" * 3 + "1) All rights reserved."
    name, start, end = sentences(text)[-1]
    assert (name, text[start:end]) == ("reserved-line", "All rights reserved.")


def test_time_grows_with_the_text():
    def seconds(n):
        text = "a licence line without a full stop\n" * n
        best = []
        for _ in range(3):
            start = time.process_time()
            assert licences(text) == []
            best.append(time.process_time() - start)
        return min(best)

    assert seconds(16_000) < 8 * seconds(4_000)  # 16 times if the work were quadratic


def test_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Under no licence.", "x"), (4, "Released under the MIT License.", "x"),
            (4, "Released under the MIT License.", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    found = [(r.doc_id, [f.licence for f in r.licences]) for r in scan_licences(documents).orderBy("doc_id").collect()]
    assert found == [(1, []), (2, []), (3, []), (4, ["MIT"]), (4, ["MIT"])]
    assert scan_licences(documents.limit(0)).collect() == []

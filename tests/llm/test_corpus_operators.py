"""Each corpus operator on small rows, odd ones included, against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadastra.llm import licences
from cadastra.llm.chat import format_conversations, formatting_digest, parse_turns
from cadastra.llm.decontamination import contamination_report, decontaminate
from cadastra.llm.line_templates import drop_template_lines
from cadastra.llm.mixing import mix_sources
from cadastra.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cadastra.llm.personal_data import personal_data_report, sanitise
from cadastra.llm.quality import judge_quality, keep_good_documents, text_statistics
from cadastra.llm.repeated_passages import remove_repeated_passages
from cadastra.llm.url_filters import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, size long, spans string"
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefgé", k=RANDOM.randint(2, 6))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(200)
    near = {i: " ".join(w if k != 9 * i else "edited" for k, w in enumerate(base.split())) for i in range(10)}
    odd = {20: None, 21: "", 22: " \t\n", 23: "one", 24: "One", 25: prose(3000), 26: base, 27: base + "\n" + base}
    return near | odd | {i: prose(RANDOM.randint(1, 150)) for i in range(30, 60)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns ``size`` and ``spans`` bear names that the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 2}", i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def sets(texts):
    out = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        n = min(3, len(words))
        out[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    return out


def test_near_duplicates_equal_all_pairs(documents, texts):
    shingled = sets(texts)
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            a, b = shingled[i], shingled[j]
            if j < i and a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(shingled[i]), group[i], group[i] == i) for i in texts}
    assert drop_near_duplicates(documents).columns == documents.columns


def test_pipeline_drops_copy_with_a_block_added(spark):
    text = prose(1000)
    docs = spark.createDataFrame([(1, text), (2, f"{text} {prose(200)}"), (3, prose(1000))], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_contamination_equals_all_windows(spark, documents, texts):
    item = " ".join((texts[25] or "").split()[100:130])
    items = spark.createDataFrame([(1, item), (2, "One"), (3, None), (1, item)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination_report(documents, items).collect()}
    assert got[25].n_hit == 30 and got[25]["items"] == ["1"]
    assert got[23].n_hit == got[24].n_hit == 1 and not got[20].contaminated
    clean = decontaminate(documents, items)
    assert clean.columns == documents.columns
    assert not contamination_report(clean, items.where("item_id = 1")).where("contaminated").count()
    assert not contamination_report(documents, items.limit(0)).where("contaminated").count()


def test_statistics_and_quality_verdicts(spark, documents, texts):
    junk = spark.createDataFrame([(99, "###$$$ %%% " * 30 + prose(300), "en", "s1", 0, "x")], SCHEMA)
    got = {r.doc_id: r for r in judge_quality(documents.union(junk)).collect()}
    assert not got[99].kept and got[25].kept and got[0].kept and got[20].base_failed
    assert got[27].n_dup_lines == 1 and got[27].base_failed
    assert text_statistics(documents.select("doc_id", "text").limit(0)).count() == 0
    assert keep_good_documents(documents.limit(0)).count() == 0


def test_recurring_template_goes_and_prose_stays(spark):
    rows = [(i, f"{prose(30)}\nPage {i} of our archive\n{prose(30)}") for i in range(20)] + [(50, None), (51, "")]
    out = {r.doc_id: r for r in drop_template_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), dropped="n").collect()}
    assert all(out[i].n == 1 and out[i].text.count("\n") == 1 for i in range(20))
    assert out[50].text is None and out[51].text == ""


def without_templates(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_template_lines(rows).orderBy("doc_id").collect()]


def test_whole_block_goes_and_copies_stay(spark):
    block = "Read more of our stories\n\nFollow us on all channels\nSubscribe to the weekly letter"
    own = [(prose(30), prose(30)) for _ in range(20)]
    copied = [prose(12) for _ in range(8)]
    copies = ["\n".join([*copied, f"{prose(5)} end"] if i == 7 else [*copied[:7], f"{copied[7]} {'end ' * i}"])
              for i in range(15)]
    out = without_templates(spark, [f"{a}\n{block}\n{b}" for a, b in own] + copies)
    assert out == [f"{a}\n\n{b}" for a, b in own] + copies


def test_frequent_values_of_fields_do_not_split_a_template(spark):
    names = ["".join(RANDOM.choices("hijklm", k=9)) for _ in range(20)]
    own = [prose(30) for _ in range(400)]
    lines = [f"Reported in city {a} by user {b}" for a in names for b in names]
    # A template that is a small part of its leaf.
    rare = [f"Reported in city {prose(4)}" for _ in range(200)] + ["Reported in city papers of last week"] * 12
    out = without_templates(spark, [f"{a}\n{b}" for a, b in zip(own, lines, strict=True)]
                            + [f"{prose(30)}\n{line}" for line in rare])
    assert out[:400] == own
    assert not any("papers" in text for text in out[-12:])


def test_long_passage_of_two_texts_goes_and_near_copies_stay(spark):
    passage, own = prose(60), [prose(40) for _ in range(4)]
    copied = [prose(60) for _ in range(5)]
    edited = [*copied[:2], "edited " + copied[2], *copied[3:]]
    copies = ["\n".join(copied), "\n".join(edited)]
    out = without_templates(spark, [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}", *copies])
    assert out == [f"{own[0]}\n{own[1]}", f"{own[2]}\n{own[3]}", *copies]


def test_rows_of_numbers_stay(spark):
    texts = [f"{prose(30)}\n{i} {7 * i} {i}33\n{prose(30)}" for i in range(20)]
    assert without_templates(spark, texts) == texts


def test_mixture_meets_its_weights(spark):
    docs = spark.range(8000).select("id", F.expr("if(id < 6000, 'a', 'b')").alias("source"),
                                    F.lit("ten chars.").alias("text"), F.lit(0).alias("copy"))
    mixed = mix_sources(docs, {"a": 1, "b": 1}, doc_id="id")
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["a"] - 4000) < 250 and abs(n["b"] - 4000) < 250
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, {"a": 1, "b": 1}, doc_id="id").collect())
    assert mix_sources(docs.limit(0), doc_id="id").count() == 0


def test_url_rules_reach_aliases(spark):
    # Made-up pages: 1 names a blocked page as its canonical address.
    link = '<link href="http://b.example.com/de/1" rel="canonical">'
    pages = spark.createDataFrame([
        (1, "http://a.org/x", link), (2, "https://b.example.com/de/1/?utm_source=f", None), (3, None, None),
        (4, "nohost", ""), (5, "http://Q.NET/", ""), (6, "http://c.org/fr/1", None), (7, "http://d.com/1", None)],
        "page_id long, url string, html string")
    hops = spark.createDataFrame([("http://d.com/1", "http://c.org/fr/1"), ("http://d.com/1", "http://q.net")],
                                 "source_url string, target_url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, redirects=hops).collect()}
    assert got == {1: (None, "block"), 2: ("example.com/de/", "block"), 3: (None, "allow"), 4: (None, "allow"),
                   5: ("net/", "block"), 6: ("org/fr/", "allow"), 7: (None, "allow")}


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", "a\\ ### b</turn>\n"), (1, 1, "assistant", "x</part>\n"), (1, 2, "assistant", None),
             (2, 0, None, "### user:\n")]
    out = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", parse_turns(F.col("formatted"))).collect()}
    assert read == {1: [(t[2], t[3] or "") for t in turns[:3]], 2: [("", "### user:\n")]}
    assert {r.conv_id: r.loss_chars for r in formatting_digest(out).collect()} == {1: 9, 2: 0}


def test_repeated_passages_equal_all_strings(documents, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for b in raw.values():
        for k in range(len(b) - 399):
            seen[b[k:k + 400]] = seen.get(b[k:k + 400], 0) + 1
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(documents).collect()}
    for i, b in raw.items():
        gone = {p for k in range(len(b) - 399) if seen[b[k:k + 400]] > 1 for p in range(k, k + 400)}
        assert got[i] == len(gone), i


def test_any_string_of_a_repeated_passage_goes(spark):
    # Made-up letters in which two anchors, 32 bytes or a multiple apart, stand for strings of the same run.
    passage = "".join(random.Random(122).choices("abcdefgh ", k=500))
    rows = [(-1, passage), (-2, "." + passage)] + [(k, passage[k:k + 400]) for k in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert got == {-1: 500, -2: 500} | dict.fromkeys(range(101), 400)


def test_personal_data_and_telling_terms(spark):
    # Made-up contact data.
    rows = [(i, f"Zebulon Quarrington zeb@example.org, +44 20 7946 0958, 10.0.0.1, 4111 1111 1111 1111 n{i}x")
            for i in range(5)] + [(9, None), (10, "")] + [(20 + i, f"other words {i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert (got[0].n_email, got[0].n_ip, got[0].n_card, got[0].n_phone) == (1, 1, 1, 1)
    assert "term:0:7" in got[0].spans and got[9].spans == got[21].spans == ""
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0].startswith("<term> <term> <email>, <phone>, <ip>, <card>") and clean[21] == "other words 1"


def test_telling_terms_go_wherever_they_occur(spark):
    # Made-up letters: the name stands far from the address, and once without it.
    rows = [(i, f"Dear Kim,\n{'other words ' * 20}\nyours, Kim\nkq@example.org n{i}x") for i in range(5)]
    rows += [(9, "ask Kim about other words")] + [(20 + i, f"dear yours other words {i}") for i in range(2000)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Kim" in text for text in clean.values())
    assert clean[9] == "ask <term> about other words" and clean[20] == "dear yours other words 0"


def test_licences_by_sentences():
    text = ("Some tool\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby\ngranted, provided that the above copyright notice and this permission notice "
            "appear in all copies.\nReleased under the MIT License.")
    assert [f["licence"] for f in licences.licences(text)] == ["ISC", "MIT"]
    assert licences.licences(None) == licences.licences("We permit nothing.") == []


@pytest.mark.parametrize(("text", "found"), [
    ("This code is released under the MIT License.", ["MIT"]),
    ("Distributed under the terms of the GNU Lesser General Public License, version 2.1 or later.", ["LGPL-2.1-or-later"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
     "later version.", ["GPL-2.0-or-later"]),
    ("It is available under AGPLv3.", ["AGPL-3.0-only"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike License 4.0; data under CC0.", ["CC-BY-SA-4.0"]),
    ("Photos are licensed under CC BY 4.0. Data are released under CC0 1.0.", ["CC-BY-4.0", "CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT\nimport os", ["GPL-2.0-only", "MIT"]),
    ("Licensed under GPL-2.0+.", ["GPL-2.0-or-later"]),
    ("We were taught at MIT and released a record.", []),
])
def test_common_licences_and_notices(text, found):
    assert [f["licence"] for f in licences.licences(text)] == found


def test_licence_names_can_be_added():
    finder = licences.notice_finder({**licences.NAMES, "Own-1.0": ["Own License 1.0"]})
    assert [f["licence"] for f in licences.licences("Released under the Own License 1.0.", finder)] == ["Own-1.0"]

"""Token counts against the ``tokenizers`` library, which encodes every text."""

from __future__ import annotations

import os
import random
from functools import reduce

import pytest
from tokenizers import Tokenizer

from cadastra.llm.token_counts import count_tokens
from cadastra.llm.token_transducer import Transducer

SPEC = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPECIAL = "<|endoftext|>"
RANDOM = random.Random(4)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(SPEC)


@pytest.fixture(scope="module")
def transducer():
    with open(SPEC, encoding="utf-8") as f:
        return Transducer(f.read())


def noise(n: int) -> str:
    """Made-up text that mixes contractions, white space, scripts and parts of special tokens."""
    parts = [*"abcst'.!,09é漢🙂ſ²\x1c\x85", " ", " ", "  ", "\n", "\t", "　", "'re", "'ll", " the", "ing", SPECIAL, "<|end"]
    return "".join(RANDOM.choices(parts, k=n))


def test_equals_the_library(library, transducer):
    texts = ["", " ", "\n\n", "'", "'r", "'re", "a'ree", " 'll", "a  b", "a \n", SPECIAL * 2, "a" * 5000, "=" * 777]
    noises = [noise(RANDOM.randint(1, 40)) for _ in range(4000)]
    for text in texts + noises[::2] + [n.replace(SPECIAL, "!") for n in noises[1::2]]:
        assert transducer.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_pieces_compose_in_any_grouping(transducer):
    for _ in range(300):
        text, size = noise(RANDOM.randint(1, 60)), RANDOM.randint(1, 9)
        maps = [transducer.piece_map(text[i:i + size]) for i in range(0, len(text), size)]
        cut = RANDOM.randint(0, len(maps))
        halves = [reduce(transducer.compose, part) for part in (maps[:cut], maps[cut:]) if part]
        for head, _, tokens in (reduce(transducer.compose, maps), reduce(transducer.compose, halves)):
            assert transducer.run(transducer.START, head)[1] + tokens == transducer.count(text), repr(text)


def test_few_kept_states_change_nothing(library, monkeypatch):
    monkeypatch.setattr("cadastra.llm.token_transducer.STATES", 7)
    monkeypatch.setattr("cadastra.llm.token_transducer.WORDS", 3)
    with open(SPEC, encoding="utf-8") as f:
        small = Transducer(f.read())
    for text in (noise(200) for _ in range(20)):
        assert small.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_tables(spark, library):
    """Short and long texts, nulls, repeated rows and keys, and columns that bear names used inside."""
    texts = [None, "", "one", noise(300), noise(3000), "x" * 1000, noise(900)]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(4, texts[4], 1, 2), (4, texts[6], 1, 2), (None, "two words", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, pos int")
    want = []
    for i, t, *_ in rows:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 100))
    got = count_tokens(docs, SPEC, limit=100, piece=70)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(docs.where("false"), SPEC).count() == 0

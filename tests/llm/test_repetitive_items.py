"""Test items of one repeated word, against all windows and in time that grows with the text."""

from __future__ import annotations

import random
import time

from cadastra.llm.decontamination import ItemAutomaton


def automaton(items):
    built = ItemAutomaton()
    for item, text in items.items():
        built.add(item, text.encode().split())
    return built.finish()


def test_equals_all_windows():
    pick = random.Random(3)
    for _ in range(200):
        items = {str(i): " ".join(pick.choices("ab", (9, 1), k=pick.randint(1, 40))) for i in range(6)}
        words = pick.choices("abc", (12, 2, 1), k=60)
        hit, found = set(), set()
        for item, text in items.items():
            own = text.split()
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        spans, got = automaton(items).hits([w.encode() for w in words])
        assert ({i for a, b in spans for i in range(a, b)}, got) == (hit, found)


def test_one_repeated_word():
    def seconds(n):
        best = []
        for _ in range(3):
            start = time.process_time()
            spans, _ = automaton({"x": "so " * n, "y": "so so"}).hits([b"so"] * n)
            best.append(time.process_time() - start)
            assert {a for a, _ in spans} == set(range(n - 1))
        return min(best)

    assert seconds(16_000) < 8 * seconds(4_000)  # 16 times if the work were quadratic

"""A byte-level BPE tokenizer as a finite-state transducer that counts tokens.

Reading one more character leads from one state to the next and changes the
number of tokens that the text so far has. Every transition carries that
change, so counting a text is a walk that adds up numbers: no token is built,
and time grows with the length of the text, whatever it holds.

This is possible because the tokens of every prefix of a word are known from its
last token: a token may follow another exactly if no merge joins them at their
border. A state therefore keeps only the places at which a token that
is still unfinished may have begun, and the token before each.

States and transitions are compiled when a text first needs them, and thrown
away when they grow too many. White space after another character always begins a
new word, so there the state forgets all that came before: what stands between two
such places is a single transition, which recurring words share.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import defaultdict
from functools import cache

import regex

# How many states and words are kept, and the longest word kept.
STATES = 400_000
WORDS = 800_000
LONGEST_WORD = 40
# Words that the split pattern cuts off after an apostrophe.
CONTRACTIONS = {"s", "t", "m", "d", "re", "ve", "ll"}
BYTES = [bytes([b]) for b in range(256)]
# White space as the split pattern has it: Python's also takes U+001C to U+001F.
SPACED_WORD = r"[^\S\x1C-\x1F]*[\S\x1C-\x1F]+|\s+"
SURE_WORDS = re.compile(SPACED_WORD)
# A run of Latin letters, of digits or of signs also ends for sure before an ASCII
# character of another kind, except that an apostrophe may belong to either side.
SURE_PARTS = re.compile(
    r"[^\S\x1C-\x1F]*+(?:[A-Za-zÀ-ÖØ-öø-ɏ]++|[0-9]++|[!-&(-/:-@\[-`{-~]++(?!'))(?![^\x00-\x7F])|" + SPACED_WORD)


def byte_alphabet() -> dict[str, int]:
    """The characters that tokenizer files write for bytes: printable Latin-1
    characters stand for themselves, all other bytes for U+0100 and following."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def character_kind(ch: str) -> str:
    """Letters, numbers, white space and all others form words of their own."""
    if regex.match(r"\p{L}", ch):
        return "letter"
    if regex.match(r"\p{N}", ch):
        return "number"
    return "space" if regex.match(r"\s", ch) else "other"


class State(dict):
    """Character -> (next state, change in the number of tokens)."""

    __slots__ = ("key", "machine")

    def __init__(self, machine: Transducer, key: tuple):
        super().__init__()
        self.machine, self.key = machine, key

    def __missing__(self, ch: str) -> tuple[State, int]:
        key, change = self.machine.step(self.key, ch)
        self[ch] = out = self.machine.state(key), change
        return out


class WordChanges(dict):
    """The tokens of words that begin at a sure place."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> int:
        change = self.machine.run(self.machine.START, word)[1]
        if len(word) <= LONGEST_WORD:
            if len(self) >= WORDS:
                self.clear()
            self[word] = change
        return change


class Transducer:
    """Counts the tokens that a ``tokenizers`` file of byte-level BPE gives, made from its text.

    A state's key is ``(kind, word, held, marks)``: the kind of the open word;
    its unfinished tokens as ``(bytes, ending of the token before, tokens up to there)``; what
    may have to be counted otherwise once the next character is known; and the
    special tokens of which a beginning has been read. All numbers of tokens are
    relative to the number at the state itself.
    """

    NEW_WORD = ((b"", (), 0),)
    START = ("start", NEW_WORD, None, ())

    def __init__(self, text: str):
        spec = json.loads(text)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"], split["use_regex"], spec["normalizer"],
                model.get("ignore_merges", False)) != ("BPE", "ByteLevel", False, True, None, False):
            raise ValueError("only plain byte-level BPE is supported")
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.never = len(self.ranks)
        self.halves = {a + b: ((a, b), rank) for (a, b), rank in self.ranks.items()}
        self.merges_of = defaultdict(list)
        for (a, _), rank in self.ranks.items():
            self.merges_of[a].append(rank)
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.special_starts = {s[0] for s in self.specials}
        if any(regex.search(r"\s", s) or any(s in other for other in self.specials if other is not s)
               for s in self.specials) or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                              for t in spec["added_tokens"]):
            raise ValueError("special tokens must stand alone and hold no white space")
        self.states: dict[tuple, State] = {}
        self.firsts: dict[bytes, list[tuple[bytes, int]]] = {}
        self.endings: dict[bytes, tuple] = {}
        self.words = WordChanges(self)

    def state(self, key: tuple) -> State:
        found = self.states.get(key)
        if found is None:
            if len(self.states) >= STATES:
                for old in self.states.values():
                    old.clear()
                self.states.clear()
            found = self.states[key] = State(self, key)
        return found

    def encode(self, word: bytes) -> list[bytes]:
        """The tokens of a short byte string: the earliest merge first."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, self.never), i)
                           for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == self.never:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def parts(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """How the first (0) or last (1) part of a token grows: each part with the
        rank of the merge that ends it."""
        found, part, until = [], token, self.never
        while part:
            found.append((part, until))
            halves, until = self.halves.get(part, (None, 0))
            part = halves and halves[side]
        return found

    def first_parts(self, token: bytes) -> list[tuple[bytes, int]]:
        """Empty for a token that no text yields."""
        found = self.firsts.get(token)
        if found is None:
            found = self.firsts[token] = self.parts(token, 0) if self.encode(token) == [token] else []
        return found

    def ending(self, token: bytes) -> tuple:
        """All that decides what may follow a token: its last parts, each with the
        last merge that it could still take part in. Many tokens share an ending."""
        found = self.endings.get(token)
        if found is None:
            merges = ((part, self.merges_of[part], until) for part, until in self.parts(token, 1)
                      if part in self.merges_of)
            reach = ((part, ranks[bisect_left(ranks, until) - 1]) for part, ranks, until in merges
                     if ranks[0] < until)
            found = self.endings[token] = tuple(reach)
        return found

    def may_follow(self, ending: tuple, token: bytes) -> bool:
        """Whether no merge crosses the border. Merges happen in the order of their
        ranks, equal ones from the left, so one that crosses comes before either part
        grows otherwise."""
        firsts = self.first_parts(token)
        for a, last in ending:
            for b, until in firsts:
                rank = self.ranks.get((a, b))
                if rank is not None and rank <= last and rank <= until:
                    return False
        return bool(firsts)

    def extend(self, word: tuple, ch: str) -> tuple[tuple, int]:
        """The open word with one more character, and the change in tokens."""
        total = 0
        for b in ch.encode():
            byte = BYTES[b]
            for begun, before, change in word:
                token = begun + byte
                if token in self.tokens and self.may_follow(before, token):
                    break
            change += 1
            word = (*[(begun + byte, before, upto - change) for begun, before, upto in word
                      if begun + byte in self.beginnings], (b"", self.ending(token), 0))
            total += change
        return word, total

    def _read(self, key: tuple, ch: str) -> tuple[tuple, int]:
        """The step without regard to special tokens: (kind, word, held), change."""
        kind, word, held, _ = key
        new = character_kind(ch)
        if kind == "apostrophe" and ch in CONTRACTIONS:
            return self.START[:3], self.extend(word, ch)[1]
        if kind == "contraction" and held[0] + ch in CONTRACTIONS:
            return self.START[:3], held[2] + self.extend(held[1], ch)[1]
        if kind == "apostrophe" and ch in "rvl":
            # Two words, unless the next character completes a contraction.
            whole, longer = self.extend(word, ch)
            letters, more = self.extend(self.NEW_WORD, ch)
            return ("contraction", letters, (ch, whole, longer - more)), more
        kind = {"apostrophe": "other", "contraction": "letter"}.get(kind, kind)
        if new == kind == "space":
            word, change = self.extend(word, ch)
            return (new, word, (ch, -change)), change
        if new == kind:
            word, change = self.extend(word, ch)
            return (new, word, None), change
        if kind == "space":
            # The last white-space character leaves its run: a space joins the
            # word that begins here, any other stands alone.
            last, without = held
            alone, one = self.extend(self.NEW_WORD, last)
            if last == " ":
                word, change = self.extend(alone, ch)
                return (new, word, None), without + one + change
            after, change = self._read(self.START, ch)
            return after, without + one + change
        word, change = self.extend(self.NEW_WORD, ch)
        if new == "space":
            return (new, word, (ch, -change)), change
        return ("apostrophe" if ch == "'" else new, word, None), change

    def step(self, key: tuple, ch: str) -> tuple[tuple, int]:
        """The key after one more character, and the change in tokens."""
        if not key[3] and ch not in self.special_starts:
            after, change = self._read(key, ch)
            return (*after, ()), change
        marks = []
        for read, upto in (*key[3], ("", 0)):
            if read + ch in self.specials:
                return self.START, upto + 1
            if any(s.startswith(read + ch) for s in self.specials):
                marks.append((read + ch, upto))
        after, change = self._read(key, ch)
        return (*after, tuple((read, upto - change) for read, upto in marks)), change

    def run(self, key: tuple, text: str) -> tuple[tuple, int]:
        """The key after a text, and the change in tokens."""
        state, total = self.state(key), 0
        for ch in text:
            state, change = state[ch]
            total += change
        return state.key, total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        # A special token is made of several parts, which only the whole word shows.
        split = SURE_WORDS if any(s in text for s in self.specials) else SURE_PARTS
        return sum(map(self.words.__getitem__, split.findall(text)))

    # How a piece of a text acts on the state before it: (head, key, tokens).
    # What the head, its first word, adds depends on that state. Whatever it was,
    # the piece then adds ``tokens`` and ends in ``key``; the key is None when no
    # further word surely begins in the piece, which then is all head.

    def piece_map(self, piece: str) -> tuple[str, tuple | None, int]:
        words = SURE_WORDS.findall(piece)
        if len(words) < 2:
            return piece, None, 0
        key, last = self.run(self.START, words[-1])
        return words[0], key, last + sum(map(self.words.__getitem__, words[1:-1]))

    def compose(self, first: tuple, second: tuple) -> tuple:
        """One map for two pieces in a row (associative)."""
        head, key, tokens = first
        if key is None:
            return head + second[0], *second[1:]
        after, between = self.run(key, second[0])
        return head, second[1] or after, tokens + between + second[2]


@cache
def load_transducer(spec: str) -> Transducer:
    """One transducer per worker process and tokenizer, kept between tasks."""
    return Transducer(spec)

"""Recognise licences by their sentences.

Texts are cut into sentences, and known licence sentences replaced by their
identifiers. A licence is found where the identifiers of its rule follow each
other, with at most a few unknown sentences (names, years) in between. Rules are
tried in order, full licence texts before short notices, and a sentence counts
for one licence only.

Elsewhere a licence is found by its name after words such as "released under",
by the title of its full text, or by an SPDX line. ``NAMES`` and ``TITLES`` map
identifiers to wordings; callers can pass longer tables. A name without a
version gives an identifier without one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifier and wording of each sentence; case, punctuation and line breaks do not matter.
# "..." stands for up to HOLDER_WORDS words, such as the name of a holder.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "mit-line": "Released under the MIT License",
    "apache-line": "Licensed under the Apache License, Version 2.0",
    "gpl-line": "This work is licensed under the GNU General Public License, version 3",
    "by-nc-line": "Licensed under CC BY-NC 4.0",
    "reserved-line": "All rights reserved",
}
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("MIT", ["mit-line"]),
    ("Apache-2.0", ["apache-line"]),
    ("GPL-3.0-only", ["gpl-line"]),
    ("CC-BY-NC-4.0", ["by-nc-line"]),
    ("all-rights-reserved", ["reserved-line"]),
]


def _gnu(short: str, name: str, versions: Sequence[str]) -> dict[str, list[str]]:
    """Wordings of a GNU licence by identifier."""
    out = {short: [short, f"GNU {short}", name, f"{name} ({short})", f"GNU {name}", f"GNU {name} ({short})"]}
    for version in versions:
        numbers = [version, version.removesuffix(".0")]
        only = [f"{known}{mark}{n}" for known in out[short] for n in numbers
                for mark in (" ", " v", "v", " v. ", " version ", ", version ")]
        only += [f"{mark}{n} of the {known}" for known in out[short] for n in numbers for mark in ("version ", "v")]
        published = [f"{known} as published by the Free Software Foundation" for known in out[short]]
        only += [f"{p}, {mark}version {n}{end}" for p in published for n in numbers for mark in ("", "either ")
                 for end in ("", " of the License")]
        out[f"{short}-{version}-only"] = only
        out[f"{short}-{version}-or-later"] = [f"{o}{end}" for o in only for end in (
            "+", " or later", " or newer", " or any later version", " or (at your option) any later version")]
    return out


def _creative_commons() -> dict[str, list[str]]:
    """Wordings of the Creative Commons licences by identifier."""
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(parts[k] for k in kind.split("-"))
        spelled = [full, full.replace("NonC", "Non-C").replace("ShareA", "Share-A").replace("NoD", "No-D"),
                   full.replace("NoDerivatives", "NoDerivs")]
        names = [f"CC {kind}", f"Creative Commons {kind}", *(f"Creative Commons {f}" for f in spelled)]
        out[f"CC-{kind}"] = names + [f"{n} License" for n in names]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out[f"CC-{kind}-{version}"] = [f"{n} {v}{version}" for n in out[f"CC-{kind}"] for v in ("", "v", "version ")]
    return out


# Names that count after words such as "released under"; wordings are compared as sentences are.
NAMES = {
    "MIT": ["MIT", "Expat License"],
    "ISC": ["ISC"],
    "BSD": ["BSD", "BSD-style"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "Apache": ["Apache", "Apache License", "Apache Software License"],
    "Apache-2.0": [f"{n}{v}" for n in ("Apache", "Apache License", "Apache Software License", "ASL")
                   for v in (" 2.0", " 2", " v2.0", " v2", ", version 2.0", ", version 2")],
    "MPL": ["MPL", "Mozilla Public License"],
    **{f"MPL-{v}": [f"{n}{mark}{v}" for n in ("MPL", "Mozilla Public License")
                    for mark in (" ", " v", ", v. ", ", version ")] for v in ("1.0", "1.1", "2.0")},
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"],
    **_gnu("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    **_gnu("LGPL", "Lesser General Public License", ["2.0", "2.1", "3.0"]),
    **_gnu("AGPL", "Affero General Public License", ["3.0"]),
    **_creative_commons(),
}
# Wordings that state a licence wherever they stand.
TITLES = {
    "GPL-2.0-only": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0-only": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights"],
}
VERB = re.compile(r"(?<!not )(?<!\w)(?:(?:dual-?|re-?|sub)?licen[cs]ed|released|distributed?|redistributed?|published|available|"
                  r"provided|offered|shared|covered|governed|subject|modify|used?)(?!\w)", re.IGNORECASE)
# Where a name may start: after "under the terms of the" within REACH characters of a verb, or after "License:".
# Other words than "under" count only after the verbs that take them: "published by MIT Press" names no licence.
INTRODUCES = {"by": {"covered", "governed"}, "to": {"subject"}}
UNDER = re.compile(r"\W(under|by|to)\W+(?:(?:the|a|an)\W+)?(?:terms\W+(?:and\W+conditions\W+)?of\W+(?:the\W+)?)?", re.IGNORECASE)
LABEL = re.compile(r"(?<!\w)licen[cs]e:\s*", re.IGNORECASE)
STOP = re.compile(r"[.;!?]\s")
REACH = 80
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*+((?:\(?[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+)?)+)", re.IGNORECASE)
MAX_GAP = 3
FOUND = "array<struct<licence: string, start: int, end: int>>"
FOUND_ARROW = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
# Every known sentence has one of these, so texts without them are settled at once.
HINT = re.compile(r"licen[cs]|permi|redistribut|rights reserved|advertising\s+materials", re.IGNORECASE)
END = re.compile(r"[.;:!?](?=\s|$)|\n\s*\n|$")
WORD = re.compile(r"\w+")
HOLDER_WORDS = 12


def _plain(sentence: str) -> str:
    return " ".join(re.findall(r"\w+", sentence.lower()))


KNOWN = {_plain(wording): name for name, wording in SENTENCES.items() if "..." not in wording}
OPEN = [(*map(_plain, wording.split("...")), name) for name, wording in SENTENCES.items() if "..." in wording]
LONGEST = max(len(WORD.findall(wording)) for wording in SENTENCES.values()) + HOLDER_WORDS


def _known(words: list[str]) -> str | None:
    """The identifier of the sentence with exactly these words."""
    plain = " ".join(words)
    if plain in KNOWN:
        return KNOWN[plain]
    return next((name for head, tail, name in OPEN if plain.startswith(f"{head} ") and plain.endswith(f" {tail}")
                 and 0 < len(words) - len(head.split()) - len(tail.split()) <= HOLDER_WORDS), None)


def sentences(text: str) -> list[tuple[str | None, int, int]]:
    """Identifier (None if unknown), start and end of each sentence. One that
    runs on from a line without a full stop is also tried from each line, and
    after a list number. Only starts that leave at most ``LONGEST`` words are
    tried, so the work grows with the text."""
    found, start = [], 0
    for mark in END.finditer(text):
        end = mark.end()
        name, first = None, start
        if HINT.search(text, start, end):
            words = list(WORD.finditer(text, start, end))
            tail = words[-LONGEST:]
            plain = [w[0].lower() for w in tail]
            for i, word in enumerate(tail):
                before = words[len(words) - len(tail) + i - 1] if len(tail) < len(words) or i else None
                gap = text[before.end():word.start()] if before else "\n"
                if "\n" in gap or (gap[0] in ".)" and before[0].isdigit()):
                    name, first = _known(plain[i:]), word.start()
                    if name:
                        break
        if name:
            found.append((name, first, end))
        elif text[start:end].strip():
            found.append((None, start, end))
        start = end
    return found


def notice_finder(names: Mapping[str, Sequence[str]] = NAMES, titles: Mapping[str, Sequence[str]] = TITLES,
                  ) -> Callable[[str], list[dict]]:
    """A function that lists the licences named in a text, from tables of
    identifiers and their wordings."""
    def squeezed(wording: str) -> str:
        return "".join(re.findall(r"\w+|\+", wording.lower()))

    known = {squeezed(w): licence for licence, own in names.items() for w in own}
    longest = max(map(len, known), default=0)
    full = [(licence, max(_plain(w).split(), key=len), re.compile(r"\W+".join(_plain(w).split()), re.IGNORECASE))
            for licence, own in titles.items() for w in own]

    def name_at(text: str, start: int) -> tuple[str, int] | None:
        """The longest known name that starts here, and its end."""
        read, best = "", None
        for word in re.compile(r"\w+|\+").finditer(text, start, start + 2 * longest):
            read += word[0].lower()
            if len(read) > longest:
                break
            if read in known and not re.match(r"\.\d", text[word.end():word.end() + 2]):
                best = known[read], word.end()
        return best

    def find(text: str) -> list[dict]:
        starts = {m.end(): m.start() for m in LABEL.finditer(text)}
        for verb in VERB.finditer(text):
            stop = STOP.search(text, verb.end(), verb.end() + REACH)
            for m in UNDER.finditer(text, verb.end(), stop.start() if stop else verb.end() + REACH):
                if verb[0].lower() in INTRODUCES.get(m[1].lower(), {verb[0].lower()}):
                    starts.setdefault(m.end(), verb.start())
        found = [{"licence": name[0], "start": first, "end": name[1]}
                 for at, first in starts.items() if (name := name_at(text, at))]
        low = text.lower()
        for licence, word, pattern in full:
            found += [{"licence": licence, "start": m.start(), "end": m.end()}
                      for m in (pattern.finditer(text) if word in low else ())]
        for m in SPDX.finditer(text):
            exception = False
            for word in re.finditer(r"[\w.+-]+", m[1]):
                if word[0].upper() not in ("AND", "OR", "WITH") and not exception:
                    found.append({"licence": word[0], "start": m.start(1) + word.start(), "end": m.start(1) + word.end()})
                exception = word[0].upper() == "WITH"
        return found

    return find


NOTICES = notice_finder()


def licences(text: str | None, notices: Callable[[str], list[dict]] = NOTICES) -> list[dict]:
    """Licences in a text, by place."""
    if not text:
        return []
    found = sorted(_by_sentences(text) if HINT.search(text) else [], key=lambda f: f["start"])
    starts = [f["start"] for f in found]
    reached = [0, *accumulate((f["end"] for f in found), max)]  # by the licences before each place
    outside = [n for n in notices(text) if reached[bisect_left(starts, n["end"])] <= n["start"]]
    return sorted(found + outside, key=lambda f: f["start"])


def _by_sentences(text: str) -> list[dict]:
    rows = sentences(text)
    known = [(i, name) for i, (name, _, _) in enumerate(rows) if name]
    used: set[int] = set()
    found = []
    for licence, rule in RULES:
        for at in range(len(known) - len(rule) + 1):
            run = known[at:at + len(rule)]
            close = all(b[0] - a[0] <= MAX_GAP + 1 for a, b in zip(run, run[1:], strict=False))
            if [name for _, name in run] == rule and close and not used & {i for i, _ in run}:
                used |= {i for i, _ in run}
                found.append({"licence": licence, "start": rows[run[0][0]][1], "end": rows[run[-1][0]][2]})
    return found


def scan_licences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  names: Mapping[str, Sequence[str]] = NAMES) -> DataFrame:
    """``(doc_id, licences)``: licences found in each whole text, with their
    places in code points. Null and empty texts have none, and an empty table
    gives an empty result. ``names`` replaces
    the table of licence names, as in ``{**NAMES, "Own-1.0": ["Own License"]}``."""
    finders: list[Callable[[str], list[dict]]] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not finders:  # built once in each worker
            finders.append(notice_finder(names))
        return pa.array([licences(value.as_py(), finders[0]) for value in texts], FOUND_ARROW)

    return documents.select(F.col(doc_id).alias("doc_id"),
                            F.arrow_udf(lambda texts: scan(texts), FOUND)(F.col(text)).alias("licences"))

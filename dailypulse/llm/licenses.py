"""Find licence notices in whole texts by ordered signature rules.

Texts are reduced to lower-case words with one space between them. Each rule is a regular
expression over such words with a keyword that every match holds, alone or with a version, and runs
only on texts with its keyword. Where findings overlap, rules of higher priority win, and a finding that lies within a
kept one is dropped: the name within a grant, or "gpl" within "lgpl".
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# label, keyword in every match, the licence's names as words
NAMES = [
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?"),
    ("mit", "mit", r"(?:the )?mit(?: x11| expat)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:modified|revised|new|3 clause|three clause) bsd|bsd 3 clause"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v\d)?"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v\d)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library", r"gnu library general public licen[cs]e"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?:v\d)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e"),
    ("eupl", "eupl", r"eupl"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e"),
    ("cpl", "common", r"common public licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e"),
    ("python", "python", r"python software foundation licen[cs]e"),
    ("php", "php", r"php licen[cs]e"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by", "commons", r"open data commons attribution licen[cs]e"),
    ("cc0", "cc0", r"cc0"),
    ("cc0", "zero", r"(?:creative commons|cc) zero"),
    ("cc-by", "cc", r"cc by"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("cc-by-sa", "sa", r"cc by sa"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike"),
    ("cc-by-nd", "nd", r"cc by nd"),
    ("cc-by-nd", "noderivatives", r"creative commons attribution noderivatives"),
    ("cc-by-nc", "nc", r"cc by nc"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial"),
    ("cc-by-nc-sa", "nc", r"cc by nc sa"),
    ("cc-by-nc-nd", "nc", r"cc by nc nd"),
    ("public-domain", "domain", r"public domain"),
]

# label, keyword in every match, the licence's SPDX identifiers as words
IDENTIFIERS = [
    ("apache", "apache", r"apache \d \d"),
    ("mit", "mit", r"mit(?: cmu| feh| modern variant)?"),
    ("mit-0", "mit", r"mit 0"),
    ("bsd", "bsd", r"bsd (?:1|4) clause"),
    ("bsd", "0bsd", r"0bsd"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: patent| views)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: clear| lbnl)?"),
    ("isc", "isc", r"isc"),
    ("boost", "bsl", r"bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("gpl", "gpl", r"gpl \d \d(?: only| or later)?"),
    ("lgpl", "lgpl", r"lgpl \d \d(?: only| or later)?"),
    ("agpl", "agpl", r"agpl \d \d(?: only| or later)?"),
    ("gfdl", "gfdl", r"gfdl \d \d(?: only| or later)?"),
    ("mpl", "mpl", r"mpl \d \d"),
    ("epl", "epl", r"epl \d \d"),
    ("eupl", "eupl", r"eupl \d \d"),
    ("cddl", "cddl", r"cddl \d \d"),
    ("cpl", "cpl", r"cpl 1 0"),
    ("ms-pl", "pl", r"ms pl"),
    ("ms-rl", "rl", r"ms rl"),
    ("artistic", "artistic", r"artistic \d \d"),
    ("ofl", "ofl", r"ofl \d \d"),
    ("odbl", "odbl", r"odbl 1 0"),
    ("odc-by", "odc", r"odc by 1 0"),
    ("cc0", "cc0", r"cc0 1 0"),
    ("cc-by", "cc", r"cc by \d \d"),
    ("cc-by-sa", "sa", r"cc by sa \d \d"),
    ("cc-by-nd", "nd", r"cc by nd \d \d"),
    ("cc-by-nc", "nc", r"cc by nc \d \d"),
    ("cc-by-nc-sa", "nc", r"cc by nc sa \d \d"),
    ("cc-by-nc-nd", "nc", r"cc by nc nd \d \d"),
]
# Those that mean something else in other texts: "available under X11", "distributed under Python".
TAG_IDENTIFIERS = [
    ("mit", "x11", r"x11"),
    ("zlib", "zlib", r"zlib(?: acknowledgement)?"),
    ("python", "python", r"python 2 0(?: 1)?"),
    ("python", "psf", r"psf 2 0"),
    ("php", "php", r"php 3 0\d?"),
    ("ruby", "ruby", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql"),
]
# label, keyword in every match, short names that say a licence only where one is granted
SHORT_NAMES = [
    ("mpl", "mpl", r"mpl(?:v\d)?"),
    ("epl", "epl", r"epl(?:v\d)?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("ofl", "ofl", r"(?:sil )?ofl"),
    ("odbl", "odbl", r"odbl"),
]

GRANT = (
    r"(?:licen[cs]ed|released|distributed|published|available|provided|offered) under "
    r"(?:(?:a|an|the|terms|conditions|of|and) )*"
)
# An SPDX tag, and what stands between two of its identifiers: "GPL-2.0 WITH some exception OR MIT".
_TAG = re.compile(rb" spdx licen[cs]e identifier(?= )")
_NEXT = re.compile(rb"(?: with(?: [a-z\d]+){1,6}?)? (?:and|or)(?= )")

# How licence names are used: priority (smaller wins), how surely it licenses the text, pattern.
FORMS = [
    (1, 0.95, GRANT + "{name}"),
    (2, 0.9, r"(?:dedicated|released|placed) (?:in|to|into) the {name}"),
    (3, 0.8, r"(?:subject to|governed by|covered by|see) (?:(?:the|terms|of) )*{name}"),
    (4, 0.5, r"{name}"),
]

# Notices without a licence's name: label, keyword, priority, certainty, pattern.
NOTICES = [
    ("reserved", "reserved", 3, 0.8, r"all rights reserved"),
    ("reserved", "reproduced", 3, 0.8, r"(?:may not|not to) be (?:copied or )?reproduced"),
    ("reserved", "permission", 3, 0.8, r"without (?:the )?(?:prior )?(?:written )?permission of"),
    ("copyright", "copyright", 5, 0.4, r"copyright(?: c| ©)?(?: \d{4})+"),
    ("proprietary", "proprietary", 3, 0.8, r"proprietary and confidential"),
    ("mit", "permission", 1, 0.95, r"permission is hereby granted free of charge to any person"),
    ("bsd", "redistribution", 1, 0.95, r"redistribution and use in source and binary forms"),
    ("isc", "permission", 1, 0.95, r"permission to use copy modify and or distribute this"),
]


class Rule(NamedTuple):
    label: str
    priority: int
    certainty: float
    pattern: re.Pattern[bytes]


class Findings(NamedTuple):
    """What one text holds; word positions count from 0 and are null without a phrase."""

    n_words: int
    n_phrases: int
    first_word: int | None
    last_word: int | None
    phrase_labels: list[str]
    labels: list[str]
    score: float


FINDINGS = (
    "n_words long, n_phrases long, first_word long, last_word long, "
    "phrase_labels array<string>, labels array<string>, score double"
)


def _rules() -> dict[bytes, list[Rule]]:
    rules = defaultdict(list)

    def add(keyword: str, label: str, priority: int, certainty: float, pattern: str) -> None:
        whole = re.compile(rf" (?:{pattern})(?= )".encode())
        rules[keyword.encode()].append(Rule(label, priority, certainty, whole))

    for label, keyword, name in NAMES:
        for priority, certainty, form in FORMS:
            add(keyword, label, priority, certainty, form.format(name=f"(?:{name})"))
    for label, keyword, priority, certainty, pattern in NOTICES:
        add(keyword, label, priority, certainty, pattern)
    for label, keyword, name in IDENTIFIERS + SHORT_NAMES:
        add(keyword, label, 1, 0.95, f"{GRANT}(?:{name})")
    return dict(rules)


RULES = _rules()
TAG_RULES = [
    Rule(label, 0, 1.0, re.compile(rf" (?:{name})(?= )".encode()))
    for label, _, name in IDENTIFIERS + TAG_IDENTIFIERS
]
# Words that hold a keyword with a version, as in "gplv3".
_VERSIONED = {
    f"{keyword}v{i}".encode(): keyword.encode()
    for keyword in ("gpl", "lgpl", "agpl", "mpl", "epl")
    for i in range(10)
}
_PHRASES = [(phrase.split()[0].encode(), f" {phrase} ".encode(), x) for phrase, x in PHRASES.items()]
_KEYWORDS = frozenset(RULES) | {b"spdx", *_VERSIONED, *(first for first, _, _ in _PHRASES)}
# Lower-cases A-Z; every other ASCII character but digits and a-z separates words.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def _tagged(joined: bytes) -> Iterator[tuple[int, int, Rule]]:
    """The identifiers of all SPDX tags, read one after the other; of several the longest counts."""
    for tag in _TAG.finditer(joined):
        at: int | None = tag.end()
        while at is not None:
            matches = [(m.end(), rule) for rule in TAG_RULES if (m := rule.pattern.match(joined, at))]
            if not matches:
                break
            end, rule = max(matches, key=lambda match: match[0])
            yield at, end, rule
            following = _NEXT.match(joined, end)
            at = following and following.end()


class _Covered:
    """Stretches of a text of which none lies within another, in order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add a stretch unless one that is there contains it."""
        after = bisect_right(self.starts, start)
        if after and self.ends[after - 1] >= end:  # of those that start before, it ends last
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]
        return True


def find_licenses(text: str | None) -> Findings:
    """Licence phrases and notices of one text; a null text counts as empty."""
    words = (text or "").encode().translate(_TO_WORDS).split()
    present = _KEYWORDS.intersection(words)
    if not present:
        return Findings(len(words), 0, None, None, [], [], 0.0)
    present = {_VERSIONED.get(word, word) for word in present}
    joined = b" " + b" ".join(words) + b" "

    starts, phrase_labels = [], set()
    for first, phrase, label in _PHRASES:
        at = joined.find(phrase) if first in present else -1
        word = counted = 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            starts.append(word)
            phrase_labels.add(label)
            at = joined.find(phrase, at + 1)

    found = [
        (match.start(), match.end(), rule)
        for keyword in present & RULES.keys()
        for rule in RULES[keyword]
        for match in rule.pattern.finditer(joined)
    ]
    if b"spdx" in present:
        found += _tagged(joined)
    found.sort(key=lambda x: (x[2].priority, x[0] - x[1], x[0], x[2].label))
    covered = _Covered()
    kept = {rule for start, end, rule in found if covered.add(start, end)}
    doubt = 1.0 if kept or not starts else 0.5
    for rule in kept:
        doubt *= 1 - rule.certainty
    return Findings(
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        sorted(phrase_labels),
        sorted(phrase_labels | {rule.label for rule in kept}),
        1 - doubt,
    )


def license_findings(text: Column) -> Column:
    """A struct of :class:`Findings` for each text."""

    @F.arrow_udf(FINDINGS)
    def findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = pa.struct(
            [(x, pa.int64()) for x in Findings._fields[:4]]
            + [(x, pa.list_(pa.string())) for x in Findings._fields[4:6]]
            + [("score", pa.float64())]
        )
        for texts in batches:
            yield pa.array([find_licenses(t.as_py())._asdict() for t in texts], kinds)

    return findings(text)

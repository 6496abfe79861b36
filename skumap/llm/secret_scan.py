"""Find secrets in texts: known forms, and passwords by how hard they are to guess.

Values in a credential context are cut into words, dates, repeats, keyboard walks
and single characters, in the way that takes an attacker the fewest guesses. What
still takes many is reported as a secret; ``password = sunshine`` is not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Form, the group whose length counts, and the least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = [*FORMS, "guess"]
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api_?key|private_?key)["']?\x20{0,9}(?:[:=]|\bis\b)\x20{0,9}["']?([^\s"'<>,;]{6,})""", re.ASCII | re.IGNORECASE)
ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
GUESSES = 9.0  # powers of ten from which a value counts as a secret
LONGEST_WORD = 16
LONGEST_PATTERN = 64  # characters of a keyboard walk or repeat; longer ones are several

_NEXT = {a + b for row in ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_SEGMENT = math.log10(2)  # what each further segment multiplies the guesses by


def word_ranks(tokens: list[bytes]) -> dict[str, int]:
    """Words of a tokenizer's vocabulary by rank; common words come early."""
    ranks: dict[str, int] = {}
    for rank, token in enumerate(tokens):
        word = token.decode("utf-8", "replace").strip().lower()
        if 3 <= len(word) <= LONGEST_WORD and word.isalpha():
            ranks.setdefault(word, rank + 1)
    return ranks


def _characters(value: str) -> float:
    return sum(1.0 if c.isdigit() else 1.42 if c.isascii() and c.isalpha() else 1.5 for c in value)


def _patterns(value: str) -> Iterator[tuple[int, int, float]]:
    """Start, end and cost of every date, repeat and keyboard walk in a value, those inside longer ones too."""
    for start in range(len(value)):
        for size in (4, 8, 10):
            if _DATE.fullmatch(value, start, start + size) and start + size <= len(value):
                yield start, start + size, math.log10(200 if size == 4 else 200 * 365)
    low, walked = value.lower(), 1
    same = [0] * 5  # for every unit, how many characters up to here equal the one a unit before
    for end in range(1, len(value) + 1):
        walked = walked + 1 if low[max(0, end - 2) : end] in _NEXT else 1
        for size in range(3, min(walked, LONGEST_PATTERN) + 1):
            yield end - size, end, math.log10(2 * sum(map(len, ROWS))) + math.log10(size)
        for unit in range(1, 5):
            same[unit] = same[unit] + 1 if end > unit and value[end - 1] == value[end - 1 - unit] else 0
            for size in range(3 * unit, min(same[unit] + unit, LONGEST_PATTERN) + 1, unit):
                yield end - size, end, _characters(value[end - unit : end]) + math.log10(size / unit)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Power of ten of the fewest guesses over all ways to cut the value into segments."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _patterns(value):
        ending.setdefault(end, []).append((start, cost))
    low, least = value.lower(), [0.0]
    for end in range(1, len(value) + 1):
        best = least[end - 1] + _characters(value[end - 1])
        for start, cost in ending.get(end, ()):
            best = min(best, least[start] + cost + _SEGMENT)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = 0 if value[start:end].islower() else _SEGMENT
                best = min(best, least[start] + math.log10(rank + 1) + capitals + _SEGMENT)
        least.append(best)
    return least[-1]


def secrets_in(text: str, ranks: dict[str, int], guesses: float = GUESSES) -> list[dict]:
    """Spans of a text by start, then kind; offsets are characters, the end is exclusive."""
    found = []
    for kind, (form, group, least) in FORMS.items():
        found += [{"kind": kind, "start": m.start(), "end": m.end(), "guesses": None} for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    for m in CONTEXT.finditer(text):
        if (cost := guess_cost(m[1], ranks)) >= guesses:
            found.append({"kind": "guess", "start": m.start(1), "end": m.end(1), "guesses": cost})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def find_secrets(text: Column | str, ranks: dict[str, int], guesses: float = GUESSES) -> Column:
    """Secrets of whole texts as an array of (kind, start, end, guesses); null texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,guesses:double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())]))
        for texts in batches:
            yield pa.array([secrets_in(t.as_py() or "", ranks, guesses) for t in texts], kind)

    return find(text)

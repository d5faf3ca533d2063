"""Finding personal data in texts, also where it is disguised.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers as written. A
second look takes disguises off: a transducer rewrites look-alike letters, full-width and other
digits, spelled digits ("four one") and "at" and "dot" words to plain characters, and keeps for
every character it writes the range of the text it came from. The same patterns then run over the
plain text, and what they find is mapped back to the source.

Spans count in characters, with the end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_batches import steps

KINDS = ("email", "ip", "card", "phone")
HEAD_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Only the start of a run of digits can begin a match; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХοαν", "aeopcyxijsdhABEKMHOPCTXoav"))
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_NAMES = "|".join(SPELLED)
# Seven or more spelled digits in a row; single words such as "one" are plain language.
SPELLED_RUN = re.compile(rf"(?<![^\W_])(?:plus[ -]+)?(?:(?:{_NAMES}|[0-9])[ ,-]+){{6,}}(?:{_NAMES}|[0-9])(?![^\W_])", re.I)
SPELLED_HINT = re.compile(f"(?:{_NAMES})[ ,-]+(?:{_NAMES}|[0-9])")
SPELLED_PART = re.compile(rf"plus|{_NAMES}|[0-9]", re.I)
# "name at host dot com" with brackets or spaces; without brackets it must end in a known top-level domain.
_TOP_DOMAINS = "com|org|net|edu|gov|info|biz|io|dev|app|eu|uk|de|fr|es|it|nl|ch|at|pl|ru|cn|jp|in|br|au|ca|us"
_AT, _DOT = r"\s*[\[({<]\s*at\s*[\])}>]\s*", r"\s*[\[({<]\s*dot\s*[\])}>]\s*"
MASKED = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?P<user>[A-Za-z0-9_%+-]+(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]+)*)"
    rf"(?:(?P<at>{_AT}|@)(?P<host>[A-Za-z0-9-]+(?:(?:\.|{_DOT}|\s+dot\s+)[A-Za-z0-9-]+)+)"
    rf"|\s+at\s+(?P<plain>(?:[A-Za-z0-9-]+\s+dot\s+)+(?:{_TOP_DOMAINS})(?![A-Za-z0-9-])))", re.I)
DOT = re.compile(rf"{_DOT}|\s+dot\s+", re.I)
DOT_HINT = re.compile(r"\sdot\s")
MASK_HINT = re.compile(r"[\[({<]\s*(?:at|dot)\s*[\])}>]")
SPANS = "array<struct<first: int, after: int, kind: int>>"

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses: ``HEAD_CHARS`` up to an @ sign, then ``EMAIL_TAIL``. Found from the @ signs, so that texts without one cost next to nothing."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in HEAD_CHARS:
            start -= 1
        tail = EMAIL_TAIL.match(text, at) if start < at else None
        if tail:
            yield start, tail.end()
            floor = tail.end()
        at = text.find("@", max(at + 1, floor))


def find_plain(text: str) -> list[Span]:
    """Personal data as written: per kind the leftmost matches that pass the kind's check."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    if DIGIT.search(text):
        spans += [(m.start(), m.end(), 1) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((match.start(), match.end(), 2))
        if "+" in text:
            spans += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _plain_char(char: str) -> str:
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    plain = unicodedata.normalize("NFKC", char)
    if plain.isdecimal() and len(plain) == 1:
        return str(unicodedata.decimal(plain))
    return plain if len(plain) == 1 and plain.isascii() else char


class Normalizer:
    """A transducer: writes plain text and remembers the source range of each character."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.first = list(range(len(text)))
        self.after = list(range(1, len(text) + 1))

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace ranges of the current text, in order and apart; each new character gets the whole range."""
        text, first, after, done = [], [], [], 0
        for a, b, new in edits:
            text += self.text[done:a], new
            first += self.first[done:a] + [self.first[a]] * len(new)
            after += self.after[done:a] + [self.after[b - 1]] * len(new)
            done = b
        self.text = "".join([*text, self.text[done:]])
        self.first, self.after = first + self.first[done:], after + self.after[done:]


class Covered:
    """Tells whether a range lies within one of many others, or touches one of them."""

    def __init__(self, ranges: list[tuple[int, int]]) -> None:
        ranges = sorted(ranges)
        self.firsts = [a for a, _ in ranges]
        self.furthest = list(accumulate((b for _, b in ranges), max))

    def contains(self, first: int, after: int) -> bool:
        at = bisect_right(self.firsts, first)
        return at > 0 and self.furthest[at - 1] >= after

    def touches(self, first: int, after: int) -> bool:
        at = bisect_left(self.firsts, after)
        return at > 0 and self.furthest[at - 1] > first


def find_disguised(text: str, table: dict[int, str]) -> list[Span]:
    """Personal data that shows once look-alikes, spelled digits and masked signs are plain.

    ``table`` maps look-alikes to one plain character each; it is empty if the text holds none. Other
    characters beside them, such as quotes or Chinese text, stay and end a match as usual.
    """
    folded = text.translate(table) if table else text
    lowered = folded.lower()
    edits = []
    if DOT_HINT.search(lowered) or MASK_HINT.search(lowered):
        for match in MASKED.finditer(folded):
            for name in ("user", "host", "plain"):
                if match[name]:
                    edits += [(match.start(name) + m.start(), match.start(name) + m.end(), ".") for m in DOT.finditer(match[name])]
            edits.append((match.end("user"), match.start("host" if match["host"] else "plain"), "@"))
    masked = Covered([(a, b) for a, b, _ in edits])
    for match in SPELLED_RUN.finditer(folded) if SPELLED_HINT.search(lowered) else ():
        parts = [SPELLED.get(p.lower(), "+" if p.lower() == "plus" else p) for p in SPELLED_PART.findall(match[0])]
        if any(p.isalpha() for p in match[0]) and not masked.touches(*match.span()):
            begin = match.start()
            for part, piece in zip(parts, SPELLED_PART.finditer(match[0])):
                end = match.start() + piece.end()
                edits.append((begin, end, part))
                begin = end
    if not edits:
        return find_plain(folded) if folded != text else []
    plain = Normalizer(folded)
    plain.rewrite(sorted(edits))
    return [(plain.first[a], plain.after[b - 1], kind) for a, b, kind in find_plain(plain.text)]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns ``id_column``, ``base_spans`` (as written) and ``spans`` (with the disguised ones that no
    base span covers), arrays of (first, after, kind) by place; ``kind`` is an index into
    ``KINDS``. NULL and empty texts have none. Repeated rows stay repeated.
    """
    schema = T.StructType([docs.schema[id_column], *T._parse_datatype_string(f"base_spans {SPANS}, spans {SPANS}").fields])

    def column(found: list[list[Span]]) -> pa.Array:
        flat = np.array([s for spans in found for s in spans], np.int32).reshape(-1, 3)
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["first", "after", "kind"])
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[int, str] = {}
        seen: set[str] = set()
        for batch in steps(batches, "text"):
            base, every = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                odd = set() if text.isascii() else set(text)
                for char in odd - seen:
                    seen.add(char)
                    if (plain := _plain_char(char)) != char:
                        table[ord(char)] = plain
                found = find_plain(text)
                disguised = find_disguised(text, table if any(ord(c) in table for c in odd) else {})
                plainly = Covered([(a, b) for a, b, _ in found]) if disguised else None
                more = [s for s in disguised if not plainly.contains(s[0], s[1])]
                base.append(found)
                every.append(sorted({*found, *more}, key=lambda s: (s[0], s[2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), column(base), column(every)], names=schema.names)

    return docs.select(F.col(id_column), F.col(text_column).alias("text")).mapInArrow(run, schema)
